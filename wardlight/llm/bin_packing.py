"""Best-fit decreasing bin packing, with lower bounds for measuring its optimality gap."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_NUM_STEP_FUNCTIONS = 32


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items largest first into the best-fitting bin and return each item's bin and offset."""
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    residuals = []
    bins_by_residual = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect_left(residuals, size)
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - residual
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms sizes so that any items that fit in a bin still fit. Each
    gives a bound of total transformed size over transformed capacity, and the largest is returned.
    """
    sizes, counts = np.unique(sizes, return_counts=True)
    bounds = (
        -(dff_sizes @ counts // -dff_capacity)
        for dff_sizes, dff_capacity in _dual_feasible_transforms(sizes, capacity)
    )
    return int(max(bounds))


def _dual_feasible_transforms(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield transformed sizes and capacity for three families of dual feasible functions.

    See Clautiaux, Alves and de Carvalho (2010).
    """
    yield sizes, capacity
    # Fekete and Schepers: round sizes down with a step function, except at exact breakpoints.
    for num_steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * num_steps, step * capacity
        ), capacity * num_steps
    for min_size in sizes[2 * sizes <= capacity + 1].tolist():
        # Martello and Toth: ignore items below min_size; an item that leaves less than min_size
        # free counts as a full bin.
        yield np.where(
            sizes > capacity - min_size, capacity, sizes * (sizes >= min_size)
        ), capacity
        # Carlier, Clautiaux and Moukrim: count how many items of min_size each item displaces.
        slots = capacity // min_size
        slots_used = np.where(
            2 * sizes > capacity,
            slots - (capacity - sizes) // min_size,
            sizes // min_size,
        )
        yield np.where(2 * sizes == capacity, slots, 2 * slots_used), 2 * slots
