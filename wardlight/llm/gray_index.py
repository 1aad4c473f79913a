"""Hamming-distance similarity join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a contiguous
range of fingerprints and stores a mask of their common bits and the values of those bits. The
distance between two nodes' masked patterns is a lower bound on the distance between their members,
so node pairs that exceed the threshold are pruned along with their subtrees (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

To bound the size of each tree, Spark splits the bits that vary within a group into
`max_distance + 1` blocks. By the pigeonhole principle, two fingerprints within the threshold match
on at least one block and land in the same subgroup. Oversized groups are split repeatedly, which
preserves every match and keeps large clusters of near duplicates from skewing a single task.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
)

from wardlight.llm.arrays import (
    run_ids,
    positions_in_runs,
    concat_ranges,
    rebatch_by_run,
)
from wardlight.operators.components import merge_roots
from wardlight.operators.joins import union_all
from wardlight.sources.scratch import stage

_FAN_OUT = 4
_PAIRS_PER_BATCH = 1 << 14


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, group_size: int = 2048
) -> DataFrame:
    """Return edges (`left`, `right`) connecting distinct `fingerprint`s within `max_distance`.

    Each task emits a spanning forest rather than all matching pairs, which yields the same
    connected components. No index tree holds more than `group_size` fingerprints.
    """
    if not 0 <= max_distance < group_size.bit_length():
        raise ValueError("group_size must be at least 2 to the power of max_distance")
    members = _build_candidate_groups(fingerprints, max_distance + 1, group_size)
    gray_order_window = Window.partitionBy("group").orderBy("gray_rank")
    ordered = with_gray_rank(members).select(
        "fingerprint", (row_number().over(gray_order_window) == 1).alias("opens")
    )
    return ordered.mapInArrow(
        partial(_build_spanning_forest, max_distance=max_distance),
        "left long, right long",
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add `gray_rank`, the position of each `fingerprint` in the reflected binary Gray code."""
    ranked = fingerprints.withColumn("gray_rank", col("fingerprint"))
    rank = col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked


def _build_candidate_groups(
    fingerprints: DataFrame, num_blocks: int, group_size: int
) -> DataFrame:
    """Return (`group`, `fingerprint`) rows in which every matching pair shares a group."""
    all_bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    masks = [
        int(all_bits[block::num_blocks].sum().view(np.int64))
        for block in range(num_blocks)
    ]
    pending = fingerprints.select(
        lit(0).alias("group"), "fingerprint", lit(masks).alias("masks")
    )
    completed = []
    while True:
        members = pending.select("*", explode("masks").alias("mask")).selectExpr(
            "xxhash64(group, mask, fingerprint & mask) AS group", "fingerprint"
        )
        if completed:
            members = stage(members)
        group_stats = members.groupBy("group").agg(
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            expr("count(*) AS size"),
        )
        oversized = group_stats.filter(col("size") > group_size)
        oversized = stage(
            oversized.select("group", _split_bits_into_masks(num_blocks).alias("masks"))
        )
        if oversized.isEmpty():
            return union_all([*completed, members])
        completed.append(members.join(oversized, "group", "left_anti"))
        pending = members.join(oversized, "group")


def _split_bits_into_masks(num_blocks: int) -> Column:
    """Distribute the set bits of `varying` round-robin across `num_blocks` masks."""
    bits = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> (varying & bit) != 0)"
    mask = f"aggregate(filter(bits, (bit, n) -> n % {num_blocks} = block), 0L, (a, b) -> a | b)"
    return expr(
        f"transform(array_repeat({bits}, {num_blocks}), (bits, block) -> {mask})"
    )


class _TreeLevel(NamedTuple):
    """The nodes at one tree level, with their common bits and their child ranges."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per group. Fingerprints must be sorted by group and Gray rank."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self._levels = [_TreeLevel(~np.zeros_like(fingerprints), fingerprints)]
        while (positions := positions_in_runs(groups)).any():
            child_level = self._levels[-1]
            first_child = np.flatnonzero(positions % _FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(child_level.pattern, first_child)
            zeros = np.bitwise_and.reduceat(
                ~child_level.pattern & child_level.mask, first_child
            )
            child_counts = np.diff(first_child, append=len(groups))
            self._levels.append(
                _TreeLevel(ones | zeros, ones, first_child, child_counts)
            )
            groups = groups[first_child]
        self.comparisons = 0

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs within `max_distance`, lower index first."""
        roots = np.arange(len(self._levels[-1].mask))
        return self._descend(len(self._levels) - 1, roots, roots, max_distance)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        mask, pattern, first_child, child_counts = self._levels[height]
        self.comparisons += len(left)
        lower_bound = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        )
        left, right = (
            left[lower_bound <= max_distance],
            right[lower_bound <= max_distance],
        )
        if height == 0:
            yield left[left < right], right[left < right]
            return
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            left_batch, right_batch = (
                side[start : start + _PAIRS_PER_BATCH] for side in (left, right)
            )
            pair_counts = child_counts[left_batch] * child_counts[right_batch]
            pair_ids = run_ids(pair_counts)
            row, column = np.divmod(
                concat_ranges(0, pair_counts), child_counts[right_batch][pair_ids]
            )
            lower = first_child[left_batch][pair_ids] + row
            upper = first_child[right_batch][pair_ids] + column
            is_ordered = lower <= upper
            yield from self._descend(
                height - 1, lower[is_ordered], upper[is_ordered], max_distance
            )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_run(batches, "opens"):
        fingerprints = batch["fingerprint"].to_numpy()
        groups = np.cumsum(batch["opens"].to_numpy(zero_copy_only=False))
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in GrayIndex(fingerprints.view(np.uint64), groups).close_pairs(
            max_distance
        ):
            roots = merge_roots(roots, node_ids[left], node_ids[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}
        )
