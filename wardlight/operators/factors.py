"""Factor analysis of a sparse table of standardised values, by expectation maximisation.

In each iteration, tasks compute each entity's posterior under the current model and aggregate the
sufficient statistics that update each item's loadings. No pairwise item state is stored, so model
size and cost grow linearly with the number of items, and no item has to be excluded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Shrinks the loadings of items with few observations towards zero.
_PRIOR_PSEUDOCOUNT = 10
# Prevents the factors from explaining nearly all of an item's variance.
_MIN_NOISE_VARIANCE = 0.1


class FactorModel(NamedTuple):
    """An item's value is its row of `loadings` times the entity's factors, with `noise` variance."""

    items: pa.Array
    loadings: np.ndarray
    noise: np.ndarray


def fit_factors(
    df: DataFrame, cells_col: str, rank: int, iterations: int = 8
) -> FactorModel:
    """Fit `rank` factors to each entity's array of (item, value) in `cells_col`."""
    items_df = (
        df.select(inline(cells_col)).toDF("item", "value").select("item").distinct()
    )
    items = items_df.toArrow()["item"].combine_chunks().sort()
    initial_loadings = np.random.default_rng(0).normal(0, 0.1, (len(items), rank))
    model = FactorModel(items, initial_loadings, np.ones(len(items)))
    for _ in range(iterations if len(items) else 0):
        stats = _compute_sufficient_statistics(df.select(cells_col), model)
        count, sum_squares, (products, moments) = *stats.T[:2], np.hsplit(
            stats[:, 2:], [rank]
        )
        moments = moments.reshape(-1, rank, rank)
        regularised_moments = moments + _PRIOR_PSEUDOCOUNT * np.eye(rank)
        loadings = np.linalg.solve(regularised_moments, products[:, :, None])[:, :, 0]
        residual_ss = sum_squares - (loadings * products).sum(axis=1)
        noise = np.maximum(
            (residual_ss + _PRIOR_PSEUDOCOUNT) / (count + _PRIOR_PSEUDOCOUNT),
            _MIN_NOISE_VARIANCE,
        )
        # Rescale the factors to unit variance to converge in a few iterations instead of dozens.
        rescaling = np.linalg.cholesky(moments.sum(axis=0) / count.sum())
        model = FactorModel(items, loadings @ rescaling, noise)
    return model


def with_factors(df: DataFrame, cells_col: str, model: FactorModel) -> DataFrame:
    """Add each entity's posterior mean `factors`, given its (item, value) array in `cells_col`."""

    def append_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors, _ = _compute_posterior(
                model, len(batch), *_flatten_cells(batch[cells_col], model)
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * factors.shape[1]
            yield batch.append_column(
                "factors", pa.ListArray.from_arrays(offsets, factors.ravel())
            )

    schema = StructType(list(df.schema)).add("factors", ArrayType(DoubleType()))
    return df.mapInArrow(append_factors, schema)


def _compute_sufficient_statistics(cells: DataFrame, model: FactorModel) -> np.ndarray:
    """Return per-item sums of 1, value^2, value * factors, and the factors' second moments."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entity_idx, item_idx, values = _flatten_cells(batch[0], model)
            means, covariances = _compute_posterior(
                model, len(batch), entity_idx, item_idx, values
            )
            moments = (covariances + means[:, :, None] * means[:, None]).reshape(
                len(batch), -1
            )
            terms = [
                np.ones(len(values)),
                values**2,
                values[:, None] * means[entity_idx],
                moments[entity_idx],
            ]
            sums = _sum_by_group(
                item_idx, np.column_stack(terms), len(model.items)
            ).ravel()
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

    totals_df = (
        cells.mapInArrow(compute_partial_sums, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    flat_idx, totals = totals_df.toArrow().columns
    rank = model.loadings.shape[1]
    stats = np.zeros((len(model.items), 2 + rank + rank**2))
    stats.flat[flat_idx.to_numpy()] = totals.to_numpy()
    return stats


def _flatten_cells(
    cells: pa.ListArray, model: FactorModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item_names, values = cells.flatten().flatten()
    entity_idx = pc.list_parent_indices(cells)
    item_idx = pc.index_in(item_names, model.items)
    return entity_idx.to_numpy(), item_idx.to_numpy(), values.to_numpy()


def _compute_posterior(
    model: FactorModel,
    num_entities: int,
    entity_idx: np.ndarray,
    item_idx: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and covariance of each entity's factors, given its values."""
    rank = model.loadings.shape[1]
    weights = model.loadings / model.noise[:, None]
    information = (weights[:, :, None] * model.loadings[:, None]).reshape(-1, rank**2)
    precisions = np.eye(rank) + _sum_by_group(
        entity_idx, information[item_idx], num_entities
    ).reshape(-1, rank, rank)
    covariances = np.linalg.inv(precisions)
    weighted_sums = _sum_by_group(
        entity_idx, weights[item_idx] * values[:, None], num_entities
    )
    return (covariances @ weighted_sums[:, :, None])[:, :, 0], covariances


def _sum_by_group(
    group_idx: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_idx, column, num_groups) for column in rows.T]
    ).astype(float)
