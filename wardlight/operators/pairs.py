"""Pairwise statistics of co-occurring items, without materialising a row per co-occurrence.

Both operators expect at most one row per entity and item, where items are the string keys of a
dimension. They return one row per item pair `a` <= `b` that co-occurs for some entity, with the
`count` of such entities. Tasks pre-aggregate batches of thousands of entities to one row per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

# Mean, sum of squared deviations, min and max per side, then the sum of deviation products.
_MOMENTS = (
    *(
        f"{moment}_{side}"
        for side in "ab"
        for moment in ("mean", "squares", "min", "max")
    ),
    "products",
)


def sum_pair_products(
    df: DataFrame, entity_col: str, item_col: str, value_col: Column | str
) -> DataFrame:
    """Compute each pair's `product`: the dot product of its values over shared entities."""
    product = expr("sum(products + count * mean_a * mean_b) AS product")
    moments_df = _compute_batch_moments(df, entity_col, item_col, value_col)
    return moments_df.groupBy("a", "b").agg(F.sum("count").alias("count"), product)


def compute_pair_correlations(
    df: DataFrame, entity_col: str, item_col: str, value_col: Column | str
) -> DataFrame:
    """Compute each pair's Pearson `correlation`; null if either side has zero variance.

    For numerical stability with large values and small variances, deviations are computed from
    per-batch means and then adjusted to the overall means.
    """
    pair_window = Window.partitionBy("a", "b")

    def centre_mean(mean: Column) -> Column:
        return mean - F.sum(col("count") * mean).over(pair_window) / F.sum(
            "count"
        ).over(pair_window)

    has_variance = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    pearson = """sum(products + count * da * db)
        / sqrt(sum(squares_a + count * da * da) * sum(squares_b + count * db * db))"""
    return (
        _compute_batch_moments(df, entity_col, item_col, value_col)
        .withColumns(
            {"da": centre_mean(col("mean_a")), "db": centre_mean(col("mean_b"))}
        )
        .groupBy("a", "b")
        .agg(
            F.sum("count").alias("count"),
            expr(
                f"if({has_variance}, greatest(-1, least(1, {pearson})), NULL) AS correlation"
            ),
        )
    )


def _compute_batch_moments(
    df: DataFrame, entity_col: str, item_col: str, value_col: Column | str
) -> DataFrame:
    cells = df.groupBy(entity_col).agg(
        collect_list(struct(item_col, value_col)).alias("cells")
    )
    schema = "a string, b string, count bigint, " + ", ".join(
        f"{m} double" for m in _MOMENTS
    )
    return cells.select("cells").mapInArrow(_reduce_batches, schema)


def _reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _reduce_batch(batch.column("cells"))


def _reduce_batch(cells: pa.ListArray) -> pa.RecordBatch:
    item_names, item_values = cells.flatten().flatten()
    items = pc.unique(item_names).sort()
    lengths = cells.value_lengths().to_numpy()
    entity_idx = np.repeat(np.arange(len(cells)), lengths)
    codes = pc.index_in(item_names, items).to_numpy()

    # After sorting by entity and item, each cell pairs with itself and its entity's later cells.
    order = np.lexsort((codes, entity_idx))
    codes = codes[order]
    values = item_values.to_numpy()[order]
    pairs_per_cell = np.cumsum(lengths)[entity_idx] - np.arange(len(codes))

    results = []
    for a_idx in np.split(np.argsort(codes), np.cumsum(np.bincount(codes))[:-1]):
        sizes = pairs_per_cell[a_idx]
        left = np.repeat(a_idx, sizes)
        right = left + np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        b_order = np.argsort(codes[right])
        left, right = left[b_order], right[b_order]
        starts = np.flatnonzero(np.diff(codes[right], prepend=-1))
        pair_codes = (codes[left[starts]], codes[right[starts]])
        results.append(
            (*pair_codes, *_compute_moments(values[left], values[right], starts))
        )
    a_codes, b_codes, *stats = map(np.concatenate, zip(*results))
    columns = [items.take(a_codes), items.take(b_codes), *stats]
    return pa.record_batch(columns, names=["a", "b", "count", *_MOMENTS])


def _compute_moments(
    a: np.ndarray, b: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the counts and `_MOMENTS` for the segments of `a` and `b` that begin at `starts`."""
    counts = np.diff(starts, append=len(a))
    products = 1
    yield counts
    for side in (a, b):
        means = np.add.reduceat(side, starts) / counts
        deviations = side - np.repeat(means, counts)
        products = products * deviations
        yield from (means, np.add.reduceat(deviations**2, starts))
        yield from (
            np.minimum.reduceat(side, starts),
            np.maximum.reduceat(side, starts),
        )
    yield np.add.reduceat(products, starts)
