"""Deduplication by key, using an explicit sort order to choose which row to keep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies a row-number limit of up to 1000 both before and after the shuffle, so each task
    shuffles at most `n` rows per group, regardless of the group's size.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null key values are treated as equal."""
    return top_n_per_group(df, key_cols, order_by, 1, "_position").drop("_position")
