"""Distributed row number, rank and lag for windows that are too large for one task.

Spark processes each window partition in a single task. These operators range-partition the rows,
compute within each partition, and exchange only one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardlight.operators.joins import join_null_safe, lookup_table
from wardlight.sources.scratch import checkpoint, stage

_PARTITION_ID_COLUMN = "_slice"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, following a total order.

    The sorted rows are staged first, so a task retry can't change their numbers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        _PARTITION_ID_COLUMN: spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    staged_df = stage(sorted_df.withColumns(id_cols))

    # The global window processes only one summary row per partition.
    row_count = count("*").alias("size")
    last_id = F.max("_serial").alias("last")
    offset = F.sum("size").over(Window.orderBy(_PARTITION_ID_COLUMN)) - col("last")
    partition_stats_df = staged_df.groupBy(_PARTITION_ID_COLUMN).agg(row_count, last_id)
    offsets_df = lookup_table(
        partition_stats_df.select(_PARTITION_ID_COLUMN, offset.alias("_shift"))
    )
    return staged_df.join(offsets_df, _PARTITION_ID_COLUMN).select(
        expr(f"_serial + _shift AS {output_col}"), *df.columns
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's range partition id, checkpointing to freeze the sampled bounds."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Add `below`, the summed `count` of a group's preceding values, and the group's `total`.

    `band` splits each group into ranges and must be non-decreasing in the value. It bounds a task's
    input to the rows of one band, or to one row per band of a group.
    """
    banded_df = histogram.withColumn("_band", band)
    band_sizes_df = banded_df.groupBy(*group_cols, "_band").agg(
        F.sum("count").alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = band_sizes_df.select(
        *group_cols,
        "_band",
        (F.sum("size").over(group_window.orderBy("_band")) - col("size")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    local_counts_df = banded_df.withColumn(
        "below", F.sum("count").over(band_window) - col("count")
    )
    return (
        join_null_safe(local_counts_df, offsets_df, [*group_cols, "_band"])
        .withColumn("below", col("below") + col("_offset"))
        .drop("_band", "_offset")
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Add counts of the group's rows `below` and `above` each row's value, and the group `total`.

    The unique `row_key` avoids skew by letting tied values span several partitions.
    """
    partitioned_df = _range_partition(df, [*group_cols, value_col, row_key])
    counts_df = with_cumulative_counts(
        partitioned_df.groupBy(*group_cols, value_col, _PARTITION_ID_COLUMN).count(),
        group_cols,
        value_col,
        col(_PARTITION_ID_COLUMN),
    )
    ranks_df = counts_df.groupBy(*group_cols, value_col).agg(
        F.min("below").alias("below"),
        (F.max("total") - F.min("below") - F.sum("count")).alias("above"),
        F.max("total").alias("total"),
    )
    return join_null_safe(
        partitioned_df.drop(_PARTITION_ID_COLUMN), ranks_df, [*group_cols, value_col]
    )


def percent_rank_expr() -> Column:
    """Return the percent rank computed from `below` and `total`; 0 for a single-row group."""
    return col("below") / greatest(col("total") - 1, lit(1))


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Lag a non-null `value` by one row in each group's total order; the first row gets null."""
    partitioned_df = _range_partition(df, [*group_cols, *order_by])
    last_values_df = partitioned_df.groupBy(*group_cols, _PARTITION_ID_COLUMN).agg(
        max_by(value, struct(*order_by)).alias("last")
    )
    boundary_lag = lag("last").over(
        Window.partitionBy(*group_cols).orderBy(_PARTITION_ID_COLUMN)
    )
    local_lag = lag(value).over(
        Window.partitionBy(*group_cols, _PARTITION_ID_COLUMN).orderBy(*order_by)
    )
    joined_df = join_null_safe(
        partitioned_df.withColumn(output_col, local_lag),
        last_values_df.select(
            *group_cols, _PARTITION_ID_COLUMN, boundary_lag.alias("_carried")
        ),
        [*group_cols, _PARTITION_ID_COLUMN],
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        _PARTITION_ID_COLUMN, "_carried"
    )
