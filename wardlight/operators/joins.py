"""Join and union helpers for broadcasting, skewed keys, null keys and differing schemas."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardlight.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.wardlight.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_BYTES_PER_VALUE = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a derived DataFrame to be joined to a much larger one.

    Spark can't estimate an aggregate's size in advance and would shuffle the large side. The
    DataFrame is therefore materialised and measured first, and gets a broadcast hint if it is within
    the limit. Above the limit, the join reshuffles both sides, which is the only plan shape in which
    adaptive query execution splits a skewed key across tasks.
    """
    return broadcast_if_small(*_checkpoint_and_estimate_size(rows))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the configured limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return broadcast(df) if size_bytes <= int(limit) else df


def _checkpoint_and_estimate_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint flat rows and return them with a conservative in-memory size estimate in bytes."""
    string_sizes = [
        f"nvl(octet_length(`{name}`), 0L)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([*string_sizes, str(_BYTES_PER_VALUE * len(rows.columns))])
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, size=expr(f"nvl(sum({row_bytes}), 0)")
    )
    return checkpointed_df, metrics["size"]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join narrow rows to a lookup table, salting the join key to handle skew.

    Each key's rows are spread across partitions by a hash of their values. Lookup rows are
    replicated only for the salts that occur with their key, so unskewed keys don't fan out.
    """
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64("*"), lit(num_salts)))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join on shared column names, using null-safe equality."""
    renamed = {column: f"_right_{column}" for column in join_keys}
    condition = reduce(
        operator.and_, (equal_null(column, alias) for column, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def global_aggregates(rows: DataFrame, **aggregates: Column) -> Column:
    """Return a struct of named aggregates over all rows, as a scalar subquery."""
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.agg(struct(*aliased)).scalar()


def tiled_cross_join(rows: DataFrame, dim_df: DataFrame, tile_key: str) -> DataFrame:
    """Cross join rows with a dimension, for results that must include empty combinations.

    Rows are hashed into tiles by `tile_key` and joined to one copy of the dimension per tile.
    The dimension is measured first. If it is within the broadcast limit, it is broadcast as a
    single tile and the rows are not shuffled.
    """
    checkpointed_df, size_bytes = _checkpoint_and_estimate_size(dim_df)
    dim_df = broadcast_if_small(checkpointed_df, size_bytes)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tiles = num_partitions if dim_df is checkpointed_df else 1
    replicated_df = dim_df.withColumn(
        "_tile", expr(f"explode(sequence(0L, {num_tiles - 1}))")
    )
    tiled_df = rows.withColumn("_tile", pmod(xxhash64(tile_key), lit(num_tiles)))
    return tiled_df.join(replicated_df, "_tile").drop("_tile")
