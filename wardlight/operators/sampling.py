"""Deterministic sampling. Rows are selected by a hash of their key, regardless of row order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from wardlight.operators.dedup import top_n_per_group
from wardlight.operators.joins import join_null_safe

_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample `sample_size` rows per group (all if fewer); `stratum_rows` is the group size."""
    row_hash = xxhash64(lit(seed), *group_cols, *key_cols)
    sampled_df = top_n_per_group(
        df, group_cols, [row_hash, *key_cols], sample_size, "_draw"
    ).drop("_draw")
    return join_null_safe(
        sampled_df,
        df.groupBy(*group_cols).agg(expr("count(*) stratum_rows")),
        group_cols,
    )


def held_out(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Build a condition on `key_cols` that selects about `fraction` of the rows as a test set.

    Keys are hashed into 1024 buckets. Bucket row counts determine the cutoff that comes closest to
    `fraction`, so even a small table is split in the requested proportion.
    """
    bucket = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _BUCKET_BITS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    cum_counts = [
        0,
        *accumulate(
            bucket_counts.get(bucket_id, 0) for bucket_id in range(1 << _BUCKET_BITS)
        ),
    ]
    return bucket < min(
        range(len(cum_counts)),
        key=lambda cutoff: abs(cum_counts[cutoff] - fraction * cum_counts[-1]),
    )
