"""Size-limited sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by a hash of their values.

    A map-side filter drops most excess rows, so few reach the final sort and limit.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_BUCKETS))
    count = df.count()
    if count <= limit:
        return df
    return (
        df.filter(row_hash < _HASH_BUCKETS * min(2 * (limit + 16) / count, 1))
        .orderBy(row_hash)
        .limit(limit)
    )
