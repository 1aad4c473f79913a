"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "an be co da el fi go ha in ju ka lo mé no or pa qui ra so tü".split()

# Column and variable names that the operators use internally.
CLASHING_NAMES = (
    "serial row fingerprint root least partition word words rare score cells shard spans band "
    "place part opens value width cell one blocks reach _salt"
).split()


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllable_counts = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=count)) for count in syllable_counts
    )


def edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate fuzz inputs dense in characters that text splitters often mishandle."""
    fragments = [
        "a",
        "The",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "!",
        "é",
        "1",
        "23",
    ]
    fragments += [
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\x00",
        "梦",
        "🙂",
        "՘",
        "<|endoftext|>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]
