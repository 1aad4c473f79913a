"""Read a data directory with one `<name>.parquet` per raw extract, delivery feed and stored table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.model.layouts import SOURCES, Source
from wardlight.model.tables import FACTS, GEOGRAPHY, HOSPITALS, MEASURES, PERIODS, Table
from wardlight.model.warehouse import Warehouse
from wardlight.session import run_concurrently

STORED_NAMES = {
    GEOGRAPHY: "state_regions",
    HOSPITALS: "stored_hospitals",
    MEASURES: "stored_measures",
    PERIODS: "stored_periods",
    FACTS: "stored_facts",
}

DELIVERY_SCHEMA = (
    "delivery_id bigint, source_key string, file_name string, "
    "published_at timestamp_ltz, received_at timestamp_ltz, content string"
)


def read_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a stored warehouse table using its declared schema."""
    return spark.read.schema(table.schema).parquet(
        f"{data_dir}/{STORED_NAMES[table]}.parquet"
    )


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the warehouse stored by a previous release, which is the input for reports."""
    return Warehouse.of(partial(read_stored, spark, data_dir))


def read_extract(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Read a raw extract: `line_no` plus the string columns of its source file."""
    return spark.read.parquet(f"{data_dir}/raw_{key}.parquet")


def read_extracts(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> dict[str, DataFrame]:
    """Read the new release's raw extracts and return them by source key."""
    keys = [source.key for source in sources]
    extract_dfs = run_concurrently(
        spark, *(partial(read_extract, spark, data_dir, key) for key in keys)
    )
    return dict(zip(keys, extract_dfs))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery feed: one row per CSV file arrival, including the file's content."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/csv_deliveries.parquet"
    )
