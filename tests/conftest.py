"""Shared fixtures: the SparkSession, the sample datasets and their edge-case variants."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

TABLE_PATTERNS = (
    "raw_*.parquet",
    "stored_*.parquet",
    "state_regions.parquet",
    "csv_*.parquet",
)
NULLABLE_STORED_COLUMNS = {
    "stored_hospitals": "address city zip phone type ownership emergency_services overall_rating",
    "stored_facts": "score sample_size denominator compared_to_national",
    "csv_deliveries": "published_at",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to the smallest sample dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Return the path to a sample dataset with enough hospitals to evaluate a model."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def empty_folder(small_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset in which every table has its usual schema but no rows."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in _tables(small_folder):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_folder(small_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small dataset with shuffled rows, random nulls and heavily duplicated records."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for path in _tables(small_folder):
        table = pq.read_table(path)
        rows, is_raw = table.to_pylist(), path.stem.startswith("raw_")
        stored_columns = NULLABLE_STORED_COLUMNS.get(path.stem, "").split()
        nullable_columns = table.column_names[1:] if is_raw else stored_columns
        for row in rows:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.04}
            )
        if is_raw:
            max_line_no = max(row["line_no"] for row in rows)
            rows += [
                {**rows[1], "line_no": max_line_no + 1 + i}
                for i in range(len(rows) // 2)
            ]
        if path.stem == "csv_deliveries":
            rows += rows[:5]
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), output_dir / path.name)
    return str(output_dir)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def _tables(data_dir: str) -> list[Path]:
    return sorted(
        path for pattern in TABLE_PATTERNS for path in Path(data_dir).glob(pattern)
    )
