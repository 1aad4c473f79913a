"""Test data factories with defaults, so each test specifies only the values it needs."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import utc
from wardlight.model.geography import build_census_geography
from wardlight.model.layouts import (
    COMPLICATIONS,
    HOSPITAL_SOURCE,
    PATIENT_EXPERIENCE,
    READMISSIONS,
    SOURCES,
    TIMELY_CARE,
)
from wardlight.model.tables import FACTS, HOSPITALS, MEASURES, PERIODS
from wardlight.model.warehouse import Warehouse
from wardlight.plans.release import Release
from wardlight.sources.data_folder import DELIVERY_SCHEMA

Row = dict[str, object]

STANDARD_MEASURES = {
    "WAIT": ("Emergency wait, in minutes", TIMELY_CARE),
    "HARM": ("Complications after surgery", COMPLICATIONS),
    "LIKE": ("Patients who would return", PATIENT_EXPERIENCE),
    "BACK": ("Back within a month", READMISSIONS),
}


def make_arrow_table(rows: Sequence[Row | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Sequence[Row | tuple], schema: str) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_hospital(facility_id: str, **overrides: object) -> Row:
    """Build a hospital dimension row."""
    return {
        "facility_id": facility_id,
        "name": f"Hospital {facility_id}",
        "state": "TX",
        **overrides,
    }


def make_fact(
    facility_id: str, measure_id: str, score: object, start="2023-01-01", **overrides
) -> Row:
    """Build a fact row without a `fact_id`."""
    return {
        "facility_id": facility_id,
        "measure_id": measure_id,
        "score": None if score is None else Decimal(str(score)),
        "start_date": date.fromisoformat(start),
        "date_key": int(start.replace("-", "")),
        **overrides,
    }


def make_fact_df(spark: SparkSession, facts: Sequence[Row]) -> DataFrame:
    """Build a fact DataFrame with sequential `fact_id` values starting at 1."""
    return make_df(
        spark, [{"fact_id": i, **row} for i, row in enumerate(facts, 1)], FACTS.schema
    )


def warehouse(
    spark: SparkSession,
    facts: Sequence[Row] = (),
    hospitals: Sequence[Row] | None = None,
    measures: Mapping[str, tuple[str, str]] = STANDARD_MEASURES,
) -> Warehouse:
    """Build a warehouse, deriving periods and, by default, hospitals from the facts."""
    if hospitals is None:
        hospitals = [
            make_hospital(key) for key in sorted({row["facility_id"] for row in facts})
        ]
    dates_by_key = {row["date_key"]: row["start_date"] for row in facts}
    periods = [
        (key, day, day.year, (day.month + 2) // 3, day.month, f"{day:%B}")
        for key, day in dates_by_key.items()
    ]
    measure_rows = [
        (key, name, name, category) for key, (name, category) in measures.items()
    ]
    return Warehouse(
        build_census_geography(spark),
        make_df(spark, hospitals, HOSPITALS.schema),
        make_df(spark, measure_rows, MEASURES.schema),
        make_df(spark, periods, PERIODS.schema),
        make_fact_df(spark, facts),
    )


def make_raw_hospital(facility_id: str | None = "H1", **overrides: str | None) -> Row:
    """Build a hospital extract record with valid defaults."""
    return {
        "facility_id": facility_id,
        "facility_name": "General",
        "state": "TX",
        **overrides,
    }


def make_raw_measure(
    facility_id: str | None = "H1", score: str | None = "1", **overrides: str | None
) -> Row:
    """Build a measure extract record with valid defaults."""
    return {
        "facility_id": facility_id,
        "measure_id": "M1",
        "measure_name": "First measure",
        "score": score,
        "start_date": "01/01/2023",
        "end_date": "03/31/2023",
        **overrides,
    }


def _columns(source_key: str, records: Sequence[Row]) -> list[str]:
    default_record = (
        make_raw_hospital() if source_key == HOSPITAL_SOURCE.key else make_raw_measure()
    )
    return list(
        dict.fromkeys(
            column for record in records or [default_record] for column in record
        )
    )


def text_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema of a raw extract: `line_no` followed by string columns."""
    return ", ".join(["line_no bigint", *(f"{column} string" for column in columns)])


def make_extracts(
    spark: SparkSession, **records: Sequence[Row]
) -> dict[str, DataFrame]:
    """Build all five extracts with rows in reverse line order. Omitted sources are empty."""
    extracts = {}
    for key in (source.key for source in SOURCES):
        rows = [
            {"line_no": i, **record} for i, record in enumerate(records.get(key, ()), 1)
        ]
        extracts[key] = make_df(
            spark, rows[::-1], text_schema(_columns(key, records.get(key, ())))
        )
    return extracts


def make_release(spark: SparkSession, **records: Sequence[Row]) -> Release:
    """Build a release from the given records. The hospital extract defaults to hospital H1."""
    records.setdefault(HOSPITAL_SOURCE.key, [make_raw_hospital()])
    return Release.of_extracts(
        make_extracts(spark, **records), build_census_geography(spark)
    )


def write_extracts(output_dir: Path, **records: Sequence[Row]) -> str:
    """Write all five extracts as CSV files, with headers such as 'Facility Id'."""
    output_dir.mkdir(exist_ok=True)
    for source in SOURCES:
        rows = records.get(source.key, ())
        columns = _columns(source.key, rows)
        with (output_dir / source.file_name).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(column.replace("_", " ").title() for column in columns)
            writer.writerows([row.get(column) for column in columns] for row in rows)
    return str(output_dir)


def make_delivery(
    delivery_id: int, content: str | None, source_key="timely_care", **overrides
) -> Row:
    """Build a record for a single file delivery."""
    return {
        "delivery_id": delivery_id,
        "source_key": source_key,
        "file_name": f"file_{delivery_id}.csv",
        "published_at": utc(2025, 1, 1),
        "received_at": utc(2025, 1, 2),
        "content": content,
        **overrides,
    }


def feed(spark: SparkSession, *deliveries: Row) -> DataFrame:
    """Build the delivery feed DataFrame from delivery records."""
    return make_df(spark, deliveries, DELIVERY_SCHEMA)
