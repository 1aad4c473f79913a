"""Parse thousands of delivered CSV files, each with its own header, in a single Spark plan.

Headers are treated as data rather than schema. Aliases are resolved to cell positions once per
file, and each record's cells are then selected by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardlight.functions import csv_text
from wardlight.model.layouts import (
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    MEASURE_TARGETS,
    SOURCES,
    TargetColumn,
)
from wardlight.operators.ordering import with_lag
from wardlight.plans.conform import cast_cells, cast_measure_cells
from wardlight.plans.release import HospitalRows, MeasureRows, Release
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN

POSITION_COLUMNS = ("delivery_id", "record_no")
IS_HOSPITAL_FILE = f"source_key = '{HOSPITAL_SOURCE.key}'"
IS_MEASURE_FILE = f"source_key <> '{HOSPITAL_SOURCE.key}'"


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries to one row per file, and parse and validate each header.

    `header` holds the original cells and `columns` their normalised names. `choices` maps each target
    to its column and position. `status` is 'empty', 'ambiguous' (duplicate column names), 'failed' or
    'skipped' (a hospital or measure file, respectively, with `missing_targets`), or else 'accepted'.
    """
    header = csv_text.split_raw_cells(csv_text.extract_header("content"))
    targets_sql = f"if({IS_HOSPITAL_FILE}, {_targets_to_sql(HOSPITAL_TARGETS)}, {_targets_to_sql(MEASURE_TARGETS)})"
    alias_sql = "get(filter(t.aliases, alias -> array_contains(columns, alias)), 0)"
    mappings_sql = f"""transform({targets_sql}, t -> struct(
        t.target AS target,
        t.required AS required,
        {alias_sql} AS chosen_column,
        CAST(array_position(columns, {alias_sql}) AS int) AS position))"""
    missing_sql = (
        "array_sort(filter(choices, c -> c.required AND c.position IS NULL).target)"
    )
    status_sql = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN size(array_distinct(columns)) < size(columns) THEN 'ambiguous'
        WHEN size(missing_targets) = 0 THEN 'accepted'
        WHEN {IS_HOSPITAL_FILE} THEN 'failed'
        ELSE 'skipped' END"""
    record_count = greatest(size(csv_text.records("content")) - 1, lit(0))
    return (
        deliveries.withColumn("header", transform(header, csv_text.unquote))
        .withColumn("columns", transform("header", csv_text.column_name))
        .withColumn("record_count", record_count.cast("bigint"))
        # Derive the columns above first, so jobs that need only them don't shuffle file contents.
        .dropDuplicates(["delivery_id", "source_key"])
        .withColumn("choices", expr(mappings_sql))
        .withColumn("missing_targets", expr(missing_sql))
        .withColumn("status", expr(status_sql))
    )


def _targets_to_sql(targets: Sequence[TargetColumn]) -> str:
    structs = [
        f"struct('{t.name}' AS target, {t.required} AS required, "
        f"array({', '.join(map(repr, t.aliases))}) AS aliases)"
        for t in targets
    ]
    return f"array({', '.join(structs)})"


def explode_header_cells(files: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalised name and a name collision flag."""
    return files.selectExpr("*", "posexplode(header) AS (index, cell)").selectExpr(
        "delivery_id",
        "index + 1 AS position",
        "cell AS header",
        "columns[index] AS column_name",
        "size(array_remove(columns, columns[index])) < size(columns) - 1 AS collides",
    )


def get_column_mappings(files: DataFrame) -> DataFrame:
    """Return one row per file and target column, with the mapped source column, if any."""
    return files.select("delivery_id", inline("choices"))


def get_file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's status, missing targets and record count, excluding the header."""
    return files.select(
        "delivery_id", "source_key", "status", "missing_targets", "record_count"
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that were not accepted, with the rejection reason."""
    rejected_df = files.filter("status <> 'accepted'")
    return rejected_df.select(
        "delivery_id", "source_key", "file_name", "status", "missing_targets"
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the files whose set of columns differs from the same source's previous file."""
    schemas_df = files.filter("header IS NOT NULL").select(
        "delivery_id",
        "source_key",
        "received_at",
        array_sort("columns").alias("columns"),
    )
    file_schema = struct("delivery_id", "columns")
    return (
        with_lag(
            schemas_df,
            ["source_key"],
            ["received_at", "delivery_id"],
            file_schema,
            "previous",
        )
        .selectExpr(
            "delivery_id",
            "source_key",
            "previous.delivery_id AS previous_delivery_id",
            "array_except(columns, previous.columns) AS added",
            "array_except(previous.columns, columns) AS removed",
        )
        .filter("size(added) > 0 OR size(removed) > 0")
    )


def _read_records(files: DataFrame, positions: Column) -> DataFrame:
    """Return one row per data record, with its `values` at `positions` and `surplus` cell count.

    Cells are selected before the records are exploded. Otherwise Spark would duplicate that work in
    every downstream filter.
    """

    def split_record(record: Column) -> Column:
        return struct(
            record.alias("text"), csv_text.split_raw_cells(record).alias("cells")
        )

    def parse_record(record: Column, index: Column) -> Column:
        surplus = size(record["cells"]) - size("header")
        return struct(
            index.cast("bigint").alias("record_no"),
            surplus.alias("surplus"),
            when(surplus > 0, record["text"]).alias(OVERLONG_RECORD_COLUMN),
            csv_text.select_cells(record["cells"], col("places")).alias("values"),
        )

    records = transform(
        transform(csv_text.records("content"), split_record), parse_record
    )
    return (
        files.withColumn("places", positions)
        .select("*", inline(records))
        .filter("record_no > 0")
    )


def scan_records(files: DataFrame) -> DataFrame:
    """Return each record's string cells and status: 'ok', 'short' (null-padded) or 'long' (null)."""
    return _read_records(
        files, expr("sequence(1, greatest(size(header), 1))")
    ).selectExpr(
        *POSITION_COLUMNS,
        "CASE WHEN surplus = 0 THEN 'ok' WHEN surplus < 0 THEN 'short' ELSE 'long' END AS status",
        "if(surplus > 0, NULL, values) AS cells",
    )


def overlong_records(files: DataFrame) -> DataFrame:
    """Return the raw text of records that have more cells than their header."""
    overlong_df = _read_records(files, array().cast("array<int>")).filter("surplus > 0")
    return overlong_df.selectExpr(
        *POSITION_COLUMNS, "source_key", f"{OVERLONG_RECORD_COLUMN} AS record"
    )


def _select_target_cells(
    files: DataFrame, targets: Sequence[TargetColumn]
) -> DataFrame:
    return _read_records(
        files.filter("status = 'accepted'"), col("choices.position")
    ).selectExpr(
        *POSITION_COLUMNS,
        "source_key AS source_file",
        "published_at",
        OVERLONG_RECORD_COLUMN,
        *(f"values[{index}] AS {target.name}" for index, target in enumerate(targets)),
    )


def parse_hospital_rows(files: DataFrame, geography: DataFrame) -> HospitalRows:
    """Parse the accepted hospital files into typed rows."""
    cells = _select_target_cells(files.filter(IS_HOSPITAL_FILE), HOSPITAL_TARGETS)
    return HospitalRows(
        cast_cells(cells, HOSPITAL_TARGETS), geography, position=POSITION_COLUMNS
    )


def parse_measure_rows(files: DataFrame) -> MeasureRows:
    """Parse the accepted measure files into typed rows; unknown sources get a null category."""
    cells = _select_target_cells(files.filter(IS_MEASURE_FILE), MEASURE_TARGETS)
    return MeasureRows(cast_measure_cells(cells), position=POSITION_COLUMNS)


def build_release(files: DataFrame, geography: DataFrame) -> Release:
    """Build one release from the accepted files, ordering a source's earlier deliveries first.

    Measures require a category, so files from unrecognised sources are rejected as 'unknown_source'.
    """
    source_keys = tuple(source.key for source in SOURCES)
    status_sql = f"if(status = 'accepted' AND source_key NOT IN {source_keys}, 'unknown_source', status)"
    files = files.withColumn("status", expr(status_sql))
    return Release(
        parse_hospital_rows(files, geography),
        parse_measure_rows(files),
        get_rejected_files(files),
    )
