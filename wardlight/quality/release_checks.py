"""Check a release against the warehouse constraints before any rows are dropped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, length, lit, octet_length, struct, when

from wardlight.functions import cells
from wardlight.model.layouts import (
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    LINE_NO,
    MEASURE_SOURCES,
    MEASURE_TARGETS,
    CellType,
    Source,
    TargetColumn,
)
from wardlight.model.tables import (
    FACT_VALUE_COLUMNS,
    FACTS,
    HOSPITALS,
    MEASURES,
    SCORE_INTEGER_DIGITS,
)
from wardlight.operators.joins import union_all
from wardlight.operators.sampling import stratified_sample
from wardlight.plans import conform
from wardlight.plans.release import MeasureRows
from wardlight.sources.scratch import checkpoint

# Maps a column name to (actual width expression, maximum allowed width).
_Widths = dict[str, tuple[Column, int]]


def find_duplicate_keys(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate hospital ids and fact keys in a release, and count their distinct variants.

    If `variant_count` is 1, it doesn't matter which of the rows is kept.
    """
    hospitals = conform.conform_hospitals(extracts[HOSPITAL_SOURCE.key])
    checks = (
        (HOSPITALS, hospitals, [HOSPITALS.key], HOSPITALS.columns[1:]),
        (
            FACTS,
            conform.conform_measures(extracts),
            FACTS.natural_key,
            FACT_VALUE_COLUMNS,
        ),
    )
    duplicates = union_all(
        df.groupBy(*key_columns, *value_columns)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter("row_count > 1")
        .withColumn("table_name", lit(table.name))
        for table, df, key_columns, value_columns in checks
    )
    return duplicates.select(
        "table_name", *FACTS.natural_key, "row_count", "variant_count"
    )


def count_missing_required_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and empty strings (which pass a null check) per source and required column."""
    hospitals = conform.conform_hospitals(extracts[HOSPITAL_SOURCE.key])
    measures = conform.conform_measures(extracts)
    measure_columns = ("facility_id", "measure_id", "measure_name", "date_key")
    counts = [
        _count_nulls_and_blanks(
            hospitals, HOSPITAL_SOURCE, ("facility_id", "name", "state")
        )
    ]
    counts += [
        _count_nulls_and_blanks(measures, source, measure_columns)
        for source in MEASURE_SOURCES
    ]
    return (
        union_all(counts)
        .select(inline("counts"))
        .selectExpr("*", "null_count = 0 AS passed")
    )


def _count_nulls_and_blanks(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return one row of counts, even for an empty source. Only that source's extract is scanned."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    count_structs = [
        f"""struct(
            '{source.key}' AS source,
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count_if({column + " = ''" if column in string_columns else "false"}) AS blank_count)"""
        for column in columns
    ]
    source_df = df.filter(f"source_file = '{source.key}'")
    return source_df.selectExpr(f"array({', '.join(count_structs)}) AS counts")


def find_oversized_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Find raw strings that exceed their declared length and scores with too many integer digits."""
    integer_digits = cells.count_integer_digits(
        cells.extract_first_number(cells.null_if_missing("score"))
    )
    may_overflow = octet_length("score") > SCORE_INTEGER_DIGITS
    hospital_widths = _text_widths(HOSPITAL_TARGETS, HOSPITALS.widths)
    measure_widths = _text_widths(MEASURE_TARGETS, FACTS.widths | MEASURES.widths)
    measure_widths["score"] = (when(may_overflow, integer_digits), SCORE_INTEGER_DIGITS)

    hospitals = conform.select_hospital_cells(extracts[HOSPITAL_SOURCE.key])
    measures = conform.select_measure_cells(extracts)
    return _find_width_violations(hospitals, hospital_widths).union(
        _find_width_violations(measures, measure_widths)
    )


def _text_widths(
    targets: Sequence[TargetColumn], max_widths: Mapping[str, int]
) -> _Widths:
    def get_length(target: TargetColumn) -> Column:
        cell_type = CellType.TEXT if target.kind is CellType.TEXT else CellType.STRIPPED
        return length(cells.parse_cell(target.name, cell_type))

    return {
        t.name: (get_length(t), max_widths[t.name])
        for t in targets
        if t.name in max_widths
    }


def _find_width_violations(df: DataFrame, widths: _Widths) -> DataFrame:
    widths_df = df.withColumns({name: actual for name, (actual, _) in widths.items()})
    stack_args = ", ".join(
        f"'{name}', `{name}`, {allowed}" for name, (_, allowed) in widths.items()
    )
    return widths_df.selectExpr(
        "source_file AS source",
        LINE_NO,
        f"stack({len(widths)}, {stack_args}) AS (column_name, actual_width, allowed_width)",
    ).filter("actual_width > allowed_width")


def find_conflicting_definitions(measures: MeasureRows) -> DataFrame:
    """List the names and categories of measures with several definitions, flagging the `chosen` one."""
    definitions = checkpoint(measures.definitions()).withColumn(
        "place", struct(*measures.order)
    )
    conflicts = (
        definitions.groupBy("measure_id")
        .agg(F.min("place").alias("first_place"), count("*").alias("wordings"))
        .filter("wordings > 1")
    )
    return definitions.join(conflicts, "measure_id").selectExpr(
        "measure_id",
        "measure_name",
        "category",
        "row_count",
        f"{LINE_NO} AS first_line_no",
        "place = first_place AS chosen",
    )


def sample_rejects(
    rejects: DataFrame, rows_per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample rejected measure rows deterministically, stratified by source and first failed rule."""
    columns = ("source_file", LINE_NO, "facility_id", "measure_id")
    with_first_rule = checkpoint(
        rejects.selectExpr(*columns, "failed_rules[0] AS first_rule")
    )
    sampled = stratified_sample(
        with_first_rule,
        ["source_file", "first_rule"],
        [LINE_NO],
        rows_per_stratum,
        seed,
    )
    return sampled.select(
        "source_file",
        LINE_NO,
        "first_rule",
        "stratum_rows",
        "facility_id",
        "measure_id",
    )
