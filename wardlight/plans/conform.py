"""Conform extracts with differing schemas into typed hospital rows and measure rows."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wardlight.functions.cells import parse_cell
from wardlight.functions.dates import date_key
from wardlight.model.layouts import (
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    LINE_NO,
    MEASURE_SOURCES,
    MEASURE_TARGETS,
    CellType,
    TargetColumn,
)
from wardlight.operators.joins import union_all
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN

log = logging.getLogger(__name__)

# Maps each score kind to its column in a patient-experience extract.
EXPERIENCE_SCORE_COLUMNS = {
    "percent": "hcahps_answer_percent",
    "star": "patient_survey_star_rating",
    "linear": "linear_mean_value",
}


class MissingColumnsError(ValueError):
    """Raised when an extract is missing a required column."""


def resolve_column_aliases(
    columns: Sequence[str], targets: Sequence[TargetColumn]
) -> dict[str, str | None]:
    """Map each target to its first alias in `columns`, or None. Resolved per file, never per row."""
    mapping = {
        t.name: next((a for a in t.aliases if a in columns), None) for t in targets
    }
    if missing := [t.name for t in targets if t.required and mapping[t.name] is None]:
        raise MissingColumnsError(f"No column feeds {', '.join(missing)}")
    return mapping


def select_targets(extract: DataFrame, targets: Sequence[TargetColumn]) -> DataFrame:
    """Select `line_no` and each target as a raw string; missing optional targets are null."""
    mapping = resolve_column_aliases(extract.columns, targets)
    target_exprs = [
        f"CAST({alias or 'NULL'} AS string) AS {target}"
        for target, alias in mapping.items()
    ]
    overlong_cols = (
        [OVERLONG_RECORD_COLUMN] if OVERLONG_RECORD_COLUMN in extract.columns else []
    )
    return extract.selectExpr(LINE_NO, *target_exprs, *overlong_cols)


def select_hospital_cells(extract: DataFrame) -> DataFrame:
    """Select the raw target cells of a hospital extract. Raises if a required column is missing."""
    cells = select_targets(extract, HOSPITAL_TARGETS)
    return cells.withColumn("source_file", lit(HOSPITAL_SOURCE.key))


def select_measure_cells(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw target cells of all measure extracts, tagged with their `source_file`.

    Extracts missing a required column are skipped with a warning. Raises if none remain.
    """
    valid_dfs = []
    for source_key in (
        source.key for source in MEASURE_SOURCES if source.key in extracts
    ):
        try:
            cells = select_targets(extracts[source_key], MEASURE_TARGETS)
        except MissingColumnsError as error:
            log.warning("Skipping the %s extract: %s", source_key, error)
        else:
            valid_dfs.append(cells.withColumn("source_file", lit(source_key)))
    if not valid_dfs:
        raise MissingColumnsError("No measure extract has the required columns")
    return union_all(valid_dfs)


def cast_cells(cells: DataFrame, targets: Sequence[TargetColumn]) -> DataFrame:
    """Parse each target column from a raw string into its declared type."""
    return cells.withColumns({t.name: parse_cell(t.name, t.kind) for t in targets})


def cast_measure_cells(cells: DataFrame) -> DataFrame:
    """Cast measure cells and add `date_key` and the source's `category` and `source_rank`."""
    return cast_cells(cells, MEASURE_TARGETS).withColumns(
        {
            "date_key": date_key("start_date"),
            "category": _lookup_by_source(
                [source.category for source in MEASURE_SOURCES]
            ),
            "source_rank": source_rank(),
        }
    )


def source_rank() -> Column:
    """Return the zero-based precedence of a row's `source_file`; null for an unknown source."""
    return _lookup_by_source(range(len(MEASURE_SOURCES)))


def _lookup_by_source(values: Sequence[str | int]) -> Column:
    branches = [
        f"WHEN {s.key!r} THEN {value!r}" for s, value in zip(MEASURE_SOURCES, values)
    ]
    return expr(f"CASE source_file {' '.join(branches)} END")


def conform_hospitals(extract: DataFrame) -> DataFrame:
    """Conform a hospital extract to the target schema, keeping every row."""
    return cast_cells(select_hospital_cells(extract), HOSPITAL_TARGETS)


def conform_measures(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Conform every row of the measure extracts to the target schema. Supports streaming input."""
    return cast_measure_cells(select_measure_cells(extracts))


def unpivot_experience_scores(extract: DataFrame) -> DataFrame:
    """Unpivot a patient-experience extract to one row per percentage, star rating or linear score.

    The warehouse loads only one score column per file, so it excludes the last two kinds.
    """
    key_targets = [
        t
        for t in MEASURE_TARGETS
        if t.name in ("facility_id", "measure_id", "start_date")
    ]
    score_targets = [
        TargetColumn(kind, (name,), CellType.SCORE)
        for kind, name in EXPERIENCE_SCORE_COLUMNS.items()
    ]
    typed_df = cast_cells(
        select_targets(extract, key_targets + score_targets),
        key_targets + score_targets,
    )
    stack_args = ", ".join(f"'{kind}', {kind}" for kind in EXPERIENCE_SCORE_COLUMNS)
    return (
        typed_df.selectExpr(
            "*", f"stack({len(score_targets)}, {stack_args}) AS (score_kind, score)"
        )
        .filter("score IS NOT NULL")
        .select(LINE_NO, "score_kind", *(key.name for key in key_targets), "score")
    )
