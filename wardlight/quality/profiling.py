"""Profile a raw release before loading: its cell values and how they will be parsed.

Cells are pre-aggregated by distinct value. This reduces the data before the shuffle, even when one
value makes up a third of a column, and each distinct value is then parsed only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from wardlight.functions import cells
from wardlight.model.layouts import (
    HOSPITAL_SOURCE,
    HOSPITAL_TARGETS,
    LINE_NO,
    MEASURE_TARGETS,
    CellType,
)
from wardlight.operators.joins import union_all
from wardlight.plans import conform
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN

_AUDITED_KINDS = {
    CellType.COUNT: "count_value",
    CellType.DATE: "date_value",
    CellType.FLAG: "flag_value",
}


def _data_columns(extract: DataFrame) -> list[str]:
    return [
        column
        for column in extract.columns
        if column not in (LINE_NO, OVERLONG_RECORD_COLUMN)
    ]


def _unpivot_cells(extract: DataFrame) -> DataFrame:
    """Unpivot an extract to one row per cell, with its column `index`."""
    return extract.select(
        posexplode(array(*_data_columns(extract))).alias("index", "cell")
    )


def profile_columns(
    extracts: Mapping[str, DataFrame], preview_rows: int = 5
) -> DataFrame:
    """Return the completeness, value range, maximum length and first values of each raw column."""
    raw_values = union_all(
        _unpivot_cells(extract).withColumn("source", lit(source))
        for source, extract in extracts.items()
    )
    column_stats = (
        raw_values.groupBy("source", "index", "cell")
        .count()
        .withColumn("value", cells.null_if_missing("cell"))
        .groupBy("source", "index")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(nvl2(value, count, 0)) AS present_count"),
            expr("count(value) AS distinct_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("max(length(value)) AS max_length"),
        )
    )
    previews = union_all(
        _preview_columns(source, extract, preview_rows)
        for source, extract in extracts.items()
    )
    return previews.join(column_stats, ["source", "index"], "left").selectExpr(
        "source",
        "column_name",
        "index + 1 AS position",
        *(
            f"nvl({name}, 0) AS {name}"
            for name in ("row_count", "present_count", "distinct_count")
        ),
        "min_value",
        "max_value",
        "max_length",
        "first_values",
    )


def _preview_columns(source: str, extract: DataFrame, num_rows: int) -> DataFrame:
    """Return one row per column with its first `num_rows` values, even for an empty extract."""
    columns = _data_columns(extract)
    record = struct(LINE_NO, array(*columns).alias("cells"))
    last_line = (
        extract.select(LINE_NO)
        .orderBy(LINE_NO)
        .limit(num_rows)
        .agg(F.max(LINE_NO))
        .scalar()
    )
    head = extract.filter(col(LINE_NO) <= last_line).agg(
        collect_list(record).alias("head")
    )
    return head.select(
        "head", posexplode(lit(columns)).alias("index", "column_name")
    ).select(
        lit(source).alias("source"),
        "index",
        "column_name",
        expr(
            "transform(array_sort(head), record -> record.cells[index]) AS first_values"
        ),
    )


def count_missing_tokens(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per column, nulls and each missing-value token that cleaning converts to null."""
    return union_all(
        _unpivot_cells(extract)
        .filter(~cells.is_present("cell"))
        .groupBy("index", "cell")
        .count()
        .select(
            lit(source).alias("source"),
            get(lit(_data_columns(extract)), "index").alias("column_name"),
            expr("cell AS token"),
            expr("count AS cell_count"),
        )
        for source, extract in extracts.items()
    )


def audit_scores(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw score per extract, its parsed value, and whether parsing is lossy.

    `outcome` is 'no_number', 'overflow', 'plain' (the whole string is the number) or 'extracted'.
    """
    score_text = col("score_text")
    number = col("number")
    outcome = (
        when(isnull(number), "no_number")
        .when(isnull("score"), "overflow")
        .when(number == cells.strip(cells.remove_percent_signs(score_text)), "plain")
        .otherwise("extracted")
    )
    return (
        conform.select_measure_cells(extracts)
        .filter(cells.is_present("score"))
        .groupBy(expr("source_file AS source"), expr("score AS score_text"))
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "number": cells.extract_first_number(score_text),
                "score": cells.read_score(score_text),
            }
        )
        .select("source", "score_text", "row_count", "score", outcome.alias("outcome"))
    )


def audit_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw count, date and yes/no string in a release with its parsed value."""
    layouts = (
        (
            conform.select_hospital_cells(extracts[HOSPITAL_SOURCE.key]),
            HOSPITAL_TARGETS,
        ),
        (conform.select_measure_cells(extracts), MEASURE_TARGETS),
    )
    raw_values = union_all(
        raw_df.unpivot(
            [],
            [t.name for t in targets if t.kind in _AUDITED_KINDS],
            "target",
            "raw_text",
        )
        for raw_df, targets in layouts
    )
    parsed_columns = {}
    for cell_type, column in _AUDITED_KINDS.items():
        target_names = [
            t.name for t in HOSPITAL_TARGETS + MEASURE_TARGETS if t.kind is cell_type
        ]
        parsed_columns[column] = when(
            col("target").isin(target_names), cells.parse_cell("raw_text", cell_type)
        )
    return (
        raw_values.filter(cells.is_present("raw_text"))
        .groupBy("target", "raw_text")
        .agg(count("*").alias("cell_count"))
        .withColumns(parsed_columns)
        .withColumn(
            "readable",
            expr(" OR ".join(f"{name} IS NOT NULL" for name in parsed_columns)),
        )
    )


def find_frequent_facilities(
    extracts: Mapping[str, DataFrame], support: float = 0.01
) -> DataFrame:
    """Find heavy-hitter facility ids using one fixed-size sketch per measure extract.

    Returns every id whose fraction of the rows is at least `support`, and none below half of that.
    The sketch tracks enough ids to keep the error of each estimate within `support / 20`.
    """
    cutoff = 0.75 * support
    top_k_sql = (
        f"approx_top_k(facility_id, {round(2 / support)}, {round(100 / support)})"
    )
    return (
        conform.select_measure_cells(extracts)
        .filter(cells.is_present("facility_id"))
        .withColumn("facility_id", cells.strip(col("facility_id")))
        .groupBy("source_file")
        .agg(count("*").alias("source_rows"), expr(f"{top_k_sql} AS top"))
        .select("*", inline("top"))
        .filter(col("count") >= cutoff * col("source_rows"))
        .selectExpr(
            "source_file AS source",
            "item AS facility_id",
            "source_rows",
            "count AS approx_rows",
        )
    )
