"""Reporting coverage, reporting gaps and latest score changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lag,
    lead,
    row_number,
    sort_array,
)

from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import tiled_cross_join, lookup_table
from wardlight.reports.measures import filter_scored_facts

_SERIES_KEY = ["facility_id", "measure_id"]


def reporting_coverage(warehouse: Warehouse) -> DataFrame:
    """Compute the share of hospitals with a score per state and measure, including zeros."""
    state_totals = warehouse.hospitals.groupBy("state").agg(
        count("*").alias("total_hospitals")
    )
    reporting_counts = (
        filter_scored_facts(warehouse.facts)
        .select(*_SERIES_KEY)
        .distinct()
        .join(warehouse.hospitals, "facility_id")
        .groupBy("state", "measure_id")
        .count()
    )
    return (
        tiled_cross_join(
            state_totals, warehouse.measures.select("measure_id", "category"), "state"
        )
        .join(reporting_counts, ["state", "measure_id"], "left")
        .selectExpr(
            "state",
            "measure_id",
            "category",
            "total_hospitals",
            "nvl(count, 0) AS reporting_hospitals",
            "nvl(count, 0) / total_hospitals AS coverage",
        )
    )


def reporting_gaps(warehouse: Warehouse) -> DataFrame:
    """Find runs of missing periods between two reported periods, per hospital and measure.

    A measure's calendar holds the periods in which any hospital reported it. The calendar and each
    hospital's slot array have at most one entry per period, so the time dimension bounds both.
    """
    scored_facts = filter_scored_facts(warehouse.facts).join(
        warehouse.periods, "date_key"
    )
    period_index = row_number().over(
        Window.partitionBy("measure_id").orderBy("full_date")
    )
    dates = scored_facts.select("measure_id", "full_date").distinct()
    calendar = lookup_table(dates.withColumn("slot", period_index))
    first_dates = calendar.toDF("measure_id", "first_missed", "first_slot")
    last_dates = calendar.toDF("measure_id", "last_missed", "last_slot")
    gap_ranges_sql = """zip_with(slots, slice(slots, 2, size(slots)),
        (this, next) -> struct(this + 1 AS first_slot, next - 1 AS last_slot))"""
    return (
        scored_facts.join(calendar, ["measure_id", "full_date"])
        .groupBy(*_SERIES_KEY)
        .agg(sort_array(collect_set("slot")).alias("slots"))
        .selectExpr(*_SERIES_KEY, f"inline({gap_ranges_sql})")
        .filter("first_slot <= last_slot")
        .join(first_dates, ["measure_id", "first_slot"])
        .join(last_dates, ["measure_id", "last_slot"])
        .withColumn("missed_periods", expr("last_slot - first_slot + 1"))
        .select(*_SERIES_KEY, "first_missed", "last_missed", "missed_periods")
    )


def latest_score_change(warehouse: Warehouse) -> DataFrame:
    """Return the latest score per hospital and measure, and its change from the previous score.

    Each window partition has one fact per period, so it doesn't grow with the number of hospitals.
    """
    dated_facts = filter_scored_facts(warehouse.facts).filter("start_date IS NOT NULL")
    window = Window.partitionBy(*_SERIES_KEY).orderBy("start_date", "end_date", "score")
    score_history = dated_facts.select(
        *_SERIES_KEY,
        row_number().over(window).cast("bigint").alias("period_count"),
        *(col(column).alias(f"latest_{column}") for column in ("start_date", "score")),
        *(
            lag(name).over(window).alias(f"previous_{name}")
            for name in ("start_date", "score")
        ),
        lead("score").over(window).isNull().alias("is_latest"),
    )
    change = expr("latest_score - previous_score")
    return (
        score_history.filter("is_latest")
        .drop("is_latest")
        .withColumn("score_change", change)
    )
