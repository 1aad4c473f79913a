"""Publish reports and the denormalized table for BI tools."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.model.warehouse import Warehouse
from wardlight.reports import comparison, drillthrough, overview, trends
from wardlight.reports.analysis import ANALYSIS_REPORTS
from wardlight.reports.slicers import Slicers
from wardlight.session import run_concurrently
from wardlight.sources.snapshots import Snapshot

Report = Callable[[Warehouse], DataFrame]


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Left join the facts to all four dimensions, leaving nulls where there is no match."""
    return (
        warehouse.facts.join(warehouse.hospitals, "facility_id", "left")
        .join(warehouse.geography, "state", "left")
        .join(warehouse.measures, "measure_id", "left")
        .join(warehouse.periods, "date_key", "left")
        .withColumnsRenamed({"name": "hospital_name", "type": "hospital_type"})
    )


def reporting_table(warehouse: Warehouse) -> DataFrame:
    """Select the columns from `denormalize_facts` that BI tools filter on and display."""
    fact_cols = ("fact_id", "facility_id", "measure_id", "date_key", "score")
    hospital_cols = (
        "hospital_name",
        "state",
        "hospital_type",
        "ownership",
        "overall_rating",
        "region",
    )
    measure_cols = ("measure_name", "category")
    period_cols = ("year", "quarter", "month_name")
    return denormalize_facts(warehouse).select(
        *fact_cols, *hospital_cols, *measure_cols, *period_cols
    )


ALL_REPORTS = (
    *ANALYSIS_REPORTS,
    overview.headline_figures,
    overview.state_quality_map,
    overview.regional_ratings,
    overview.state_benchmark,
    overview.slicer_cube,
    overview.kpi_reconciliation,
    comparison.comparison_matrix,
    comparison.performance_ranking,
    comparison.quality_outliers,
    trends.rating_distribution,
    trends.experience_readmission_pairs,
    trends.readmission_experience_fit,
    trends.score_trend,
    trends.composite_by_ownership,
    drillthrough.hospital_summary,
    drillthrough.hospital_measure_detail,
    drillthrough.hospital_by_category,
    reporting_table,
)


def publish_reports(
    warehouse: Warehouse, report_dir: str, reports: Sequence[Report] = ANALYSIS_REPORTS
) -> Snapshot:
    """Write each report to a table of the same name, replacing the previous version.

    The tables are published atomically, so readers never see a mix of reports from two loads.
    """
    tables = run_concurrently(
        warehouse.spark, *(partial(report, warehouse) for report in reports)
    )
    names = (report.__name__ for report in reports)
    return _publish(warehouse.spark, report_dir, dict(zip(names, tables)))


def publish_comparison(
    warehouse: Warehouse, report_dir: str, slicers: Slicers
) -> Snapshot:
    """Atomically replace the comparison page's tables with those for the given selection."""
    return _publish(
        warehouse.spark,
        report_dir,
        comparison.build_comparison_page(warehouse, slicers),
    )


def _publish(
    spark: SparkSession, report_dir: str, tables: dict[str, DataFrame]
) -> Snapshot:
    snapshot = Snapshot.latest(spark, report_dir)
    write_results = run_concurrently(
        spark, *(partial(snapshot.write, *table) for table in tables.items())
    )
    return snapshot.publish(dict(zip(tables, write_results)))
