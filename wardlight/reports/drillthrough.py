"""Reports for the hospital detail page. Only measure and time slicers affect national means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import lookup_table
from wardlight.reports import measures
from wardlight.reports.measures import RECORD_COUNT_COLUMN, SCORE
from wardlight.reports.slicers import Slicers


def hospital_summary(warehouse: Warehouse) -> DataFrame:
    """Return one summary row per hospital, including hospitals with no facts."""
    scopes = measures.headline_scopes()
    totals = measures.aggregate_scoped_totals(warehouse, scopes, "facility_id")
    return warehouse.hospitals.join(totals, "facility_id", "left").select(
        "facility_id",
        expr("name AS hospital_name"),
        "city",
        "state",
        expr("type AS hospital_type"),
        "ownership",
        "emergency_services",
        "overall_rating",
        expr(f"nvl({RECORD_COUNT_COLUMN}, 0) AS {RECORD_COUNT_COLUMN}"),
        SCORE.value().alias("composite_score"),
        *(mean.value() for mean in scopes),
    )


def hospital_measure_detail(
    warehouse: Warehouse, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare each result for the selected hospitals to its measure's national mean."""
    warehouse = slicers.apply_nationally(warehouse)
    totals = measures.aggregate_score_totals(warehouse.facts, "measure_id")
    benchmarks = measures.as_benchmark(
        totals.join(warehouse.measures, "measure_id"),
        "measure_id",
        "measure_name",
        "category",
    )
    return (
        warehouse.facts.join(lookup_table(benchmarks), "measure_id")
        .join(slicers.hospitals(warehouse), "facility_id")
        .select(
            "fact_id",
            "facility_id",
            expr("name AS hospital_name"),
            "measure_id",
            "measure_name",
            "category",
            "start_date",
            "end_date",
            "score",
            *measures.compare_to_benchmark(col("score"), expr("double(score)")),
        )
    )


def hospital_by_category(
    warehouse: Warehouse, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare each selected hospital's mean score per category to the category's national mean."""
    facts = measures.with_category(slicers.apply_nationally(warehouse))
    benchmarks = measures.as_benchmark(
        measures.aggregate_score_totals(facts, "category"), "category"
    )
    return (
        measures.aggregate_score_totals(facts, "facility_id", "category")
        .join(slicers.hospitals(warehouse), "facility_id", "semi")
        .join(lookup_table(benchmarks), "category")
        .select(
            "facility_id",
            "category",
            RECORD_COUNT_COLUMN,
            *measures.compare_mean_to_benchmark(),
        )
    )
