"""Reports for the hospital comparison page: category matrix, national ranking and outliers.

Hospital slicers only filter the output rows. Ranks, z-scores and benchmarks are always computed
over all hospitals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from wardlight.functions.csv_text import normalize_name
from wardlight.functions.means import Mean, stable_stddev
from wardlight.model.layouts import CATEGORIES
from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import global_aggregates
from wardlight.operators.ordering import percent_rank_expr, with_rank_counts
from wardlight.reports import analysis, measures
from wardlight.reports.measures import ER_WAIT
from wardlight.reports.slicers import Slicers
from wardlight.sources.scratch import stage

OUTLIER_THRESHOLD = 2.0
# Treat z-scores this close to the threshold as equal to it, to allow for floating-point error.
_Z_SCORE_TOLERANCE = 1e-12
_HOSPITAL_COLUMNS = ("facility_id", "hospital_name", "state")


def comparison_matrix(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Return each hospital's mean scores, with one column for each of the four categories."""
    national = slicers.apply_nationally(warehouse)
    totals = measures.aggregate_scoped_totals(
        national, _category_scopes(), "facility_id"
    )
    return _build_category_matrix(totals, slicers.hospitals(warehouse))


def performance_ranking(
    warehouse: Warehouse, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return each scored hospital's national rank and percentile by composite score."""
    ranked = _with_ranks(
        measures.compute_hospital_composites(slicers.apply_nationally(warehouse))
    )
    return _select_ranking(slicers.of_chosen_hospitals(ranked, warehouse))


def quality_outliers(
    warehouse: Warehouse,
    threshold: float = OUTLIER_THRESHOLD,
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Return hospitals with a composite more than `threshold` standard deviations from the mean."""
    scored = _with_z_scores(
        measures.compute_hospital_composites(slicers.apply_nationally(warehouse))
    )
    return _filter_outliers(slicers.of_chosen_hospitals(scored, warehouse), threshold)


def build_comparison_page(
    warehouse: Warehouse, slicers: Slicers = Slicers()
) -> dict[str, DataFrame]:
    """Build the page's tables for one selection, keyed by name, in a single pass over the facts.

    `hospital_comparison` holds each selected hospital's metrics and the national means, unrounded.
    """
    scopes = {**_category_scopes(), **measures.headline_scopes()}
    totals = measures.aggregate_scoped_totals(
        slicers.apply_nationally(warehouse), scopes, "facility_id"
    )
    totals = stage(totals.filter(f"{measures.SCORE.count} > 0"))
    selected_hospitals = slicers.hospitals(warehouse)

    ranked = _with_z_scores(
        _with_ranks(
            measures.compute_composites_from_totals(totals, warehouse.hospitals)
        )
    )
    ranked = stage(slicers.of_chosen_hospitals(ranked, warehouse))
    hospital_means = analysis.compare_to_national_means(
        measures.compute_experience_readmission_from_totals(totals, warehouse.hospitals)
    )
    hospital_means = slicers.of_chosen_hospitals(hospital_means, warehouse)
    national_er_wait = totals.agg(*ER_WAIT.rolled_up()).select(ER_WAIT.value()).scalar()
    benchmarks = hospital_means.selectExpr(
        "facility_id",
        "double(national.readmission) AS national_avg_readmission",
        "double(national.experience) AS national_avg_patient_experience",
        "high_readmission_low_experience",
    )
    er_waits = totals.select(
        "facility_id",
        ER_WAIT.value(),
        national_er_wait.alias("national_avg_er_wait_score"),
    )
    metrics = ranked.select(
        *_HOSPITAL_COLUMNS, "composite_score", "national_rank", "percentile", "z_score"
    )
    return {
        "comparison_matrix": _build_category_matrix(totals, selected_hospitals),
        "performance_ranking": _select_ranking(ranked),
        "quality_outliers": _filter_outliers(ranked, OUTLIER_THRESHOLD),
        "er_wait_by_region": analysis.get_regional_er_waits(
            totals, selected_hospitals, warehouse.geography
        ),
        "readmission_vs_experience": analysis.get_worst_on_both_means(hospital_means),
        "hospital_comparison": metrics.join(er_waits, "facility_id").join(
            benchmarks, "facility_id"
        ),
    }


def _category_scopes() -> measures.Scopes:
    return {
        Mean(normalize_name(name)): measures.in_category(name) for name in CATEGORIES
    }


def _build_category_matrix(totals: DataFrame, hospitals: DataFrame) -> DataFrame:
    means = _category_scopes()
    return (
        totals.filter(" OR ".join(f"{mean.count} > 0" for mean in means))
        .join(hospitals, "facility_id")
        .withColumnRenamed("name", "hospital_name")
        .select(*_HOSPITAL_COLUMNS, *(mean.value() for mean in means))
    )


def _with_ranks(composites: DataFrame) -> DataFrame:
    scoped = composites.withColumn("scope", lit("national"))
    return with_rank_counts(scoped, ["scope"], "composite", "facility_id").withColumns(
        {"national_rank": expr("above + 1"), "percentile": percent_rank_expr()}
    )


def _select_ranking(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        *_HOSPITAL_COLUMNS, "composite_score", "national_rank", "percentile"
    )


def _with_z_scores(composites: DataFrame) -> DataFrame:
    national_stats = global_aggregates(
        composites, mean=avg("composite_score"), spread=stable_stddev("composite_score")
    )
    z_score = expr("try_divide(composite_score - everyone.mean, everyone.spread)")
    return composites.withColumn("everyone", national_stats).withColumn(
        "z_score", z_score
    )


def _filter_outliers(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.filter(F.abs("z_score") > threshold + _Z_SCORE_TOLERANCE).selectExpr(
        *_HOSPITAL_COLUMNS,
        "composite_score",
        "z_score",
        "if(z_score > 0, 'High', 'Low') AS direction",
    )
