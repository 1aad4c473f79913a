"""The six analysis reports that are published with every release."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, lower

from wardlight.functions.means import compare_means, exact_mean, round_two_places
from wardlight.model.warehouse import Warehouse
from wardlight.operators.dedup import deduplicate_by_key, top_n_per_group
from wardlight.operators.joins import global_aggregates
from wardlight.operators.ordering import with_rank_counts
from wardlight.reports import measures
from wardlight.reports.measures import ER_WAIT, RATING, RECORD_COUNT_COLUMN, SCORE
from wardlight.reports.slicers import Slicers


def top_bottom_by_state(
    warehouse: Warehouse, count: int = 5, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the `count` highest- and lowest-rated hospitals in each state.

    Both rankings break ties by name, so one is not the reverse of the other. A hospital that is in
    both groups is listed only in the top group.
    """
    rated = slicers.hospitals(warehouse).filter("overall_rating IS NOT NULL")
    # Use two separate top-N queries so Spark can apply the per-state limit before the shuffle.
    ranked_dfs = [
        top_n_per_group(
            rated, ["state"], [rating_order, lower("name"), "facility_id"], count
        ).withColumn("ranking_group", lit(f"{label} {count}"))
        for label, rating_order in (
            ("Top", desc("overall_rating")),
            ("Bottom", "overall_rating"),
        )
    ]
    return (
        deduplicate_by_key(
            ranked_dfs[0].union(ranked_dfs[1]),
            ["state", "facility_id"],
            [desc("ranking_group")],
        )
        .orderBy("state", desc("ranking_group"), desc("overall_rating"), "position")
        .selectExpr(
            "facility_id",
            "state",
            "name AS hospital_name",
            "city",
            "type AS hospital_type",
            "ownership",
            "overall_rating",
            "ranking_group",
        )
    )


def er_wait_by_region(
    warehouse: Warehouse,
    keywords: Sequence[str] = measures.EMERGENCY_KEYWORDS,
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Compare each region's mean ER wait score to the national mean, highest first.

    The national mean weights all facts equally. It includes facts with no region and facts from
    hospitals excluded by the slicers.
    """
    national = slicers.apply_nationally(warehouse)
    er_measures = national.measures.filter(measures.is_emergency_measure(keywords))
    facts = measures.filter_scored_facts(national.facts).join(
        er_measures, "measure_id", "semi"
    )
    facility_totals = facts.groupBy("facility_id").agg(*ER_WAIT.of("score"))
    return get_regional_er_waits(
        facility_totals, slicers.hospitals(warehouse), warehouse.geography
    )


def get_regional_er_waits(
    totals: DataFrame, hospitals: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute `er_wait_by_region` for `hospitals` from the `ER_WAIT` totals of all facilities."""
    national_mean = totals.agg(*ER_WAIT.rolled_up()).select(ER_WAIT.exact()).scalar()
    reporting_count = expr(f"count_if(region IS NOT NULL AND {ER_WAIT.count} > 0)")
    return (
        # Outer joins avoid filter pushdown into the totals, so both uses share one scan.
        totals.join(hospitals, "facility_id", "left")
        .join(geography, "state", "left")
        .groupBy("region")
        .agg(reporting_count.alias("hospital_count"), *ER_WAIT.rolled_up())
        .filter("hospital_count > 0")
        .withColumns({"regional": ER_WAIT.exact(), "national": national_mean})
        .orderBy(desc("regional"), "region")
        .select(
            "region",
            "hospital_count",
            col(ER_WAIT.count).alias(RECORD_COUNT_COLUMN),
            round_two_places("regional").alias("avg_er_wait_score"),
            round_two_places("national").alias("national_avg_er_wait_score"),
            round_two_places(expr("regional - national")).alias(
                "difference_from_national"
            ),
        )
    )


def readmission_vs_experience(
    warehouse: Warehouse, limit: int = 100, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the hospitals with the highest readmission scores and low patient experience scores.

    A hospital must be above the national readmission mean and below the national experience mean.
    Each national mean gives equal weight to every hospital with a score in that category.
    """
    means = measures.compute_experience_readmission_means(
        slicers.apply_nationally(warehouse)
    )
    return get_worst_on_both_means(
        slicers.of_chosen_hospitals(compare_to_national_means(means), warehouse), limit
    )


def compare_to_national_means(means: DataFrame) -> DataFrame:
    """Add the `national` readmission and experience means, and flag hospitals worse on both."""
    national_means = global_aggregates(
        means,
        readmission=exact_mean("readmission"),
        experience=exact_mean("experience"),
    )
    is_high_readmission = (
        compare_means(col("readmission"), col("national.readmission")) > 0
    )
    is_low_experience = compare_means(col("experience"), col("national.experience")) < 0
    return means.withColumn("national", national_means).withColumn(
        "high_readmission_low_experience",
        coalesce(is_high_readmission & is_low_experience, lit(False)),
    )


def get_worst_on_both_means(hospital_means: DataFrame, limit: int = 100) -> DataFrame:
    """Compute `readmission_vs_experience` from rows returned by `compare_to_national_means`."""
    return (
        hospital_means.filter("high_readmission_low_experience")
        .orderBy(desc("readmission"), "experience", "facility_id")
        .limit(limit)
        .select(
            "facility_id",
            expr("name AS hospital_name"),
            "city",
            "state",
            round_two_places("readmission").alias("avg_readmission_score"),
            round_two_places("experience").alias("avg_patient_experience_score"),
            round_two_places("national.readmission").alias("national_avg_readmission"),
            round_two_places("national.experience").alias(
                "national_avg_patient_experience"
            ),
        )
    )


def yoy_by_state(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Return each state's yearly mean score and the change from its previous year with scores."""
    warehouse = slicers.apply_nationally(warehouse)
    years = warehouse.periods.select("date_key", "year")
    facts = measures.filter_scored_facts(warehouse.facts).join(years, "date_key")
    return (
        measures.aggregate_score_totals(facts, "facility_id", "year")
        .join(slicers.hospitals(warehouse), "facility_id")
        .groupBy("state", "year")
        .agg(*measures.rollup_aggregates())
        .withColumn("mean", SCORE.exact())
        .withColumn(
            "prior", lag("mean").over(Window.partitionBy("state").orderBy("year"))
        )
        .select(
            "state",
            "year",
            RECORD_COUNT_COLUMN,
            round_two_places("mean").alias("avg_quality_score"),
            round_two_places("prior").alias("prior_year_avg_quality_score"),
            round_two_places(expr("mean - prior")).alias("yoy_change"),
        )
        .orderBy("state", "year")
    )


def rank_by_ownership(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Rank hospitals by composite score within each ownership type. Ties share a rank."""
    composites = measures.compute_hospital_composites(
        slicers.apply_nationally(warehouse)
    )
    ranked = with_rank_counts(composites, ["ownership"], "composite", "facility_id")
    return slicers.of_chosen_hospitals(ranked, warehouse).selectExpr(
        "ownership",
        "facility_id",
        "hospital_name",
        "state",
        "composite_score",
        "above + 1 AS ownership_rank",
    )


def aggregate_state_totals(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    """Aggregate the unrounded `state_summary` metrics, grouping hospitals by `group_cols`."""
    facility_totals = warehouse.facts.groupBy("facility_id").agg(
        F.count("*").alias(RECORD_COUNT_COLUMN),
        *SCORE.of("score"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )
    return (
        warehouse.hospitals.join(warehouse.geography, "state")
        .join(facility_totals, "facility_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("hospital_count"),
            *RATING.of("overall_rating", weight=f"nvl({RECORD_COUNT_COLUMN}, 1)"),
            *measures.rollup_aggregates(),
            F.min("lowest").alias("min_measure_score"),
            F.max("highest").alias("max_measure_score"),
        )
    )


def state_summary(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Return hospital counts, ratings and score statistics per state, highest rated first.

    The mean rating weights each hospital by its fact count, or by 1 if it has no facts. The
    overview reports weight hospitals equally instead.
    """
    filtered_warehouse = replace(
        slicers.apply_nationally(warehouse), hospitals=slicers.hospitals(warehouse)
    )
    return (
        aggregate_state_totals(filtered_warehouse, "state", "region")
        .select(
            "state",
            "region",
            "hospital_count",
            round_two_places(RATING.exact()).alias(RATING.name),
            RECORD_COUNT_COLUMN,
            round_two_places(SCORE.exact()).alias(SCORE.name),
            "min_measure_score",
            "max_measure_score",
        )
        .orderBy(desc(RATING.name), desc("hospital_count"), "state")
    )


ANALYSIS_REPORTS = (
    top_bottom_by_state,
    er_wait_by_region,
    readmission_vs_experience,
    yoy_by_state,
    rank_by_ownership,
    state_summary,
)
