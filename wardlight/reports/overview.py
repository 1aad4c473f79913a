"""Reports for the national overview page: headline KPIs, state map, regions and slicer cube."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from wardlight.functions.means import sum_or_zero
from wardlight.model.warehouse import Warehouse
from wardlight.reports import measures
from wardlight.reports.analysis import aggregate_state_totals
from wardlight.reports.measures import RATING, RECORD_COUNT_COLUMN, SCORE
from wardlight.reports.slicers import Slicers

CUBE_SLICERS = ("state", "type", "ownership", "category")


def _combine_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row aggregates into one row."""
    combined = left.withColumn("_right", right.select(struct("*")).scalar())
    return combined.select(*left.columns, "_right.*")


def _aggregate_rating_totals(hospitals: DataFrame, *group_cols: str) -> DataFrame:
    hospital_count = count("*").alias("total_hospitals")
    return hospitals.groupBy(*group_cols).agg(
        hospital_count, *RATING.of("overall_rating")
    )


def headline_figures(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Return one row with the selection's hospital count, mean rating, fact count and mean scores.

    Facts with no matching hospital are included unless a hospital slicer is set.
    """
    scopes = measures.headline_scopes()
    hospitals = slicers.hospitals(warehouse)
    national = slicers.apply_nationally(warehouse)
    if hospitals is warehouse.hospitals:
        fact_totals = measures.aggregate_scoped_totals(national, scopes)
    else:
        fact_totals = (
            measures.aggregate_scoped_totals(national, scopes, "facility_id")
            .join(hospitals, "facility_id", "semi")
            .agg(*measures.rollup_aggregates(*scopes))
        )
    return _combine_aggregates(fact_totals, _aggregate_rating_totals(hospitals)).select(
        "total_hospitals",
        RATING.value(),
        col(RECORD_COUNT_COLUMN).alias("total_measure_records"),
        *(mean.value() for mean in (SCORE, *scopes)),
    )


def state_quality_map(warehouse: Warehouse) -> DataFrame:
    """Return hospital count, mean rating and mean score per state or territory with a hospital."""
    return (
        measures.aggregate_hospital_totals(warehouse)
        .groupBy("state")
        .agg(
            count("*").alias("total_hospitals"),
            *RATING.of("overall_rating"),
            *SCORE.rolled_up(),
        )
        .select("state", "total_hospitals", RATING.value(), SCORE.value())
    )


def regional_ratings(warehouse: Warehouse) -> DataFrame:
    """Return hospital counts and the mean rating per region, weighting hospitals equally."""
    return (
        _aggregate_rating_totals(warehouse.hospitals, "state")
        .join(warehouse.geography, "state")
        .groupBy("region")
        .agg(F.sum("total_hospitals").alias("total_hospitals"), *RATING.rolled_up())
        .withColumn("rated_hospitals", col(RATING.count))
        .select("region", "total_hospitals", "rated_hospitals", RATING.value())
    )


def state_benchmark(warehouse: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Compare the selected hospitals' mean score per state and category to the national mean.

    The benchmark applies measure and time slicers but ignores hospital slicers.
    """
    national = slicers.apply_nationally(warehouse)
    facts = measures.filter_scored_facts(measures.with_category(national))
    selected_hospitals = slicers.hospitals(warehouse).select("facility_id", "state")
    # Keep unselected hospitals' facts under a null state so the same pass yields the benchmark.
    state_totals = (
        measures.aggregate_score_totals(facts, "facility_id", "category")
        .join(selected_hospitals, "facility_id", "left")
        .groupBy("state", "category")
        .agg(count("state").alias("chosen_hospitals"), *SCORE.rolled_up())
    )
    benchmark = measures.as_benchmark(
        state_totals.groupBy("category").agg(*SCORE.rolled_up()), "category"
    )
    return (
        state_totals.filter("chosen_hospitals > 0")
        .join(benchmark, "category")
        .withColumn(RECORD_COUNT_COLUMN, col(SCORE.count))
        .select(
            "state",
            "category",
            RECORD_COUNT_COLUMN,
            *measures.compare_mean_to_benchmark(),
        )
    )


def slicer_cube(warehouse: Warehouse) -> DataFrame:
    """Compute the overview metrics for all 16 grouping sets of `CUBE_SLICERS`.

    Category is rolled up within each hospital first. A hospital has one value for each of the other
    three dimensions, so exact distinct counts are then additive and can be summed on a small table.
    """
    *attributes, category = CUBE_SLICERS
    hospital_totals = (
        measures.aggregate_score_totals(
            measures.with_category(warehouse), "facility_id", category
        )
        .groupingSets(
            [["facility_id", category], ["facility_id"]], "facility_id", category
        )
        .agg(*measures.rollup_aggregates())
    )
    base_totals = (
        hospital_totals.join(warehouse.hospitals, "facility_id")
        .groupBy(*CUBE_SLICERS)
        .agg(
            count("*").alias("reporting_hospitals"),
            *RATING.of("overall_rating"),
            *measures.rollup_aggregates(),
        )
    )
    grouping_sets = [[category]]
    for attribute in attributes:
        grouping_sets += [[*grouping_set, attribute] for grouping_set in grouping_sets]
    label_exprs = [
        f"if(grouping({attribute}) = 0, '{attribute}', NULL)"
        for attribute in attributes
    ]
    label_exprs.append(f"nvl2({category}, '{category}', NULL)")
    return (
        base_totals.groupingSets(grouping_sets, *CUBE_SLICERS)
        .agg(
            expr(f"concat_ws(',', {', '.join(label_exprs)}) AS grouped_by"),
            sum_or_zero("reporting_hospitals").alias("reporting_hospitals"),
            *RATING.rolled_up(),
            *measures.rollup_aggregates(),
        )
        .select(
            "grouped_by",
            *CUBE_SLICERS,
            RECORD_COUNT_COLUMN,
            SCORE.value(),
            "reporting_hospitals",
            RATING.value(),
        )
    )


def kpi_reconciliation(
    warehouse: Warehouse, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Reconcile four headline KPIs against the state summary aggregated over all states.

    Orphan rows cause differences in the counts and mean score. The mean rating also differs because
    the state summary weights hospitals by fact count.
    """
    metrics = {
        "hospital_count": col("hospital_count"),
        RECORD_COUNT_COLUMN: col(RECORD_COUNT_COLUMN),
        RATING.name: RATING.exact(),
        SCORE.name: SCORE.exact(),
    }
    values = array(*(metric.cast("decimal(37,18)") for metric in metrics.values()))
    rating_totals = _aggregate_rating_totals(warehouse.hospitals).withColumnRenamed(
        "total_hospitals", "hospital_count"
    )
    national_totals = _combine_aggregates(
        measures.aggregate_score_totals(warehouse.facts), rating_totals
    )
    combined = _combine_aggregates(
        aggregate_state_totals(warehouse).select(values.alias("state")),
        national_totals.select(values.alias("national")),
    )
    return combined.select(
        inline(arrays_zip(lit(list(metrics)).alias("metric"), "national", "state"))
    ).selectExpr(
        "metric",
        "double(national) AS national_value",
        "double(state) AS state_value",
        f"nvl(abs(national - state) < {tolerance}, national <=> state) AS agrees",
    )
