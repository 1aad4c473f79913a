"""Hospital quality indexes that adjust for differences in measure unit, direction and mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, negative, when

from wardlight.functions.means import stable_stddev
from wardlight.model.layouts import (
    COMPLICATIONS,
    PATIENT_EXPERIENCE,
    READMISSIONS,
    TIMELY_CARE,
)
from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import lookup_table
from wardlight.operators.pairs import compute_pair_correlations, sum_pair_products
from wardlight.reports.measures import SCORE, name_contains_any, filter_scored_facts
from wardlight.session import run_concurrently
from wardlight.sources.scratch import checkpoint

INDEX_OF_CATEGORY = {
    TIMELY_CARE: "timely_index",
    COMPLICATIONS: "complications_index",
    PATIENT_EXPERIENCE: "experience_index",
    READMISSIONS: "readmissions_index",
}
INDEXES = tuple(INDEX_OF_CATEGORY.values())

# Lower scores are better in these categories, and for measures with these words in their name.
LOWER_IS_BETTER_CATEGORIES = (COMPLICATIONS, READMISSIONS)
LOWER_IS_BETTER_WORDS = ("minutes", "wait", "seldom")

# Each iteration extends the query plan, so checkpoint at this interval to truncate the lineage.
_STEPS_PER_PLAN = 10


def _pair_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate scores per hospital and measure across all periods, excluding orphan facts."""
    return (
        filter_scored_facts(warehouse.facts)
        .join(warehouse.measures, "measure_id", "semi")
        .groupBy("facility_id", "measure_id")
        .agg(*SCORE.of("score"))
        .join(warehouse.hospitals, "facility_id", "semi")
    )


def measure_values(warehouse: Warehouse) -> DataFrame:
    """Return the mean score per hospital and reported measure as `value`."""
    totals = _pair_totals(warehouse)
    return totals.select("facility_id", "measure_id", SCORE.value().alias("value"))


def direction_adjusted_index(
    warehouse: Warehouse, lower_is_better: Sequence[str] = LOWER_IS_BETTER_WORDS
) -> DataFrame:
    """Compute each hospital's mean z-score per category and overall; higher is always better.

    Measures with zero variance across hospitals are uninformative and are excluded.
    """
    values = checkpoint(measure_values(warehouse))
    is_inverted = col("category").isin(*LOWER_IS_BETTER_CATEGORIES) | name_contains_any(
        lower_is_better
    )
    measure_stats = (
        values.groupBy("measure_id")
        .agg(avg("value").alias("mean"), stable_stddev("value").alias("spread"))
        .filter("spread > 0")
        .join(
            warehouse.measures.filter(col("category").isin(*INDEX_OF_CATEGORY)),
            "measure_id",
        )
        .withColumn(
            "unit", when(is_inverted, negative("spread")).otherwise(col("spread"))
        )
        .select("measure_id", "category", "mean", "unit")
    )
    index_aggs = [
        expr(
            f"avg(if(category = '{category}', (value - mean) / unit, NULL)) AS {index}"
        )
        for category, index in INDEX_OF_CATEGORY.items()
    ]
    sum_sql = " + ".join(f"nvl({index}, 0)" for index in INDEXES)
    count_sql = " + ".join(f"nvl2({index}, 1, 0)" for index in INDEXES)
    return (
        values.join(lookup_table(measure_stats), "measure_id")
        .groupBy("facility_id")
        .agg(*index_aggs)
        .withColumn("quality_index", expr(f"({sum_sql}) / ({count_sql})"))
    )


def measure_correlations(warehouse: Warehouse, min_hospitals: int = 30) -> DataFrame:
    """Compute the Pearson correlation of each measure pair over the hospitals that report both."""
    return (
        compute_pair_correlations(
            measure_values(warehouse), "facility_id", "measure_id", "value"
        )
        .filter(f"a < b AND count >= {min_hospitals:d}")
        .toDF("measure_a", "measure_b", "hospital_count", "correlation")
    )


def mix_adjusted_composite(warehouse: Warehouse, iterations: int = 10) -> DataFrame:
    """Compute each hospital's composite score, both unadjusted and adjusted for measure mix.

    A score is modelled as a measure level plus a hospital effect. Effects start at 0; each
    iteration updates the levels from the effects, and then the effects from the levels.
    """
    by_hospital = Window.partitionBy("facility_id")
    totals = checkpoint(
        _pair_totals(warehouse)
        .withColumns({"n": col(SCORE.count), "total": SCORE.value() * col(SCORE.count)})
        .select("facility_id", "measure_id", "n", "total")
        .withColumn("fact_count", F.sum("n").over(by_hospital))
        .withColumn(
            "composite_score", F.sum("total").over(by_hospital) / col("fact_count")
        )
    )
    grand_mean = totals.selectExpr("sum(total) / sum(n)").scalar()
    effect = col("composite_score") - expr("sum(n * level) / fact_count")
    return (
        totals.join(lookup_table(_fit_measure_levels(totals, iterations)), "measure_id")
        .groupBy("facility_id", "fact_count", "composite_score")
        .agg(effect.alias("effect"))
        .withColumn("adjusted_composite", grand_mean + col("effect"))
        .drop("effect")
    )


def _fit_measure_levels(totals: DataFrame, iterations: int) -> DataFrame:
    """Fit the measure levels iteratively, with a single pass over the hospitals.

    Substituting the effect update into the level update removes the hospitals from the loop:

        facts[a] * next_level[a] = excess[a] + sum over b of overlap[a, b] * level[b]

    where overlap[a, b] is the sum of n[h, a] * n[h, b] / fact_count[h] over the hospitals h. The
    iterations therefore read only tables keyed by measure.
    """
    per_measure = totals.groupBy("measure_id").agg(
        expr("sum(n) AS facts"),
        expr("sum(total - n * composite_score) AS excess"),
        expr("sum(total) / sum(n) AS level"),
    )
    overlaps = sum_pair_products(
        totals, "facility_id", "measure_id", expr("n / sqrt(fact_count)")
    )
    symmetric = overlaps.selectExpr(
        "stack(2, a, b, b, a) AS (target, measure_id)",
        "product / if(a = b, 2, 1) AS overlap",
    )
    terms = symmetric.join(
        per_measure.selectExpr("measure_id target", "facts", "excess"), "target"
    )
    terms, levels = run_concurrently(
        totals.sparkSession,
        lambda: checkpoint(terms),
        lambda: checkpoint(per_measure.select("measure_id", "level")),
    )
    for step in range(1, iterations):
        if step % _STEPS_PER_PLAN == 0:
            levels = checkpoint(levels)
        levels = (
            terms.join(levels, "measure_id")
            .groupBy("target", "facts", "excess")
            .agg(expr("(excess + sum(overlap * level)) / facts AS level"))
            .selectExpr("target AS measure_id", "level")
        )
    return levels
