"""Score distributions per measure, computed exactly from histograms or approximated with sketches.

The data is skewed: one measure may account for a third of all facts, so no job here shuffles all
of a measure's scores to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import lookup_table
from wardlight.operators.ordering import with_cumulative_counts, percent_rank_expr
from wardlight.reports.measures import (
    RECORD_COUNT_COLUMN,
    SCORE,
    filter_scored_facts,
    with_category,
)
from wardlight.sources.scratch import checkpoint

_QUARTILES = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}
# 2^14 HyperLogLog registers give a distinct count with a standard error under 1%.
_SKETCH_BITS = 14


def _with_cumulative_counts(histogram_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add `below` (the count of lower scores in the group) and `total` (the group's count)."""
    # Scores have four decimal places, so a band of width 100 has at most a million distinct values.
    return with_cumulative_counts(
        histogram_df, group_cols, "score", band=floor(col("score").cast("double") / 100)
    )


def measure_percentile_ranks(warehouse: Warehouse) -> DataFrame:
    """Return each scored fact's exact percentile rank in its measure, overall and per period."""
    facts_df = filter_scored_facts(warehouse.facts)
    key_cols = ["measure_id", "date_key", "score"]
    period_counts_df = checkpoint(facts_df.groupBy(*key_cols).count())
    measure_counts_df = period_counts_df.groupBy("measure_id", "score").agg(
        F.sum("count").alias("count")
    )

    def compute_percentiles(
        histogram_df: DataFrame, output_col: str, *group_cols: str
    ) -> DataFrame:
        return _with_cumulative_counts(histogram_df, *group_cols).select(
            *group_cols, "score", percent_rank_expr().alias(output_col)
        )

    overall_ranks_df = compute_percentiles(
        measure_counts_df, "overall_percentile", "measure_id"
    )
    period_ranks_df = compute_percentiles(
        period_counts_df, "period_percentile", "measure_id", "date_key"
    )
    ranks_df = lookup_table(
        period_ranks_df.join(overall_ranks_df, ["measure_id", "score"])
    )
    return facts_df.join(ranks_df, key_cols).select(
        "fact_id", "facility_id", *key_cols, "overall_percentile", "period_percentile"
    )


def measure_benchmarks(warehouse: Warehouse) -> DataFrame:
    """Return each measure's exact mean, standard deviation, quartiles and case-weighted mean."""
    case_count = expr("sum(double(if(denominator > 0, denominator, NULL))) AS cases")
    grouped_scores = filter_scored_facts(warehouse.facts).groupBy("measure_id", "score")
    histogram_df = checkpoint(grouped_scores.agg(count("*").alias("count"), case_count))
    totals_df = histogram_df.groupBy("measure_id").agg(
        *SCORE.of("score", weight="count")
    )
    means_df = totals_df.select("measure_id", SCORE.value().alias("mean_score"))
    sum_of_squares_sql = "sum(count * pow(score - mean_score, 2))"
    return (
        _with_cumulative_counts(histogram_df, "measure_id")
        .join(lookup_table(means_df), "measure_id")
        .groupBy("measure_id", "total", "mean_score")
        .agg(
            expr(f"sqrt(try_divide({sum_of_squares_sql}, total - 1)) AS stddev_score"),
            *(
                expr(f"{_quantile_sql(quantile)} AS {name}")
                for name, quantile in _QUARTILES.items()
            ),
            expr("sum(score * cases) / sum(cases) AS weighted_mean_score"),
        )
        .withColumnRenamed("total", "score_count")
    )


def _quantile_sql(quantile: float) -> str:
    """Build SQL that computes a quantile from a histogram using linear interpolation."""
    position = f"({quantile}D * (total - 1))"
    lower = f"double(max(if(below <= floor{position}, score, NULL)))"
    upper = f"double(max(if(below <= ceil{position}, score, NULL)))"
    return f"{lower} + ({position} - floor{position}) * ({upper} - {lower})"


def approx_score_quantiles(
    warehouse: Warehouse,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate score quantiles per measure, with relative rank error up to about 1 / `accuracy`."""
    quantiles = [percent / 100 for percent in percents]
    return (
        filter_scored_facts(warehouse.facts)
        .groupBy("measure_id")
        .agg(
            count("*").alias("score_count"),
            percentile_approx("score", quantiles, accuracy).alias("approx_score"),
        )
        .withColumn("percent", lit(list(percents)))
        .select(
            "measure_id", "score_count", inline(arrays_zip("percent", "approx_score"))
        )
        .select("measure_id", "percent", "score_count", "approx_score")
    )


def hospital_sketches(warehouse: Warehouse) -> DataFrame:
    """Return scored fact counts and mergeable HLL sketches of hospitals by state and category."""
    return (
        filter_scored_facts(with_category(warehouse))
        .groupBy("facility_id", "category")
        .count()
        .join(warehouse.hospitals, "facility_id")
        .groupBy("state", "category")
        .agg(
            F.sum("count").alias(RECORD_COUNT_COLUMN),
            hll_sketch_agg(xxhash64("facility_id"), _SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct hospital counts over a cube of state and category."""
    approx_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.cube("state", "category").agg(
        F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
        approx_count.alias("approx_hospitals"),
    )
