"""Reports for the trends and patterns page: ratings, scatter plot, score trends and ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardlight.functions.means import exact_mean
from wardlight.model.warehouse import Warehouse
from wardlight.reports import measures
from wardlight.reports.measures import (
    EXPERIENCE,
    READMISSION,
    RECORD_COUNT_COLUMN,
    SCORE,
)


def rating_distribution(warehouse: Warehouse) -> DataFrame:
    """Return the count and share of hospitals per rating, with a separate row for unrated ones."""
    counts = warehouse.hospitals.groupBy("overall_rating").agg(
        expr("count(*) hospital_count")
    )
    total_hospitals = counts.agg(F.sum("hospital_count")).scalar()
    return counts.withColumn("share", col("hospital_count") / total_hospitals)


def experience_readmission_pairs(warehouse: Warehouse) -> DataFrame:
    """Return the patient experience and readmission means for each hospital that has both."""
    return (
        measures.compute_experience_readmission_means(warehouse)
        .filter("experience IS NOT NULL AND readmission IS NOT NULL")
        .selectExpr(
            "facility_id",
            "name AS hospital_name",
            "state",
            "overall_rating",
            f"double(experience) AS {EXPERIENCE.name}",
            f"double(readmission) AS {READMISSION.name}",
        )
    )


def readmission_experience_fit(warehouse: Warehouse) -> DataFrame:
    """Fit a least-squares regression of readmission on experience, nationally and per region."""
    points = experience_readmission_pairs(warehouse).join(
        warehouse.geography, "state", "left"
    )
    return (
        points.selectExpr(
            "explode(array_compact(array('National', region))) AS scope",
            f"{EXPERIENCE.name} AS x",
            f"{READMISSION.name} AS y",
        )
        .groupBy("scope")
        # Compare min and max to detect constant values; equal doubles can yield nonzero variance.
        .agg(
            expr("count(*) AS hospital_count"),
            expr("if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope"),
            expr(
                "if(min(y) < max(y), covar_pop(x, y) / var_pop(y), NULL) AS reverse_slope"
            ),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
        )
        .selectExpr(
            "scope",
            "hospital_count",
            "slope",
            "mean_y - slope * mean_x AS intercept",
            "if(slope * reverse_slope > 1, 1, slope * reverse_slope) AS r_squared",
        )
    )


def score_trend(warehouse: Warehouse) -> DataFrame:
    """Return the fact count and mean score at year, quarter and month grain."""
    period_cols = ["year", "quarter", "month"]
    grain = "elt(3 - grouping(quarter) - grouping(month), 'year', 'quarter', 'month') AS grain"
    return (
        measures.aggregate_score_totals(warehouse.facts, "date_key")
        .join(warehouse.periods, "date_key")
        .groupingSets([period_cols[:1], period_cols[:2], period_cols], *period_cols)
        .agg(expr(grain), *measures.rollup_aggregates())
        .select("grain", *period_cols, RECORD_COUNT_COLUMN, SCORE.value())
    )


def composite_by_ownership(warehouse: Warehouse) -> DataFrame:
    """Return the mean composite score per ownership type, weighting scored hospitals equally."""
    return (
        measures.aggregate_hospital_totals(warehouse)
        .select("ownership", SCORE.exact().alias("composite"))
        .groupBy("ownership")
        .agg(
            count("*").alias("total_hospitals"),
            count("composite").alias("scored_hospitals"),
            exact_mean("composite").cast("double").alias("avg_composite_score"),
        )
    )
