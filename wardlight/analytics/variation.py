"""Geographic variation of each measure across states and regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from wardlight.analytics.index import measure_values
from wardlight.model.warehouse import Warehouse

# Variance shares below this threshold are floating-point noise and are treated as zero.
_EPSILON = 1e-12


def geographic_variation(warehouse: Warehouse) -> DataFrame:
    """Compute each measure's lowest and highest state and its state and region variance shares.

    Each hospital contributes its mean score once. A share is the between-group fraction of the
    total variance, or null if that is zero. State means are compared at six decimal places.
    """
    locations = warehouse.hospitals.select("facility_id", "state").join(
        warehouse.geography, "state"
    )
    state_stats = (
        measure_values(warehouse)
        .join(locations, "facility_id")
        .groupBy("measure_id", "region", "state")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            expr("var_pop(value) * count(*) AS within"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )

    def build_share_sql(mean_column: str) -> str:
        between_sum_squares = f"sum(n * pow({mean_column} - national, 2))"
        share = f"try_divide({between_sum_squares}, sum(within + n * pow(mean - national, 2)))"
        return f"if(min(least) < max(most), if({share} < {_EPSILON}, 0D, least({share}, 1)), NULL)"

    return (
        state_stats.withColumns(
            {"national": _mean_within(), "regional": _mean_within("region")}
        )
        .groupBy("measure_id")
        .agg(
            expr("sum(n) AS hospital_count"),
            expr("count(*) AS state_count"),
            expr("max(national) AS mean_value"),
            expr("min((round(mean, 6) AS order, state, mean)) AS lowest"),
            expr("min((-round(mean, 6) AS order, state, mean)) AS highest"),
            expr(f"{build_share_sql('mean')} AS by_state"),
            expr(f"{build_share_sql('regional')} AS by_region"),
        )
        .join(warehouse.measures, "measure_id")
        .selectExpr(
            "measure_id",
            "category",
            "hospital_count",
            "state_count",
            "mean_value",
            "lowest.state AS lowest_state",
            "lowest.mean AS lowest_state_mean",
            "highest.state AS highest_state",
            "highest.mean AS highest_state_mean",
            "by_state AS between_state_share",
            "least(by_region, by_state) AS between_region_share",
        )
    )


def _mean_within(*partition_columns: str) -> Column:
    """Return a measure's hospital-weighted mean per partition. The window has one row per state."""
    window = Window.partitionBy("measure_id", *partition_columns)
    return F.sum(col("n") * col("mean")).over(window) / F.sum("n").over(window)
