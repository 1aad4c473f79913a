"""Models that impute missing ratings and scores, evaluated on holdout data against a baseline."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_element_at, when

from wardlight.analytics.index import INDEXES, direction_adjusted_index, measure_values
from wardlight.functions.means import stable_stddev
from wardlight.model.warehouse import Warehouse
from wardlight.operators.factors import FactorModel, fit_factors, with_factors
from wardlight.operators.joins import tiled_cross_join, lookup_table
from wardlight.operators.sampling import held_out
from wardlight.sources.outputs import publish_figures
from wardlight.sources.scratch import checkpoint, stage

log = logging.getLogger(__name__)

# Z-scores beyond this limit are more likely data entry errors than real signal.
_Z_LIMIT = 3
_RIDGE = 0.01


@dataclass(frozen=True)
class Estimates:
    """Predictions, with the test errors of the model and the naive baseline when available."""

    rows: DataFrame
    test_error: float | None
    naive_error: float | None

    def publish_errors(self, folder: str) -> None:
        """Overwrite the `errors` CSV table in `folder` with the model and baseline errors."""
        metrics = {"test_error": self.test_error, "naive_error": self.naive_error}
        publish_figures(self.rows.sparkSession, folder, errors=[metrics])


def _clip_sql(expr: str, lower: int, upper: int) -> str:
    """Build SQL that clips `expr` to the bounds, preserving nulls unlike `least` and `greatest`."""
    return f"if({expr} < {lower}, {lower}, if({expr} > {upper}, {upper}, {expr}))"


def predict_ratings(
    warehouse: Warehouse, test_fraction: float = 0.2, seed: int = 0
) -> Estimates:
    """Predict each hospital's rating using ridge regression on its category indexes.

    Hospitals rated 1 to 5 are split into 'train' and 'test' by ID; the rest are 'unlabelled'.
    Errors are reported as RMSE, and the baseline predicts the mean training rating.
    """
    feature_exprs = [
        _clip_sql(f"nvl({name}, 0)", -_Z_LIMIT, _Z_LIMIT)
        for name in (*INDEXES, "quality_index")
    ]
    indexes_df = warehouse.hospitals.join(
        direction_adjusted_index(warehouse), "facility_id", "left"
    )
    features_df = checkpoint(
        indexes_df.selectExpr(
            "facility_id",
            "overall_rating",
            f"array({', '.join(feature_exprs)}) AS inputs",
        )
    )
    is_labelled = col("overall_rating").between(1, 5)
    is_test = held_out(warehouse.hospitals, ["facility_id"], test_fraction, seed)
    split = (
        when(is_labelled & is_test, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    features_df = features_df.withColumn("split", split)

    train_df = features_df.filter("split = 'train'")
    predictions_df = features_df.withColumn(
        "predicted_rating", _fit_rating(train_df)
    ).drop("inputs")
    errors = (
        predictions_df.filter("split = 'test'")
        .withColumn("naive", train_df.agg(avg("overall_rating")).scalar())
        .selectExpr(
            "sqrt(avg(pow(predicted_rating - overall_rating, 2)))",
            "sqrt(avg(pow(naive - overall_rating, 2)))",
        )
        .first()
    )
    log.info(
        "Rating error on test hospitals: %s; of the mean train rating: %s", *errors
    )
    return Estimates(predictions_df, *errors)


def _fit_rating(train_df: DataFrame) -> Column:
    """Fit the model and return its prediction expression on `inputs`; null if there is no data."""
    if train_df.isEmpty():
        return lit(None).cast("double")
    regression = LinearRegression(
        labelCol="overall_rating", regParam=_RIDGE, solver="normal"
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("inputs")))
    weights = model.coefficients.toArray().tolist()
    terms = [f"inputs[{index}] * {weight!r}D" for index, weight in enumerate(weights)]
    return F.expr(_clip_sql(f"({model.intercept!r}D + {' + '.join(terms)})", 1, 5))


def estimate_scores(
    warehouse: Warehouse, test_fraction: float = 0.1, seed: int = 0, rank: int = 4
) -> Estimates:
    """Estimate each scored hospital's score on every scored measure with a latent factor model.

    Observed pairs are split into 'train' and 'test' by their IDs; the rest are 'missing'. Errors
    are reported as MAE in units of the measure's standard deviation. The baseline predicts the
    measure's training mean, which is also the estimate for a zero-variance measure.
    """
    values_df = checkpoint(measure_values(warehouse))
    is_test = held_out(values_df, ["facility_id", "measure_id"], test_fraction, seed)
    pairs_df = values_df.withColumn("tested", is_test)
    stats_df = lookup_table(_fit_measure_scales(pairs_df))
    z_score_sql = _clip_sql("(value - mean) / spread", -_Z_LIMIT, _Z_LIMIT)
    pairs_df = pairs_df.join(stats_df, "measure_id").withColumn(
        "z", F.expr(f"if(spread > 0 AND NOT tested, {z_score_sql}, NULL)")
    )
    observed_df = pairs_df.groupBy("facility_id").agg(
        F.expr(
            "map_from_entries(collect_list((measure_id, (value, tested)))) AS reported"
        ),
        F.expr("collect_list(nvl2(z, (measure_id, z), NULL)) AS evidence"),
    )
    observed_df = stage(observed_df)
    model = fit_factors(observed_df, "evidence", rank)
    hospitals_df = stage(with_factors(observed_df, "evidence", model).drop("evidence"))
    measures_df = lookup_table(_with_loadings(stats_df, model))
    dot_product_sql = " + ".join(f"factors[{i}] * loading_{i}" for i in range(rank))
    estimate_sql = f"mean + nvl(spread * ({dot_product_sql}), 0)"

    errors = _evaluate_score_estimates(hospitals_df, measures_df, estimate_sql)
    log.info("Score error on test pairs: %s; of the measure's train mean: %s", *errors)
    predictions_df = (
        tiled_cross_join(hospitals_df, measures_df, "facility_id")
        .withColumn("pair", try_element_at("reported", "measure_id"))
        .selectExpr(
            "facility_id",
            "measure_id",
            "pair.value AS observed_score",
            "nvl2(pair, if(pair.tested, 'test', 'train'), 'missing') AS split",
            f"{estimate_sql} AS estimated_score",
        )
    )
    return Estimates(predictions_df, *errors)


def _evaluate_score_estimates(
    hospitals_df: DataFrame, measures_df: DataFrame, estimate_sql: str
) -> Row:
    """Return the scaled test MAE of `estimate_sql` and of the training mean baseline."""
    return (
        hospitals_df.selectExpr("factors", "explode(reported) AS (measure_id, pair)")
        .filter("pair.tested")
        .join(measures_df.filter("spread > 0"), "measure_id")
        .selectExpr(
            *(
                f"avg(abs({prediction} - pair.value) / spread)"
                for prediction in (estimate_sql, "mean")
            )
        )
        .first()
    )


def _fit_measure_scales(pairs_df: DataFrame) -> DataFrame:
    """Compute each measure's training `mean` and standard deviation (`spread`).

    A measure with no training values falls back to the average of the other measures' means.
    """
    train_value = F.expr("if(tested, NULL, value)")
    agg_exprs = avg(train_value).alias("mean"), stable_stddev(train_value).alias(
        "spread"
    )
    stats_df = checkpoint(pairs_df.groupBy("measure_id").agg(*agg_exprs))
    fallback_mean = stats_df.agg(avg("mean")).scalar()
    return stats_df.withColumn("mean", coalesce("mean", fallback_mean, lit(0.0)))


def _with_loadings(stats_df: DataFrame, model: FactorModel) -> DataFrame:
    columns = {f"loading_{i}": loading for i, loading in enumerate(model.loadings.T)}
    loadings_df = stats_df.sparkSession.createDataFrame(
        pa.table({"measure_id": model.items, **columns})
    )
    return stats_df.join(loadings_df, "measure_id", "left")
