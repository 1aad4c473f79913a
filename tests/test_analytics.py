"""Test sketches against exact results, models against holdout data, and statistical invariants."""

import math
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, stddev, when

from tests.factories import make_fact, make_df, make_hospital, warehouse
from tests.support import read_csv_folder, sorted_rows, run_sql, table_rows
from wardlight.analytics import distributions, estimates, identity, index, reporting
from wardlight.jobs import analytics, quality
from wardlight.model.tables import HOSPITALS
from wardlight.sources.data_folder import read_warehouse


@pytest.fixture
def stored(spark, medium_folder):
    return read_warehouse(spark, medium_folder)


def test_index_is_scale_invariant_and_inverts_lower_is_better_measures(spark):
    def compute_indexes(scale: int) -> list[tuple]:
        facts = [
            make_fact(key, "WAIT", scale * score)
            for key, score in zip("ABC", (1, 2, 3))
        ]
        facts += [
            make_fact(key, "LIKE", score) for key, score in zip("ABC", (90, 80, 70))
        ]
        facts += [make_fact(key, "HARM", 0.1) for key in "ABCD"]
        return sorted_rows(index.direction_adjusted_index(warehouse(spark, facts)))

    expected = [(key, z, None, z, None, z) for key, z in zip("ABC", (1.0, 0.0, -1.0))]
    assert compute_indexes(1) == compute_indexes(60) == expected


def test_mix_adjustment_is_noop_when_all_hospitals_report_all_measures(spark):
    scores = {"A": (100, 1), "B": (140, 7), "C": (90, 2)}
    facts = [
        make_fact(key, m, s)
        for key in scores
        for m, s in zip(("WAIT", "HARM"), scores[key])
    ]
    for row in index.mix_adjusted_composite(warehouse(spark, facts)).collect():
        assert row.adjusted_composite == pytest.approx(row.composite_score)


def test_correlation_is_null_when_measure_is_constant_across_shared_hospitals(spark):
    facts = [
        make_fact(key, "WAIT", score) for key, score in zip("ABCD", (0.1, 0.1, 0.1, 9))
    ]
    facts += [make_fact(key, "LIKE", score) for key, score in zip("ABC", (1, 2, 4))]
    facts += [
        make_fact(key, "BACK", 99999990 - score) for key, score in zip("ABC", (1, 2, 4))
    ]
    assert sorted_rows(
        index.measure_correlations(warehouse(spark, facts), min_hospitals=3)
    ) == [
        ("BACK", "LIKE", 3, pytest.approx(-1, abs=1e-12)),
        ("BACK", "WAIT", 3, None),
        ("LIKE", "WAIT", 3, None),
    ]


def test_quartiles_interpolate_across_buckets_and_ties(spark):
    scores = [-250, 5, 5, 5, 120, 4000]
    facts = [
        make_fact(f"H{n}", "WAIT", score, denominator=n - 3)
        for n, score in enumerate(scores)
    ]
    (row,) = distributions.measure_benchmarks(warehouse(spark, facts)).collect()
    assert row[4:7] == tuple(np.quantile(scores, (0.25, 0.5, 0.75)))
    assert row.weighted_mean_score == (120 + 2 * 4000) / 3


def test_detects_gaps_between_reports_using_per_measure_periods(spark):
    facts = [
        make_fact("always", "WAIT", 1, f"{year}-01-01")
        for year in (2015, 2016, 2018, 2019, 2022, 2023)
    ]
    facts += [make_fact("A", "WAIT", 1, f"{year}-01-01") for year in (2016, 2022)]
    facts += [
        make_fact("A", "WAIT", None, "2018-01-01"),
        make_fact("A", "LIKE", 1, "2020-01-01"),
    ]
    assert sorted_rows(reporting.reporting_gaps(warehouse(spark, facts))) == [
        ("A", "WAIT", date(2018, 1, 1), date(2019, 1, 1), 2)
    ]


def test_sites_link_transitively_by_phone_and_address_ignoring_placeholders(spark):
    # The phone numbers and addresses are made up for the test.
    hospitals = [
        make_hospital("C", phone="(555) 010-0001"),
        make_hospital("B", phone="555.010.0001", zip="1", address=" 1 Main St"),
        make_hospital("A", zip="1", address="1 MAIN ST", phone="000-0000"),
        make_hospital("D", zip="2", address="1 Main St", phone="000-0000"),
        make_hospital("E", address="1 Main St"),
        make_hospital("F", address="1 Main St", phone="unlisted"),
    ]
    sites = sorted_rows(
        identity.hospital_site_groups(warehouse(spark, hospitals=hospitals))
    )
    assert sites == [(key, "A", 3) for key in "ABC"] + [(key, key, 1) for key in "DEF"]


def test_renumbered_hospital_matches_removed_hospital_with_most_similar_name(spark):
    def make_hospitals_df(**names: str):
        rows = [make_hospital(key, name=name, zip="1") for key, name in names.items()]
        return make_df(spark, rows, HOSPITALS.schema)

    previous_df = make_hospitals_df(
        a="Mercy Clinic 12", c="MERCY CLÍNIC", b="Mercy Clínic", stays="Mercy Clinic"
    )
    current_df = make_hospitals_df(
        new=" mercy clinic", far="Mercy Hospital", stays="Mercy Clinic"
    )
    assert sorted_rows(
        identity.match_renumbered_hospitals(previous_df, current_df)
    ) == [("new", "b", 1, 3)]


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, medium_folder
):
    sql = """
    SELECT measure_id, list(score ORDER BY score)
    FROM stored_facts WHERE score IS NOT NULL GROUP BY measure_id"""
    exact = dict(table_rows(run_sql(medium_folder, sql)))
    actual = sorted_rows(analytics.approx_score_quantiles(spark, medium_folder))
    assert len(actual) == 6 * len(exact)
    for measure_id, percentile, count, score in actual:
        scores = exact[measure_id]
        assert count == len(scores) and score in scores
        assert bisect_left(scores, score) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(scores, score) >= (percentile / 100 - 0.005) * count - 1


def test_approx_hospital_counts_match_exact_counts_within_tolerance(
    spark, medium_folder
):
    sql = """
    SELECT state, category, count(*), count(DISTINCT facility_id)
    FROM stored_facts JOIN stored_hospitals USING (facility_id)
         JOIN stored_measures USING (measure_id)
    WHERE score IS NOT NULL GROUP BY CUBE (state, category)"""
    exact = {row[:3]: row[3] for row in table_rows(run_sql(medium_folder, sql))}
    actual = {
        row[:3]: row[3]
        for row in sorted_rows(analytics.approx_hospital_counts(spark, medium_folder))
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_peer_groups_are_compact_and_assigned_by_nearest_centroid(spark, medium_folder):
    groups = analytics.hospital_peer_groups(spark, medium_folder).toPandas()
    features = groups[list(index.INDEXES)].to_numpy()
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                set(zip(groups.peer_group, map(tuple, groups.centre)))
            )
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == groups.peer_group).all()
    assert np.allclose(distances.min(axis=1), groups.distance)
    assert (groups.distance**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_predicted_ratings_beat_mean_baseline_without_test_leakage(stored):
    result = estimates.predict_ratings(stored)
    rows = result.rows.orderBy("facility_id").toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert (
        len(rows) == stored.hospitals.count()
        and rows.predicted_rating.between(1, 5).all()
    )
    assert ((rows.split == "unlabelled") == ~rows.overall_rating.between(1, 5)).all()
    assert 0.19 < len(test) / (len(test) + len(train)) < 0.21

    rmse = math.sqrt(((test.predicted_rating - test.overall_rating) ** 2).mean())
    baseline_rmse = math.sqrt(
        ((train.overall_rating.mean() - test.overall_rating) ** 2).mean()
    )
    assert (result.test_error, result.naive_error) == pytest.approx(
        (rmse, baseline_rmse)
    )
    assert rmse <= 0.85 * baseline_rmse

    is_test = col("facility_id").isin(*test.facility_id)
    masked_rating = when(is_test, 1).otherwise(col("overall_rating"))
    masked = replace(
        stored, hospitals=stored.hospitals.withColumn("overall_rating", masked_rating)
    )
    rerun = estimates.predict_ratings(masked).rows.orderBy("facility_id").toPandas()
    assert np.allclose(rerun.predicted_rating, rows.predicted_rating)


@pytest.mark.parametrize(("rating", "prediction"), [(None, None), (7, None), (4, 4.0)])
def test_rating_prediction_requires_at_least_one_valid_label(spark, rating, prediction):
    sample = warehouse(
        spark, hospitals=[make_hospital("A", overall_rating=rating), make_hospital("B")]
    )
    predictions_df = estimates.predict_ratings(sample).rows
    assert sorted_rows(predictions_df, "predicted_rating") == [(prediction,)] * 2


def test_predicted_rating_falls_back_to_train_mean_without_scores(spark):
    hospitals = [make_hospital(f"H{n}", overall_rating=1 + n % 5) for n in range(10)]
    rows = estimates.predict_ratings(
        warehouse(spark, hospitals=hospitals)
    ).rows.toPandas()
    assert np.allclose(
        rows.predicted_rating, rows[rows.split == "train"].overall_rating.mean()
    )


def test_estimated_scores_beat_mean_baseline_without_test_leakage(spark, stored):
    keys = ["facility_id", "measure_id"]
    result = estimates.estimate_scores(stored)
    rows = result.rows.orderBy(*keys).toArrow().to_pandas()
    assert len(rows) == rows.facility_id.nunique() * rows.measure_id.nunique()
    assert not rows.duplicated(keys).any() and np.isfinite(rows.estimated_score).all()
    assert ((rows.split == "missing") == rows.observed_score.isna()).all()
    assert 0.095 < (rows.split == "test").sum() / rows.observed_score.count() < 0.105

    train_scores = rows[rows.split == "train"].groupby("measure_id").observed_score
    train_stats = train_scores.agg(["mean", "std", "nunique"]).query("nunique > 1")
    test = rows[rows.split == "test"].join(train_stats, "measure_id", how="inner")
    error = ((test.estimated_score - test.observed_score).abs() / test["std"]).mean()
    baseline_error = ((test["mean"] - test.observed_score).abs() / test["std"]).mean()
    assert (result.test_error, result.naive_error) == pytest.approx(
        (error, baseline_error)
    )
    assert error <= 0.9 * baseline_error

    test_keys_df = spark.createDataFrame(rows[rows.split == "test"][[*keys, "split"]])
    masked_df = stored.facts.join(test_keys_df, keys, "left").withColumn(
        "score", expr("nvl2(split, 0, score)")
    )
    rerun = (
        estimates.estimate_scores(replace(stored, facts=masked_df))
        .rows.orderBy(*keys)
        .toArrow()
    )
    assert np.allclose(rerun["estimated_score"], rows.estimated_score)


def test_score_estimation_scales_to_thousands_of_measures(spark):
    measures = {f"M{n}": (f"Measure {n}", "Timely Care") for n in range(2000)}
    facts = [
        make_fact(f"H{k}", key, n + k)
        for n, key in enumerate(measures)
        for k in range(9)
    ]
    result = estimates.estimate_scores(warehouse(spark, facts, measures=measures))
    stddev_df = result.rows.groupBy("measure_id").agg(
        stddev("estimated_score").alias("spread")
    )
    assert stddev_df.where("spread > 0.5").count() == 2000
    assert result.test_error < 0.75 * result.naive_error


@pytest.mark.parametrize(
    "job", [analytics.missing_score_estimates, analytics.rating_prediction]
)
def test_model_job_writes_test_and_baseline_error_metrics(
    spark, medium_folder, tmp_path, job
):
    job(spark, medium_folder, str(tmp_path))
    (metrics,) = read_csv_folder(tmp_path / "errors")
    assert 0 < float(metrics["test_error"]) < 0.85 * float(metrics["naive_error"])


def test_estimate_equals_observed_score_for_single_observation(spark):
    result = estimates.estimate_scores(warehouse(spark, [make_fact("A", "WAIT", 12)]))
    assert sorted_rows(result.rows) == [("A", "WAIT", 12.0, "train", 12.0)]


@pytest.mark.parametrize(
    "job",
    [
        analytics.approx_hospital_counts,
        analytics.approx_score_quantiles,
        analytics.hospital_peer_groups,
        analytics.missing_score_estimates,
        analytics.rating_prediction,
        quality.approx_frequent_facilities,
        quality.reject_review_sample,
        quality.warehouse_violations,
    ],
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_folder, job
):
    assert job(spark, empty_folder).collect() == []
