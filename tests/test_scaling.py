"""Regression tests for the physical plan properties needed to handle large, skewed datasets."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.factories import warehouse
from tests.support import assert_matches_sql, final_plan
from wardlight.analytics import distributions
from wardlight.jobs import analytics, build, build_sql, files, reports
from wardlight.jobs.inputs import read_release
from wardlight.operators.joins import BROADCAST_LIMIT_SETTING, lookup_table
from wardlight.plans.release import Release
from wardlight.reports import drillthrough, overview, publishing
from wardlight.reports.slicers import Slicers
from wardlight.session import temporary_settings
from wardlight.sources.data_folder import read_warehouse
from wardlight.sources.scratch import stage

# Simulate large tables: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def _add_skew(rows, key: str, **hot_values):
    """Assign `hot_values` to a third of the rows and stage the result as eight files."""
    is_hot = col(key) % 3 == 0
    column_types = dict(rows.dtypes)
    skewed_columns = {
        name: when(is_hot, lit(value).cast(column_types[name])).otherwise(col(name))
        for name, value in hot_values.items()
    }
    return stage(rows.withColumns(skewed_columns).repartition(8))


def _skew_join_keys(rows) -> list[set[str]]:
    """Return the join keys of each join in which AQE split a skewed partition."""
    joins = re.findall(r"Join\(skew=true\) \[(.*?)\], \[", final_plan(rows))
    return [set(re.findall(r"(\w+)#", keys)) for keys in joins]


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(limit: int) -> str:
        with temporary_settings(
            spark, {**LARGE_SCALE_CONF, BROADCAST_LIMIT_SETTING: str(limit)}
        ):
            lookup_df = lookup_table(
                spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
            )
            return final_plan(spark.range(100).join(lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(11000)
    assert "BroadcastHashJoin" not in get_join_plan(10000)


@pytest.mark.parametrize(
    ("report", "join_key"),
    [
        (publishing.reporting_table, {"facility_id"}),
        (drillthrough.hospital_measure_detail, {"facility_id"}),
        (distributions.measure_percentile_ranks, {"measure_id", "date_key", "score"}),
    ],
)
def test_row_level_reports_use_skew_join_for_hot_key(
    spark, small_folder, report, join_key
):
    original = read_warehouse(spark, small_folder)
    join_keys = ("facility_id", "measure_id", "date_key", "score")
    hot_key = original.facts.select(*join_keys).dropna().first()
    skewed = replace(
        original, facts=_add_skew(original.facts, "fact_id", **hot_key.asDict())
    )
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert join_key in _skew_join_keys(report(skewed))


def test_slicers_use_skew_join_even_before_aggregation(spark, medium_folder):
    original = read_warehouse(spark, medium_folder)
    skewed = replace(
        original, facts=_add_skew(original.facts, "fact_id", facility_id="network")
    )
    with temporary_settings(spark, LARGE_SCALE_CONF):
        report_df = overview.state_quality_map(Slicers(state=["TX"]).apply(skewed))
        assert {"facility_id"} in _skew_join_keys(report_df)


@pytest.mark.parametrize("part", [Release.facts, Release.fact_rejects])
def test_validation_uses_skew_join_for_hot_facility_id(spark, medium_folder, part):
    release = read_release(spark, medium_folder)
    distinct_end_dates = expr("date_add(DATE '2030-01-01', int(line_no))")
    records_df = release.measures.records.withColumn("end_date", distinct_end_dates)
    records_df = _add_skew(records_df, "line_no", facility_id="network")
    with temporary_settings(spark, LARGE_SCALE_CONF):
        skewed = replace(
            release, measures=replace(release.measures, records=records_df)
        )
        assert {"facility_id"} in _skew_join_keys(part(skewed))


def test_backfill_applies_date_filter_before_shuffle(spark, small_folder):
    release = read_release(spark, small_folder)
    staged_measures = replace(release.measures, records=stage(release.measures.records))
    facts_df = replace(release, measures=staged_measures).facts_between(
        20230101, 20231231
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        post_shuffle, pre_shuffle = final_plan(facts_df).split(
            "Exchange hashpartitioning"
        )
    assert ">= 20230101" in pre_shuffle and ">= 20230101" not in post_shuffle


def test_latest_score_change_uses_one_scan_and_one_shuffle(spark, small_folder):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = final_plan(analytics.latest_score_change(spark, small_folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_validation_returns_same_facts_with_broadcast_disabled(spark, rough_folder):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        facts_df = build.fact_validated(spark, rough_folder)
        assert_matches_sql(facts_df, rough_folder, build_sql.VALIDATED_FACTS)
        assert "Broadcast" not in final_plan(facts_df)


@pytest.mark.parametrize(
    "job",
    [
        build.build_dim_hospital,
        build.fact_validated,
        reports.top_bottom_by_state,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_folder, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(job(spark, small_folder))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.er_wait_by_region,
        reports.readmission_vs_experience,
        reports.quality_outliers,
        reports.sliced_state_benchmark,
        reports.slicer_cube,
        reports.state_summary,
        reports.national_kpis,
    ],
)
def test_reports_scan_facts_once_with_column_pruning(spark, small_folder, job):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = final_plan(job(spark, small_folder))
    (columns,) = set(re.findall(r"FileScan parquet \[([^]]*\bscore#[^]]*)\]", plan))
    assert len(re.findall(r"FileScan parquet \[[^]]*\bscore#", plan)) == 1
    assert set(re.findall(r"(\w+)#", columns)) <= {
        "facility_id",
        "measure_id",
        "date_key",
        "score",
    }


@pytest.mark.parametrize(
    "job", [build.build_dim_hospital, build.fact_validated, files.delivery_audit]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_folder, job, capsys):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, small_folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
