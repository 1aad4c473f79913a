"""Jobs that merge the new release into a copy of the stored warehouse, or compare the two."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from wardlight.jobs.build import build_dim_hospital, fact_validated
from wardlight.jobs.inputs import read_release
from wardlight.jobs.summaries import score_sum
from wardlight.model.layouts import LINE_NO
from wardlight.model.tables import FACTS, HOSPITALS
from wardlight.model.warehouse import Warehouse
from wardlight.plans import deliveries, history, incremental, recovery
from wardlight.plans.release import Release
from wardlight.session import run_concurrently, sized_for
from wardlight.sources.data_folder import read_deliveries, read_stored, read_warehouse
from wardlight.sources.outputs import publish_outputs
from wardlight.sources.scratch import checkpoint, create_scratch_folder, stage
from wardlight.sources.warehouse_store import (
    open_warehouse,
    publish_tables,
    publish_warehouse,
)


def _prepare_merge(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    validate: Callable[[Release], DataFrame] = Release.facts,
) -> DataFrame:
    """Copy the stored facts to `target_dir` while validating the release; return its facts."""

    def stage_validated_facts() -> DataFrame:
        release = read_release(spark, data_dir)
        with sized_for(spark, release.measures.records.count()):
            return stage(validate(release), compression="zstd")

    _, facts = run_concurrently(
        spark,
        lambda: publish_tables(
            spark, target_dir, {FACTS: read_stored(spark, data_dir, FACTS)}
        ),
        stage_validated_facts,
    )
    return facts


def fact_append_load(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Append the release's new facts; return row counts before and after, by measure and period.

    The append runs a second time to verify that no facts were missed.
    """
    output_dir = output_dir or create_scratch_folder(spark, "append")
    facts = _prepare_merge(spark, data_dir, output_dir)
    first_run = incremental.append_facts(facts, output_dir)
    rerun = incremental.append_facts(facts, output_dir)
    if rerun.rows_written:
        raise RuntimeError(f"The append missed {rerun.rows_written} facts")
    return (
        rerun.facts()
        .groupBy("measure_id", "date_key")
        .agg(
            count_if(~first_run.is_new()).alias("rows_before"),
            count_if(first_run.is_new()).alias("rows_appended"),
            count("*").alias("rows_after"),
            score_sum(),
        )
    )


def fact_upsert(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Upsert the release into the fact table; return the result with each row's merge action."""
    output_dir = output_dir or create_scratch_folder(spark, "upsert")
    return incremental.upsert_facts(
        _prepare_merge(spark, data_dir, output_dir), output_dir
    )


def period_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    first_key: int = 20230101,
    last_key: int = 20231231,
) -> DataFrame:
    """Backfill a range of periods from the release; return fact totals by period and measure."""
    output_dir = output_dir or create_scratch_folder(spark, "backfill")
    get_facts_in_range = partial(
        Release.facts_between, first_key=first_key, last_key=last_key
    )
    facts = _prepare_merge(spark, data_dir, output_dir, get_facts_in_range)
    return (
        incremental.backfill_periods(facts, output_dir, first_key, last_key)
        .facts()
        .groupBy("date_key", "measure_id")
        .agg(
            col("date_key").between(first_key, last_key).alias("reloaded"),
            count("*").alias("fact_count"),
            count_distinct("facility_id").alias("facility_count"),
            score_sum(),
        )
    )


def warehouse_release_merge(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge the release into all five tables; aggregate by state, ownership, category and year."""
    output_dir = output_dir or create_scratch_folder(spark, "merge")
    root = f"{output_dir}/warehouse"
    publish_warehouse(read_warehouse(spark, data_dir), root)
    facts = incremental.merge_release(
        read_release(spark, data_dir), f"{output_dir}/rejects", root
    )
    merged = open_warehouse(spark, root)
    facility_totals = (
        facts.join(merged.measures, "measure_id", "left")
        .join(merged.periods, "date_key", "left")
        .groupBy("facility_id", "category", "year")
        .agg(
            expr("count(*) AS facts"),
            expr("count_if(action = 'inserted') AS inserted"),
            expr("count_if(action = 'updated') AS updated"),
            score_sum(),
        )
    )
    summary = (
        facility_totals.join(merged.hospitals, "facility_id", "left")
        .groupBy("state", "ownership", "category", "year")
        .agg(
            expr("sum(facts) AS fact_count"),
            expr("count(*) AS facility_count"),
            expr("sum(inserted) AS inserted_count"),
            expr("sum(updated) AS updated_count"),
            score_sum("score_sum"),
        )
    )
    with sized_for(spark, merged.facts.count()):
        return checkpoint(summary)


def reject_replay(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Load the release, insert missing hospitals from deliveries, and replay the rejected facts."""
    output_dir = output_dir or create_scratch_folder(spark, "replay")
    reject_dir = f"{output_dir}/rejects"
    root = f"{output_dir}/warehouse"
    release = read_release(spark, data_dir)
    hospitals = release.hospitals
    measures = release.measures
    facts = stage(release.facts())
    dimensions = hospitals.dimension(), measures.dimension(), measures.periods()
    rejects = {recovery.REJECTED_FACTS: release.fact_rejects()}
    run_concurrently(
        spark,
        lambda: publish_warehouse(
            Warehouse(hospitals.geography, *dimensions, facts), root
        ),
        lambda: publish_outputs(spark, reject_dir, rejects),
    )

    files = deliveries.inspect_files(read_deliveries(spark, data_dir))
    recovery.insert_missing_hospitals(
        deliveries.parse_hospital_rows(files, hospitals.geography).dimension(), root
    )
    return recovery.replay_rejects(spark, reject_dir, root).select(
        "source_file", LINE_NO, *FACTS.natural_key, "score", "failed_rules", "outcome"
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts a full refresh would insert, delete and update, per measure."""
    stored_facts = read_stored(spark, data_dir, FACTS)
    return incremental.diff_by_measure(stored_facts, fact_validated(spark, data_dir))


def hospital_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Seed a history table with stored hospitals as release 1, merge release 2, and return it."""
    output_dir = output_dir or create_scratch_folder(spark, "history")
    history.start_history(read_stored(spark, data_dir, HOSPITALS), 1, output_dir)
    return history.record_release(build_dim_hospital(spark, data_dir), 2, output_dir)


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions per state between the stored warehouse and the release."""
    stored_hospitals = read_stored(spark, data_dir, HOSPITALS)
    return history.count_rating_transitions(
        stored_hospitals, build_dim_hospital(spark, data_dir)
    )
