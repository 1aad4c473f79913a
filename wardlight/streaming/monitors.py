"""Running aggregates over streams, published after each micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.dates import utc_date
from wardlight.model.warehouse import Warehouse
from wardlight.reports.measures import (
    ER_WAIT,
    RECORD_COUNT_COLUMN,
    is_emergency_measure,
    filter_scored_facts,
)
from wardlight.streaming.target import StreamTarget

_ER_WAIT_TABLE = "er_wait_by_period"
_DELIVERY_TABLE = "daily_deliveries"
_MAX_ER_WAIT_COLUMN = "max_er_wait_score"


def read_er_wait_figures(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the latest metrics published by `monitor_er_wait`."""
    metrics_df = target.snapshot(spark).read(_ER_WAIT_TABLE)
    return metrics_df.select(
        "region", "date_key", RECORD_COUNT_COLUMN, ER_WAIT.name, _MAX_ER_WAIT_COLUMN
    )


def monitor_er_wait(warehouse: Warehouse, target: StreamTarget) -> StreamingQuery:
    """Maintain ER wait metrics by region and period from a streaming fact table.

    Each micro-batch is pre-aggregated by facility before the join to hospitals, which a streaming
    aggregation couldn't do, and then merged into the published totals. Batch n publishes version
    n + 1, so replayed batches are detected and not double-counted.
    """
    er_measures_df = warehouse.measures.filter(is_emergency_measure())

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = target.snapshot(batch_df.sparkSession)
        if snapshot.version > batch_id:
            return
        totals_df = (
            batch_df.join(er_measures_df, "measure_id", "semi")
            .groupBy("facility_id", "date_key")
            .agg(*ER_WAIT.of("score"), F.max("score").alias(_MAX_ER_WAIT_COLUMN))
            .join(warehouse.hospitals.select("facility_id", "state"), "facility_id")
            .join(warehouse.geography, "state")
        )
        if _ER_WAIT_TABLE in snapshot.tables:
            totals_df = totals_df.unionByName(
                snapshot.read(_ER_WAIT_TABLE), allowMissingColumns=True
            )
        metrics_df = (
            totals_df.groupBy("region", "date_key")
            .agg(
                *ER_WAIT.rolled_up(),
                F.max(_MAX_ER_WAIT_COLUMN).alias(_MAX_ER_WAIT_COLUMN)
            )
            .select("*", col(ER_WAIT.count).alias(RECORD_COUNT_COLUMN), ER_WAIT.value())
        )
        snapshot.replace_table(_ER_WAIT_TABLE, metrics_df)

    facts_df = filter_scored_facts(warehouse.facts).select(
        "facility_id", "measure_id", "date_key", "score"
    )
    return target.start(facts_df, update_totals)


def read_delivery_figures(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the latest metrics published by `monitor_deliveries`."""
    return target.snapshot(spark).read(_DELIVERY_TABLE)


def monitor_deliveries(
    deliveries: DataFrame,
    target: StreamTarget,
    late_after: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Count arrivals and distinct, empty and late files by source and UTC publication date.

    Deduplication has no watermark, so the state store holds every file's ID, but not its content.
    """
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    arrivals_df = deliveries.select(
        "delivery_id",
        "source_key",
        "received_at",
        utc_date("published_at").alias("published_day"),
        expr("nvl(content, '') = '' AS is_empty"),
        (delay_micros > late_after // timedelta(microseconds=1)).alias("is_late"),
    )
    distinct_files_df = arrivals_df.dropDuplicates(["delivery_id"])
    metrics_df = (
        arrivals_df.withColumn("is_file", lit(False))
        .union(distinct_files_df.withColumn("is_file", lit(True)))
        .groupBy("source_key", "published_day")
        .agg(
            expr("count_if(NOT is_file) AS arrival_count"),
            expr("count_if(is_file) AS file_count"),
            expr("count_if(is_file AND is_empty) AS empty_files"),
            expr("count_if(is_file AND is_late) AS late_files"),
            expr("max(received_at) AS last_received_at"),
        )
    )

    def publish_metrics(all_metrics_df: DataFrame, batch_id: int) -> None:
        target.snapshot(all_metrics_df.sparkSession).replace_table(
            _DELIVERY_TABLE, all_metrics_df
        )

    return target.start(metrics_df, publish_metrics, "complete")
