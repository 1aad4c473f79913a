"""Streaming upserts into a fact table from measure rows or delivered files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    isnull,
    negative,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wardlight.model.layouts import LINE_NO
from wardlight.model.tables import FACT_COLUMNS, HOSPITALS, MEASURES
from wardlight.model.warehouse import Warehouse
from wardlight.plans import conform
from wardlight.plans import deliveries as delivered
from wardlight.plans.release import FactScreen, MeasureRows
from wardlight.session import run_concurrently
from wardlight.sources.csv_files import OVERLONG_RECORD_COLUMN
from wardlight.sources.scratch import stage_with_metrics, work_folder
from wardlight.streaming.target import StreamTarget
from wardlight.streaming.upsert import merge_facts, read_merged_facts, start_month


def read_ingested_facts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the fact table maintained by either ingest stream, including source record lineage."""
    return read_merged_facts(target.snapshot(spark))


def ingest_measure_rows(
    extracts: Mapping[str, DataFrame], warehouse: Warehouse, target: StreamTarget
) -> StreamingQuery:
    """Validate streaming measure extracts against the warehouse dimensions and upsert the facts.

    As in a full refresh, keep each key's first valid row in source order, even if it arrives last.
    """
    validator = FactScreen(
        *(warehouse[table].select(table.key) for table in (HOSPITALS, MEASURES))
    )
    dedup_order = [conform.source_rank(), col(LINE_NO)]
    conformed_df = conform.conform_measures(extracts).select(
        *FACT_COLUMNS, "source_file", LINE_NO
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with work_folder(spark, "batch") as work_dir:
            staged_df, months = _parse_and_stage_batch(batch_df, work_dir)
            valid_df = validator.winners(staged_df, dedup_order)
            rejected_df = validator.rejects(staged_df)
            run_concurrently(
                spark,
                lambda: merge_facts(
                    target.snapshot(spark), batch_id, valid_df, months, dedup_order
                ),
                lambda: target.write_rejects(rejected_df, "rejected_rows", batch_id),
            )

    return target.start(conformed_df, process_batch)


def ingest_measure_files(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert facts from a stream of delivered files, keeping the latest published result per key.

    Ties are broken by the highest delivery ID, then by the first record in the file.
    Rows aren't validated against dimensions, because a hospital's own file may arrive later.
    """
    # Negate the descending keys so that all keys sort ascending and rows can be compared as structs.
    dedup_order = [
        isnull("published_at"),
        negative(unix_micros("published_at")),
        bitwise_not("delivery_id"),
        col("record_no"),
    ]
    columns = [*FACT_COLUMNS, *delivered.POSITION_COLUMNS, "published_at"]
    validator = FactScreen()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        files = delivered.inspect_files(batch_df)
        with work_folder(spark, "batch") as work_dir:
            parsed_df = delivered.parse_measure_rows(files).records.select(
                *columns, "source_file", OVERLONG_RECORD_COLUMN
            )
            staged_df, months = _parse_and_stage_batch(parsed_df, work_dir)
            records = MeasureRows(staged_df, position=delivered.POSITION_COLUMNS)
            valid_df = validator.winners(records.rows, dedup_order).select(*columns)
            rejected_df = validator.rejects(records.rows)
            run_concurrently(
                spark,
                lambda: merge_facts(
                    target.snapshot(spark), batch_id, valid_df, months, dedup_order
                ),
                lambda: target.write_rejects(
                    delivered.get_rejected_files(files), "refused_files", batch_id
                ),
                lambda: target.write_rejects(
                    records.overlong(), "overlong_records", batch_id
                ),
                lambda: target.write_rejects(rejected_df, "rejected_rows", batch_id),
            )

    return target.start(deliveries.filter(delivered.IS_MEASURE_FILE), process_batch)


def _parse_and_stage_batch(
    batch_df: DataFrame, work_dir: str
) -> tuple[DataFrame, set[int]]:
    """Materialize a micro-batch's typed rows for reuse, and return them with the affected months."""
    staged_df, metrics = stage_with_metrics(
        batch_df, f"{work_dir}/rows", months=collect_set(start_month())
    )
    return staged_df, set(metrics["months"])
