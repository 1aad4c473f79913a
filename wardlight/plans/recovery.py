"""Load late-arriving hospitals and replay the rejected facts that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from wardlight.model.layouts import LINE_NO
from wardlight.model.tables import FACT_COLUMNS, FACTS, HOSPITALS, MEASURES
from wardlight.operators.dedup import deduplicate_by_key
from wardlight.operators.joins import lookup_table
from wardlight.plans.conform import source_rank
from wardlight.plans.incremental import append_facts
from wardlight.plans.refresh import REPORTS_FOLDER
from wardlight.plans.release import FACT_REJECT_REASON, FactScreen
from wardlight.sources.csv_files import read_written_csv
from wardlight.sources.outputs import publish_outputs
from wardlight.sources.scratch import stage
from wardlight.sources.snapshots import Snapshot
from wardlight.sources.warehouse_store import write_table

REJECTED_FACTS = f"rejected_{FACTS.name}"
_LINEAGE_SCHEMA = {"source_file": "string", LINE_NO: "bigint"}


def insert_missing_hospitals(hospitals: DataFrame, warehouse_dir: str) -> int:
    """Insert hospitals with new ids and return how many were added. Input must be deduplicated."""
    snapshot = Snapshot.latest(hospitals.sparkSession, warehouse_dir)
    new_hospitals = hospitals.join(snapshot.read(HOSPITALS.name), HOSPITALS.key, "anti")
    added_files, rows_written = write_table(snapshot, HOSPITALS, new_hospitals)
    if rows_written:
        snapshot.publish(
            {HOSPITALS.name: snapshot.tables[HOSPITALS.name].amended(added_files)}
        )
    return rows_written


def replay_rejects(
    spark: SparkSession, reject_dir: str, warehouse_dir: str
) -> DataFrame:
    """Revalidate the rejects written by a load against the current warehouse dimensions.

    Returns each row with its remaining `failed_rules` and its `outcome`: 'rejected', 'loaded' for
    the first valid row per key, or 'duplicate'. Only rows that are still rejected stay in the reject
    directory, and outcome counts are written to `reports/replay_counts`.

    Facts are appended before the rejects are overwritten, and no key is appended twice, so an
    interrupted replay is safe to retry.
    """
    snapshot = Snapshot.latest(spark, warehouse_dir)
    schema = _LINEAGE_SCHEMA | {field.name: field.type for field in FACTS.fields[1:]}
    rejects = read_written_csv(spark, f"{reject_dir}/{REJECTED_FACTS}", schema)
    dimension_keys = (
        snapshot.read(table.name).select(table.key) for table in (HOSPITALS, MEASURES)
    )
    revalidated = stage(FactScreen(*map(lookup_table, dimension_keys)).judged(rejects))

    valid_rows = revalidated.filter("size(failed_rules) = 0")
    deduplicated = stage(
        deduplicate_by_key(valid_rows, FACTS.natural_key, [source_rank(), LINE_NO])
    )
    append_facts(deduplicated.select(*FACT_COLUMNS), warehouse_dir)

    loaded = deduplicated.selectExpr(*_LINEAGE_SCHEMA, "'loaded' AS outcome")
    outcomes = revalidated.join(loaded, list(_LINEAGE_SCHEMA), "left").withColumn(
        "outcome",
        expr("nvl(outcome, if(size(failed_rules) = 0, 'duplicate', 'rejected'))"),
    )
    invalid_rows = revalidated.filter("size(failed_rules) > 0")
    remaining_rejects = invalid_rows.withColumn(
        "rejection_reason", lit(FACT_REJECT_REASON)
    )
    publish_outputs(spark, reject_dir, {REJECTED_FACTS: remaining_rejects})
    counts = outcomes.groupBy("source_file", "outcome").agg(
        count("*").alias("row_count")
    )
    publish_outputs(
        spark, f"{warehouse_dir}/{REPORTS_FOLDER}", {"replay_counts": counts}
    )
    return outcomes
