"""Incremental loads of a release into a published warehouse.

The fact loads expect validated facts that have no ids and are unique by natural key. They scan only
the files with matching start dates and rewrite only those in which a row changes. Changes are
published atomically, so an interrupted load leaves the previous tables readable. Loads are
idempotent: rerunning one does not change any metric.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    first,
    isnull,
    unix_date,
    xxhash64,
)

from wardlight.model.tables import DIMENSIONS, FACT_VALUE_COLUMNS, FACTS, Table
from wardlight.model.warehouse import Warehouse
from wardlight.operators.joins import join_null_safe, union_all
from wardlight.plans.refresh import load_release
from wardlight.plans.release import Release
from wardlight.session import run_concurrently, sized_for
from wardlight.sources.scratch import stage, work_folder
from wardlight.sources.snapshots import Snapshot, TableFiles, relative_file_path
from wardlight.sources.warehouse_store import (
    range_partition,
    write_range_partitioned_facts,
    write_table,
)

log = logging.getLogger(__name__)

# Natural key columns in storage sort order, with the start date as a proxy for the period.
_MERGE_ORDER = ("start_date", "facility_id", "measure_id", "end_date")
# Per-row upsert metadata. It is stored with the row to avoid a join to recompute it.
_AUDIT_COLUMNS = ("action", "replaced_score")


@dataclass(frozen=True)
class LoadResult:
    """The snapshot after a load. Ids of the inserted facts start at `first_new_id`."""

    snapshot: Snapshot
    first_new_id: int
    rows_written: int

    def facts(self) -> DataFrame:
        """Return the full fact table after the load."""
        return self.snapshot.read(FACTS.name)

    def is_new(self) -> Column:
        """Return a predicate that matches the facts inserted by the load."""
        return col(FACTS.key) >= self.first_new_id


def append_facts(facts: DataFrame, warehouse_dir: str) -> LoadResult:
    """Append facts whose natural key is not in the table yet, without rewriting existing files."""
    snapshot = Snapshot.latest(facts.sparkSession, warehouse_dir)
    existing_keys = read_candidate_facts(snapshot, facts).select(*FACTS.natural_key)
    new_facts = join_null_safe(facts, existing_keys, FACTS.natural_key, "anti")
    # Stage the expensive join, because the write reads its input twice (once for sampling).
    with work_folder(snapshot.spark, "append") as work_dir:
        return _commit(
            snapshot,
            snapshot.tables[FACTS.name],
            stage(new_facts, f"{work_dir}/unseen"),
        )


def backfill_periods(
    facts: DataFrame, warehouse_dir: str, first_key: int, last_key: int
) -> LoadResult:
    """Overwrite an inclusive `date_key` range with the given facts that fall in that range."""
    snapshot = Snapshot.latest(facts.sparkSession, warehouse_dir)
    fact_files = snapshot.tables[FACTS.name]
    retained_files = fact_files.only(
        {key for key in fact_files.partitions if not first_key <= key <= last_key}
    )
    return _commit(
        snapshot,
        retained_files,
        facts.filter(col("date_key").between(first_key, last_key)),
    )


def upsert_facts(facts: DataFrame, warehouse_dir: str) -> DataFrame:
    """Update changed facts while preserving their ids, insert new ones and retain all others.

    Returns the merged table with each row's `action` ('kept', 'inserted', 'unchanged' or
    'updated'), `stored_fact_id` and `previous_score`.
    """
    return _upsert(Snapshot.latest(facts.sparkSession, warehouse_dir), facts, {})


def merge_release(release: Release, reject_dir: str, warehouse_dir: str) -> DataFrame:
    """Upsert the rows a full refresh would load into all five tables, so reports span releases.

    Incoming rows overwrite existing rows with the same key or are inserted; other existing rows are
    retained. Rejected and quarantined rows never overwrite anything. Rejects and row counts are
    written as in a full refresh. Returns the merged facts in the same format as `upsert_facts`.
    """
    upsert_results = []

    def merge_and_publish(tables: Warehouse) -> dict[str, int]:
        snapshot = Snapshot.latest(release.spark, warehouse_dir)
        merge_tasks = [
            partial(_merge_dimension, snapshot, table, tables[table])
            for table in DIMENSIONS
        ]
        dimension_files = zip(
            (table.name for table in DIMENSIONS),
            run_concurrently(release.spark, *merge_tasks),
        )
        upsert_results.append(_upsert(snapshot, tables.facts, dict(dimension_files)))
        return {table.name: tables[table].count() for table in (*DIMENSIONS, FACTS)}

    load_release(release, reject_dir, warehouse_dir, merge_and_publish)
    return upsert_results[0]


def read_candidate_facts(snapshot: Snapshot, facts: DataFrame) -> DataFrame:
    """Read the existing facts whose start date also occurs in `facts`.

    Distinct dates are few enough to collect, and the scan skips the row groups of other periods.
    """
    epoch_days = facts.agg(collect_set(unix_date("start_date"))).first()[0]
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in epoch_days) or "NULL"
    return snapshot.read(FACTS.name).filter(f"start_date IN ({dates_sql})")


def _merge_dimension(snapshot: Snapshot, table: Table, rows: DataFrame) -> TableFiles:
    retained_rows = snapshot.read(table.name).join(rows, table.key, "anti")
    return write_table(snapshot, table, retained_rows.unionByName(rows))[0]


def _upsert(
    snapshot: Snapshot, facts: DataFrame, other_tables: dict[str, TableFiles]
) -> DataFrame:
    """Upsert facts, using one shuffle both to match existing rows and to partition the output."""
    file_hashes = _get_file_hashes(read_candidate_facts(snapshot, facts))
    existing_facts = _read_files(snapshot, file_hashes)
    first_id = _get_next_id(snapshot)
    with sized_for(
        snapshot.spark, existing_facts.count() + facts.count()
    ) as num_partitions:
        merged = stage(
            _merge_facts(facts, existing_facts, num_partitions), compression="zstd"
        )
        changed_hashes = set(
            merged.filter("action = 'updated'").agg(collect_set("tag")).first()[0]
        )
        in_changed_file = expr(
            f"tag IN ({', '.join(map(str, changed_hashes))})"
            if changed_hashes
            else "false"
        )
        rows = merged.filter(in_changed_file | isnull("tag"))
        added_files, rows_written = write_range_partitioned_facts(
            snapshot, rows, first_id, _AUDIT_COLUMNS
        )
    rewritten_files = {
        file for file, file_hash in file_hashes.items() if file_hash in changed_hashes
    }
    _publish(
        snapshot,
        snapshot.without_files(FACTS.name, rewritten_files),
        added_files,
        rows_written,
        other_tables,
    )

    unchanged = merged.filter(~in_changed_file).filter("action = 'unchanged'")
    retained_candidates = _read_files(snapshot, file_hashes.keys() - rewritten_files)
    published_dfs = (
        snapshot.read_files(FACTS.name, added_files),
        retained_candidates.join(
            unchanged.select(FACTS.key, "action"), FACTS.key, "left"
        ),
        snapshot.read_files(
            FACTS.name, snapshot.without_files(FACTS.name, file_hashes)
        ),
    )
    return union_all(published_dfs).selectExpr(
        *FACTS.columns,
        "nvl(action, 'kept') AS action",
        "if(action = 'inserted', NULL, fact_id) AS stored_fact_id",
        "if(action IN ('inserted', 'updated'), replaced_score, score) AS previous_score",
    )


def _get_file_hashes(existing_facts: DataFrame) -> dict[str, int]:
    """Map each data file of the given facts to the hash used in place of its path in a shuffle.

    A hash collision is harmless: a change in either file just rewrites both.
    """
    # Safe to collect: Spark already holds the table's full file listing for the scan.
    files = existing_facts.select(relative_file_path().alias("file")).distinct()
    return dict(files.select("file", xxhash64("file")).collect())


def _read_files(snapshot: Snapshot, files: Iterable[str]) -> DataFrame:
    table_files = replace(snapshot.tables[FACTS.name], folders=sorted(files))
    return snapshot.read_files(FACTS.name, table_files)


def _merge_facts(
    facts: DataFrame, existing_facts: DataFrame, num_partitions: int
) -> DataFrame:
    """Merge and range-partition facts, adding `_AUDIT_COLUMNS` and the original file's hash (`tag`)."""
    values_sql = f"struct({', '.join(FACT_VALUE_COLUMNS)})"
    key_window = Window.partitionBy(*FACTS.natural_key)
    combined = union_all(
        [existing_facts.withColumn("tag", xxhash64(relative_file_path())), facts]
    )
    windowed = range_partition(combined, _MERGE_ORDER, num_partitions).select(
        "*",
        first(expr(f"if(tag IS NULL, {values_sql}, NULL)"), True)
        .over(key_window)
        .alias("released"),
        count("tag").over(key_window).alias("stored_rows"),
    )
    action_sql = f"""CASE WHEN tag IS NULL THEN 'inserted' WHEN released IS NULL THEN 'kept'
                      WHEN released <=> {values_sql} THEN 'unchanged' ELSE 'updated' END"""
    return (
        windowed.filter("tag IS NOT NULL OR stored_rows = 0")
        .withColumn("action", expr(action_sql))
        .selectExpr(
            FACTS.key,
            *FACTS.natural_key,
            *(
                f"if(released IS NULL, {name}, released.{name}) AS {name}"
                for name in FACT_VALUE_COLUMNS
            ),
            "action",
            "if(action = 'updated', score, NULL) AS replaced_score",
            "tag",
        )
    )


def _commit(
    snapshot: Snapshot, retained_files: TableFiles, rows: DataFrame
) -> LoadResult:
    """Write `rows` to the fact table and publish them together with `retained_files`."""
    first_id = _get_next_id(snapshot)
    added_files, rows_written = write_table(snapshot, FACTS, rows, first_id)
    return LoadResult(
        _publish(snapshot, retained_files, added_files, rows_written, {}),
        first_id,
        rows_written,
    )


def _publish(
    snapshot: Snapshot,
    retained_files: TableFiles,
    added_files: TableFiles,
    rows_written: int,
    other_tables: dict[str, TableFiles],
) -> Snapshot:
    """Publish the retained and added fact files along with `other_tables`, if anything changed."""
    log.info("Wrote %d facts", rows_written)
    if rows_written or other_tables or retained_files != snapshot.tables[FACTS.name]:
        return snapshot.publish(
            {**other_tables, FACTS.name: retained_files.amended(added_files)}
        )
    return snapshot


def _get_next_id(snapshot: Snapshot) -> int:
    return snapshot.tables[FACTS.name].next_id or _scan_for_next_id(snapshot)


def _scan_for_next_id(snapshot: Snapshot) -> int:
    """Scan the fact table for the next id, as a fallback when the manifest doesn't record it."""
    return (
        snapshot.read(FACTS.name).selectExpr("greatest(max(fact_id), 0) + 1").first()[0]
    )


def diff_by_measure(existing_facts: DataFrame, facts: DataFrame) -> DataFrame:
    """Count, per measure, the facts a refresh with `facts` would add, remove, revise or not change."""
    # The dates are nullable; wrapping them in a struct makes their comparison null-safe.
    join_keys = ("facility_id", "measure_id", "struct(start_date, end_date) AS dates")
    old = existing_facts.selectExpr(*join_keys, "true AS was", "score AS old_score")
    new = facts.selectExpr(*join_keys, "true AS stays", "score AS new_score")
    return (
        old.join(new, ["facility_id", "measure_id", "dates"], "full")
        .groupBy("measure_id")
        .agg(
            expr("count_if(was IS NULL) AS added"),
            expr("count_if(stays IS NULL) AS removed"),
            expr("count_if(was AND stays AND old_score <=> new_score) AS unchanged"),
            expr("count_if(was AND stays AND NOT old_score <=> new_score) AS revised"),
            expr("nullif(max(abs(new_score - old_score)), 0) AS max_abs_revision"),
        )
    )
