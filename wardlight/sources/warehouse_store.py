"""Store the warehouse as Parquet snapshots, using partitioning and sorting in place of indexes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from wardlight.model.tables import DIMENSIONS, FACTS, HOSPITALS, Table
from wardlight.model.warehouse import Warehouse
from wardlight.session import run_concurrently, sized_for
from wardlight.sources.snapshots import Snapshot, TableFiles

log = logging.getLogger(__name__)

FACTS_PER_FILE_SETTING = "spark.wardlight.factsPerFile"
_DEFAULT_FACTS_PER_FILE = 1 << 22
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33

# Each sort order ends in a unique key, so a skewed period, facility or state spans many files.
_FILE_SORT_COLUMNS = {
    FACTS: ("date_key", *FACTS.natural_key),
    HOSPITALS: ("state", "type", "ownership", "overall_rating", "facility_id"),
}


def write_table(
    snapshot: Snapshot, table: Table, rows: DataFrame, first_id: int = 1
) -> tuple[TableFiles, int]:
    """Write a table without publishing it, and return its files and row count.

    Facts are partitioned by period and sorted by facility and measure; hospitals are sorted by
    state. Filters on those columns can then prune partitions and skip row groups. Each fact file
    covers a bounded range of one period's facilities, which limits what a correction must rewrite.

    Facts without an ID get a unique, non-consecutive one of at least `first_id`. IDs derive from
    the row's position in the total sort order, so they need no extra pass and are deterministic
    across task retries.
    """
    if table not in _FILE_SORT_COLUMNS:
        return _write_dimension(snapshot, table, rows)
    with sized_for(snapshot.spark, rows.count()) as num_partitions:
        rows = range_partition(rows, _FILE_SORT_COLUMNS[table], num_partitions)
        if table is FACTS:
            return write_range_partitioned_facts(snapshot, rows, first_id)
        return _write_dimension(snapshot, table, rows)


def range_partition(
    rows: DataFrame, columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition by `columns`. Spark picks the count if `num_partitions` is at most 1."""
    return (
        rows.repartitionByRange(num_partitions, *columns)
        if num_partitions > 1
        else rows.repartitionByRange(*columns)
    )


def _write_dimension(
    snapshot: Snapshot, table: Table, rows: DataFrame
) -> tuple[TableFiles, int]:
    observation = Observation()
    rows = rows.observe(observation, count("*").alias("rows"))
    rows = rows.sortWithinPartitions(*_FILE_SORT_COLUMNS.get(table, [table.key]))
    return (
        snapshot.write(table.name, rows.select(*table.columns)),
        observation.get["rows"],
    )


def write_range_partitioned_facts(
    snapshot: Snapshot,
    rows: DataFrame,
    first_id: int,
    extra_columns: Sequence[str] = (),
) -> tuple[TableFiles, int]:
    """Like `write_table`, but skips the shuffle for facts already range-partitioned by sort key.

    `extra_columns` are also written, but are only visible to readers that request them.
    """
    existing_id = (
        col(FACTS.key) if FACTS.key in rows.columns else lit(None).cast("bigint")
    )
    # Metrics are observed before the sort, when new IDs are unknown, so use a per-partition bound.
    id_upper_bound = (
        shiftleft(spark_partition_id().cast("bigint") + 1, _ROW_BITS) + first_id
    )
    next_id = F.max(coalesce(existing_id + 1, id_upper_bound))
    observation = Observation()
    facts_df = (
        rows.observe(observation, count("*").alias("rows"), next_id.alias("next_id"))
        .sortWithinPartitions(*_FILE_SORT_COLUMNS[FACTS])
        .withColumn(
            FACTS.key, coalesce(existing_id, monotonically_increasing_id() + first_id)
        )
        .select(*FACTS.columns, *extra_columns)
    )
    rows_per_file = snapshot.spark.conf.get(
        FACTS_PER_FILE_SETTING, str(_DEFAULT_FACTS_PER_FILE)
    )
    files = snapshot.write(FACTS.name, facts_df, "date_key", int(rows_per_file))
    return (
        replace(files, next_id=max(observation.get["next_id"] or 0, first_id)),
        observation.get["rows"],
    )


def publish_tables(
    spark: SparkSession, root: str, tables: dict[Table, DataFrame]
) -> Snapshot:
    """Atomically replace the given tables under `root`, leaving the others unchanged."""
    snapshot = Snapshot.latest(spark, root)
    writes = [
        partial(write_table, snapshot, table, rows) for table, rows in tables.items()
    ]
    results = run_concurrently(spark, *writes)
    return snapshot.publish(
        {table.name: files for table, (files, _) in zip(tables, results)}
    )


def publish_warehouse(
    warehouse: Warehouse,
    root: str,
    on_written: Callable[[Table], None] = lambda table: None,
) -> dict[str, int]:
    """Replace all five tables, writing dimensions before facts, and return their row counts.

    Readers see the previous version until the new one is fully written. `on_written` is called for
    each table in load order; if it raises, nothing is published.
    """
    snapshot = Snapshot.latest(warehouse.spark, root)
    files, counts = {}, {}
    for tables in (DIMENSIONS, (FACTS,)):
        writes = [
            partial(write_table, snapshot, table, warehouse[table]) for table in tables
        ]
        for table, result in zip(tables, run_concurrently(warehouse.spark, *writes)):
            files[table.name], counts[table.name] = result
            log.info("Wrote %s: %d rows", table.name, counts[table.name])
            on_written(table)
    log.info("Published version %d of %s", snapshot.publish(files).version, root)
    return counts


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read the five warehouse tables from the latest published snapshot under `root`."""
    snapshot = Snapshot.latest(spark, root)
    return Warehouse.of(lambda table: snapshot.read(table.name))
