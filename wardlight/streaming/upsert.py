"""Merge-on-read upserts for the fact table, resolved by precedence regardless of arrival order.

Each batch appends only its own deduplicated rows, so write cost scales with batch size. Readers
deduplicate monthly partitions that have multiple loads, and these are periodically compacted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from wardlight.model.tables import FACTS
from wardlight.operators.dedup import deduplicate_by_key
from wardlight.sources.snapshots import Snapshot

_PARTITION = "start_month"
_PRECEDENCE = "precedence"
# A monthly partition with this many loads is compacted into one on its next write.
_MAX_LOADS_PER_MONTH = 16


def start_month() -> Column:
    """Return a fact's partition value: yyyyMM of its start date, which is part of its key."""
    return expr("date_key div 100")


def merge_facts(
    snapshot: Snapshot,
    batch_id: int,
    rows: DataFrame,
    months: set[int],
    order_by: Sequence[Column],
) -> None:
    """Upsert a batch into the fact table. `rows` must have unique keys and fall within `months`.

    For each key, the first row in ascending `order_by` order takes precedence. Batch n publishes
    version n + 1, so a replayed batch is detected and skipped.
    """
    if snapshot.version > batch_id:
        return
    rows = rows.withColumns({_PRECEDENCE: struct(*order_by), _PARTITION: start_month()})
    existing = snapshot.tables.get(FACTS.name)
    load_counts = existing.partitions if existing else {}
    if months_to_compact := {
        month for month in months if load_counts.get(month, 0) >= _MAX_LOADS_PER_MONTH
    }:
        needs_compaction = col(_PARTITION).isin(months_to_compact)
        combined_df = snapshot.read(FACTS.name, months_to_compact).unionByName(
            rows.filter(needs_compaction)
        )
        rows = rows.filter(~needs_compaction).unionByName(
            _deduplicate_by_precedence(combined_df)
        )
    added = snapshot.write(FACTS.name, rows.hint("rebalance", _PARTITION), _PARTITION)
    snapshot.publish(
        {FACTS.name: existing.amended(added, months_to_compact) if existing else added}
    )


def read_merged_facts(snapshot: Snapshot) -> DataFrame:
    """Read facts, deduplicated by precedence. Single-load partitions are read without a shuffle."""
    facts_df = snapshot.read(FACTS.name)
    load_counts = snapshot.tables[FACTS.name].partitions
    needs_dedup = col(_PARTITION).isin(
        [month for month in load_counts if load_counts[month] > 1]
    )
    merged_df = facts_df.filter(~needs_dedup).union(
        _deduplicate_by_precedence(facts_df.filter(needs_dedup))
    )
    return merged_df.drop(_PARTITION, _PRECEDENCE)


def _deduplicate_by_precedence(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, FACTS.natural_key, [_PRECEDENCE])
