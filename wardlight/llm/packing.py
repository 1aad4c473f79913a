"""Bin-packs document pieces into training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A packing is provably optimal for its partition when its sequence count equals the
lower bound. In partitions with an optimality gap, underfilled sequences are shuffled into new
partitions and repacked. A new packing is accepted only if it uses fewer sequences.

Packing needs only each piece's row id and length; token ids are shuffled once, in the final join.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wardlight.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from wardlight.operators.joins import union_all
from wardlight.sources.scratch import stage

_PLACEMENT_SCHEMA = (
    "serial long, length long, sequence_id long, offset long, is_full boolean, "
    "partition long, sequences long, lower_bound long, is_improved boolean"
)
_REPACK_CONDITION = "sequences > lower_bound AND NOT is_full"


@dataclass(frozen=True)
class PackingResult:
    """The packed `pieces` and the optimality `certificates` for each partition in each round.

    Certificates have the columns `exchange` (the round, 0 for the initial packing), `partition`,
    `sequences` and `lower_bound`.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return each `sequence_id` with its concatenated `ids` and its pieces' start `offsets`."""
        sorted_parts = expr("sort_array(collect_list(struct(offset, ids))) AS parts")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_parts)
            .selectExpr(
                "sequence_id",
                "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
                "parts.offset AS offsets",
            )
        )


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 8192, exchanges: int = 3
) -> PackingResult:
    """Assign each row a `sequence_id` and an `offset` so that no sequence exceeds `capacity`.

    The job fails unless every `length` is between 1 and `capacity`. Offsets are contiguous from 0.
    Duplicate rows are placed separately, and rows of equal length are placed in input order. All
    input columns are preserved, except that `sequence_id` and `offset` are overwritten.

    Repacking runs for up to `exchanges` rounds, stopping early when no partition has an optimality
    gap or a round does not reduce the sequence count.
    """
    # Materialise the generated row ids so they stay stable across task retries.
    indexed_pieces = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    # Start with one sequence per piece.
    pending = indexed_pieces.selectExpr(
        "serial",
        "bigint(row.length) AS length",
        "serial AS sequence_id",
        "0L AS offset",
    )

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    finalised = []
    certificates = []
    pending_count = indexed_pieces.count()
    for exchange in range(exchanges + 1):
        num_partitions = max(math.ceil(pending_count / partition_pieces), 1)
        partition_key = pmod(
            xxhash64("sequence_id", lit(exchange)), lit(num_partitions)
        )
        packed = stage(
            pending.withColumn("partition", partition_key)
            .groupBy("partition")
            .applyInArrow(repack, _PLACEMENT_SCHEMA)
        )
        partition_stats = packed.select(
            "partition", "sequences", "lower_bound"
        ).distinct()
        certificates.append(partition_stats.selectExpr(f"{exchange} AS exchange", "*"))
        finalised.append(
            packed.filter(f"NOT ({_REPACK_CONDITION})").select(pending.columns)
        )
        pending = packed.filter(_REPACK_CONDITION).select(pending.columns)
        pending_count, is_improved = packed.selectExpr(
            f"count_if({_REPACK_CONDITION})", "any(is_improved)"
        ).first()
        if not pending_count or not is_improved or num_partitions == 1:
            break

    placements = union_all([*finalised, pending])
    return PackingResult(
        indexed_pieces.join(placements, "serial").select(
            "row.*", "sequence_id", "offset"
        ),
        union_all(certificates),
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences if doing so reduces the sequence count."""
    partition = partition.sort_by("serial")
    row_ids, lengths, sequence_ids, offsets = (
        partition[column].to_numpy()
        for column in ("serial", "length", "sequence_id", "offset")
    )
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    bins = np.unique(sequence_ids, return_inverse=True)[1]
    new_bins, new_offsets = best_fit_decreasing(lengths, capacity)
    if is_improved := new_bins.max() < bins.max():
        bins, offsets = new_bins, new_offsets

    # Use the first piece's row id as the sequence id so that it is globally unique.
    sequence_id_by_bin = np.empty(bins.max() + 1, np.int64)
    sequence_id_by_bin[bins[offsets == 0]] = row_ids[offsets == 0]
    constant_column = partial(np.full, len(row_ids))
    return pa.table(
        {
            "serial": row_ids,
            "length": lengths,
            "sequence_id": sequence_id_by_bin[bins],
            "offset": offsets,
            "is_full": np.bincount(bins, lengths)[bins] == capacity,
            "partition": partition["partition"],
            "sequences": constant_column(len(sequence_id_by_bin)),
            "lower_bound": constant_column(bin_count_lower_bound(lengths, capacity)),
            "is_improved": constant_column(is_improved),
        }
    )
