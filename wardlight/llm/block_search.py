"""Nearest-neighbour search of a set of queries against all rows, in blocks of bounded size.

Rows are hash-partitioned into shards and queries into blocks. Each task indexes one shard and
searches it for one query block, then the top results are merged across shards. Sharding is by id,
so even a value shared by a third of the rows does not cause skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from wardlight.llm.arrays import run_offsets, run_ids, positions_in_runs, concat_ranges

_MAX_TASKS = 1 << 16

SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Items:
    """Ids in ascending order and a matrix of their values, with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    def without_surplus_copies(self, max_copies: int) -> "Items":
        """Keep the `max_copies` smallest ids per distinct value; the rest cannot win a tie."""
        row_bytes = (
            np.ascontiguousarray(self.values).view(f"V{self.values[0].nbytes}").ravel()
        )
        _, group_ids, counts = np.unique(
            row_bytes, return_inverse=True, return_counts=True
        )
        first_copies = concat_ranges(
            run_offsets(counts)[:-1], np.minimum(counts, max_copies)
        )
        keep_indices = np.sort(np.argsort(group_ids, kind="stable")[first_copies])
        return Items(self.ids[keep_indices], self.values[keep_indices])


@dataclass(frozen=True)
class BlockSizes:
    """Approximate maximum rows and queries per task. Neither affects exact search results."""

    rows: int = 1 << 16
    queries: int = 1 << 14


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    to_matrix: Callable[[pa.Array], np.ndarray],
    search_fn: Callable[[Items, Items], SearchResult],
    block_sizes: BlockSizes,
) -> DataFrame:
    """Return each query's `k` nearest rows as (`query_id`, `rank`, `id`, `distance`).

    Both DataFrames need a non-null `id`, a `value` and its `width`; only values of equal width are
    compared. Ids are deduplicated, keeping the smallest value. Ties go to the smaller id.
    `search_fn` takes a task's queries and rows and returns query indices, row indices and
    distances. It must include at least each query's `k` nearest rows and exclude self-matches.
    """
    spark = rows.sparkSession
    n_shards = max(
        math.ceil(rows.count() / block_sizes.rows),
        spark.sparkContext.defaultParallelism,
    )
    n_blocks = max(math.ceil(queries.count() / block_sizes.queries), 1)

    def replicate(
        df: DataFrame, bucket: Column, n_replicas: int, cell_expr: str
    ) -> DataFrame:
        deduped_df = df.groupBy("id").agg(F.min(struct("value", "width")).alias("item"))
        replica = explode(sequence(lit(0), lit(n_replicas - 1)))
        exploded_df = deduped_df.select(
            "id", "item.*", bucket.alias("own"), replica.alias("other")
        )
        return exploded_df.selectExpr("id", "value", "width", f"{cell_expr} AS cell")

    queries_df = replicate(
        queries, _hash_bucket(n_blocks), n_shards, f"own * {n_shards}L + other"
    )
    rows_df = replicate(
        rows, _hash_bucket(n_shards), n_blocks, f"other * {n_shards}L + own"
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"]
        queries_and_rows = cell.filter(is_query), cell.filter(pc.invert(is_query))
        return _search_block_pair(k, to_matrix, search_fn, *queries_and_rows)

    # A cell (one query block and one shard) is small but compute-heavy, so assign cells to tasks
    # round-robin. Hash partitioning would put several on one task, and Spark would coalesce the
    # partitions based on their size.
    n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
    matches = (
        queries_df.withColumn("is_query", lit(True))
        .unionByName(rows_df.withColumn("is_query", lit(False)))
        .withColumn("task", expr(f"int(cell % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "cell", "width")
        .applyInArrow(search_cell, "query_id long, id long, distance double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return matches.select("query_id", rank.alias("rank"), "id", "distance").filter(
        col("rank") <= k
    )


def nearest(candidates: SearchResult, k: int) -> SearchResult:
    """Return the `k` nearest candidates per query, sorted by query, distance and row."""
    query_indices, row_indices, distances = candidates
    order = np.lexsort((row_indices, distances, query_indices))
    order = order[positions_in_runs(query_indices[order]) < k]
    return query_indices[order], row_indices[order], distances[order]


def concat_query_results(results: list[tuple[np.ndarray, np.ndarray]]) -> SearchResult:
    """Concatenate per-query (rows, distances) pairs, given in query order, into one result."""
    rows, distances = zip(*results)
    return (
        run_ids([len(hits) for hits in rows]),
        np.concatenate(rows),
        np.concatenate(distances),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _search_block_pair(
    k: int,
    to_matrix: Callable[[pa.Array], np.ndarray],
    search_fn: Callable[[Items, Items], SearchResult],
    queries: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
    )
    if not len(queries) or not len(rows):
        return schema.empty_table()
    query_block, shard = (
        Items(table["id"].to_numpy(), to_matrix(table["value"].combine_chunks()))
        for table in (queries.sort_by("id"), rows.sort_by("id"))
    )
    # Keep k + 1 duplicates, because one of them may be the query itself.
    shard = shard.without_surplus_copies(k + 1)
    query, row, distance = nearest(search_fn(query_block, shard), k)
    return pa.table(
        [query_block.ids[query], shard.ids[row], distance.astype(float)], schema=schema
    )
