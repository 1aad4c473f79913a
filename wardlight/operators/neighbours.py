"""An exact nearest-neighbour self-join for low-dimensional points.

A k-d tree partitions the points into equal-sized leaves, each forming one Spark group. The first
pass finds neighbours within each point's own leaf, which bounds the search radius. The second pass
searches only the leaves within that radius. If the capped sample yields too few leaves for the
data, each leaf is hashed into tiles to keep group sizes bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, collect_list, sort_array, struct

from wardlight.operators.dedup import top_n_per_group
from wardlight.operators.kdtree import (
    KdTree,
    find_leaf,
    find_leaves_within_radius,
    build_kd_tree,
    nearest,
)
from wardlight.sources.scratch import checkpoint_with_metrics

# The sample only sets the leaf boundaries. It affects load balancing, never the result.
_SAMPLES_PER_LEAF = 32
_MAX_SAMPLES = 1 << 21


def find_nearest_neighbours(
    points: DataFrame, count: int, leaf_size: int = 2048
) -> DataFrame:
    """Find each `id`'s `count` nearest neighbours by `point`, or all others if there are fewer.

    Returns `id`, `rank`, `neighbour` and the Euclidean `distance`. Ties go to the smaller id.
    """
    # Among ids with identical coordinates, only the first few can be neighbours, and one query for
    # the first id covers them all. Fetch one extra result, as the query also matches itself.
    k = count + 1
    reference_df, metrics = checkpoint_with_metrics(
        top_n_per_group(points.select("id", "point"), ["point"], ["id"], k, "copy"),
        rows=F.count("*"),
    )
    tree = _build_tree_from_sample(reference_df, metrics["rows"], leaf_size)
    num_tiles = max((metrics["rows"] >> tree.depth) // leaf_size, 1)
    candidates_df = _find_candidate_neighbours(reference_df, tree, num_tiles, k)
    top_k_df = (
        top_n_per_group(candidates_df, ["id"], ["distance", "neighbour"], k)
        .groupBy("id")
        .agg(
            any_value("point").alias("point"),
            sort_array(collect_list(struct("distance", "neighbour"))).alias(
                "shortlist"
            ),
        )
    )
    neighbours_sql = (
        f"slice(filter(shortlist, entry -> entry.neighbour <> id), 1, {count})"
    )
    return (
        points.join(top_k_df.drop("id"), "point")
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (index, entry)")
        .selectExpr("id", "index + 1 AS rank", "entry.neighbour", "entry.distance")
    )


def _build_tree_from_sample(
    reference_df: DataFrame, rows: int, leaf_size: int
) -> KdTree:
    fraction = min(1.0, _SAMPLES_PER_LEAF / leaf_size, _MAX_SAMPLES / max(rows, 1))
    sample = reference_df.select("point").sample(fraction, seed=0).toArrow()
    return build_kd_tree(
        _to_coordinate_matrix(sample), min(_SAMPLES_PER_LEAF, leaf_size)
    )


def _to_coordinate_matrix(rows: pa.Table) -> np.ndarray:
    flat = rows["point"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(rows), -1 if len(rows) else 0)


def _find_candidate_neighbours(
    reference_df: DataFrame, tree: KdTree, num_tiles: int, k: int
) -> DataFrame:
    """Return a superset of the `k` nearest neighbours for the first id at each distinct point."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "box", pa.array(find_leaf(tree, _to_coordinate_matrix(pa.table(batch))))
            )

    def route_queries(references: pa.Table) -> pa.Table:
        queries = references.filter(references["copy"].to_numpy() == 1).select(
            ["id", "point"]
        )
        coords = _to_coordinate_matrix(queries)
        unbounded = np.full(len(queries), np.inf)
        radius = unbounded
        if len(references) >= k:
            query_idx, _, distances = nearest(
                coords, unbounded, _to_coordinate_matrix(references), k
            )
            radius = np.zeros(len(queries))
            np.maximum.at(radius, query_idx, distances)
        query_idx, leaves = find_leaves_within_radius(tree, coords, radius)
        routed_queries = queries.take(query_idx).append_column(
            "radius", pa.array(radius[query_idx])
        )
        return routed_queries.append_column("box", pa.array(leaves))

    def search_tile(queries: pa.Table, references: pa.Table) -> pa.Table:
        query_idx = np.empty(0, dtype=int)
        reference_idx = np.empty(0, dtype=int)
        distances = np.empty(0)
        if len(queries) and len(references):
            coords = _to_coordinate_matrix(queries)
            radius = queries["radius"].to_numpy()
            query_idx, reference_idx, distances = nearest(
                coords, radius, _to_coordinate_matrix(references), k
            )
        matches = queries.select(["id", "point"]).take(query_idx)
        matches = matches.append_column(
            "neighbour", references["id"].take(reference_idx)
        )
        return matches.append_column("distance", pa.array(distances))

    point_schema = "id string, point array<double>"
    assigned_df = reference_df.mapInArrow(
        assign_leaves, f"{point_schema}, copy int, box long"
    )
    tile_sql = f"pmod(xxhash64(id), {num_tiles})"
    all_tiles_sql = f"explode(sequence(0L, {num_tiles - 1}))"
    assigned_df = assigned_df.selectExpr("*", f"{tile_sql} AS tile")
    tile_groups = assigned_df.groupBy("box", "tile")
    queries_df = tile_groups.applyInArrow(
        route_queries, f"{point_schema}, radius double, box long"
    )
    cogroup_keys = ("box", "tile", "visiting_tile")
    return (
        queries_df.selectExpr(
            "*", f"{all_tiles_sql} AS tile", f"{tile_sql} AS visiting_tile"
        )
        .groupBy(*cogroup_keys)
        .cogroup(
            assigned_df.selectExpr("*", f"{all_tiles_sql} AS visiting_tile").groupBy(
                *cogroup_keys
            )
        )
        .applyInArrow(search_tile, f"{point_schema}, neighbour string, distance double")
    )
