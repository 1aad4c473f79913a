"""Connected components for graphs of any diameter.

This is the large-star, small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), with the small-star step extended to process a whole chunk of edges at once. The
number of iterations is logarithmic in the longest path length, and the edge count never grows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlight.operators.joins import salted_join
from wardlight.sources.scratch import stage

_EDGES_PER_CHUNK = 1 << 20


def connected_components(
    edges: DataFrame, edges_at_once: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no output row. Each task holds about `edges_at_once` edges in memory.
    """
    contract = partial(_contract_edges, edges_at_once=edges_at_once)
    current_edges = edges.toDF("node", "root")
    # Contract before shuffling, so that even a high-degree node has at most one edge per chunk.
    current_edges = current_edges.mapInArrow(contract, current_edges.schema)
    while True:
        sorted_edges = current_edges.repartition("node").sortWithinPartitions("node")
        current_edges = stage(sorted_edges.mapInArrow(contract, current_edges.schema))
        if _has_converged(current_edges):
            return current_edges
        current_edges = _compress_paths(current_edges)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into `roots` and return the smallest index in each node's component."""
    left, right = roots[left], roots[right]
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, root, 0) AS (id, is_child)"
    ).groupBy("id")
    degrees = endpoints.agg(expr("sum(is_child) AS roots"), expr("count(*) AS edges"))
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
    return salted_join(edges, grandparents, "root", "left").selectExpr(
        "node", "nvl(grandparent, root) AS root"
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk to one edge per node, pointing to its smallest reachable node."""
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= edges_at_once:
            star_edges = _build_star_edges(buffer)
            # The last node's edges may continue in the next chunk, so carry its new edge over.
            is_carryover = pc.equal(star_edges["node"], buffer[-1]["node"][-1])
            yield star_edges.filter(pc.invert(is_carryover))
            buffer = [star_edges.filter(is_carryover)]
        buffer.append(batch)
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    roots = merge_roots(np.arange(len(nodes)), left, right)
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(roots[children])], schema=edges.schema
    )
