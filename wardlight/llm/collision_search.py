"""Approximate nearest-neighbour search by cosine similarity, using collision-counting LSH.

Unit vectors are projected onto many random lines, with one sorted array per line. A vector collides
with a query on a line if it falls in a window centred on the query's projection. Closer vectors
collide on more lines, and the exact cosine is computed only for those that reach a collision
threshold. Increasing the search radius only widens the windows, so no rehashing is needed
(Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search",
2015).

The sorted arrays are divided into pages, and a window includes every page it overlaps. Its vectors
are the difference of two precomputed prefix bitmaps, so lookup cost is independent of window width.

A search stops once k verified vectors are within its radius. The number of candidates is unbounded.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from wardlight.llm.block_search import (
    BlockSizes,
    SearchResult,
    Items,
    concat_query_results,
    search_in_blocks,
)

_INITIAL_RADIUS = 1 / 16
_LEAST_GROWTH, _MOST_GROWTH = 1.2, 4.0
_PAGES_PER_LINE = 128


@dataclass(frozen=True)
class LshConfig:
    """Random projection settings and the false-negative rate for a vector at the search radius."""

    lines: int = 64
    half_window: float = 1.4
    miss_rate: float = 0.1
    seed: int = 1

    @property
    def threshold(self) -> int:
        """The collision count a vector at the radius reaches with probability 1 - `miss_rate`."""
        normal = NormalDist()
        prob = 2 * normal.cdf(self.half_window) - 1
        stddev = math.sqrt(self.lines * prob * (1 - prob))
        return max(
            math.ceil(self.lines * prob + normal.inv_cdf(self.miss_rate) * stddev), 1
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Return Gaussian projection directions as the columns of a matrix.

        Directions are orthogonalised in blocks to reduce the variance of the collision counts.
        """
        rng = np.random.default_rng(self.seed)
        block_size = min(dimension, self.lines)
        blocks = rng.normal(
            size=(math.ceil(self.lines / block_size), dimension, block_size)
        )
        unit_vectors = np.hstack(np.linalg.qr(blocks).Q)[:, : self.lines]
        return unit_vectors * np.sqrt(rng.chisquare(dimension, self.lines))


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors, or all vectors if there are fewer.

    Both DataFrames need an integer `id` and a `vector`; other columns are ignored. The result has
    `query_id`, `rank` (1-based), `id` and `score`, the exact cosine similarity in double precision.
    Ties go to the smaller id, and a query never matches its own id. Rows with a null id are
    dropped, as are vectors that are null or zero or have a null or non-finite component. Ids are
    deduplicated, keeping the smallest vector. Vectors of different dimensions are not compared.
    """
    search_fn = partial(_search_lsh, k=k, hashing=hashing)
    matches = search_in_blocks(
        _select_valid_vectors(queries),
        _select_valid_vectors(vectors),
        k,
        _to_scaled_matrix,
        search_fn,
        blocks,
    )
    return matches.selectExpr("query_id", "rank", "id", "0 - distance AS score")


def measure_recall(
    matches: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    blocks: BlockSizes = BlockSizes(),
) -> float:
    """Compute recall@k of `find_nearest_vectors` results against a brute-force search."""
    search_fn = partial(_search_brute_force, k=k)
    ground_truth = search_in_blocks(
        _select_valid_vectors(queries),
        _select_valid_vectors(vectors),
        k,
        _to_scaled_matrix,
        search_fn,
        blocks,
    )
    hits = ground_truth.join(
        matches.selectExpr("query_id", "id", "1 AS hit"), ["query_id", "id"], "left"
    )
    return hits.selectExpr("nvl(avg(nvl(hit, 0)), 1)").first()[0]


class SortedProjections:
    """Vector projections, sorted per line and divided into pages.

    Each line's values must all be less than the next line's, so one call can search all lines.
    """

    def __init__(self, projections: np.ndarray, pages: int = _PAGES_PER_LINE):
        n_lines, self._size = projections.shape
        page_size = math.ceil(self._size / pages)
        n_words = math.ceil(self._size / 64)
        rows = np.argsort(projections, axis=1)
        page_starts = np.arange(0, self._size, page_size)
        sorted_values = np.take_along_axis(projections, rows, axis=1)
        self._lowest = sorted_values[:, page_starts].ravel()
        self._highest = np.maximum.reduceat(sorted_values, page_starts, axis=1).ravel()

        page = (
            len(page_starts) * np.arange(n_lines)[:, None]
            + np.arange(self._size) // page_size
        )
        word_indices = (page + 1) * n_words + (rows >> 6)
        bit_masks = 1 << (rows & 63)
        self._before = np.zeros((len(self._lowest) + 1, n_words), "<i8")
        np.add.at(self._before.ravel(), word_indices.ravel(), bit_masks.ravel())
        for previous, current in pairwise(self._before):
            current ^= previous

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, per vector, the lines on which its page is within `half_width` of the centre."""
        start = np.searchsorted(self._highest, centres - half_width)
        end = np.searchsorted(self._lowest, centres + half_width, "right")
        return _count_set_bits(self._before[start] ^ self._before[end])[: self._size]


class CollisionIndex:
    """An LSH index over one shard's vectors, sorted along each projection line."""

    def __init__(self, vectors: Items, hashing: LshConfig):
        self._vectors, self._hashing = vectors, hashing
        self._directions = hashing.directions(vectors.values.shape[1])
        # Offset the sorted arrays along one axis, far enough apart that no window spans two.
        self._reach = 2 * np.linalg.norm(self._directions, axis=0).max() + 1
        self._origins = 2 * self._reach * np.arange(hashing.lines)
        self._lines = SortedProjections(
            np.ascontiguousarray(self._project(vectors.values).T)
        )
        self.verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the approximate `k` nearest vectors."""
        ids = self._vectors.ids
        threshold = self._hashing.threshold
        centres = self._project(query)
        is_unvisited = ids != query_id
        k = min(k, np.count_nonzero(is_unvisited))
        rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        radius = _INITIAL_RADIUS
        while k:
            half_width = min(self._hashing.half_window * radius, self._reach)
            collisions = self._lines.collisions(centres, half_width)
            candidates = np.flatnonzero(is_unvisited & (collisions >= threshold))
            is_unvisited[candidates] = False
            self.verified += len(candidates)
            cosines = np.append(
                cosines,
                _cosine_similarities(
                    self._vectors.values.take(candidates, axis=0), query
                ),
            )
            rows, cosines = _select_top_k(np.append(rows, candidates), cosines, k)

            kth_distance = (
                math.sqrt(max(2 - 2 * cosines[-1], 0)) if len(rows) == k else math.inf
            )
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the window width, so this step rarely overshoots.
            growth = threshold / max(_kth_highest(collisions, k), 1)
            radius = min(
                radius * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH), kth_distance
            )
        return rows, cosines

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
        return vectors @ self._directions / norms + self._origins


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).selectExpr(
        "bigint(id) AS id", "vector AS value", "size(vector) AS width"
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling prevents overflow and preserves cosine similarities.
    """
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute cosines row by row, so identical vectors tie exactly regardless of position."""
    norms = np.sqrt(
        np.einsum("ij,ij->i", vectors, vectors) * np.einsum("j,j", query, query)
    )
    return np.einsum("ij,j->i", vectors, query) / norms


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Count the rows that have each bit set (positional popcount).

    Rows are summed pairwise by a bit-sliced adder, with one bitmap per binary digit of the sums.
    """
    count_type = np.min_scalar_type(len(bitmaps))
    if padding := (1 << (len(bitmaps) - 1).bit_length()) - len(bitmaps):
        bitmaps = np.pad(bitmaps, [(0, padding), (0, 0)])
    digits = [bitmaps]
    while half := len(digits[0]) // 2:
        (left, right), *higher_digits = (
            (digit[:half], digit[half:]) for digit in digits
        )
        digits, carry = [left ^ right], left & right
        for left, right in higher_digits:
            partial_sum = left ^ right
            digits.append(partial_sum ^ carry)
            carry = (left & right) | (partial_sum & carry)
        digits.append(carry)
    bits = np.unpackbits(
        np.concatenate(digits).view(np.uint8), axis=1, bitorder="little"
    )
    weights = 1 << np.arange(len(digits), dtype=count_type)
    return (bits * weights[:, None]).sum(axis=0, dtype=count_type)


def _kth_highest(counts: np.ndarray, k: int) -> int:
    """Return the k-th highest count.

    Intended for small counts with many ties, on which general selection algorithms are slow.
    """
    return next(
        n for n in range(counts.max(), -1, -1) if np.count_nonzero(counts >= n) >= k
    )


def _select_top_k(
    rows: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
        rows = rows[meets_cutoff]
        cosines = cosines[meets_cutoff]
    order = np.lexsort((rows, -cosines))[:k]
    return rows[order], cosines[order]


def _search_lsh(
    queries: Items, vectors: Items, k: int, hashing: LshConfig
) -> SearchResult:
    index = CollisionIndex(vectors, hashing)
    results = [index.nearest(*query, k) for query in zip(queries.ids, queries.values)]
    query, row, cosine = concat_query_results(results)
    return query, row, -cosine


def _search_brute_force(queries: Items, vectors: Items, k: int) -> SearchResult:
    results = []
    for query_id, query in zip(queries.ids, queries.values):
        candidates = np.flatnonzero(vectors.ids != query_id)
        results.append(
            _select_top_k(
                candidates, _cosine_similarities(vectors.values, query)[candidates], k
            )
        )
    query, row, cosine = concat_query_results(results)
    return query, row, -cosine
