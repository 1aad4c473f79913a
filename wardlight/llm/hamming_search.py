"""Exact nearest neighbour search over binary codes using multi-index hashing.

Each code is split into segments, with one hash table per segment. A code within distance d of the
query is within d / segments on at least one segment, so small-radius probes are enough to find it
(Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014).
The probe radius grows one table at a time, and each step extends the overall search radius by one
bit. A query completes once its k-th nearest candidate is within that radius.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    forall,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    size,
    transform,
    unhex,
    when,
)

from wardlight.llm.arrays import to_byte_buffer, run_offsets, concat_ranges
from wardlight.llm.block_search import (
    BlockSizes,
    SearchResult,
    Items,
    nearest,
    search_in_blocks,
)

_PAIRS_PER_BATCH = 1 << 20


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component (1 if positive), padded to whole bytes.

    Returns null if the vector is null or empty, or has a null or non-finite component.
    """
    bits = array_join(transform(vector, lambda value: (value > 0).cast("int")), "")
    octets = regexp_extract_all(bits, lit(".{1,8}"), 0)
    digits = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & (size(vector) > 0), unhex(array_join(digits, "")))


def find_nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int, block_sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return the `k` nearest codes per query by Hamming distance, or all if there are fewer.

    Both DataFrames need an integer `id` and a binary `code`; other columns are ignored. The result
    has `query_id`, `rank` (1-based), `id` and `distance`. Ties are broken by the smaller id, and
    matches on the query's own id are excluded. Rows with a null id, or a null or empty code, are
    dropped. Rows are deduplicated by id, keeping the smallest code. Codes of different lengths are
    not compared.
    """

    def prepare_items(df: DataFrame) -> DataFrame:
        items = df.selectExpr(
            "bigint(id) AS id", "code AS value", "length(code) AS width"
        )
        return items.filter("id IS NOT NULL AND width > 0")

    search = partial(_search_multi_index, k=k)
    neighbours = search_in_blocks(
        prepare_items(queries),
        prepare_items(codes),
        k,
        _to_byte_matrix,
        search,
        block_sizes,
    )
    return neighbours.withColumn("distance", col("distance").cast("int"))


class MultiIndex:
    """An index with one hash table per segment. Segments are about log2(code count) bits wide."""

    def __init__(self, codes: Items):
        self._codes = codes
        self._bits = 8 * codes.values.shape[1]
        num_segments = math.ceil(self._bits / len(codes.ids).bit_length())
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._tables = []
        for keys, bits in zip(self._keys(codes), self._segments):
            sizes = np.bincount(keys, minlength=1 << len(bits))
            self._tables.append(
                (np.argsort(keys, kind="stable"), run_offsets(sizes), sizes)
            )
        self.verified = 0

    def nearest(self, queries: Items, k: int) -> SearchResult:
        """Return the exact `k` nearest codes per query, using O(queries * codes) memory."""
        keys = self._keys(queries)
        active = np.arange(len(queries.ids))
        seen = queries.ids[:, None] == self._codes.ids
        top_k = (np.empty(0, np.int64),) * 3
        for search_radius in range(self._bits + 1):
            probe_radius, table_index = divmod(search_radius, len(self._tables))
            query, row = self._probe(
                table_index, keys[table_index][active], probe_radius
            )
            query = active[query]
            is_new = ~seen[query, row]
            query, row = query[is_new], row[is_new]
            seen[query, row] = True
            self.verified += len(row)
            byte_distances = np.bitwise_count(
                queries.values[query] ^ self._codes.values[row]
            )
            candidates = query, row, byte_distances.sum(axis=1, dtype=np.int64)
            top_k = nearest(tuple(map(np.concatenate, zip(top_k, candidates))), k)
            # Results within `search_radius` are final, as every unseen code is further away.
            num_confirmed = np.bincount(
                top_k[0][top_k[2] <= search_radius], minlength=len(queries.ids)
            )
            active = np.flatnonzero(num_confirmed < k)
            if not len(active):
                break
        return top_k

    def _keys(self, codes: Items) -> list[np.ndarray]:
        bits = np.unpackbits(codes.values, axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]

    def _probe(
        self, table_index: int, keys: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (key index, row index) pairs whose segments differ in exactly `radius` bits."""
        rows, starts, sizes = self._tables[table_index]
        flip_masks = np.flatnonzero(np.bitwise_count(np.arange(len(sizes))) == radius)
        buckets = keys[:, None] ^ flip_masks
        key_indices = np.repeat(np.arange(len(keys)), sizes[buckets].sum(axis=1))
        return (
            key_indices,
            rows[concat_ranges(starts[buckets].ravel(), sizes[buckets].ravel())],
        )


def _to_byte_matrix(codes: pa.Array) -> np.ndarray:
    return to_byte_buffer(codes)[0].reshape(len(codes), -1)


def _search_multi_index(queries: Items, codes: Items, k: int) -> SearchResult:
    def search_batches(index: MultiIndex, batch_size: int) -> Iterator[SearchResult]:
        for start in range(0, len(queries.ids), batch_size):
            batch = slice(start, start + batch_size)
            query, row, distance = index.nearest(
                Items(queries.ids[batch], queries.values[batch]), k
            )
            yield query + start, row, distance

    results = search_batches(
        MultiIndex(codes), max(_PAIRS_PER_BATCH // len(codes.ids), 1)
    )
    return tuple(map(np.concatenate, zip(*results)))
