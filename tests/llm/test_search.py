"""Test Hamming and LSH nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_df, with_clashing_columns
from tests.support import assert_matches_sql, sorted_rows, run_sql, table_rows
from wardlight.llm import jobs, jobs_sql
from wardlight.llm.block_search import BlockSizes, Items
from wardlight.llm.collision_search import (
    CollisionIndex,
    LshConfig,
    SortedProjections,
    measure_recall,
    find_nearest_vectors,
)
from wardlight.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code

CODES = "id long, code binary"
VECTORS = "id long, vector array<double>"


def brute_force_search(queries: list[tuple], codes: list[tuple], k: int) -> list[tuple]:
    def hamming_distance(left: bytes, right: bytes) -> int:
        return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()

    result = []
    for query_id, query in queries:
        candidates = sorted(
            (hamming_distance(query, code), n) for n, code in codes if n != query_id
        )
        result += [
            (query_id, rank, n, dist)
            for rank, (dist, n) in enumerate(candidates[:k], 1)
        ]
    return result


@pytest.mark.parametrize("width", [1, 8, 17])
def test_hamming_search_is_exact_across_blocks_with_skewed_codes(spark, width):
    rng = np.random.default_rng(width)
    codes = [(n, rng.bytes(width) if n % 3 else bytes(width)) for n in range(1500)]
    queries = codes[::50]
    df = make_df(spark, CODES, codes)
    result_df = find_nearest_codes(
        df.filter("id % 50 = 0"), df, 7, BlockSizes(rows=150, queries=8)
    )
    assert sorted_rows(result_df) == brute_force_search(queries, codes, 7)


def test_multi_index_finds_exact_neighbours_while_verifying_few_candidates():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2, (4000, 64)).repeat(5, axis=0)
    noise = rng.random(centres.shape) < 0.04
    codes = Items(np.arange(20_000), np.packbits(centres ^ noise, axis=1))
    index = MultiIndex(codes)
    query_idx, row_idx, _ = index.nearest(Items(codes.ids[:50], codes.values[:50]), 4)
    assert (row_idx // 5 == query_idx // 5).all() and len(row_idx) == 200
    assert index.verified < 0.02 * 50 * 20_000


def test_hamming_search_handles_duplicate_and_invalid_codes(spark):
    rows = [
        (1, b"\x00"),
        (2, b"\x03"),
        (2, b"\x03"),
        (3, b"\x07"),
        (3, b"\x01"),
        (4, b"\x00\x00"),
    ]
    rows += [(5, None), (6, b""), (None, b"\x00")]
    df = with_clashing_columns(make_df(spark, CODES, rows))
    result_df = find_nearest_codes(df.filter("id != 3"), df, 5)
    assert sorted_rows(result_df) == [
        (1, 1, 3, 1),
        (1, 2, 2, 2),
        (2, 1, 3, 1),
        (2, 2, 1, 2),
    ]


def test_sign_code_packs_sign_bits_and_is_null_for_invalid_vectors(spark):
    vectors = [
        [1, -1, 0, 2, 0, 0, 0, 3, 4],
        None,
        [],
        [1, None],
        [1, math.nan],
        [-math.inf],
    ]
    df = make_df(spark, VECTORS, list(enumerate(vectors)))
    codes = [code for _, code in sorted_rows(df.select("id", sign_code(col("vector"))))]
    assert codes == [b"\x91\x80", None, None, None, None, None]


@pytest.mark.parametrize(
    ("size", "lines"), [(1, 1), (3, 64), (64, 255), (65, 300), (2000, 64)]
)
@pytest.mark.parametrize("reach", [0, 0.1, 2])
def test_paging_misses_no_collisions_and_overcounts_only_at_window_boundaries(
    size, lines, reach
):
    values = np.random.default_rng(size).random((lines, size)).round(2)
    values += 10 * np.arange(lines)[:, None]
    centres = values[:, :1]
    exact = ((values >= centres - reach) & (values <= centres + reach)).sum(axis=0)
    assert (
        SortedProjections(values, pages=size).collisions(centres.ravel(), reach)
        == exact
    ).all()
    overcount = (
        SortedProjections(values, pages=20).collisions(centres.ravel(), reach) - exact
    )
    assert overcount.min() >= 0 and overcount.sum() <= 2 * lines * (
        math.ceil(size / 20) - 1
    )


def test_collision_index_has_high_recall_while_verifying_few_candidates():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(Items(np.arange(20_000), vectors), LshConfig())
    hits = 0
    for query_id in range(40):
        rows, _ = index.nearest(query_id, vectors[query_id], 5)
        hits += len(
            set(rows) & set(np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6])
        )
    assert hits / 200 >= 0.95
    assert index.verified < 0.3 * 40 * 20_000


def test_vector_search_has_high_recall_across_blocks_with_skewed_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTORS, list(enumerate(vectors.tolist())))
    queries_df = df.filter("id % 50 = 0")
    result_df = find_nearest_vectors(
        queries_df, df, 5, blocks=BlockSizes(rows=300, queries=25)
    )
    assert measure_recall(result_df, queries_df, df, 5) >= 0.95
    assert measure_recall(
        result_df.filter("rank = 1"), queries_df, df, 5
    ) == pytest.approx(0.2)
    assert sorted_rows(result_df.filter("query_id = 0"), "rank", "id") == [
        (n, 3 * n) for n in range(1, 6)
    ]


def test_vector_search_handles_duplicate_extreme_and_invalid_vectors(spark):
    rows = [
        (1, [1, 0]),
        (2, [0, 2]),
        (2, [0, 2]),
        (3, [0, -1e300]),
        (4, [-1e-300, 0]),
        (5, [3, 4]),
    ]
    rows += [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [math.inf, 1]),
    ]
    rows += [(11, []), (12, [1, 0, 0]), (None, [1, 0])]
    df = with_clashing_columns(make_df(spark, VECTORS, rows))
    result_df = find_nearest_vectors(df.filter("id = 1 OR id > 5"), df, 5)
    assert sorted_rows(result_df) == [
        (1, 1, 5, 0.6),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
        (1, 4, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    codes_df = make_df(spark, CODES, [])
    vectors_df = make_df(spark, VECTORS, [])
    assert find_nearest_codes(codes_df, codes_df, 3).count() == 0
    assert find_nearest_vectors(vectors_df, vectors_df, 3).count() == 0


def test_code_neighbours_job_matches_reference_sql(spark, small_folder):
    result_df = jobs.find_code_neighbours(spark, small_folder)
    assert_matches_sql(result_df, small_folder, jobs_sql.NEAREST_SIGN_CODES_SQL)


def test_embedding_neighbours_job_has_high_recall_against_reference_sql(
    spark, small_folder
):
    exact = table_rows(run_sql(small_folder, jobs_sql.NEAREST_EMBEDDINGS_SQL))
    actual = sorted_rows(jobs.find_embedding_neighbours(spark, small_folder))
    scores = {(query, vector): score for query, _, vector, score in actual}
    hits = [
        scores.get((query, vector)) == pytest.approx(s, 1e-12)
        for query, _, vector, s in exact
    ]
    assert len(actual) == len(exact) and np.mean(hits) >= 0.9
