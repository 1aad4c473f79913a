"""Test SimHash fingerprints and near-duplicate grouping against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import edge_case_texts, make_documents, make_df, random_text
from tests.support import sorted_rows
from wardlight.llm import jobs
from wardlight.llm.gray_index import GrayIndex, link_fingerprints, with_gray_rank
from wardlight.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from wardlight.operators.components import connected_components

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_dist: int = 4) -> list[set[int]]:
    groups = []
    for fp in set(fingerprints):
        linked = [
            g
            for g in groups
            if any(((fp ^ x) & ALL_BITS).bit_count() <= max_dist for x in g)
        ]
        groups = [group for group in groups if group not in linked] + [
            {fp}.union(*linked)
        ]
    return groups


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate unique fingerprints, about a third each in one cluster, in chains and at random."""
    rng, fingerprints = random.Random(3), []
    for i in range(count):
        base = [12345 << 45, fingerprints[-3] if i > 3 else 0, rng.getrandbits(64)][
            i % 3
        ]
        flipped_bits = rng.sample(range(64 if i % 3 else 24), rng.randint(2, 5))
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b c",
        "A  b\tc d",
        "a a a a a b",
        random_text(1, 20_000),
    ]
    texts += edge_case_texts(100)
    result_df = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", fingerprint("text")
    )
    assert [fp & ALL_BITS for _, fp in sorted_rows(result_df)] == [
        *map(plain_fingerprint, texts)
    ]


def test_gray_rank_inverts_gray_code(spark):
    ranks = np.array([0, 1, 2, 3, 77, 1 << 40, (1 << 63) + 5], np.uint64)
    codes = [(code,) for code in (ranks ^ ranks >> 1).view(np.int64).tolist()]
    actual = with_gray_rank(make_df(spark, "fingerprint long", codes)).collect()
    assert [row.gray_rank & ALL_BITS for row in actual] == ranks.tolist()


def test_gray_index_finds_all_close_pairs_and_prunes_most_comparisons():
    fingerprints = rank = clustered_fingerprints(3000)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ rank >> shift
    fingerprints = fingerprints[np.argsort(rank)]
    index = GrayIndex(fingerprints, np.zeros(len(fingerprints), int))
    actual = [pair for batch in index.close_pairs(2) for pair in zip(*batch)]
    is_close = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, 1)
    assert sorted(actual) == list(zip(*np.nonzero(is_close)))
    assert index.comparisons < 0.4 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize("group_size", [2048, 32])
def test_splitting_oversized_groups_preserves_connected_components(spark, group_size):
    fingerprints = clustered_fingerprints(450).view(np.int64).tolist()
    df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    components_df = connected_components(link_fingerprints(df, 4, group_size))
    expected = [
        (x, min(group))
        for group in reference_components(fingerprints)
        for x in group - {min(group)}
    ]
    assert sorted_rows(components_df) == sorted(expected)


@pytest.fixture(scope="module")
def odd_documents(spark):
    original = random_text("original", 2000)
    rows = [(5, original), (3, original + " end"), (None, original.replace("a", "A"))]
    rows += [
        (7, "alone"),
        (7, "alone"),
        (7, "another text"),
        (9, None),
        (8, ""),
        (None, "no id"),
    ]
    return make_documents(
        spark, rows + [(100 + n, "a very common text") for n in range(300)]
    )


def test_grouping_handles_nulls_duplicate_ids_and_skew(odd_documents):
    actual = sorted_rows(group_near_duplicates(odd_documents), "doc_id", "component_id")
    expected = [
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert actual == expected + [(100 + n, 100) for n in range(300)]


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert sorted_rows(deduped_df, "doc_id", "serial") == [
        (n, "extra") for n in (None, 3, 7, 7, 8, 100)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


def test_grouping_job_matches_all_pairs_comparison(spark, small_folder):
    texts = sorted_rows(
        jobs.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = reference_components(list(fingerprints.values()))
    groups = [
        [n for n in fingerprints if fingerprints[n] in component]
        for component in components
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", min(group)) for group in groups for n in group
    ]
    assert sorted_rows(jobs.group_similar_documents(spark, small_folder)) == sorted(
        expected
    )
