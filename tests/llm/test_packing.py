"""Test sequence packing: chunks against the reference tokenizer, and bounds against brute force."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_texts,
    make_documents,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import sorted_rows
from wardlight.llm import jobs
from wardlight.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from wardlight.llm.packing import pack
from wardlight.llm.pieces import chunk_documents


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    size, *rest = sizes
    placements = [
        (*loads[:i], load + size, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    candidates = [
        (*loads, size),
        *(placement for placement in placements if max(placement) <= capacity),
    ]
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_valid_sequences(packed_df: DataFrame, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total <= capacity
    return len(sequences)


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, tight_count = random.Random(0), 0
    for _ in range(300):
        capacity = rng.choice([7, 12, 25])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = bin_count_lower_bound(np.array(sizes), capacity)
        optimum = optimal_bin_count(sizes, capacity)
        assert (
            bound
            <= optimum
            <= best_fit_decreasing(np.array(sizes), capacity)[0].max() + 1
        )
        tight_count += bound == optimum
    assert tight_count >= 295


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.full(100, 35), 100) == 50


def test_chunk_token_ids_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        "x" * 3000,
        random_text(1, 20_000),
        *edge_case_texts(400),
    ]
    rows = [*enumerate(texts), (2, texts[2])]
    chunks_df = chunk_documents(
        make_documents(spark, rows),
        jobs.resolve_tokenizer_path("byte_bpe_50k.json"),
        16,
        0,
    )
    assert sorted_rows(chunks_df) == sorted(reference_pieces(rows, 16))


def test_rejects_tokenizer_without_per_word_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            make_documents(spark, []),
            jobs.resolve_tokenizer_path("word_bpe_49k.json"),
            16,
            0,
        )


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(15, 70)) for i in range(3000)]
    chunks_df = with_clashing_columns(make_df(spark, "doc_id long, length int", rows))
    baseline, exchanged = (
        pack(chunks_df, 100, partition_pieces=300, exchanges=n) for n in (0, 2)
    )

    baseline_stats = sorted_rows(baseline.certificates, "sequences", "lower_bound")
    assert (
        all(count >= bound for count, bound in baseline_stats)
        and len(baseline_stats) == 10
    )
    assert count_valid_sequences(baseline.pieces, 100) == sum(
        count for count, _ in baseline_stats
    )
    assert count_valid_sequences(exchanged.pieces, 100) < sum(
        count for count, _ in baseline_stats
    )
    assert sorted_rows(exchanged.pieces, *chunks_df.columns) == sorted_rows(chunks_df)


def test_duplicate_rows_are_distributed_and_reach_lower_bound_without_exchange(spark):
    packing = pack(
        make_df(spark, "doc_id long, length long", [(None, 4)] * 900), 10, 100
    )
    assert (
        packing.certificates.filter("exchange = 0 AND sequences = lower_bound").count()
        == 9
    )
    assert packing.certificates.count() == 9
    assert 450 <= count_valid_sequences(packing.pieces, 10) <= 454


def test_sequences_concatenate_chunks_in_offset_order(spark):
    rows = [(1, b"1111", 99), (3, b"333333333333", 99), (2, b"22222222", 99)]
    packing = pack(make_df(spark, "length long, ids binary, offset long", rows), 4)
    actual = sorted_rows(packing.sequences(), "ids", "offsets")
    assert actual == [(b"22222222", [0]), (b"3333333333331111", [0, 3])]


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(make_df(spark, "length long", [(11,)]), 10)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack(jobs.build_document_chunks(make_documents(spark, [])), 2048).pieces.count()
        == 0
    )


def test_packing_job_packs_all_chunks_near_optimally(spark, small_folder):
    docs = sorted_rows(
        jobs.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in reference_pieces(docs, 2048)
    ]
    plan_df = jobs.build_packing_plan(spark, small_folder)
    assert (
        sorted_rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    bound = bin_count_lower_bound(np.array([chunk[3] for chunk in expected]), 2048)
    assert count_valid_sequences(plan_df, 2048) <= bound + 1
