"""Test prefix BPE against tiktoken, and incremental edits against full re-encoding."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.support import edge_case_texts, make_documents, make_df, random_text
from tests.support import sorted_rows
from wardlight.llm import bpe, jobs
from wardlight.llm.prefix_encoder import MergeVocabulary, PrefixEncoder
from wardlight.llm.segments import SPLIT_PATTERN

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> MergeVocabulary:
    return MergeVocabulary.from_tiktoken(
        jobs.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **settings).encode_ordinary


def test_prefix_table_encodes_every_prefix(vocabulary, by_merging):
    encoder = PrefixEncoder(vocabulary)
    for word in ("internationalisation", "a" * 40, "hahahahahah", "=" * 70, "0" * 33):
        table = encoder.table(word)
        for end in range(len(word) + 1):
            assert encoder.ids(table[:end]) == by_merging(word[:end])


def test_incremental_edit_matches_full_reencoding(vocabulary, by_merging):
    encoder = PrefixEncoder(vocabulary)
    rng = random.Random(0)
    for text, replacement in zip(edge_case_texts(2000), edge_case_texts(2000, seed=1)):
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        replacement = replacement[: rng.randrange(4)]
        table = encoder.edit(text, encoder.table(text), start, end, replacement)
        assert table == encoder.table(text[:start] + replacement + text[end:])
        assert encoder.ids(table) == by_merging(text[:start] + replacement + text[end:])


def test_edit_preserves_entries_of_unaffected_words(vocabulary):
    encoder = PrefixEncoder(vocabulary)
    text = "first middle last"
    sentinel_table = [-1] * 5 + encoder.table(" middle") + [-2] * 5
    assert (
        encoder.edit(text, sentinel_table, 9, 11, "g")
        == [-1] * 5 + encoder.table(" midge") + [-2] * 5
    )


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        MergeVocabulary.from_tokens([*SINGLE_BYTES, b"abc", b"ab"])


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, by_merging):
    texts = [
        None,
        "",
        "ab" * 3000,
        " " * 5000,
        random_text(1, 30_000) * 13,
        *edge_case_texts(1000),
    ]
    rows = sorted([*enumerate(texts), (2, texts[2])], key=lambda row: row[0])
    encoded_df = make_documents(spark, rows).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    actual = (
        encoded_df.withColumn("back", bpe.decode("ids", vocabulary))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == [by_merging(text or "") for _, text in rows]
    assert actual["back"].to_pylist() == [(text or "").encode() for _, text in rows]


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    rows = list(enumerate([None, [], [0, 1], [0, -1], [50256], [10**9], [None]]))
    df = make_df(spark, "n int, ids array<int>", rows)
    actual = [
        text for _, text in sorted_rows(df.select("n", bpe.decode("ids", vocabulary)))
    ]
    assert actual == [b"", b"", b'!"', None, None, None, None]


def test_append_and_edit_update_text_and_token_ids(spark, vocabulary, by_merging):
    rows = [
        (1, "hello wor", "ld", 0, 1, "J", "Jello world"),
        (2, None, "né", 1, None, "aïv", "naïvé"),
        (3, "it", "'s", -5, 99, None, ""),
        (4, "a ", None, None, 0, " b", "a  b"),
    ]
    schema = "n int, text string, more string, start int, end int, insert string, expected string"
    appended_state = bpe.append(col("state"), "more", vocabulary)
    edited_df = (
        make_df(spark, schema, rows)
        .coalesce(1)
        .withColumn("state", bpe.to_editable_text("text", vocabulary))
        .withColumn("state", appended_state)
        .withColumn(
            "state", bpe.edit(col("state"), "start", "end", "insert", vocabulary)
        )
    )
    expected = [(row_id, text, by_merging(text)) for row_id, *_, text in rows]
    assert sorted_rows(edited_df, "n", "state.text", "state.ids") == expected


def test_encoding_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        make_documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []
    )


def test_audit_job_digests_match_tiktoken(spark, small_folder, by_merging):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = sorted_rows(
        jobs.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    encoded = [(doc_id, text, by_merging(text)) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted_rows(jobs.audit_token_round_trip(spark, small_folder)) == expected
