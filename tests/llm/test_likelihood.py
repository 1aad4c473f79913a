"""Test lattice likelihoods against brute force, and word counts against hand-computed values."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_matches_sql, sorted_rows
from wardlight.llm import jobs, jobs_sql
from wardlight.llm.lattice import END, PieceModel, WordScorer
from wardlight.llm.likelihood import score_documents

SCHEMA = "doc_id long, text string, held_out boolean"
PIECES = {
    b" ": -2,
    b"a": -1,
    b"b": -2,
    b"ab": -2.5,
    b" a": -1.5,
    b"aba": -3,
    "é".encode(): -4,
}
MODEL = PieceModel.from_scores(PIECES | {b"z": -9}, end=-3)
WORDS = ["a", "ababa", "bbaéab", "zq", "éé"]


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(MODEL.pieces):
        if piece and word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def probability(text: str) -> float:
    return sum(
        math.exp(MODEL.log_probs[path].sum()) for path in segmentations(text.encode())
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [math.log(probability(f" {word}")) for word in WORDS]
    assert WordScorer(MODEL).log_probs(pa.array(WORDS)) == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior():
    counts = np.array([3, 1, 2, 5, 7])
    expected = np.zeros(len(MODEL.pieces))
    for word, count in zip(WORDS, counts):
        for path in segmentations(f" {word}".encode()):
            posterior = math.exp(MODEL.log_probs[path].sum()) / probability(f" {word}")
            np.add.at(expected, path, count * posterior)
    assert WordScorer(MODEL).expected_uses(pa.array(WORDS), counts) == pytest.approx(
        expected
    )


def test_long_word_does_not_underflow():
    (score,) = WordScorer(MODEL).log_probs(pa.array(["z" * 20_000]))
    assert score == pytest.approx(
        math.log(probability(" ")) + 20_000 * math.log(probability("z"))
    )


def test_long_word_without_split_points_does_not_underflow():
    model = PieceModel.from_scores({b"a": -1, b"aa": -2}, end=-3)
    logp_space, logp_a, logp_aa = (
        model.log_probs[model.pieces.index(p)] for p in (b" ", b"a", b"aa")
    )
    prev_logp, logp = -math.inf, logp_space
    for _ in range(5000):
        prev_logp, logp = logp, np.logaddexp(logp + logp_a, prev_logp + logp_aa)
    assert WordScorer(model).log_probs(pa.array(["a" * 5000])) == pytest.approx([logp])


def test_scores_multi_megabyte_word_across_batches():
    scorer, repeats = WordScorer(MODEL), 300_000
    words = pa.array(["ab", "z" + "ababaéz" * repeats, "ab"])
    long_logp = math.log(probability(" z")) + repeats * math.log(probability("ababaéz"))
    short_logp = math.log(probability(" ab"))
    assert scorer.log_probs(words) == pytest.approx([short_logp, long_logp, short_logp])
    piece_counts = scorer.expected_uses(words, np.array([0, 2, 0]))
    assert piece_counts @ [len(piece) for piece in MODEL.pieces] == pytest.approx(
        2 * (2 + 8 * repeats)
    )
    assert len(scorer.log_probs(words[:0])) == 0


def test_sentencepiece_model_is_normalized_and_marginal_exceeds_single_segmentation():
    path = jobs.resolve_tokenizer_path("piece_bpe_32k.model")
    model = PieceModel.from_sentencepiece(path)
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    pieces = SentencePieceProcessor(model_file=path).encode(
        "unbelievably", out_type=str
    )
    piece_ids = [
        model.pieces.index(piece.replace("▁", " ").encode()) for piece in pieces
    ]
    word_logp, scrambled_logp = WordScorer(model).log_probs(
        pa.array(["unbelievably", "ynbvlleiabue"])
    )
    assert word_logp > model.log_probs[piece_ids].sum() and word_logp > scrambled_logp


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_edge_case_scores_are_independent_of_word_lookup_strategy(
    spark, frequent_words
):
    rows = [
        (1, "A b\ta", False),
        (2, " a\n", None),
        (2, " a\n", None),
        (3, None, False),
        (None, "ab É a", True),
    ]
    docs_df = with_clashing_columns(make_df(spark, SCHEMA, rows))
    actual = sorted_rows(
        score_documents(docs_df, MODEL, iterations=0, frequent_words=frequent_words)
    )

    # Training data has four "a", one "b" and four end-of-document tokens: N = 9 and V = 3.
    def build_expected_row(
        doc_id: int | None, held_out: bool, counts: list[int], text: str
    ) -> tuple:
        baseline_score = sum(math.log10((count + 1) / 13) for count in counts)
        score = math.log10(probability(text)) + MODEL.log_probs[END] / math.log(10)
        in_vocab_count = sum(count > 0 for count in counts)
        return (
            doc_id,
            held_out,
            len(counts),
            in_vocab_count,
            9,
            pytest.approx(baseline_score),
            pytest.approx(score),
        )

    assert actual == [
        build_expected_row(None, True, [0, 0, 4, 4], " ab É a"),
        build_expected_row(1, False, [4, 1, 4, 4], " a b a"),
        build_expected_row(2, False, [4, 4], " a"),
        build_expected_row(2, False, [4, 4], " a"),
        build_expected_row(3, False, [4], ""),
    ]


def test_adaptation_improves_held_out_score_without_leakage(spark):
    def score_held_out(other_held_out_text: str, iterations: int) -> float:
        rows = [(i, random_text(i, 300), i == 0) for i in range(20)] + [
            (20, other_held_out_text, True)
        ]
        scored_df = score_documents(make_df(spark, SCHEMA, rows), MODEL, iterations)
        return scored_df.filter("doc_id = 0").first().score

    adapted_score = score_held_out("", iterations=1)
    assert adapted_score > score_held_out("", iterations=0)
    assert adapted_score == pytest.approx(score_held_out("zzz " * 50_000, iterations=1))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_df(spark, SCHEMA, []), MODEL).count() == 0


def test_likelihood_job_word_count_metrics_match_reference_sql(spark, small_folder):
    scored_df = jobs.compute_document_likelihoods(spark, small_folder)
    assert_matches_sql(
        scored_df.drop("score"), small_folder, jobs_sql.WORD_COUNT_LIKELIHOODS_SQL
    )
    assert scored_df.filter("NOT score BETWEEN -1e9 AND 0").isEmpty()
