"""Document log-likelihood under a subword lattice model and a unigram word-count baseline.

Each text is tokenised into words, with A-Z lowercased, followed by one end token. Subword pieces
never cross word boundaries, so the sum over all segmentations of a text factorises into a product
of per-word sums. Each distinct word is therefore scored once, regardless of its frequency.

The word table grows with the corpus and stays distributed. A bounded set of the most frequent
words is sent to every task and only the remaining words are joined, which avoids join key skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from wardlight.llm.arrays import (
    distinct,
    run_offsets,
    index_in,
    split_words,
    iter_text_chunks,
)
from wardlight.llm.lattice import END, PieceModel, WordScorer
from wardlight.sources.scratch import stage

# Per-word scores that are summed for each document.
_SCORE_COLUMNS = ("known", "log_count", "log_prob")
_MAX_FREQUENT_WORD_LENGTH = 64


def score_documents(
    documents: DataFrame,
    vocabulary: PieceModel,
    iterations: int = 2,
    prior_count: float = 10_000.0,
    frequent_words: int = 1 << 17,
) -> DataFrame:
    """Score every (`doc_id`, `text`, `held_out`) row, training on the rows that are not held out.

    Piece weights start from the vocabulary's scores and are fitted to the training text with
    `iterations` rounds of expectation maximisation, using the original scores as a prior worth
    `prior_count` pseudo-counts. Zero iterations leave the weights unchanged. The set of pieces is
    fixed. `frequent_words` only affects performance.

    Returns one row per input row, including duplicates, with only these columns:

    - `doc_id` and `held_out`, where a null `held_out` is treated as false;
    - `n_tokens`, the token count, and `n_known`, how many of them occur in the training text;
    - `train_tokens`, the number of tokens in the training text;
    - `base_score`, the log10 probability under token counts with add-one smoothing;
    - `score`, the log10 probability under the lattice model.

    Null text is treated as empty, and empty text consists of just the end token.
    """
    documents = documents.selectExpr(
        "doc_id", "text", "nvl(held_out, false) AS held_out"
    )
    word_counts = stage(count_words(documents))
    train_docs = documents.filter("NOT held_out").count()
    train_words, distinct_words = word_counts.selectExpr(
        "nvl(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    train_tokens = train_words + train_docs
    distinct_tokens = distinct_words + (train_docs > 0)

    model = vocabulary
    for _ in range(iterations):
        model = vocabulary.adapted(
            _compute_expected_counts(word_counts, train_docs, model), prior_count
        )

    doc_totals = _sum_word_scores(
        documents, stage(_score_words(word_counts, model)), frequent_words
    )
    n_tokens = col("words") + 1
    log_total = math.log10(train_tokens + distinct_tokens + 1)
    return doc_totals.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_count") + math.log10(train_docs + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        ((col("log_prob") + float(model.log_probs[END])) / math.log(10)).alias("score"),
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Count each `word` in all documents (`occurs`) and in those not held out (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, doc_indices = split_words(chunk["text"])
            words, codes = distinct(tokens)
            held_out = chunk["held_out"].to_numpy(zero_copy_only=False)[doc_indices]
            train_counts = np.bincount(codes[~held_out], minlength=len(words))
            yield pa.record_batch(
                {"word": words, "occurs": np.bincount(codes), "trained": train_counts}
            )

    return (
        documents.select("text", "held_out")
        .mapInArrow(count_partition, "word string, occurs long, trained long")
        .groupBy("word")
        .agg(F.sum("occurs").alias("occurs"), F.sum("trained").alias("trained"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, end_count: int, model: PieceModel
) -> np.ndarray:
    """Compute expected piece counts in the training text. Collects one row per piece."""
    scorer = WordScorer(model)
    vocab_size = len(model.pieces)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            counts += scorer.expected_uses(batch["word"], batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.filter("trained > 0")
        .select("word", "trained")
        .mapInArrow(accumulate_counts, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    expected_counts = np.zeros(vocab_size)
    expected_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    expected_counts[END] = end_count
    return expected_counts


def _score_words(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    scorer = WordScorer(model)

    @arrow_udf("double")
    def log_prob(words: pa.Array) -> pa.Array:
        return pa.array(scorer.log_probs(words))

    return word_counts.select(
        "word",
        "occurs",
        expr("double(trained > 0) AS known"),
        expr("log10(trained + 1) AS log_count"),
        log_prob("word").alias("log_prob"),
    )


def _sum_word_scores(
    documents: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """Return each document's word count (`words`) and the sum of each score over its words."""
    short_words = word_scores.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    frequent = short_words.filter(
        col("occurs") > _find_frequency_threshold(short_words, frequent_words)
    ).toArrow()
    schema = (
        documents.select("doc_id", "held_out")
        .withColumns({"words": expr("0L"), "rare": expr("CAST(NULL AS array<string>)")})
        .withColumns({column: lit(0.0) for column in _SCORE_COLUMNS})
        .schema
    )
    # Materialise the generated row ids so they stay stable across task retries.
    frequent_sums = stage(
        documents.mapInArrow(
            partial(_sum_frequent_word_scores, frequent=frequent), schema
        ).withColumn("serial", monotonically_increasing_id())
    )
    rare_sums = (
        frequent_sums.select("serial", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("serial")
        .agg(*(F.sum(column).alias(f"rare_{column}") for column in _SCORE_COLUMNS))
    )
    total_exprs = [
        f"{column} + nvl(rare_{column}, 0) AS {column}" for column in _SCORE_COLUMNS
    ]
    return frequent_sums.join(rare_sums, "serial", "left").selectExpr(
        "doc_id", "held_out", "words", *total_exprs
    )


def _find_frequency_threshold(word_scores: DataFrame, max_words: int) -> int:
    """Find the lowest count exceeded by at most `max_words` words, using a histogram of counts."""
    histogram = (
        word_scores.groupBy("occurs")
        .count()
        .orderBy(desc("occurs"))
        .limit(max_words + 1)
    )
    histogram = histogram.toArrow()
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_words
    return int(histogram["occurs"].to_numpy()[exceeds_limit].max(initial=0))


def _sum_frequent_word_scores(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each document's frequent words and list the remaining words in `rare`."""
    lookup_words = frequent["word"].combine_chunks()
    # Append a zero so that lookup misses (index -1) contribute nothing to the sums.
    scores = {
        column: np.append(frequent[column].to_numpy(), 0.0) for column in _SCORE_COLUMNS
    }
    for chunk in iter_text_chunks(batches):
        tokens, doc_indices = split_words(chunk["text"])
        word_indices = index_in(tokens, lookup_words)
        sum_by_doc = partial(np.bincount, minlength=len(chunk))
        rare_offsets = run_offsets(sum_by_doc(doc_indices[word_indices < 0]))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "words": sum_by_doc(doc_indices),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.filter(word_indices < 0)
                ),
                **{
                    column: sum_by_doc(
                        doc_indices, scores[column][word_indices]
                    ).astype(float)
                    for column in _SCORE_COLUMNS
                },
            }
        )
