"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic documents.

The lexicon consists of terms that are far more frequent in the confirmed documents than in the
whole corpus. The corpus is hash-partitioned into shards, a classifier is trained on each against
the same confirmed documents, and the classifiers are averaged. This uses every unlabelled document
without collecting the corpus or its features on a single node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, lit, pmod, xxhash64

from wardlight.llm import pu_learning
from wardlight.llm.arrays import chunks, run_offsets, iter_text_chunks
from wardlight.llm.descent import sigmoid
from wardlight.llm.sampling import bounded_sample
from wardlight.llm.terms import TermCounts, count_terms
from wardlight.sources.scratch import stage

# Model size limits: candidate terms, selected terms and term length.
_CANDIDATE_TERMS = 1 << 16
_LEXICON_TERMS = 1 << 12
_TERM_CHARS = 64
# Minimum log-likelihood ratio and toxic-to-clean frequency ratio. A selected term must meet both.
_LEAST_EVIDENCE, _LEAST_ODDS_RATIO = 3.0, 3.5
_NON_TOXIC_LOGIT = -20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per lexicon term and a `bias`."""

    lexicon: pa.Array
    weights: np.ndarray
    bias: float


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = 10_000,
    shard_rows: int = 1 << 15,
) -> ToxicityModel:
    """Train on all (`doc_id`, `text`) rows, using ids with `toxic` = 1 in `labels` as positives.

    At most `max_confirmed` positive ids are used, sampled by hash. An id is positive if any of its
    labels is 1; null labels and ids in `labels` are ignored. Duplicate texts and rows are weighted
    by their corpus frequency, but count only once as evidence that a term is toxic.
    No document is used as a negative example. Labels of 0 are only used to estimate `prior`, the
    toxic fraction of the corpus, if it is not given; without any, the confirmed fraction is used.

    If there are no positive documents, the model classifies every text as non-toxic.
    """
    documents = documents.select("doc_id", "text")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("any(int(toxic) = 1) AS toxic"))
    sampled_ids = bounded_sample(
        doc_labels.filter("toxic").select("doc_id"), max_confirmed
    )
    positives = (
        documents.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("text")
        .dropna()
    )
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    positives = stage(positives.groupBy("text").count().repartition(num_partitions))
    num_positives = positives.agg(F.sum("count")).first()[0]
    num_docs = documents.count()
    if not num_positives:
        return ToxicityModel(pa.array([], pa.string()), np.empty(0), _NON_TOXIC_LOGIT)
    if prior is None:
        num_toxic, num_clean = doc_labels.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        prior = (
            num_toxic / (num_toxic + num_clean)
            if num_clean
            else min(num_toxic, num_docs) / (num_docs + 1)
        )

    lexicon = _select_discriminative_terms(
        positives, num_positives, documents, num_docs, prior
    )
    weights = _fit_shards(
        positives, documents, lexicon, prior, math.ceil(num_docs / shard_rows)
    )
    is_active = weights[:-1] > 0
    return ToxicityModel(
        lexicon.filter(is_active), weights[:-1][is_active], float(weights[-1])
    )


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score a whole text from 0 to 1, where 0.5 or above means it is likely toxic.

    A null or empty text gets the model's lowest score. Rows are independent; nothing is shuffled.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                term_counts = count_terms(texts[chunk], model.lexicon)
                contributions = model.weights[
                    term_counts.term
                ] * _compute_feature_values(term_counts)
                logits = (
                    np.bincount(term_counts.text, contributions, len(term_counts.words))
                    + model.bias
                )
                yield pa.array(sigmoid(logits))

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each reference to the score.
    return score.asNondeterministic()(text)


def _compute_feature_values(term_counts: TermCounts) -> np.ndarray:
    """Compute sublinear term frequencies with mild document-length normalisation."""
    return (
        4
        * np.sqrt(term_counts.count)
        / (term_counts.words[term_counts.text] + 20) ** 0.25
    )


def _select_discriminative_terms(
    positives: DataFrame,
    num_positives: int,
    documents: DataFrame,
    num_docs: int,
    prior: float,
) -> pa.Array:
    """Select the terms that are most significantly overrepresented in the positive documents."""
    candidates = _count_document_frequencies(positives).filter(
        f"texts > 1 AND length(term) <= {_TERM_CHARS}"
    )
    candidates = (
        candidates.orderBy(desc("texts"), "term").limit(_CANDIDATE_TERMS).toArrow()
    )
    corpus = documents.selectExpr("text", "1L AS count")
    corpus_frequencies = _count_document_frequencies(
        corpus, candidates["term"].combine_chunks()
    ).toArrow()
    term_stats = candidates.join(
        corpus_frequencies, "term", right_suffix="_overall"
    ).sort_by("term")

    toxic_rate = term_stats["rows"].to_numpy() / num_positives
    corpus_rate = term_stats["rows_overall"].to_numpy() / num_docs
    llr = term_stats["texts"].to_numpy() * (
        np.log(toxic_rate / corpus_rate) - 1 + corpus_rate / toxic_rate
    )
    is_overrepresented = toxic_rate >= _LEAST_ODDS_RATIO * (
        corpus_rate - prior * toxic_rate
    ) / (1 - prior)
    eligible_indices = np.flatnonzero(is_overrepresented & (llr >= _LEAST_EVIDENCE))
    top_indices = eligible_indices[
        np.argsort(-llr[eligible_indices], kind="stable")[:_LEXICON_TERMS]
    ]
    return term_stats["term"].combine_chunks().take(top_indices)


def _count_document_frequencies(
    documents: DataFrame, lexicon: pa.Array | None = None
) -> DataFrame:
    """Compute each term's document frequency, raw (`texts`) and weighted by `count` (`rows`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            term_counts = count_terms(chunk["text"], lexicon)
            text_counts = np.bincount(
                term_counts.term, minlength=len(term_counts.lexicon)
            )
            row_counts = np.bincount(
                term_counts.term,
                chunk["count"].to_numpy()[term_counts.text],
                len(text_counts),
            )
            columns = {
                "term": term_counts.lexicon,
                "texts": text_counts,
                "rows": row_counts.astype(np.int64),
            }
            yield pa.record_batch(columns).filter(text_counts > 0)

    by_term = documents.mapInArrow(
        count_partition, "term string, texts long, rows long"
    ).groupBy("term")
    return by_term.agg(F.sum("texts").alias("texts"), F.sum("rows").alias("rows"))


def _fit_shards(
    positives: DataFrame,
    documents: DataFrame,
    lexicon: pa.Array,
    prior: float,
    num_shards: int,
) -> np.ndarray:
    """Fit one classifier per shard and average the coefficients, weighted by document count."""

    @arrow_udf("array<struct<term: long, value: double>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                term_counts = count_terms(texts[chunk], lexicon)
                terms_per_text = np.bincount(
                    term_counts.text, minlength=len(term_counts.words)
                )
                entries = [term_counts.term, _compute_feature_values(term_counts)]
                entries = pa.StructArray.from_arrays(entries, ["term", "value"])
                yield pa.ListArray.from_arrays(run_offsets(terms_per_text), entries)

    features = extract_features.asNondeterministic()("text").alias("cells")
    sort_key = xxhash64("cells").alias("order")
    positive_examples = _build_examples(
        positives.select(features, "count").select("*", sort_key).toArrow()
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = pu_learning.fit(
            positive_examples, _build_examples(shard), len(lexicon), prior
        )
        shard_size = np.full(len(weights), pc.sum(shard["count"]).as_py())
        return pa.table(
            {"term": np.arange(len(weights)), "weight": weights, "size": shard_size}
        )

    # Documents with identical features, such as duplicates, are aggregated before the shuffle.
    shard_id = pmod(xxhash64("doc_id", "cells"), lit(num_shards)).alias("shard")
    vector_counts = (
        documents.select("doc_id", features)
        .groupBy(shard_id, "cells", sort_key)
        .count()
    )
    shard_weights = vector_counts.groupBy("shard").applyInArrow(
        fit_shard, "term long, weight double, size long"
    )
    mean_weights = shard_weights.groupBy("term").agg(
        expr("sum(weight * size) / sum(size) AS weight")
    )
    return mean_weights.toArrow().sort_by("term")["weight"].to_numpy()


def _build_examples(table: pa.Table) -> pu_learning.Examples:
    """Build count-weighted examples, sorted so that floating-point sums are reproducible."""
    table = table.sort_by([("order", "ascending"), ("count", "ascending")])
    features = table["cells"].combine_chunks()
    counts = table["count"].to_numpy()
    terms, values = (field.to_numpy() for field in features.flatten().flatten())
    row_indices = pc.list_parent_indices(features).to_numpy()
    return pu_learning.Examples(row_indices, terms, values, counts / counts.sum())
