"""Test the positive-unlabelled (PU) toxicity classifier on holdout data, using made-up insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents, make_df, random_text
from tests.support import sorted_rows
from wardlight.llm import jobs
from wardlight.llm.pu_learning import (
    Examples,
    logistic_loss,
    compute_risk_and_gradient,
    sigmoid_loss,
)
from wardlight.llm.terms import count_terms
from wardlight.llm.toxicity import predict_toxicity, train_classifier

INSULTS = ["Zwerk", "grumph!", "BLEXY", "vrootz,", "snizzle"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(seed: int) -> str:
    """Generate a text that is toxic when the seed is a multiple of five."""
    rng = random.Random(seed)
    insults = rng.choices(INSULTS, k=3) if seed % 5 == 0 else []
    return " ".join([random_text(seed, rng.randint(20, 150)), *insults])


def accuracy(spark, model, seeds) -> float:
    documents_df = make_documents(spark, [(n, make_text(n)) for n in seeds])
    scores = sorted_rows(documents_df.select("doc_id", predict_toxicity("text", model)))
    return np.mean([(score >= 0.5) == (n % 5 == 0) for n, score in scores])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text(n)) for n in range(1500)] + [
        (5, make_text(5)),
        (2000, None),
        (None, ""),
    ]
    # Only a third of the toxic texts are labelled positive, and there are no negative labels.
    labels = [(n, 1) for n in range(0, 1500, 15)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2000, 1),
    ]
    corpus_df = make_documents(spark, rows)
    labels_df = make_df(spark, LABEL_SCHEMA, labels)
    return train_classifier(
        corpus_df, labels_df, prior=0.2, max_confirmed=80, shard_rows=500
    )


def test_count_terms_counts_words_and_prefixes():
    result = count_terms(pa.array(["Élan, élan/x", None, "?!"]))
    counts = dict(zip(result.lexicon.take(result.term).to_pylist(), result.count))
    assert counts == {"élan$": 2, "élan": 2, "éla": 2, "x$": 1}
    assert result.words.tolist() == [2, 0, 1]


@pytest.mark.parametrize("loss", [logistic_loss, sigmoid_loss])
def test_pu_risk_matches_supervised_risk_and_clips_negative_term_at_zero(loss):
    def make_examples(values: list[float]) -> Examples:
        rows = np.arange(len(values))
        return Examples(
            rows, 0 * rows, np.array(values), np.full(len(rows), 1 / len(rows))
        )

    positive = make_examples([2, 3])
    weights = np.array([1.5, -2.0])
    unlabelled = make_examples([2, 3, 0, 0.5, 1, 0, 0, 1])
    signs = np.array([-1, -1, 1, 1, 1, 1, 1, 1])
    risk, gradient = compute_risk_and_gradient(
        weights, positive, unlabelled, 0.25, loss
    )
    perturbed_risk = compute_risk_and_gradient(
        weights + [1e-6, 0], positive, unlabelled, 0.25, loss
    )[0]
    assert risk == pytest.approx(loss(signs * unlabelled.margins(weights))[0].mean())
    assert gradient[0] == pytest.approx((perturbed_risk - risk) / 1e-6, rel=1e-4)

    # Here the feature occurs only in labelled positives, so training must reduce its weight.
    risk, gradient = compute_risk_and_gradient(
        weights, positive, make_examples([0] * 8), 0.25, loss
    )
    assert risk == pytest.approx(0.25 * loss(-positive.margins(weights))[0].mean())
    assert gradient[0] > 0


def test_classifies_unseen_texts(spark, model):
    assert accuracy(spark, model, range(5000, 5500)) >= 0.99


@pytest.mark.parametrize("copied", [0, 1], ids=["toxic", "clean"])
def test_training_is_robust_to_heavily_duplicated_text(spark, copied):
    seeds = [*range(1000), *[copied] * 500]
    corpus_df = make_documents(
        spark, [(n, make_text(seed)) for n, seed in enumerate(seeds)]
    )
    labels = [(n, int(seed % 5 == 0)) for n, seed in enumerate(seeds) if n % 3 == 0]
    classifier = train_classifier(corpus_df, make_df(spark, LABEL_SCHEMA, labels))
    assert accuracy(spark, classifier, [*[copied] * 20, *range(5000, 5500)]) >= 0.99


def test_scores_null_empty_and_long_texts(spark, model):
    clean_text = random_text("long", 50_000)
    texts = [None, "", clean_text, clean_text + " " + " ".join(INSULTS * 40)]
    scores_df = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", predict_toxicity("text", model)
    )
    null_score, empty_score, clean_score, toxic_score = (
        score for _, score in sorted_rows(scores_df)
    )
    assert 0 <= null_score == empty_score <= clean_score < 0.5 < toxic_score <= 1


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), ([(1, "a")], [(1, 0)]), ([(1, "a"), (2, "b"), (3, None)], [(1, 1)])],
    ids=["empty", "nothing confirmed", "nothing in common"],
)
def test_predicts_non_toxic_without_training_signal(spark, rows, labels):
    classifier = train_classifier(
        make_documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert (
        make_documents(spark, [(1, "a")])
        .select(predict_toxicity("text", classifier))
        .first()[0]
        < 0.5
    )


def test_toxicity_job_agrees_with_holdout_labels(spark, medium_folder):
    scores = jobs.score_document_toxicity(spark, medium_folder).toArrow()
    labels = jobs.read_table(spark, medium_folder, "labels").toArrow()
    holdout = scores.filter(scores["held_out"]).join(
        labels, "doc_id", join_type="inner"
    )
    predicted = holdout["predicted"].to_numpy()
    toxic = holdout["toxic"].to_numpy()
    assert len(scores) == jobs.read_table(spark, medium_folder, "documents").count()
    assert predicted[toxic == 1].mean() >= 0.5 and predicted[toxic == 0].mean() <= 0.03
