"""Test PII detection and redaction, using Python regexes as a reference. All data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import make_documents, make_df, random_text
from tests.support import final_plan, sorted_rows
from wardlight.llm import jobs
from wardlight.llm.boosting import BoostedTrees
from wardlight.llm.pii import detect_pii_spans, redact_documents, train_detector
from wardlight.llm.pii_examples import generate_synthetic_examples

CARD = "4111 1111 1111 1111"


def is_card(digits: str) -> bool:
    luhn_terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return (
        16 <= len(digits) <= 19 and sum(x // 10 + x % 10 for x in luhn_terms) % 10 == 0
    )


def reference_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_card(re.sub("[ -]", "", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return jobs.train_default_pii_detector(spark)


@pytest.fixture(scope="module")
def spans_in(spark, detector):
    def detect_spans(texts: list[str | None]) -> list[list]:
        docs_df = make_documents(spark, list(enumerate(texts)))
        rows = docs_df.select(
            "doc_id", detect_pii_spans("text", detector).alias("found")
        ).collect()
        return [spans for _, spans in sorted(rows)]

    return detect_spans


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    counts = np.ones(300)
    trees = BoostedTrees.fit(features[:300], labels[:300], counts)
    trees = trees.calibrated(features[300:], labels[300:], counts)
    assert ((trees.probabilities(features[300:]) > 0.5) == labels[300:]).mean() > 0.98
    features_df = make_df(spark, "x array<int>", [(row,) for row in features.tolist()])
    sql_probs = [
        prob
        for (prob,) in features_df.selectExpr(trees.sql("x") + " AS chance").collect()
    ]
    assert sql_probs == pytest.approx(trees.probabilities(features))


def test_base_spans_match_reference_regexes(spans_in):
    fragments = [
        "a",
        "é",
        "🙂",
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        "\n",
        "1",
        "0",
        "25",
        "256",
        "0000",
    ]
    fragments += ["x@y.z", "10.0.0.", "+49 30 ", "5551234", CARD, CARD.replace(" ", "")]
    rng = random.Random(0)
    texts = [None, *("".join(rng.choices(fragments, k=i % 20)) for i in range(1500))]
    for text, spans in zip(texts, spans_in(texts), strict=True):
        assert sorted(span[:3] for span in spans if span.is_base) == sorted(
            reference_spans(text)
        ), text


def test_model_detects_additional_pii_from_format_or_context(spans_in):
    secret = "9f14a7029c8514dfe98aba92898d323168e199da"
    expected_by_text = {
        "Reach us on (415) 555-0132 tonight.": [("phone", "(415) 555-0132")],
        "Phone: 4155550132": [("phone", "4155550132")],
        "Order 4155550132 has shipped.": [],
        "My card is 4111111111111112, I think.": [("card", "4111111111111112")],
        "Tracking number 4111111111111112": [],
        f"Both {CARD} {CARD} expired.": [("card", CARD), ("card", CARD)],
        "jane [at] example [dot] com": [("email", "jane [at] example [dot] com")],
        "Filed under 219-09-9999 today": [("national_id", "219-09-9999")],
        "Pay GB82WEST12345698765432 now": [("bank_account", "GB82WEST12345698765432")],
        "Seen from 2001:db8::8a2e:7334.": [("ip", "2001:db8::8a2e:7334")],
        f'token = "{secret}"': [("key", secret)],
        f"Fixed in commit {secret}.": [],
        "On 2024-03-15 at 10:30:45 we sold 12500000 units.": [],
    }
    for (text, expected), spans in zip(
        expected_by_text.items(), spans_in(list(expected_by_text))
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected
        assert all(not span.is_base and 0.5 <= span.probability < 1 for span in spans)


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 1000, seed=99)
    rows = held_out_df.select(
        "spans", detect_pii_spans("text", detector).alias("found")
    ).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {
        (i, span.start, span.end) for i, row in enumerate(rows) for span in row.found
    }
    assert len(expected & predicted) >= 0.95 * len(expected) and len(
        expected & predicted
    ) >= 0.93 * len(predicted)


def test_long_inputs_and_many_matches_avoid_quadratic_runtime(spans_in):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
    ]
    *non_pii_results, long_email_spans, repeated_spans = spans_in(
        [*texts, "é a@b.cc" * 20_000]
    )
    assert non_pii_results == [[], [], []] and [
        span[:3] for span in long_email_spans
    ] == [("email", 0, 200_003)]
    assert [span.start for span in repeated_spans] == list(range(2, 160_000, 8))


def test_redaction_handles_overlapping_spans_and_preserves_other_data(spark, detector):
    clean_text = random_text(1, 200)
    expected = {
        None: None,
        "": "",
        clean_text: clean_text,
        "🙂 a@b.cc, 10.0.0.1!": "🙂 [EMAIL], [IP]!",
        f"{clean_text} a@10.0.0.1 {clean_text}": f"{clean_text} [EMAIL] {clean_text}",
        "+1 234 567 890x@y.zz.": "[PHONE][EMAIL].",
    }
    rows = [*enumerate(expected), (5, [*expected][5])]
    docs_df = make_documents(spark, rows).withColumn("n_chars", lit(-1))
    redacted_df = redact_documents(docs_df, detector, "n_chars")
    assert redacted_df.columns == docs_df.columns
    assert sorted_rows(redacted_df, "doc_id", "text", "n_chars", "spans") == [
        (
            doc_id,
            expected[text],
            -1 if expected[text] == text else len(expected[text]),
            "extra",
        )
        for doc_id, text in rows
    ]
    assert redact_documents(make_documents(spark, []), detector).count() == 0


def test_training_requires_candidate_spans(spark):
    with pytest.raises(ValueError, match="no candidate"):
        train_detector(generate_synthetic_examples(spark, 0))


def test_pii_job_reports_base_spans_without_python_udfs_or_shuffle(
    spark, medium_folder
):
    texts_by_id = dict(
        sorted_rows(
            jobs.read_table(spark, medium_folder, "documents"), "doc_id", "text"
        )
    )
    report_df = jobs.build_pii_report(spark, medium_folder)
    assert not re.search("Python|Arrow|Exchange|ExistingRDD", final_plan(report_df))
    rows = report_df.collect()
    assert len(rows) == len(texts_by_id)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_spans(texts_by_id[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            [span[0] for span in base_spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
