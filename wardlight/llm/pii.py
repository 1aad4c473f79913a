"""Detects and redacts PII using only built-in Spark functions, without a shuffle.

Generators produce overlapping candidate spans. Boosted trees, compiled to SQL, assign each a
calibrated probability from its format and context, and per-kind thresholds filter them. Base spans
(well-formed email and IPv4 addresses, cards and international phone numbers) are always kept.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl, struct, when, xxhash64

from wardlight.llm.boosting import BoostedTrees
from wardlight.llm.pii_candidates import PII_KINDS, candidates
from wardlight.llm.span_sql import (
    split_into_blocks,
    let,
    prefix_scan,
    substring_from_blocks,
)

_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree classifier and the probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_detector(
    labelled: DataFrame, min_precision: float = 0.97, max_examples: int = 50_000
) -> PiiDetector:
    """Train on rows of `text` and ground-truth `spans` (structs of `start` and exclusive `end`).

    Identical examples are aggregated into counts in Spark, and at most `max_examples` distinct
    ones, sampled by hash, are collected. The trees are fitted on two thirds of the texts. The
    held-out third is used for calibration and to pick the lowest threshold that reaches
    `min_precision` for each kind.
    """
    texts = labelled.select(nvl("text", lit("")).alias("text"), "spans").dropna()
    examples = (
        texts.selectExpr(
            "pmod(xxhash64(text), 3) = 0 AS held", "spans", f"inline({candidates()})"
        )
        .withColumn(
            "label", expr("exists(spans, s -> s.start = start AND s.end = end)")
        )
        # Drop partial matches inside a labelled span: they are neither positive nor negative.
        .filter("label OR NOT exists(spans, s -> s.start <= start AND s.end >= end)")
        .groupBy("held", "kind", "features", "label")
        .count()
    )
    rows = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).collect()
    if not rows:
        raise ValueError("The labelled texts hold no candidate to learn from")
    held_out, kinds, features, labels, counts = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out], counts[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out], counts[held_out])
    probabilities = trees.probabilities(features)

    def meets_precision(kind: str, threshold: float) -> bool:
        predicted = held_out & (kinds == kind) & (probabilities >= threshold)
        return (
            counts[predicted & labels].sum() >= min_precision * counts[predicted].sum()
        )

    valid_thresholds = {
        kind: [t for t in _THRESHOLDS if meets_precision(kind, t)] for kind in PII_KINDS
    }
    return PiiDetector(
        trees,
        {kind: min(values, default=1.0) for kind, values in valid_thresholds.items()},
    )


def detect_pii_spans(text_column: str, detector: PiiDetector) -> Column:
    """Return the PII spans in `text_column`, sorted by start. Null text yields no spans.

    Each span is a struct of `kind`, `start`, exclusive `end` (in code points), `is_base` and
    `probability`. Base spans may overlap. A non-base span is dropped if it is fully contained in
    another span; among duplicates, the most probable is kept.
    """
    probability = let("x", "one.features", detector.trees.sql("x"))
    scored = (
        f"transform({candidates()}, one -> struct(one.start, -one.end AS minus_end, "
        f"NOT one.is_base AS is_added, -if(one.is_base, 1, {probability}) AS doubt, one.kind))"
    )
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in detector.thresholds.items()
    )
    selected = f"sort_array(filter({scored}, one -> -one.doubt >= CASE one.kind {threshold_cases} END))"
    running_max_end = let(
        "ends",
        "transform(selected, one -> -one.minus_end)",
        prefix_scan("greatest", "ends"),
    )
    keep_condition = "NOT one.is_added OR n = 0 OR -one.minus_end > get(reach, n - 1)"
    deduplicated = let(
        "reach", running_max_end, f"filter(selected, (one, n) -> {keep_condition})"
    )
    span_struct = (
        "struct(one.kind, one.start, -one.minus_end AS end, NOT one.is_added AS is_base, "
        "-one.doubt AS probability)"
    )
    spans = let(
        "selected", selected, f"transform({deduplicated}, one -> {span_struct})"
    )
    return expr(let("text", f"nvl({_quote_identifier(text_column)}, '')", spans))


def redact_text(text_column: str, spans_column: str) -> Column:
    """Replace each PII span in `text_column` with a tag such as `[EMAIL]`.

    `spans_column` holds the output of `detect_pii_spans`. Overlapping spans are fully redacted.
    Null text and text without spans are returned unchanged.
    """
    prev_end = "nvl(get(reach, n - 1), 0)"
    tagged = f"concat({substring_from_blocks('blocks', prev_end, 'span.start')}, '[', upper(span.kind), ']')"
    parts = (
        f"transform(given.spans, (span, n) -> if(span.end > {prev_end}, {tagged}, ''))"
    )
    suffix = substring_from_blocks(
        "blocks", "element_at(reach, -1)", "length(given.text)"
    )
    concatenated = let(
        "blocks", split_into_blocks("given.text"), f"concat_ws('', {parts}, {suffix})"
    )
    running_max_end = let("ends", "given.spans.end", prefix_scan("greatest", "ends"))
    inputs = f"struct({_quote_identifier(text_column)} AS text, {_quote_identifier(spans_column)} AS spans)"
    redacted = let("given", inputs, let("reach", running_max_end, concatenated))
    return expr(
        f"if(size({_quote_identifier(spans_column)}) > 0, {redacted}, {_quote_identifier(text_column)})"
    )


def redact_documents(
    documents: DataFrame, detector: PiiDetector, length_column: str | None = None
) -> DataFrame:
    """Redact PII from the `text` of every row, preserving duplicate rows.

    If given, `length_column` is recomputed where the text changed. Other columns are unchanged.
    """
    spans = detect_pii_spans("text", detector).alias("spans")
    with_spans = documents.select(struct("*").alias("row"), "text", spans)
    redacted = with_spans.select("row", redact_text("text", "spans").alias("clean"))
    row = col("row").withField("text", col("clean"))
    if length_column:
        length = when(col("clean") != col("row.text"), F.length("clean"))
        row = row.withField(length_column, length.otherwise(col("row")[length_column]))
    return redacted.select(row.alias("row")).select("row.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
