"""Test each corpus pipeline stage with synthetic edge cases injected into the input."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import sorted_rows
from wardlight.llm import jobs
from wardlight.sources.scratch import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = random_text("original", 3000)
LONG = random_text("long", 30_000)
INJECTED_DOCS = [
    (-9, ORIGINAL),
    (-8, ORIGINAL),
    (-7, ORIGINAL + " again"),
    (-6, "write to nobody@example.com soon"),
    (-5, LONG),
    (-5, LONG),
    (-4, None),
    (-3, ""),
    (None, "a text without an id"),
]


@pytest.fixture(scope="module")
def outputs(spark, medium_folder):
    """Return the pipeline input followed by the output of each stage."""
    injected_df = make_df(spark, SCHEMA, INJECTED_DOCS)
    documents_df = jobs.read_table(spark, medium_folder, "documents")
    results = [with_clashing_columns(documents_df.unionByName(injected_df))]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], medium_folder)))
    return results


def injected_ids(df) -> list[int | None]:
    return [
        doc_id for (doc_id,) in sorted_rows(df.filter("nvl(doc_id, -1) < 0"), "doc_id")
    ]


def test_stages_before_packing_preserve_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[1:-1])


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, medium_folder, outputs
):
    labels = sorted_rows(
        jobs.read_table(spark, medium_folder, "labels"), "doc_id", "toxic"
    )
    retained_ids = {doc_id for (doc_id,) in sorted_rows(outputs[1], "doc_id")}
    assert (
        np.mean([doc_id in retained_ids for doc_id, toxic in labels if toxic]) <= 0.25
    )
    assert (
        np.mean([doc_id in retained_ids for doc_id, toxic in labels if not toxic])
        >= 0.98
    )
    assert injected_ids(outputs[1]) == injected_ids(outputs[0])


def test_deduplication_keeps_one_document_per_group(outputs):
    assert injected_ids(outputs[2]) == [None, -9, -6, -5, -4]
    assert outputs[2].count() == outputs[2].select("text").distinct().count()


def test_redacts_pii_without_dropping_rows(outputs):
    actual = sorted_rows(
        outputs[3].filter("doc_id IN (-9, -6, -4)"), "doc_id", "text", "n_chars"
    )
    assert actual == [
        (-9, ORIGINAL, None),
        (-6, "write to [EMAIL] soon", 21),
        (-4, None, None),
    ]
    assert outputs[3].count() == outputs[2].count()
    assert outputs[3].filter("contains(text, '@')").isEmpty()


def test_packed_token_ids_decode_to_redacted_documents(outputs):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {}
    for doc_id, _, chunk in sorted_rows(outputs[4], "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    texts = {
        doc_id: text or "" for doc_id, text in sorted_rows(outputs[3], "doc_id", "text")
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == texts


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
