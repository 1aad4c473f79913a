"""Turn raw documents into training sequences: filter toxic text, deduplicate, redact and pack.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm import jobs
from wardlight.llm.packing import pack
from wardlight.llm.pii import redact_documents
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.llm.toxicity import predict_toxicity
from wardlight.sources.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a classifier trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        predict_toxicity("text", jobs.train_toxicity_model(spark, sf_dir))
        < jobs.TOXICITY_THRESHOLD
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates.

    Identical rows are also deduplicated, and all null and empty texts count as one group.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags, keeping every row. Null texts remain null.

    `n_chars` is recomputed only for rows whose text changes.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_documents(docs, jobs.train_default_pii_detector(spark), length_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and assign each chunk a sequence and offset.

    A null or empty text yields only the end-of-document ID. `doc_id` is the only input column kept.
    """
    return pack(jobs.build_document_chunks(docs), jobs.SEQUENCE_LENGTH).pieces


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
