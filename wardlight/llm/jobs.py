"""Jobs that run the corpus operators with production settings on `<table>.parquet` files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from wardlight.llm import bpe
from wardlight.llm.chat import format_conversations
from wardlight.llm.chat_audit import audit_conversations
from wardlight.llm.collision_search import find_nearest_vectors
from wardlight.llm.extraction import main_text, train_extractor
from wardlight.llm.hamming_search import find_nearest_codes, sign_code
from wardlight.llm.lattice import PieceModel
from wardlight.llm.likelihood import score_documents
from wardlight.llm.packing import pack
from wardlight.llm.pieces import chunk_documents
from wardlight.llm.pii import PiiDetector, detect_pii_spans, train_detector
from wardlight.llm.pii_candidates import PII_KINDS
from wardlight.llm.pii_examples import generate_synthetic_examples
from wardlight.llm.prefix_encoder import MergeVocabulary
from wardlight.llm.simhash import group_near_duplicates
from wardlight.llm.toxicity import ToxicityModel, predict_toxicity, train_classifier

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids match no fold."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def compute_document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score document likelihoods to detect low-quality text, holding out 1/7 from training."""
    model = PieceModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    return score_documents(documents, model)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def find_code_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(
        codes.filter("id % 100 = 0"), codes, k=10
    ).withColumnRenamed("id", "vec_id")


def extract_page_articles(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Train on labelled pages, then extract the article from each (`page_id`, `url`, `html`) row."""
    text = main_text("html", train_extractor(labelled_pages))
    articles = pages.select("page_id", "url", text.alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    neighbours = find_nearest_vectors(vectors.filter("id % 50 = 0"), vectors, k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def build_packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = build_document_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH).pieces


def build_document_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, with `ids_crc32` and `ids`."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = chunk_documents(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return chunks.select(
        *chunks.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, then parse them back as a round-trip integrity check."""
    return audit_conversations(format_conversations(turns))


def audit_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    vocabulary = MergeVocabulary.from_tiktoken(ranks_path)
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    ).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and label, holding out 1/5 from training."""
    score = predict_toxicity("text", train_toxicity_model(spark, data_dir))
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on `data_dir`, excluding the holdout fold's texts and labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_classifier(
        documents.filter(~in_fold(0, 5)), labels.filter(~in_fold(0, 5))
    )


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, base span digest and full list of spans.

    Spans are formatted as `kind:start:end`, ordered by kind and then start, and comma-separated.
    """
    spans = detect_pii_spans("text", train_default_pii_detector(spark))
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", spans.alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    return detections.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PII_KINDS[:4]
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def train_default_pii_detector(spark: SparkSession) -> PiiDetector:
    """Train a PII detector on the built-in synthetic examples."""
    return train_detector(generate_synthetic_examples(spark))


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _format_spans(spans: Column) -> Column:
    ordered = concat(*(_filter_spans_by_kind(spans, kind) for kind in PII_KINDS))
    formatted = transform(
        ordered, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
