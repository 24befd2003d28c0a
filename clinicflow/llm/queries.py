"""The corpus operators applied to whole tables: each function takes a session and the folder that holds
`<table>.parquet`, and returns one row per document, page or vector, with digests in place of long results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import (
    decontamination,
    embeddings,
    html_text,
    language_model,
    licenses,
    pieces,
    quality,
    repeats,
    secrets,
    simhash,
    token_counts,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names, on the driver and on executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_text(table(spark, root, "pages"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which known licence every document is, and which notices stand in it."""
    return licenses.find_licenses(table(spark, root, "documents"), licenses.known_licenses(spark))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates and the group it belongs to."""
    return embeddings.near_vectors(table(spark, root, "embeddings"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, with its second best segmentation."""
    return pieces.encode_pieces(table(spark, root, "documents"), piece_model(), best=2)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the documents."""
    return language_model.score_texts(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere in passages of 200 bytes or more."""
    return repeats.remove_repeats(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets as kind:start:end, and how many of each kind that stands on its own."""
    found = secrets.find_secrets(table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(k) for k in secrets.BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many SentencePiece tokens every document has, and whether that is more than 4,096."""
    return token_counts.count_tokens(table(spark, root, "documents"), piece_model())
