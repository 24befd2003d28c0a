"""The corpus pipeline: from raw documents to training tokens.

`run(spark, root)` reads `documents` below `root` and applies STAGES one after another. Each stage's result is
written to the shared work folder and read again as the next one's documents, so a lost executor costs no more than
part of a stage. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm import decontamination, pieces, quality, secrets, simhash
from clinicflow.llm.batches import staged
from clinicflow.llm.queries import piece_model, table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages make up a twentieth or more go."""
    return decontamination.remove_contaminated(docs, table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Secrets give way to a placeholder."""
    return secrets.redact_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts become SentencePiece ids."""
    return pieces.encode_pieces(docs, piece_model())


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("secrets", redact_secrets),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline_{name}")
    return docs
