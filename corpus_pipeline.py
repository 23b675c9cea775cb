"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that go on, with the same
columns; the last one returns the packed pieces. Between stages the documents are written to the
shared work folder, so a stage starts from files and not from all the work before it.

Null and empty texts go through like others: the classifier scores them, exact dedup keeps one. Of rows
that repeat an id and its text one stays, then the mix may repeat documents. Columns beyond those of the
documents stay as they are. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.exact_copies import drop_copies
from donorscore.llm.near_copies import near_copies
from donorscore.llm.packing import pack_documents
from donorscore.llm.quality_attention import fit_quality_model, score_documents
from donorscore.llm.source_mix import mix_documents, word_count
from donorscore.llm.tables import read_table
from donorscore.sources.scratch import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    # As one struct, the documents keep columns that are named like the score's.
    rows = docs.select("text", F.struct("*").alias("document"))
    return score_documents(rows, model).where("predicted = 1").select("document.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each set of identical texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating documents where it exceeds the source."""
    return mix_documents(docs, word_count())


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
