"""Exact deduplication: one document stays of each set of identical texts.

Documents are grouped by a 128-bit hash of their text, and inside a hash group by the text itself,
so two texts that merely share a hash are never taken for copies. The grouping is a partial
aggregate: each task first reduces its own copies to one row, so a text that makes up a third of
the corpus costs one row per task, not one per copy.

Null texts count as empty, and all empty texts are copies of each other. Nothing is normalised.
Of rows that repeat both id and text, ``mark_copies`` marks all as kept (they are one document),
while ``drop_copies`` returns one. A null id never stays when a copy has an id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table

_KEEP = {"largest": (F.max, F.max_by), "smallest": (F.min, F.min_by)}


def mark_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, and the text's SHA-256.

    ``keep`` says whether the row with the smallest or the largest id stays. Only ids and hashes
    are joined back; texts move once, to be compared.
    """
    pick, _ = _KEEP[keep]
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("content_hash", content_hash(F.col("text")))
    groups = (
        rows.groupBy("content_hash", "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    hashed = rows.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns."""
    _, pick_by = _KEEP[keep]
    others = [name for name in docs.columns if name != text_column]
    # A missing id sorts behind every id that could stay instead.
    rank = F.struct(
        F.col(id_column).isNotNull() if keep == "largest" else F.col(id_column).isNull(), F.col(id_column)
    )
    text = F.coalesce(F.col(text_column), F.lit(""))
    survivors = (
        docs.select(
            F.md5(text).alias("hash"),
            text.alias("body"),
            rank.alias("rank"),
            F.struct(F.col(text_column).isNull().alias("no_text"), F.struct(*others).alias("row")).alias("kept"),
        )
        .groupBy("hash", "body")
        .agg(pick_by("kept", "rank").alias("kept"))
    )
    body = F.when(~F.col("kept.no_text"), F.col("body"))
    return survivors.select(
        *[(body if name == text_column else F.col("kept.row")[name]).alias(name) for name in docs.columns]
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the latest one (largest id)."""
    return mark_copies(read_table(spark, source_dir, "documents"), keep="largest")


DOCUMENT_COPIES_SQL = """
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM docs
WINDOW same AS (PARTITION BY text)
"""
