"""Reading corpus tables and their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD_GAPS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_words(text: Column) -> Column:
    """The words of a text as an array; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), "")
