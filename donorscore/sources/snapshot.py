"""Consistent snapshots of the seven CRM sources.

A live CRM changes while a job runs, and Spark may read a source more than once (a retried
task, a second branch of the plan). Copying the sources to Parquet first fixes one state for the
whole scoring run. A snapshot is a version folder holding one Parquet table per source, written
with the declared schema and published only after all tables are complete, so a run never sees
a mix of two snapshots and a stopped copy is simply never published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore import schemas
from donorscore.sources import versions
from donorscore.sources.tables import conform, read_sources, source_path


def write_snapshot(sources: Mapping[str, DataFrame], out_root: str) -> str:
    """Copy every source to a new snapshot version, publish it and return its folder."""
    if not sources:
        raise ValueError("no sources to snapshot")
    spark = next(iter(sources.values())).sparkSession
    version, path = versions.new_version(out_root)
    for name, df in sources.items():
        conform(df, name).write.mode("errorifexists").parquet(source_path(path, name))
    versions.publish(spark, out_root, version)
    return path


def latest_snapshot(spark: SparkSession, out_root: str) -> str:
    """Folder of the newest published snapshot."""
    path = versions.latest(spark, out_root)
    if path is None:
        raise FileNotFoundError(f"no published snapshot under {out_root}")
    return path


def read_snapshot(spark: SparkSession, snapshot_dir: str, names=None) -> dict[str, DataFrame]:
    """The sources of one snapshot, checked against their declared schemas."""
    return read_sources(spark, snapshot_dir, names)


def snapshot_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """``(table_name, row_count)`` of every table in a snapshot, counted from the written files."""
    parts = []
    for name in schemas.SOURCES:
        df = spark.read.parquet(source_path(snapshot_dir, name))
        parts.append(df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
