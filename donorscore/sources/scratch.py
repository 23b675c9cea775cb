"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from donorscore.session import work_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path no earlier run has used, under the folder that driver and executors share."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Later steps then start from files that outlive any executor, and every one of them sees the
    same rows.
    """
    path = new_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
