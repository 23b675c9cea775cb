"""Whole-output replacement without deleting anything.

An output folder holds one sub-folder per write (``v-<time>-<id>``) and a ``_published`` set of
markers. A write goes to a new version folder; only after every file of it is committed does a
marker name it. Readers take the newest published version, so a job stopped half-way leaves the
previous output in force, and a rerun publishes a complete new one. Older versions stay on disk
for the storage retention policy to expire.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_MARKERS = "_published"


def new_version(root: str) -> tuple[str, str]:
    """A fresh version id and its folder under ``root``; ids sort in creation order."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    return version, f"{root.rstrip('/')}/{version}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Mark ``version`` as complete; it becomes the output readers see."""
    marker = spark.range(1).select(F.lit(version).alias("version"))
    marker.write.mode("errorifexists").text(f"{root.rstrip('/')}/{_MARKERS}/{version}")


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version under ``root``, or None when nothing is published."""
    try:
        markers = spark.read.text(f"{root.rstrip('/')}/{_MARKERS}/*")
        row = markers.agg(F.max("value").alias("version")).first()
    except AnalysisException:
        return None
    if row is None or row["version"] is None:
        return None
    return f"{root.rstrip('/')}/{row['version']}"
