"""The score export: CSV with a header row, replaced as a whole on every run.

The export has two fields, the account id and its integer score, under configurable headings
(``AccountId`` and ``Score`` by default) and no index column. Each run writes a
new version and publishes it only when complete (``donorscore.sources.versions``), so readers
never see a half-written export. Files are written in parallel, one per task; a single file is
produced only when asked for, since it funnels every row through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.sources import versions

# Ids go out and come back as they are, outer spaces included.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Scores and ids are never null, so on reading an empty field is an empty id; no field holds this text.
_NO_VALUE = "\0"


def write_csv_version(rows: DataFrame, out_root: str, *, single_file: bool = False) -> str:
    """Write ``rows`` with a header as a new published CSV version under ``out_root``; returns its folder."""
    version, path = versions.new_version(out_root)
    if single_file:
        # A shuffle in front of the single writer keeps the work behind it parallel.
        rows = rows.repartition(1)
    rows.write.mode("errorifexists").options(header=True, **_KEEP_SPACES).csv(path)
    versions.publish(rows.sparkSession, out_root, version)
    return path


def write_score_export(
    scores: DataFrame, out_root: str, cfg: ScoreConfig = DEFAULT_CONFIG, *, single_file: bool = False
) -> str:
    """Write ``(account_id, score)`` rows as a new published CSV version; returns its folder."""
    rows = scores.select(
        F.col("account_id").alias(cfg.export_id_heading),
        F.col("score").cast("int").alias(cfg.export_score_heading),
    )
    return write_csv_version(rows, out_root, single_file=single_file)


def read_score_export(spark: SparkSession, path: str, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read one export version back by its header, as ``(account_id string, score int)``."""
    schema = f"`{cfg.export_id_heading}` string, `{cfg.export_score_heading}` int"
    rows = spark.read.options(header=True, enforceSchema=False, nullValue=_NO_VALUE, **_KEEP_SPACES).schema(schema).csv(path)
    return rows.select(
        F.col(cfg.export_id_heading).alias("account_id"), F.col(cfg.export_score_heading).alias("score")
    )


def read_latest_export(spark: SparkSession, out_root: str, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """The newest complete export under ``out_root``."""
    path = versions.latest(spark, out_root)
    if path is None:
        raise FileNotFoundError(f"no published score export under {out_root}")
    return read_score_export(spark, path, cfg)
