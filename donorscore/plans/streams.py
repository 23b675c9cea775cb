"""Streaming jobs over the sources: survey points and gift signals kept current.

Each job streams its source's files in arrival order and keeps its progress and state in a
folder under the work folder keyed by the source location, so running it again over the same
sources resumes instead of starting over. The final result equals the batch computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore.config import DEFAULT_CONFIG
from donorscore.plans import points, scoring
from donorscore.session import job_dir
from donorscore.sources.tables import read_source, source_path
from donorscore.streaming.signals_stream import run_gift_signals_stream, run_survey_points_stream

CFG = DEFAULT_CONFIG


def survey_points_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey points per account, maintained from the form-submission stream."""
    contacts = read_source(spark, source_dir, "contacts")
    state = job_dir(spark, "survey_points_stream", source_dir)
    return run_survey_points_stream(spark, source_path(source_dir, "form_submissions"), contacts, state, CFG)


def gift_signals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift signals per account, maintained from the opportunity stream."""
    state = job_dir(spark, "gift_signals_stream", source_dir)
    return run_gift_signals_stream(spark, source_path(source_dir, "opportunities"), state, CFG)


SURVEY_POINTS_STREAM_SQL = points.SURVEY_POINTS_SQL
GIFT_SIGNALS_STREAM_SQL = scoring.GIFT_SIGNALS_SQL
