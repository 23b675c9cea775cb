"""Source and sink jobs: SQL extracts, the CSV export and source snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore import schemas
from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import scorecard
from donorscore.plans import extracts, scoring
from donorscore.session import job_dir
from donorscore.sources.export import read_score_export, write_score_export
from donorscore.sources.snapshot import snapshot_row_counts, write_snapshot
from donorscore.sources.sql_extracts import EXTRACT_NAMES, extract_row_counts, run_extracts
from donorscore.sources.tables import read_sources

CFG = DEFAULT_CONFIG

_EXTRACT_SQL = {
    "contacts": extracts.REGIONAL_CONTACTS_SQL,
    "accounts": extracts.ELIGIBLE_ACCOUNTS_SQL,
    "board_members": extracts.FORMER_BOARD_MEMBERS_SQL,
    "programs": extracts.PROGRAM_MEMBERSHIPS_SQL,
    "daf": extracts.DAF_ACCOUNTS_SQL,
    "stock": extracts.STOCK_ACCOUNTS_SQL,
    "planned_gift": extracts.OPEN_PLANNED_GIFTS_SQL,
    "survey_response": extracts.POSITIVE_SURVEY_RESPONSES_SQL,
    "business_owner": extracts.BUSINESS_OWNER_CONTACTS_SQL,
}

EXTRACT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_EXTRACT_SQL[name]}) {name}_rows"
    for name in EXTRACT_NAMES
)


def source_sql_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nine SQL extracts and count their rows; each result is also the view ``extract_<name>``.

    The prefix keeps common names such as ``accounts`` free for the caller's own views.
    """
    return extract_row_counts(run_extracts(spark, read_sources(spark, source_dir), CFG, view_prefix="extract_"))


def sink_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the donor scores as CSV under the work folder and read the export back."""
    out_root = job_dir(spark, "score_export", source_dir)
    written = write_score_export(scorecard.scores(read_sources(spark, source_dir), CFG), out_root, CFG)
    return read_score_export(spark, written, CFG)


SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in schemas.SOURCES
)


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the seven sources into a new published snapshot and count the rows written."""
    snapshot = write_snapshot(read_sources(spark, source_dir), job_dir(spark, "snapshot", source_dir))
    return snapshot_row_counts(spark, snapshot)


SINK_CSV_SQL = scoring.DONOR_SCORE_SQL
