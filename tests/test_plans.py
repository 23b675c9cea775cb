"""Physical-plan checks: the scorecard stays JVM-side, prunes columns and reads each source once."""

from __future__ import annotations

import re

import pytest

from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import scorecard, segments
from donorscore.operators.joins import left_lookup
from donorscore.sources.tables import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, sf001):
    return read_sources(spark, sf001)


@pytest.mark.parametrize("build", ["scores", "components", "all"])
def test_no_python_or_cartesian_operators(src, build):
    df = {
        "scores": lambda: scorecard.scores(src, DEFAULT_CONFIG),
        "components": lambda: scorecard.score_components(src, DEFAULT_CONFIG),
        "all": lambda: scorecard.scores(src, DEFAULT_CONFIG.with_all_components()),
    }[build]()
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_each_source_is_scanned_once(src):
    plan = _plan(scorecard.score_components(src, DEFAULT_CONFIG))
    for name in ("accounts", "opportunities", "contacts", "affiliations", "memberships", "form_submissions"):
        scans = re.findall(rf"FileScan parquet [^\n]*{name}\.parquet", plan)
        assert len(scans) == 1, (name, len(scans))


def test_default_score_skips_sources_it_does_not_need(src):
    plan = _plan(scorecard.scores(src, DEFAULT_CONFIG))
    assert "form_submissions.parquet" not in plan
    assert "memberships.parquet" not in plan


def test_account_scan_reads_only_rule_columns(src):
    plan = _plan(scorecard.scores(src, DEFAULT_CONFIG))
    scan = next(line for line in plan.splitlines() if "accounts.parquet" in line)
    for carried in ("billing_street", "billing_city", "partnership_status", "last_gift_date", "gift_count"):
        assert carried not in scan


def test_signals_reduced_by_one_grouping(src):
    """All eight signals meet in one account-keyed aggregation (a partial and a final step)."""
    plan = _plan(scorecard.spine_signals(src, DEFAULT_CONFIG))
    assert len(re.findall(r"Aggregate\(keys?=\[account_id#", plan)) == 2, plan
    assert len(re.findall(r"Aggregate\(keys?=\[contact_id#", plan)) == 2, plan


def test_left_lookup_null_keys_match_nothing(spark):
    # Made-up rows: a right key that looks like a stand-in must still not match a NULL key.
    left = spark.createDataFrame([("r1", None), ("r2", "k1"), ("r3", None), ("r4", "k9")], "rid string, k string")
    right = spark.createDataFrame([("k1", "one"), ("\u0000r1", "trap")], "k string, v string")
    out = left_lookup(left, right, "k", "k", {"v": "v"}, spread_by="rid")
    assert sorted((r.rid, r.v) for r in out.collect()) == [("r1", None), ("r2", "one"), ("r3", None), ("r4", None)]


def test_default_score_aggregates_by_hash(src):
    """Without the survey signal every reduction is a hash aggregate, never a sort."""
    plan = _plan(scorecard.scores(src, DEFAULT_CONFIG))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_building_the_programs_join_runs_no_job(spark, src):
    spark.sparkContext.setJobGroup("programs-join", "building only")
    try:
        segments.membership_programs(src["memberships"], src["programs"])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("programs-join")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_default_score_looks_up_only_board_members(src):
    """Contacts are filtered by the board roles, not joined as a whole."""
    plan = _plan(scorecard.scores(src, DEFAULT_CONFIG))
    assert "LeftSemi" in plan
    assert not re.search(r"Aggregate\(keys?=\[contact_id#", plan)
