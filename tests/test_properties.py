"""Laws the scorecard must keep on the sample tables, whatever their contents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from donorscore.config import ALL_COMPONENTS, DEFAULT_CONFIG, DEFAULT_SUMMED, SIGNAL_COMPONENTS
from donorscore.operators import rules, scorecard, segments
from donorscore.sources.sql_extracts import run_extracts
from donorscore.sources.tables import read_sources

CFG = DEFAULT_CONFIG


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_root):
    return read_sources(spark, str(data_root / request.param))


def _rows(df):
    """Rows as a multiset, so NULLs and order do not matter."""
    return Counter(tuple(r) for r in df.collect())


def test_one_score_per_eligible_account_within_bounds(src):
    scores = scorecard.scores(src, CFG)
    eligible = segments.eligible_accounts(src["accounts"], CFG)
    assert scores.count() == eligible.count() == scores.select("account_id").distinct().count()
    bounds = scores.agg(F.min("score"), F.max("score"), F.count(F.when(F.col("score").isNull(), 1))).first()
    assert bounds[0] >= -15 and bounds[1] <= 110 and bounds[2] == 0
    wide = scorecard.scores(src, CFG.with_all_components()).agg(F.min("score"), F.max("score")).first()
    assert wide[0] >= -15 and wide[1] <= 145


def test_score_is_the_sum_of_its_components(src):
    comps = scorecard.score_components(src, CFG, ALL_COMPONENTS)
    expected_default = comps.select("account_id", sum(F.col(c) for c in DEFAULT_SUMMED).alias("score"))
    expected_all = comps.select("account_id", sum(F.col(c) for c in ALL_COMPONENTS).alias("score"))
    assert _rows(scorecard.scores(src, CFG)) == _rows(expected_default)
    assert _rows(scorecard.scores(src, CFG.with_all_components())) == _rows(expected_all)
    assert comps.where(" OR ".join(f"{c} IS NULL" for c in ALL_COMPONENTS)).count() == 0


def test_repeated_and_reshuffled_rows_change_nothing(src):
    doubled = {name: df.unionByName(df).repartition(5) for name, df in src.items()}
    doubled["accounts"] = src["accounts"].repartition(3)
    assert _rows(scorecard.scores(doubled, CFG.with_all_components())) == _rows(
        scorecard.scores(src, CFG.with_all_components())
    )


def test_survey_owner_and_volunteer_inputs_never_move_the_default_score(src):
    changed = dict(src)
    changed["form_submissions"] = src["form_submissions"].limit(0)
    changed["memberships"] = src["memberships"].limit(0)
    changed["contacts"] = src["contacts"].withColumn("business_owner", F.lit("Yes"))
    assert _rows(scorecard.scores(changed, CFG)) == _rows(scorecard.scores(src, CFG))


def test_fused_signals_equal_one_join_per_signal(src):
    """The single-aggregate signal plan against eight separate extracts joined one by one."""
    per_signal = {
        "board_member_points": rules.presence_points(
            segments.former_board_members(src["affiliations"], src["contacts"], CFG), CFG.board_member_points
        ),
        "alumni_points": rules.presence_points(
            segments.alumni_contacts(segments.regional_contacts(src["contacts"], CFG), CFG), CFG.alumni_points
        ),
        "daf_points": rules.presence_points(segments.daf_accounts(src["opportunities"], CFG), CFG.daf_points),
        "planned_gift_points": rules.presence_points(
            segments.open_planned_gifts(src["opportunities"], CFG), CFG.planned_gift_points
        ),
        "stock_gift_points": rules.presence_points(segments.stock_accounts(src["opportunities"], CFG), CFG.stock_gift_points),
        "survey_points": rules.survey_points(
            rules.first_response_per_account(
                segments.positive_survey_responses(src["form_submissions"], src["contacts"], CFG)
            ),
            CFG,
        ),
        "business_owner_points": rules.presence_points(
            segments.business_owner_contacts(src["contacts"], CFG), CFG.business_owner_points
        ),
        "volunteer_points": rules.presence_points(
            segments.volunteer_memberships(
                segments.program_memberships(src["memberships"], src["programs"], src["contacts"], CFG), CFG
            ),
            CFG.volunteer_points,
        ),
    }
    plain = segments.eligible_accounts(src["accounts"], CFG).select("account_id")
    for name in SIGNAL_COMPONENTS:
        plain = plain.join(per_signal[name].withColumnRenamed("points", name), "account_id", "left")
    assert _rows(plain.select("account_id", *SIGNAL_COMPONENTS)) == _rows(scorecard.spine_signals(src, CFG))


def test_both_volunteer_extracts_agree(src):
    filtered_after = segments.volunteer_memberships(
        segments.program_memberships(src["memberships"], src["programs"], src["contacts"], CFG), CFG
    )
    filtered_inside = segments.volunteer_memberships_sql(src["memberships"], src["programs"], src["contacts"], CFG)
    assert _rows(filtered_after) == _rows(filtered_inside)


def test_sql_extracts_equal_dataframe_extracts(spark, src):
    sql = run_extracts(spark, src, CFG, names=(
        "contacts", "accounts", "board_members", "programs", "daf", "stock", "planned_gift",
        "survey_response", "business_owner",
    ), view_prefix="extract_")
    frames = {
        "contacts": segments.regional_contacts(src["contacts"], CFG),
        "accounts": segments.eligible_accounts(src["accounts"], CFG),
        "board_members": segments.former_board_members(src["affiliations"], src["contacts"], CFG),
        "programs": segments.program_memberships(src["memberships"], src["programs"], src["contacts"], CFG),
        "daf": segments.daf_accounts(src["opportunities"], CFG),
        "stock": segments.stock_accounts(src["opportunities"], CFG),
        "planned_gift": segments.open_planned_gifts(src["opportunities"], CFG),
        "survey_response": segments.positive_survey_responses(src["form_submissions"], src["contacts"], CFG),
        "business_owner": segments.business_owner_contacts(src["contacts"], CFG),
    }
    for name, df in frames.items():
        assert sql[name].columns == df.columns, name
        assert _rows(sql[name]) == _rows(df), name
        assert spark.table(f"extract_{name}").count() == df.count(), name
