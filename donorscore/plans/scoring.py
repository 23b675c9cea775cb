"""The whole scorecard: account points, signals, components and the exported score.

``donor_score`` is the production job: it reads the seven sources (stopping on any schema
mismatch), scores every eligible household account and publishes the CSV export. The other
plans expose its stages for review: the account-row points, the gift and contact signals, the
signal columns on the spine before and after zero-filling, and all fifteen components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.config import ALL_COMPONENTS, DEFAULT_CONFIG, SIGNAL_COMPONENTS, ScoreConfig
from donorscore.functions.scalar import fill_zero
from donorscore.operators import scorecard, signals
from donorscore.plans import points
from donorscore.plans.filters import ACCOUNT_POINT_CASES_SQL
from donorscore.session import job_dir
from donorscore.sources.export import read_score_export, write_score_export
from donorscore.sources.tables import read_source, read_sources

CFG = DEFAULT_CONFIG

_ELIGIBLE_WHERE_SQL = """
WHERE lower(rtrim(account_type, ' ')) = 'household' AND lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')"""

ACCOUNT_POINTS_SQL = f"""
WITH p AS (SELECT account_id,{ACCOUNT_POINT_CASES_SQL} FROM accounts {_ELIGIBLE_WHERE_SQL})
SELECT *, CAST(rolling_status_points + recurring_status_points + consecutive_years_points + recent_giving_points
               + early_donor_points + family_foundation_points + giving_years_points AS INT) AS account_subtotal
FROM p
"""


def account_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible accounts with the seven account-row components and their subtotal."""
    return scorecard.account_points(read_source(spark, source_dir, "accounts"), CFG)


GIFT_SIGNALS_SQL = f"""
WITH pg AS ({points.PLANNED_GIFT_POINTS_SQL}), sg AS ({points.STOCK_GIFT_POINTS_SQL}),
     dg AS ({points.DAF_GIFT_POINTS_SQL}),
     ids AS (SELECT account_id FROM pg UNION SELECT account_id FROM sg UNION SELECT account_id FROM dg)
SELECT ids.account_id,
       CAST(coalesce(pg.points, 0) AS INT) AS planned_gift_points,
       CAST(coalesce(sg.points, 0) AS INT) AS stock_gift_points,
       CAST(coalesce(dg.points, 0) AS INT) AS daf_points
FROM ids LEFT JOIN pg ON ids.account_id = pg.account_id LEFT JOIN sg ON ids.account_id = sg.account_id
         LEFT JOIN dg ON ids.account_id = dg.account_id
"""


def _zero_filled(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return df.select("account_id", *[fill_zero(F.col(n)).cast("int").alias(n) for n in names])


def gift_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three gift signals per account, from one pass over the opportunities."""
    opportunities = read_source(spark, source_dir, "opportunities")
    rows = signals.signal_table({"opportunities": opportunities}, CFG, signals.GIFT_SIGNALS)
    return _zero_filled(rows, signals.GIFT_SIGNALS)


CONTACT_SIGNALS_SQL = f"""
WITH bm AS ({points.BOARD_MEMBER_POINTS_SQL}), al AS ({points.ALUMNI_POINTS_SQL}),
     sv AS ({points.SURVEY_POINTS_SQL}), bo AS ({points.BUSINESS_OWNER_POINTS_SQL}),
     vo AS ({points.VOLUNTEER_POINTS_SQL}),
     ids AS (SELECT account_id FROM bm UNION SELECT account_id FROM al UNION SELECT account_id FROM sv
             UNION SELECT account_id FROM bo UNION SELECT account_id FROM vo)
SELECT ids.account_id,
       CAST(coalesce(bm.points, 0) AS INT) AS board_member_points,
       CAST(coalesce(al.points, 0) AS INT) AS alumni_points,
       CAST(coalesce(sv.points, 0) AS INT) AS survey_points,
       CAST(coalesce(bo.points, 0) AS INT) AS business_owner_points,
       CAST(coalesce(vo.points, 0) AS INT) AS volunteer_points
FROM ids LEFT JOIN bm ON ids.account_id = bm.account_id LEFT JOIN al ON ids.account_id = al.account_id
         LEFT JOIN sv ON ids.account_id = sv.account_id LEFT JOIN bo ON ids.account_id = bo.account_id
         LEFT JOIN vo ON ids.account_id = vo.account_id
"""


def contact_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five contact signals per account: board, alumni, survey, business owner, volunteer."""
    sources = read_sources(spark, source_dir, ("contacts", "affiliations", "memberships", "programs", "form_submissions"))
    rows = signals.signal_table(sources, CFG, signals.CONTACT_SIGNALS)
    return _zero_filled(rows, signals.CONTACT_SIGNALS)


_SPINE_SIGNALS_SQL = f"""
WITH spine AS (SELECT account_id FROM accounts {_ELIGIBLE_WHERE_SQL}),
     bm AS ({points.BOARD_MEMBER_POINTS_SQL}), al AS ({points.ALUMNI_POINTS_SQL}),
     dg AS ({points.DAF_GIFT_POINTS_SQL}), pg AS ({points.PLANNED_GIFT_POINTS_SQL}),
     sg AS ({points.STOCK_GIFT_POINTS_SQL}), sv AS ({points.SURVEY_POINTS_SQL}),
     bo AS ({points.BUSINESS_OWNER_POINTS_SQL}), vo AS ({points.VOLUNTEER_POINTS_SQL})
SELECT spine.account_id, bm.points AS board_member_points, al.points AS alumni_points, dg.points AS daf_points,
       pg.points AS planned_gift_points, sg.points AS stock_gift_points, sv.points AS survey_points,
       bo.points AS business_owner_points, vo.points AS volunteer_points
FROM spine
LEFT JOIN bm ON spine.account_id = bm.account_id LEFT JOIN al ON spine.account_id = al.account_id
LEFT JOIN dg ON spine.account_id = dg.account_id LEFT JOIN pg ON spine.account_id = pg.account_id
LEFT JOIN sg ON spine.account_id = sg.account_id LEFT JOIN sv ON spine.account_id = sv.account_id
LEFT JOIN bo ON spine.account_id = bo.account_id LEFT JOIN vo ON spine.account_id = vo.account_id
"""

SPINE_SIGNALS_SQL = f"""
SELECT account_id, {", ".join(f"CAST({c} AS INT) AS {c}" for c in SIGNAL_COMPONENTS)}
FROM ({_SPINE_SIGNALS_SQL}) j
"""


def join_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight signal columns on the eligible-account spine; NULL where a signal is absent."""
    return scorecard.spine_signals(read_sources(spark, source_dir), CFG)


SPINE_SIGNALS_FILLED_SQL = f"""
SELECT account_id, {", ".join(f"CAST(coalesce({c}, 0) AS INT) AS {c}" for c in SIGNAL_COMPONENTS)}
FROM ({_SPINE_SIGNALS_SQL}) j
"""


def fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spine's signal columns with every missing signal scored 0."""
    return _zero_filled(scorecard.spine_signals(read_sources(spark, source_dir), CFG), SIGNAL_COMPONENTS)


SCORE_COMPONENTS_SQL = f"""
WITH a AS ({ACCOUNT_POINTS_SQL}), s AS ({SPINE_SIGNALS_FILLED_SQL})
SELECT a.account_id, {", ".join(("a." if c in ALL_COMPONENTS[:7] else "s.") + c for c in ALL_COMPONENTS)}
FROM a JOIN s ON a.account_id = s.account_id
"""


def score_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fifteen components for every eligible account, zero-filled."""
    return scorecard.score_components(read_sources(spark, source_dir), CFG, ALL_COMPONENTS)


DONOR_SCORE_SQL = f"""
SELECT account_id, CAST({" + ".join(CFG.summed_components)} AS INT) AS score
FROM ({SCORE_COMPONENTS_SQL}) c
"""


def score_and_export(spark: SparkSession, source_dir: str, out_root: str, cfg: ScoreConfig = CFG) -> DataFrame:
    """Score from ``source_dir``, publish the CSV export under ``out_root``, return it read back."""
    result = scorecard.scores(read_sources(spark, source_dir), cfg)
    return read_score_export(spark, write_score_export(result, out_root, cfg), cfg)


def donor_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every eligible household account and publish the export: ``(account_id, score)``."""
    return score_and_export(spark, source_dir, job_dir(spark, "donor_score", source_dir), CFG)


ALL_COMPONENTS_SCORE_SQL = f"""
SELECT account_id, CAST({" + ".join(ALL_COMPONENTS)} AS INT) AS score
FROM ({SCORE_COMPONENTS_SQL}) c
"""


def score_all_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The variant score adding all fifteen components, exported the same way."""
    cfg = CFG.with_all_components()
    return score_and_export(spark, source_dir, job_dir(spark, "score_all_components", source_dir), cfg)
