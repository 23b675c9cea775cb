"""Reports for the people who use the scores.

``score_distribution`` shows how many eligible households sit at each score, so a change of
weights can be judged against live data before it is adopted; ``component_distribution`` does
the same for each of the fifteen components. ``top_prospects`` lists, per
billing state, the highest-scoring households: the call list for gift officers of that region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.config import ALL_COMPONENTS, DEFAULT_CONFIG, ScoreConfig
from donorscore.operators import reports, scorecard
from donorscore.plans import scoring
from donorscore.sources.tables import read_sources

CFG = DEFAULT_CONFIG
PROSPECTS_PER_STATE = 25

SCORE_DISTRIBUTION_SQL = f"""
SELECT score, CAST(count(*) AS BIGINT) AS accounts FROM ({scoring.DONOR_SCORE_SQL}) s GROUP BY score
"""


def score_distribution(spark: SparkSession, source_dir: str, cfg: ScoreConfig = CFG) -> DataFrame:
    """``(score, accounts)``: the number of eligible households at each default score."""
    return reports.value_counts(scorecard.scores(read_sources(spark, source_dir), cfg), "score")


TOP_PROSPECTS_SQL = f"""
WITH s AS (
    SELECT d.account_id, d.score, a.billing_state_code
    FROM ({scoring.DONOR_SCORE_SQL}) d JOIN accounts a ON a.account_id = d.account_id
), ranked AS (
    SELECT billing_state_code, account_id, score,
           row_number() OVER (PARTITION BY billing_state_code ORDER BY score DESC, account_id) AS rank
    FROM s
)
SELECT billing_state_code, CAST(rank AS INT) AS rank, account_id, score
FROM ranked WHERE rank <= {PROSPECTS_PER_STATE}
"""


def top_prospects(
    spark: SparkSession, source_dir: str, cfg: ScoreConfig = CFG, per_state: int = PROSPECTS_PER_STATE
) -> DataFrame:
    """Per billing state, the ``per_state`` highest default scores (ties by account id)."""
    scored = scorecard.scores(read_sources(spark, source_dir), cfg, carry=["billing_state_code"])
    top = reports.top_k_per_group(scored, "billing_state_code", [F.col("score").desc()], "account_id", per_state)
    return top.select("billing_state_code", F.col("rank").cast("int").alias("rank"), "account_id", "score")


COMPONENT_DISTRIBUTION_SQL = f"""
WITH c AS ({scoring.SCORE_COMPONENTS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS component, {name} AS points, CAST(count(*) AS BIGINT) AS accounts FROM c GROUP BY {name}"
    for name in ALL_COMPONENTS
)


def component_distribution(spark: SparkSession, source_dir: str, cfg: ScoreConfig = CFG) -> DataFrame:
    """``(component, points, accounts)``: eligible households at each value of each component."""
    components = scorecard.score_components(read_sources(spark, source_dir), cfg, ALL_COMPONENTS)
    long = components.unpivot("account_id", list(ALL_COMPONENTS), "component", "points")
    return long.groupBy("component", "points").agg(F.count(F.lit(1)).alias("accounts"))
