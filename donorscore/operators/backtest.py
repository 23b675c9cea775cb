"""How well the score would have told, in past years, who goes on to plan a gift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.scalar import row_sum
from donorscore.functions.text import equals_text
from donorscore.operators import rules, segments
from donorscore.operators.care import HISTORY_YEARS, unbroken_years, years_text
from donorscore.operators.giving import WON_STAGE


def score_backtest(
    accounts: DataFrame, opportunities: DataFrame, first_year: int, last_year: int, years_ahead: int = 3, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``year, past_score, households, planned_givers`` at the end of each year from ``first_year`` to ``last_year``.

    Counted are the eligible accounts that had given by then but had planned no gift, by the points that their
    gifts until then were worth. Planned givers planned their first gift within the ``years_ahead`` that followed.

    The rules only ask in which years an account gave and when each kind of gift came first. So one pass over the
    gifts, reduced inside each task, serves all years, and repeated rows change nothing.
    """
    won = equals_text(F.col("stage"), WON_STAGE, ignore_case=cfg.ignore_case)
    planned = equals_text(F.col("gift_type"), cfg.planned_gift_type, ignore_case=cfg.ignore_case) & (F.col("amount") > 0)
    closed = F.year("close_date")
    created = F.year(F.to_utc_timestamp("created_at", F.current_timezone()))
    pasts = (
        opportunities.where("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.array_sort(F.collect_set(F.when(won, closed))).alias("years"),
            F.min(F.when(won, F.col("close_date"))).alias("first_gift_date"),
            F.min(F.when(segments.is_stock_gift(cfg), closed)).alias("stock_year"),
            F.min(F.when(segments.is_daf_gift(cfg), closed)).alias("daf_year"),
            F.min(F.when(planned, created)).alias("planned_year"),
        )
        .where(F.size("years") > 0)
        .join(segments.eligible_accounts(accounts, cfg).select("account_id"), "account_id", "left_semi")
    )
    year = F.col("year")
    then = (
        pasts.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .where((F.year("first_gift_date") <= year) & (F.col("planned_year").isNull() | (F.col("planned_year") > year)))
        .withColumn("years", F.filter("years", lambda given: given <= year))
        # The account row as it stood at the end of the year, under the names that the rules read.
        .withColumns(
            {f"gifts_y{k}": F.array_contains("years", year - k).cast("int") for k in range(HISTORY_YEARS)}
            | {"years_donated": years_text(F.col("years")), "consecutive_years": unbroken_years(F.col("years"), year)}
        )
    )
    past_score = row_sum(
        [
            rules.consecutive_years_points(cfg),
            rules.recent_giving_points(cfg),
            rules.early_donor_points(cfg),
            rules.giving_years_points(cfg),
            F.when(F.col("stock_year") <= year, cfg.stock_gift_points).otherwise(0),
            F.when(F.col("daf_year") <= year, cfg.daf_points).otherwise(0),
        ]
    )
    return then.groupBy("year", past_score.cast("int").alias("past_score")).agg(
        F.count(F.lit(1)).alias("households"), F.count_if(F.col("planned_year") <= year + years_ahead).alias("planned_givers")
    )
