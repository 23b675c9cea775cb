"""Scoring rules.

Account-row rules are ``Column`` expressions over one accounts row; they compare text exactly.
Signal rules turn an extract into ``(account_id, points)``: an account earns the points once,
however many of its rows match, and an account without rows earns 0 when joined to the spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.scalar import (
    band_values,
    case_tiers,
    exact_scale_offset,
    if_else,
    map_values,
    row_count_if,
    scale_offset,
    text_length,
    whole_part,
)
from donorscore.functions.text import contains_flag

# Account-row rules ------------------------------------------------------------------------------


def rolling_status_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Donor status lookup: exact values map to points, anything else (NULL too) to 0."""
    return map_values(F.col("rolling_status"), cfg.rolling_status_points, 0)


def recurring_status_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Monthly-partner status: the active value, then any recorded value, then nothing."""
    status = F.col("recurring_status")
    return case_tiers(
        [
            (status == F.lit(cfg.recurring_active_value), cfg.recurring_active_points),
            (status.isNotNull(), cfg.recurring_other_points),
        ],
        0,
    )


def consecutive_years_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Closed bands over the years of unbroken giving."""
    return band_values(F.col("consecutive_years"), cfg.consecutive_year_bands, 0)


def years_with_gifts(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """How many of the recent yearly gift counts reach the minimum count."""
    return row_count_if([F.col(c) for c in cfg.recent_gift_columns], cfg.recent_gift_min_count)


def recent_giving_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Points when the account gave in enough of the recent years."""
    return if_else(years_with_gifts(cfg) >= F.lit(cfg.recent_giving_min_years), cfg.recent_giving_points, 0)


def early_donor_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Points when the first gift is on or before the cutoff date; NULL gives 0."""
    return if_else(F.col("first_gift_date") <= F.lit(cfg.early_donor_cutoff), cfg.early_donor_points, 0)


def family_foundation_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Penalty for any recorded family foundation, the empty string included."""
    return if_else(F.col("family_foundation").isNotNull(), cfg.family_foundation_points, 0)


def years_donated_length(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Length of the years-donated text, every character counted."""
    return text_length(F.col("years_donated"))


def giving_years_estimate(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Estimated number of giving years as a double: length / divisor + offset."""
    return scale_offset(years_donated_length(cfg), cfg.giving_years_divisor, cfg.giving_years_offset)


def giving_years_whole(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Whole part of the estimate, computed in exact decimal arithmetic."""
    return whole_part(exact_scale_offset(years_donated_length(cfg), cfg.giving_years_divisor, cfg.giving_years_offset))


def giving_years_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Tiered points on the estimated giving years; thresholds compare in exact arithmetic."""
    estimate = exact_scale_offset(years_donated_length(cfg), cfg.giving_years_divisor, cfg.giving_years_offset)
    return case_tiers([(estimate >= F.lit(minimum), points) for minimum, points in cfg.giving_years_tiers], 0)


def account_point_columns(cfg: ScoreConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The seven account-row components, as int columns, in output order."""
    return {
        "rolling_status_points": rolling_status_points(cfg).cast("int"),
        "recurring_status_points": recurring_status_points(cfg).cast("int"),
        "consecutive_years_points": consecutive_years_points(cfg).cast("int"),
        "recent_giving_points": recent_giving_points(cfg).cast("int"),
        "early_donor_points": early_donor_points(cfg).cast("int"),
        "family_foundation_points": family_foundation_points(cfg).cast("int"),
        "giving_years_points": giving_years_points(cfg).cast("int"),
    }


# Signal rules -----------------------------------------------------------------------------------


def presence_points(rows: DataFrame, points: int) -> DataFrame:
    """``(account_id, points)`` for each distinct non-NULL account among ``rows``."""
    return (
        rows.where(F.col("account_id").isNotNull())
        .select("account_id")
        .distinct()
        .withColumn("points", F.lit(points).cast("int"))
    )


def answer_points(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Survey answer points: strong when the answer contains the strong word, case sensitive."""
    strong = contains_flag(F.col("answer"), cfg.survey_strong_text, ignore_case=False)
    return if_else(strong, cfg.survey_strong_points, cfg.survey_other_points).cast("int")


def first_response_per_account(responses: DataFrame) -> DataFrame:
    """Per non-NULL account, its response with the lowest submission id.

    A min over ``(submission_id, answer)`` pairs: it aggregates partially before the shuffle, so
    an account with very many responses never lands whole in one task.
    """
    first = (
        responses.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min(F.struct("submission_id", "answer")).alias("first"))
    )
    return first.select("account_id", "first.submission_id", "first.answer")


def survey_points(first_responses: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(account_id, points)`` from each account's chosen response."""
    return first_responses.select("account_id", answer_points(cfg).alias("points"))
