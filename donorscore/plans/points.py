"""One query per scoring component.

Account-row components give one row per accounts row. Signal components give one row per
distinct non-NULL account that earns the signal; an account without a row earns 0 when the
signals are joined to the spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import rules, segments
from donorscore.plans import extracts
from donorscore.sources.tables import read_source

CFG = DEFAULT_CONFIG


def _account_rule(spark: SparkSession, source_dir: str, rule: Column) -> DataFrame:
    accounts = read_source(spark, source_dir, "accounts")
    return accounts.select("account_id", rule.cast("int").alias("points"))


ROLLING_STATUS_POINTS_SQL = """
SELECT account_id, CAST(CASE rolling_status WHEN 'Active' THEN 5 WHEN 'Lapsed' THEN 3 ELSE 0 END AS INT) AS points
FROM accounts
"""


def points_rolling_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor status: active 5, lapsed 3, anything else 0."""
    return _account_rule(spark, source_dir, rules.rolling_status_points(CFG))


RECURRING_STATUS_POINTS_SQL = """
SELECT account_id,
       CAST(CASE WHEN recurring_status = 'Active' THEN 5 WHEN recurring_status IS NOT NULL THEN 1 ELSE 0 END AS INT)
           AS points
FROM accounts
"""


def points_recurring_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly-partner status: active 5, any other recorded status 1, none 0."""
    return _account_rule(spark, source_dir, rules.recurring_status_points(CFG))


CONSECUTIVE_YEARS_POINTS_SQL = """
SELECT account_id,
       CAST(CASE WHEN consecutive_years BETWEEN 8 AND 10 THEN 15 WHEN consecutive_years BETWEEN 11 AND 14 THEN 20
                 WHEN consecutive_years >= 15 THEN 25 ELSE 0 END AS INT) AS points
FROM accounts
"""


def points_consecutive_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years of unbroken giving: 8-10 gives 15, 11-14 gives 20, 15 or more gives 25."""
    return _account_rule(spark, source_dir, rules.consecutive_years_points(CFG))


RECENT_GIVING_POINTS_SQL = """
SELECT account_id,
       CAST(CASE WHEN (coalesce(gifts_y0 >= 1, false)::INT + coalesce(gifts_y1 >= 1, false)::INT
                       + coalesce(gifts_y2 >= 1, false)::INT + coalesce(gifts_y3 >= 1, false)::INT
                       + coalesce(gifts_y4 >= 1, false)::INT + coalesce(gifts_y5 >= 1, false)::INT) >= 3
                 THEN 5 ELSE 0 END AS INT) AS points
FROM accounts
"""


def points_recent_giving(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 when the account gave in at least three of the last six years."""
    return _account_rule(spark, source_dir, rules.recent_giving_points(CFG))


EARLY_DONOR_POINTS_SQL = """
SELECT account_id, CAST(CASE WHEN first_gift_date <= DATE '2004-12-31' THEN 5 ELSE 0 END AS INT) AS points
FROM accounts
"""


def points_early_donor(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 when the first gift is on or before the early-donor cutoff."""
    return _account_rule(spark, source_dir, rules.early_donor_points(CFG))


FAMILY_FOUNDATION_POINTS_SQL = """
SELECT account_id, CAST(CASE WHEN family_foundation IS NOT NULL THEN -15 ELSE 0 END AS INT) AS points
FROM accounts
"""


def points_family_foundation(spark: SparkSession, source_dir: str) -> DataFrame:
    """-15 for any recorded family foundation, which would receive the estate instead."""
    return _account_rule(spark, source_dir, rules.family_foundation_points(CFG))


GIVING_YEARS_POINTS_SQL = """
SELECT account_id,
       CAST(CASE WHEN length(years_donated) >= 49 THEN 13 WHEN length(years_donated) >= 39 THEN 10 ELSE 0 END AS INT)
           AS points
FROM accounts
"""


def points_giving_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """13 or 10 points on the giving years estimated from the years-donated text."""
    return _account_rule(spark, source_dir, rules.giving_years_points(CFG))


def _presence_sql(extract_sql: str, points: int) -> str:
    return f"""
SELECT DISTINCT account_id, CAST({points} AS INT) AS points
FROM ({extract_sql}) x WHERE account_id IS NOT NULL
"""


BOARD_MEMBER_POINTS_SQL = _presence_sql(extracts.FORMER_BOARD_MEMBERS_SQL, 5)


def points_board_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 for accounts with a former member of the organization's board."""
    return rules.presence_points(extracts.former_board_members(spark, source_dir), CFG.board_member_points)


ALUMNI_POINTS_SQL = _presence_sql(extracts.ALUMNI_CONTACTS_SQL, 5)


def points_alumni(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 for accounts with a regional contact who is former staff."""
    return rules.presence_points(extracts.alumni_contacts(spark, source_dir), CFG.alumni_points)


PLANNED_GIFT_POINTS_SQL = _presence_sql(extracts.OPEN_PLANNED_GIFTS_SQL, 25)


def points_planned_gift(spark: SparkSession, source_dir: str) -> DataFrame:
    """25 for accounts with an open planned gift."""
    return rules.presence_points(extracts.open_planned_gifts(spark, source_dir), CFG.planned_gift_points)


STOCK_GIFT_POINTS_SQL = _presence_sql(extracts.STOCK_ACCOUNTS_SQL, 7)


def points_stock_gift(spark: SparkSession, source_dir: str) -> DataFrame:
    """7 for accounts that ever gave a stock gift."""
    return rules.presence_points(extracts.stock_accounts(spark, source_dir), CFG.stock_gift_points)


DAF_GIFT_POINTS_SQL = _presence_sql(extracts.DAF_ACCOUNTS_SQL, 10)


def points_daf_gift(spark: SparkSession, source_dir: str) -> DataFrame:
    """10 for accounts that ever gave through a donor-advised fund."""
    return rules.presence_points(extracts.daf_accounts(spark, source_dir), CFG.daf_points)


SURVEY_POINTS_SQL = f"""
SELECT account_id, CAST(CASE WHEN contains(answer, 'have') THEN 20 ELSE 10 END AS INT) AS points
FROM ({extracts.FIRST_POSITIVE_RESPONSE_SQL}) x
"""


def points_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """20 when the account's first positive answer says 'have' (case sensitive), else 10."""
    return rules.survey_points(extracts.dedup_keep_first(spark, source_dir), CFG)


BUSINESS_OWNER_POINTS_SQL = _presence_sql(extracts.BUSINESS_OWNER_CONTACTS_SQL, 10)


def points_business_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """10 for accounts with a contact known to own a business."""
    return rules.presence_points(extracts.business_owner_contacts(spark, source_dir), CFG.business_owner_points)


VOLUNTEER_POINTS_SQL = _presence_sql(extracts.VOLUNTEER_MEMBERSHIPS_SQL, 5)


def points_volunteer(spark: SparkSession, source_dir: str) -> DataFrame:
    """5 for accounts with a contact in a volunteer program."""
    memberships = segments.volunteer_memberships_sql(
        read_source(spark, source_dir, "memberships"),
        read_source(spark, source_dir, "programs"),
        read_source(spark, source_dir, "contacts"),
        CFG,
    )
    return rules.presence_points(memberships, CFG.volunteer_points)
