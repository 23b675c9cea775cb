"""Row filters and column shaping over single sources.

Each function reads what it needs from ``source_dir`` (checked against the declared schemas)
and returns a lazy DataFrame. The ``*_SQL`` constants state the same result in plain SQL over
the source tables; the test suite compares both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore import schemas
from donorscore.config import DEFAULT_CONFIG
from donorscore.functions.text import contains_text, in_texts
from donorscore.operators import rules, segments
from donorscore.sources.tables import read_source

CFG = DEFAULT_CONFIG

ACCOUNT_COLUMNS_SQL = ", ".join(f.name for f in schemas.ACCOUNTS.fields)
GIFT_COLUMNS_SQL = ", ".join(f.name for f in schemas.OPPORTUNITIES.fields)
SUBMISSION_COLUMNS_SQL = ", ".join(f.name for f in schemas.FORM_SUBMISSIONS.fields)


DAF_GIFTS_SQL = f"""
SELECT {GIFT_COLUMNS_SQL} FROM opportunities
WHERE lower(rtrim(gift_type, ' ')) = 'donor advised fund'
"""


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gifts whose type is donor advised fund (ignoring case and trailing spaces)."""
    return read_source(spark, source_dir, "opportunities").where(segments.is_daf_gift(CFG))


US_CA_ACCOUNTS_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL} FROM accounts
WHERE lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')
"""


def filter_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts billed in the United States or Canada; account type is not tested."""
    accounts = read_source(spark, source_dir, "accounts")
    return accounts.where(in_texts(F.col("billing_country_code"), CFG.eligible_billing_countries))


OPEN_STAGE_GIFTS_SQL = f"""
SELECT {GIFT_COLUMNS_SQL} FROM opportunities
WHERE stage IS NOT NULL
  AND lower(rtrim(stage, ' ')) NOT IN ('withdrawn', 'closed lost', 'closed won', 'pledge completed',
                                       'contractual posted', 'refunded', 'voided', 'to be deleted')
"""


def filter_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gifts whose stage is recorded and is not a closing or cancelling stage."""
    return read_source(spark, source_dir, "opportunities").where(segments.is_open_stage(CFG))


LINKED_SUBMISSIONS_SQL = f"""
SELECT {SUBMISSION_COLUMNS_SQL} FROM form_submissions WHERE contact_id IS NOT NULL
"""


def filter_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form submissions linked to a contact (the contact need not exist)."""
    return read_source(spark, source_dir, "form_submissions").where(F.col("contact_id").isNotNull())


POSITIVE_AMOUNT_GIFTS_SQL = f"""
SELECT {GIFT_COLUMNS_SQL} FROM opportunities WHERE amount > 0
"""


def filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gifts with a positive amount; zero, refunds and NULL amounts are dropped."""
    return read_source(spark, source_dir, "opportunities").where(F.col("amount") > F.lit(0))


EARLY_DONOR_ACCOUNTS_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL} FROM accounts WHERE first_gift_date <= DATE '2004-12-31'
"""


def filter_date(spark: SparkSession, source_dir: str, cutoff: date = CFG.early_donor_cutoff) -> DataFrame:
    """Accounts whose first gift is on or before the early-donor cutoff."""
    return read_source(spark, source_dir, "accounts").where(F.col("first_gift_date") <= F.lit(cutoff))


CONSIDERING_ANSWERS_SQL = f"""
SELECT {SUBMISSION_COLUMNS_SQL} FROM form_submissions
WHERE contains(lower(answer), 'consider') AND NOT contains(lower(answer), 'not')
"""


def filter_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers that mention considering a gift and contain no 'not' (ignoring case)."""
    answer = F.col("answer")
    return read_source(spark, source_dir, "form_submissions").where(
        contains_text(answer, "consider") & ~contains_text(answer, "not")
    )


LINKED_POSITIVE_ANSWERS_SQL = f"""
SELECT {SUBMISSION_COLUMNS_SQL} FROM form_submissions
WHERE contact_id IS NOT NULL
  AND (contains(lower(answer), 'have') OR contains(lower(answer), 'consider'))
  AND NOT contains(lower(answer), 'not')
"""


def filter_compound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked answers saying a bequest was made or is considered."""
    return read_source(spark, source_dir, "form_submissions").where(segments.is_positive_response(CFG))


SCORED_ACCOUNT_COLUMNS_SQL = f"""
SELECT {", ".join(schemas.SCORED_ACCOUNT_COLUMNS)} FROM accounts
"""


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the account columns the scoring rules read."""
    return read_source(spark, source_dir, "accounts").select(*schemas.SCORED_ACCOUNT_COLUMNS)


ACCOUNTS_KEYED_AS_ACCOUNTID_SQL = f"""
SELECT account_id AS AccountId, {ACCOUNT_COLUMNS_SQL.replace("account_id, ", "", 1)} FROM accounts
"""


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """All account columns with the key spelled ``AccountId`` as in the score export."""
    return read_source(spark, source_dir, "accounts").withColumnsRenamed({"account_id": CFG.export_id_heading})


BOARD_MEMBER_ACCOUNTS_SQL = """
SELECT c.account_id
FROM affiliations a LEFT JOIN contacts c ON a.contact_id = c.contact_id
WHERE a.organization_id = '0018W000JMAIjoYpHe' AND a.record_type_id = '0128W000000BoRdQA1'
  AND lower(rtrim(a.title, ' ')) = 'board member' AND lower(rtrim(a.status, ' ')) = 'former'
"""


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The former-board-member extract reduced to its account column."""
    board = segments.former_board_members(
        read_source(spark, source_dir, "affiliations"), read_source(spark, source_dir, "contacts"), CFG
    )
    return board.drop("contact_id", "matched_contact_id")


ACCOUNT_POINT_CASES_SQL = """
    CAST(CASE rolling_status WHEN 'Active' THEN 5 WHEN 'Lapsed' THEN 3 ELSE 0 END AS INT) AS rolling_status_points,
    CAST(CASE WHEN recurring_status = 'Active' THEN 5 WHEN recurring_status IS NOT NULL THEN 1 ELSE 0 END AS INT)
        AS recurring_status_points,
    CAST(CASE WHEN consecutive_years BETWEEN 8 AND 10 THEN 15 WHEN consecutive_years BETWEEN 11 AND 14 THEN 20
              WHEN consecutive_years >= 15 THEN 25 ELSE 0 END AS INT) AS consecutive_years_points,
    CAST(CASE WHEN (coalesce(gifts_y0 >= 1, false)::INT + coalesce(gifts_y1 >= 1, false)::INT
                    + coalesce(gifts_y2 >= 1, false)::INT + coalesce(gifts_y3 >= 1, false)::INT
                    + coalesce(gifts_y4 >= 1, false)::INT + coalesce(gifts_y5 >= 1, false)::INT) >= 3
              THEN 5 ELSE 0 END AS INT) AS recent_giving_points,
    CAST(CASE WHEN first_gift_date <= DATE '2004-12-31' THEN 5 ELSE 0 END AS INT) AS early_donor_points,
    CAST(CASE WHEN family_foundation IS NOT NULL THEN -15 ELSE 0 END AS INT) AS family_foundation_points,
    CAST(CASE WHEN length(years_donated) >= 49 THEN 13 WHEN length(years_donated) >= 39 THEN 10 ELSE 0 END AS INT)
        AS giving_years_points"""

ACCOUNTS_WITH_POINTS_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL},{ACCOUNT_POINT_CASES_SQL}
FROM accounts
"""


def add_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account, all its columns, plus the seven account-row point columns."""
    return read_source(spark, source_dir, "accounts").withColumns(rules.account_point_columns(CFG))
