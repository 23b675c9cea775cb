"""The scoring job's source extracts and the joins behind them.

Each extract is the set of rows one signal is built from: the account spine, regional contacts,
former board members, program and volunteer memberships, gift-type accounts and positive survey
answers. Row-level extracts keep repeats and NULL keys exactly as the sources hold them; the
per-account signals (``donorscore.plans.points``) then count each account once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore import schemas
from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import rules, segments
from donorscore.operators.joins import left_lookup
from donorscore.sources.tables import read_source

CFG = DEFAULT_CONFIG

ACCOUNT_COLUMNS_SQL = ", ".join(f.name for f in schemas.ACCOUNTS.fields)
REGIONAL_COLUMNS_SQL = ", ".join(schemas.REGIONAL_CONTACT_COLUMNS)


ELIGIBLE_ACCOUNTS_SQL = f"""
SELECT {ACCOUNT_COLUMNS_SQL} FROM accounts
WHERE lower(rtrim(account_type, ' ')) = 'household'
  AND lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')
"""


def eligible_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring spine: household accounts billed in the United States or Canada."""
    return segments.eligible_accounts(read_source(spark, source_dir, "accounts"), CFG)


REGIONAL_CONTACTS_SQL = f"""
SELECT {REGIONAL_COLUMNS_SQL} FROM contacts
WHERE lower(rtrim(mailing_country, ' ')) IN ('united states', 'canada')
"""


def regional_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts with a mailing address in the United States or Canada."""
    return segments.regional_contacts(read_source(spark, source_dir, "contacts"), CFG)


ALUMNI_CONTACTS_SQL = f"""
SELECT {REGIONAL_COLUMNS_SQL} FROM contacts
WHERE lower(rtrim(mailing_country, ' ')) IN ('united states', 'canada') AND alumni = 'Yes'
"""


def alumni_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional contacts flagged exactly 'Yes' as former staff."""
    return segments.alumni_contacts(regional_contacts(spark, source_dir), CFG)


FORMER_BOARD_MEMBERS_SQL = """
SELECT a.contact_id, c.contact_id AS matched_contact_id, c.account_id
FROM affiliations a LEFT JOIN contacts c ON a.contact_id = c.contact_id
WHERE a.organization_id = '0018W000JMAIjoYpHe' AND a.record_type_id = '0128W000000BoRdQA1'
  AND lower(rtrim(a.title, ' ')) = 'board member' AND lower(rtrim(a.status, ' ')) = 'former'
"""


def former_board_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Former members of the organization's own board, with their contact and account."""
    return segments.former_board_members(
        read_source(spark, source_dir, "affiliations"), read_source(spark, source_dir, "contacts"), CFG
    )


MEMBERSHIP_PROGRAMS_SQL = """
SELECT m.contact_id, m.role, m.start_date, m.end_date, m.program_id,
       p.program_name, p.program_type, p.record_type_id, p.program_id AS program_key
FROM memberships m LEFT JOIN programs p ON m.program_id = p.program_id
"""


def cte_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every membership with its program's details: the named intermediate of the programs extract."""
    rows = segments.membership_programs(
        read_source(spark, source_dir, "memberships"), read_source(spark, source_dir, "programs")
    )
    return rows.select(*schemas.MEMBERSHIP_PROGRAM_COLUMNS)


PROGRAM_MEMBERSHIPS_SQL = """
WITH mp AS (
    SELECT m.contact_id, m.role, m.start_date, m.end_date, m.program_id,
           p.program_name, p.program_type, p.record_type_id, p.program_id AS program_key
    FROM memberships m LEFT JOIN programs p ON m.program_id = p.program_id
)
SELECT mp.*, c.contact_id AS matched_contact_id, c.account_id
FROM mp LEFT JOIN contacts c ON mp.contact_id = c.contact_id
"""


def program_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every membership with its program's details and its contact's account."""
    return segments.program_memberships(
        read_source(spark, source_dir, "memberships"),
        read_source(spark, source_dir, "programs"),
        read_source(spark, source_dir, "contacts"),
        CFG,
    )


VOLUNTEER_MEMBERSHIPS_SQL = """
WITH mp AS (
    SELECT m.contact_id, m.role, m.start_date, m.end_date, m.program_id,
           p.program_name, p.program_type, p.record_type_id, p.program_id AS program_key
    FROM memberships m JOIN programs p ON m.program_id = p.program_id
    WHERE contains(lower(p.program_name), 'volunteer')
)
SELECT mp.*, c.contact_id AS matched_contact_id, c.account_id
FROM mp LEFT JOIN contacts c ON mp.contact_id = c.contact_id
"""


def volunteer_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Program memberships whose program name contains 'volunteer' in any case."""
    return segments.volunteer_memberships(program_memberships(spark, source_dir), CFG)


def volunteer_memberships_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same volunteer memberships, built by filtering programs inside the join."""
    return segments.volunteer_memberships_sql(
        read_source(spark, source_dir, "memberships"),
        read_source(spark, source_dir, "programs"),
        read_source(spark, source_dir, "contacts"),
        CFG,
    )


VOLUNTEER_PROGRAM_MEMBERSHIPS_SQL = """
SELECT m.contact_id, m.role, m.start_date, m.end_date, m.program_id,
       p.program_name, p.program_type, p.record_type_id, p.program_id AS program_key
FROM memberships m JOIN programs p ON m.program_id = p.program_id
WHERE contains(lower(p.program_name), 'volunteer')
"""


def join_left_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memberships of volunteer programs with program details (unmatched memberships dropped)."""
    rows = segments.volunteer_membership_programs(
        read_source(spark, source_dir, "memberships"), read_source(spark, source_dir, "programs"), CFG
    )
    return rows.select(*schemas.MEMBERSHIP_PROGRAM_COLUMNS)


SUBMISSION_ACCOUNTS_SQL = """
SELECT f.submission_id, f.contact_id, c.account_id
FROM form_submissions f LEFT JOIN contacts c ON f.contact_id = c.contact_id
"""


def join_left_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account of each form submission's contact; unknown contacts give NULL."""
    subs = read_source(spark, source_dir, "form_submissions").select("submission_id", "contact_id")
    contacts = read_source(spark, source_dir, "contacts")
    return left_lookup(subs, contacts, "contact_id", "contact_id", {"account_id": "account_id"}, spread_by="submission_id")


MEMBERSHIP_PROGRAM_ACCOUNTS_SQL = """
SELECT m.member_id, p.program_name, c.account_id
FROM memberships m
LEFT JOIN programs p ON m.program_id = p.program_id
LEFT JOIN contacts c ON m.contact_id = c.contact_id
"""


def join_left_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each membership with its program name and its contact's account."""
    rows = segments.membership_programs(
        read_source(spark, source_dir, "memberships"), read_source(spark, source_dir, "programs")
    ).select("member_id", "contact_id", "program_name")
    contacts = read_source(spark, source_dir, "contacts")
    found = left_lookup(rows, contacts, "contact_id", "contact_id", {"account_id": "account_id"}, spread_by="member_id")
    return found.select("member_id", "program_name", "account_id")


GIFT_ACCOUNTS_SQL = """
SELECT DISTINCT account_id FROM opportunities
"""


def distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account id with at least one gift record of any kind (NULL included once)."""
    return read_source(spark, source_dir, "opportunities").select("account_id").distinct()


DAF_ACCOUNTS_SQL = """
SELECT DISTINCT account_id FROM opportunities WHERE lower(rtrim(gift_type, ' ')) = 'donor advised fund'
"""


def daf_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that ever gave through a donor-advised fund."""
    return segments.daf_accounts(read_source(spark, source_dir, "opportunities"), CFG)


STOCK_ACCOUNTS_SQL = """
SELECT DISTINCT account_id FROM opportunities WHERE lower(rtrim(gift_type, ' ')) = 'stock gift'
"""


def stock_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that ever gave a stock gift."""
    return segments.stock_accounts(read_source(spark, source_dir, "opportunities"), CFG)


OPEN_PLANNED_GIFTS_SQL = """
SELECT DISTINCT account_id FROM opportunities
WHERE lower(rtrim(gift_type, ' ')) = 'planned gift' AND amount > 0 AND stage IS NOT NULL
  AND lower(rtrim(stage, ' ')) NOT IN ('withdrawn', 'closed lost', 'closed won', 'pledge completed',
                                       'contractual posted', 'refunded', 'voided', 'to be deleted')
"""


def open_planned_gifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with an open planned gift of positive amount."""
    return segments.open_planned_gifts(read_source(spark, source_dir, "opportunities"), CFG)


POSITIVE_SURVEY_RESPONSES_SQL = """
SELECT f.contact_id, f.submission_id, f.answer, c.account_id, c.contact_id AS matched_contact_id
FROM form_submissions f LEFT JOIN contacts c ON f.contact_id = c.contact_id
WHERE f.contact_id IS NOT NULL
  AND (contains(lower(f.answer), 'have') OR contains(lower(f.answer), 'consider'))
  AND NOT contains(lower(f.answer), 'not')
"""


def positive_survey_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers saying a will gift was made or is considered, with the contact's account."""
    return segments.positive_survey_responses(
        read_source(spark, source_dir, "form_submissions"), read_source(spark, source_dir, "contacts"), CFG
    )


FIRST_POSITIVE_RESPONSE_SQL = f"""
WITH r AS ({POSITIVE_SURVEY_RESPONSES_SQL})
SELECT account_id, min(submission_id) AS submission_id, arg_min(answer, submission_id) AS answer
FROM r WHERE account_id IS NOT NULL GROUP BY account_id
"""


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, its positive survey response with the lowest submission id."""
    return rules.first_response_per_account(positive_survey_responses(spark, source_dir))


BUSINESS_OWNER_CONTACTS_SQL = """
SELECT account_id FROM contacts
WHERE business_owner IS NOT NULL AND lower(rtrim(business_owner, ' ')) NOT IN ('unknown')
"""


def business_owner_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of contacts known to own a business, one row per contact, any country."""
    return segments.business_owner_contacts(read_source(spark, source_dir, "contacts"), CFG)

