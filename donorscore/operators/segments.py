"""Source extracts: the account spine and the rows behind each signal.

Predicates are exposed on their own (``is_*``) so the fused signal plan applies exactly the same
tests as the row-level extracts. Text tests ignore case and trailing spaces unless the config
turns that off; ids always compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscore import schemas
from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.text import (
    contains_any,
    contains_none,
    contains_text,
    equals_text,
    in_texts,
    not_in_texts,
)
from donorscore.operators.joins import left_lookup

CONTACT_MATCH = {"contact_id": "matched_contact_id", "account_id": "account_id"}


# Predicates -------------------------------------------------------------------------------------


def is_eligible_account(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Household account billed in one of the eligible countries."""
    return in_texts(F.col("account_type"), cfg.eligible_account_types, ignore_case=cfg.ignore_case) & in_texts(
        F.col("billing_country_code"), cfg.eligible_billing_countries, ignore_case=cfg.ignore_case
    )


def is_regional_contact(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Contact whose mailing country is one of the regional countries."""
    return in_texts(F.col("mailing_country"), cfg.regional_mailing_countries, ignore_case=cfg.ignore_case)


def is_alumni(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Former-staff flag, compared exactly."""
    return F.col("alumni") == F.lit(cfg.alumni_value)


def is_former_board_affiliation(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Affiliation as a former member of the organization's own board."""
    return (
        (F.col("organization_id") == F.lit(cfg.board_organization_id))
        & (F.col("record_type_id") == F.lit(cfg.board_record_type_id))
        & equals_text(F.col("title"), cfg.board_title, ignore_case=cfg.ignore_case)
        & equals_text(F.col("status"), cfg.board_status, ignore_case=cfg.ignore_case)
    )


def is_volunteer_program(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Program whose name contains the volunteer text in any case; NULL names are not."""
    return contains_text(F.col("program_name"), cfg.volunteer_text, ignore_case=True)


def is_daf_gift(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    return equals_text(F.col("gift_type"), cfg.daf_gift_type, ignore_case=cfg.ignore_case)


def is_stock_gift(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    return equals_text(F.col("gift_type"), cfg.stock_gift_type, ignore_case=cfg.ignore_case)


def is_open_stage(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Stage that is recorded and is none of the closing or cancelling stages."""
    return F.col("stage").isNotNull() & not_in_texts(F.col("stage"), cfg.closed_stages, ignore_case=cfg.ignore_case)


def is_open_planned_gift(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Planned gift with a positive amount that is still open."""
    return (
        equals_text(F.col("gift_type"), cfg.planned_gift_type, ignore_case=cfg.ignore_case)
        & (F.col("amount") > F.lit(0))
        & is_open_stage(cfg)
    )


def is_positive_answer(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Answer mentioning a will gift made or considered, and no negation."""
    answer = F.col("answer")
    return contains_any(answer, cfg.survey_include, ignore_case=cfg.ignore_case) & contains_none(
        answer, cfg.survey_exclude, ignore_case=cfg.ignore_case
    )


def is_positive_response(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Positive answer on a submission linked to a contact."""
    return F.col("contact_id").isNotNull() & is_positive_answer(cfg)


def is_known_business_owner(cfg: ScoreConfig = DEFAULT_CONFIG) -> Column:
    """Business-owner field recorded with a value other than "unknown"."""
    owner = F.col("business_owner")
    return owner.isNotNull() & not_in_texts(owner, cfg.business_owner_unknown, ignore_case=cfg.ignore_case)


# Extracts ---------------------------------------------------------------------------------------


def eligible_accounts(accounts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scoring spine: eligible household accounts, all columns."""
    return accounts.where(is_eligible_account(cfg))


def regional_contacts(contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contacts in the regional countries, with the eleven contact extract columns."""
    return contacts.where(is_regional_contact(cfg)).select(*schemas.REGIONAL_CONTACT_COLUMNS)


def alumni_contacts(regional: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Regional contacts flagged as former staff."""
    return regional.where(is_alumni(cfg))


def former_board_members(affiliations: DataFrame, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Former board affiliations with the matching contact and its account (NULL when unknown)."""
    board = affiliations.where(is_former_board_affiliation(cfg)).select("affiliation_id", "contact_id")
    found = left_lookup(board, contacts, "contact_id", "contact_id", CONTACT_MATCH, spread_by="affiliation_id")
    return found.select("contact_id", "matched_contact_id", "account_id")


# Program columns of a membership extract, by their name in programs.
PROGRAM_DETAILS = {
    "program_id": "program_key",
    "program_name": "program_name",
    "program_type": "program_type",
    "record_type_id": "record_type_id",
}


def membership_programs(memberships: DataFrame, programs: DataFrame) -> DataFrame:
    """Every membership with its program's details (NULL when no program matches)."""
    found = left_lookup(memberships, programs, "program_id", "program_id", PROGRAM_DETAILS, spread_by="member_id")
    return found.select("member_id", *schemas.MEMBERSHIP_PROGRAM_COLUMNS)


def volunteer_membership_programs(
    memberships: DataFrame, programs: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Memberships of volunteer programs only, with program details (the filtered-join form)."""
    volunteer = programs.where(is_volunteer_program(cfg)).select(*[F.col(src).alias(dst) for src, dst in PROGRAM_DETAILS.items()])
    joined = memberships.join(volunteer, F.col("program_id") == F.col("program_key"), "inner")
    return joined.select("member_id", *schemas.MEMBERSHIP_PROGRAM_COLUMNS)


def with_contact_account(membership_rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add the matching contact id and its account to membership rows keyed by ``member_id``."""
    found = left_lookup(
        membership_rows, contacts, "contact_id", "contact_id", CONTACT_MATCH, spread_by="member_id"
    )
    return found.select(*schemas.MEMBERSHIP_PROGRAM_COLUMNS, "matched_contact_id", "account_id")


def program_memberships(
    memberships: DataFrame, programs: DataFrame, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every membership with its program's details and its contact's account."""
    return with_contact_account(membership_programs(memberships, programs), contacts)


def volunteer_memberships(program_rows: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Program memberships whose program name contains the volunteer text in any case."""
    return program_rows.where(is_volunteer_program(cfg))


def volunteer_memberships_sql(
    memberships: DataFrame, programs: DataFrame, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Volunteer memberships built by filtering the program join first; same rows as above."""
    return with_contact_account(volunteer_membership_programs(memberships, programs, cfg), contacts)


def gift_accounts(opportunities: DataFrame, predicate: Column) -> DataFrame:
    """Distinct account ids (NULL included once) among gifts matching ``predicate``."""
    return opportunities.where(predicate).select("account_id").distinct()


def daf_accounts(opportunities: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    return gift_accounts(opportunities, is_daf_gift(cfg))


def stock_accounts(opportunities: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    return gift_accounts(opportunities, is_stock_gift(cfg))


def open_planned_gifts(opportunities: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    return gift_accounts(opportunities, is_open_planned_gift(cfg))


def positive_survey_responses(
    form_submissions: DataFrame, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Positive will-gift answers with the contact's account, repeats included."""
    kept = form_submissions.where(is_positive_response(cfg)).select("contact_id", "submission_id", "answer")
    found = left_lookup(kept, contacts, "contact_id", "contact_id", CONTACT_MATCH)
    return found.select("contact_id", "submission_id", "answer", "account_id", "matched_contact_id")


def business_owner_contacts(contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts of contacts known to own a business, one row per contact."""
    return contacts.where(is_known_business_owner(cfg)).select("account_id")
