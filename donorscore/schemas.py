"""Declared schemas of the seven CRM sources.

A source is read with exactly these columns and types; a missing column or another type stops the
run before any work is done (see ``donorscore.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(
    ("account_id", S),
    ("account_type", S),
    ("billing_country_code", S),
    ("rolling_status", S),
    ("recurring_status", S),
    ("consecutive_years", I),
    ("gifts_y0", I),
    ("gifts_y1", I),
    ("gifts_y2", I),
    ("gifts_y3", I),
    ("gifts_y4", I),
    ("gifts_y5", I),
    ("first_gift_date", D),
    ("last_gift_date", D),
    ("gift_count", I),
    ("partnership_status", S),
    ("family_foundation", S),
    ("years_donated", S),
    ("billing_street", S),
    ("billing_city", S),
    ("billing_state_code", S),
    ("billing_postal_code", S),
)

CONTACTS = _struct(
    ("contact_id", S),
    ("account_id", S),
    ("phone", S),
    ("email", S),
    ("alumni", S),
    ("prayer_partner", S),
    ("business_owner", S),
    ("mailing_street", S),
    ("mailing_city", S),
    ("mailing_state", S),
    ("mailing_postal_code", S),
    ("mailing_country", S),
)

OPPORTUNITIES = _struct(
    ("opportunity_id", S),
    ("account_id", S),
    ("gift_type", S),
    ("amount", MONEY),
    ("stage", S),
    ("close_date", D),
    ("created_at", TS),
    ("last_modified_at", TS),
    ("description", S),
)

AFFILIATIONS = _struct(
    ("affiliation_id", S),
    ("contact_id", S),
    ("organization_id", S),
    ("record_type_id", S),
    ("title", S),
    ("status", S),
    ("start_date", D),
    ("end_date", D),
)

MEMBERSHIPS = _struct(
    ("member_id", S),
    ("contact_id", S),
    ("program_id", S),
    ("role", S),
    ("start_date", D),
    ("end_date", D),
)

PROGRAMS = _struct(
    ("program_id", S),
    ("program_name", S),
    ("program_type", S),
    ("record_type_id", S),
)

FORM_SUBMISSIONS = _struct(
    ("submission_id", S),
    ("contact_id", S),
    ("form_name", S),
    ("answer", S),
    ("submitted_at", TS),
    ("loaded_at", TS),
)

# The previous score export, as the CRM holds it.
PUBLISHED_SCORES = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("score", T.IntegerType())])

SOURCES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "contacts": CONTACTS,
    "opportunities": OPPORTUNITIES,
    "affiliations": AFFILIATIONS,
    "memberships": MEMBERSHIPS,
    "programs": PROGRAMS,
    "form_submissions": FORM_SUBMISSIONS,
}

# Columns of the regional contacts extract, in its output order (business_owner is not carried).
REGIONAL_CONTACT_COLUMNS = (
    "account_id",
    "contact_id",
    "phone",
    "email",
    "alumni",
    "prayer_partner",
    "mailing_street",
    "mailing_city",
    "mailing_state",
    "mailing_postal_code",
    "mailing_country",
)

# Account columns the scoring rules read.
SCORED_ACCOUNT_COLUMNS = (
    "account_id",
    "rolling_status",
    "recurring_status",
    "consecutive_years",
    "gifts_y0",
    "gifts_y1",
    "gifts_y2",
    "gifts_y3",
    "gifts_y4",
    "gifts_y5",
    "first_gift_date",
    "family_foundation",
    "years_donated",
)

# Membership columns joined to their program, as the programs extract names them.
MEMBERSHIP_PROGRAM_COLUMNS = (
    "contact_id",
    "role",
    "start_date",
    "end_date",
    "program_id",
    "program_name",
    "program_type",
    "record_type_id",
    "program_key",
)
