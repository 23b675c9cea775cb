"""Hand-worked accounts: each one isolates a rule, a boundary or a data quirk.

All ids, names and answers here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from donorscore.config import ALL_COMPONENTS, DEFAULT_SUMMED, ScoreConfig
from donorscore.operators import scorecard
from sample_sources import sources

CFG = replace(ScoreConfig(), board_organization_id="ORG-1", board_record_type_id="RT-1")


def household(account_id: str, **fields) -> dict:
    return {"account_id": account_id, "account_type": "Household", "billing_country_code": "US", **fields}


def contact(contact_id: str, account_id: str | None, **fields) -> dict:
    return {"contact_id": contact_id, "account_id": account_id, "mailing_country": "United States", **fields}


def board(contact_id: str, status: str = "Former") -> dict:
    return {
        "affiliation_id": f"AF-{contact_id}-{status}",
        "contact_id": contact_id,
        "organization_id": "ORG-1",
        "record_type_id": "RT-1",
        "title": "Board Member",
        "status": status,
    }


def gift(opp_id: str, account_id: str | None, gift_type: str, stage: str | None = "Cultivation", amount="100.00") -> dict:
    return {
        "opportunity_id": opp_id,
        "account_id": account_id,
        "gift_type": gift_type,
        "stage": stage,
        "amount": None if amount is None else Decimal(amount),
    }


def answer(sub_id: str, contact_id: str | None, text: str) -> dict:
    return {"submission_id": sub_id, "contact_id": contact_id, "form_name": "Survey", "answer": text}


TEN_YEARS = ";".join(str(y) for y in range(2015, 2025))  # length 49
SEVEN_YEARS_COMMA = ", ".join(str(y) for y in range(2018, 2025))  # length 40
SEVEN_YEARS_SEMI = ";".join(str(y) for y in range(2018, 2025))  # length 34

ACCOUNTS = [
    household("G01"),
    household("G02", family_foundation="F1"),
    household(
        "G03",
        rolling_status="Active",
        recurring_status="Active",
        consecutive_years=15,
        gifts_y0=1, gifts_y1=1, gifts_y2=1, gifts_y3=1, gifts_y4=1, gifts_y5=1,
        first_gift_date=date(2004, 12, 31),
        years_donated=TEN_YEARS,
    ),
    household("G04", rolling_status="Lapsed", recurring_status="Cancelled", consecutive_years=8),
    household("G05", rolling_status="active", recurring_status="active", consecutive_years=7),
    household("G06", recurring_status="", family_foundation=""),
    household("G07", gifts_y0=1, gifts_y4=1, gifts_y5=1),
    household("G08", gifts_y0=9, gifts_y1=9, first_gift_date=date(2005, 1, 1)),
    household("G09", years_donated=SEVEN_YEARS_COMMA),
    household("G10", years_donated=SEVEN_YEARS_SEMI),
    household("G11"),
    household("G12"),
    household("G13"),
    household("G14"),
    household("G15"),
    household("G16"),
    household("G17"),
    {"account_id": "G18", "account_type": "Organization", "billing_country_code": "US"},
    {"account_id": "G19", "account_type": "Household", "billing_country_code": None},
]

CONTACTS = [
    contact("C03", "G03", alumni="Yes", business_owner="Yes"),
    contact("C13", "G13", mailing_country="Mexico", alumni="Yes"),
    contact("C14", "G14", alumni="yes"),
    contact("C15", "G15", business_owner="No"),
    contact("C16", "G16", business_owner="unknown"),
    contact("C17", "G17"),
]

AFFILIATIONS = [board("C03"), board("C13"), board("C14", status="Current"), board("C-MISSING")]

OPPORTUNITIES = [
    gift("O1", "G03", "Donor Advised Fund"),
    gift("O2", "G03", "Stock Gift"),
    gift("O3", "G03", "Planned Gift"),
    gift("O4", "G11", "Donor Advised Fund", "Closed Lost"),
    gift("O5", "G11", "Donor Advised Fund", "Closed Lost"),
    gift("O6", "G11", "Stock Gift", "Closed Lost"),
    gift("O7", "G11", "Stock Gift", "Closed Lost"),
    gift("O8", "G12", "Planned Gift", "Closed Won"),
    gift("O9", "G12", "Planned Gift", "Refunded"),
    gift("O10", "G12", "Planned Gift", None),
    gift("O11", "G12", "Planned Gift", "Cultivation", amount="0.00"),
    gift("O12", "G18", "Stock Gift"),
    gift("O13", None, "Donor Advised Fund"),
]

PROGRAMS = [{"program_id": "P1", "program_name": "Volunteer Corps"}, {"program_id": "P2", "program_name": "Choir"}]
MEMBERSHIPS = [
    {"member_id": "M1", "contact_id": "C03", "program_id": "P1"},
    {"member_id": "M2", "contact_id": "C15", "program_id": "P1", "end_date": date(2019, 6, 30)},
    {"member_id": "M3", "contact_id": "C16", "program_id": "P2"},
]
SUBMISSIONS = [
    answer("S03", "C03", "I have done so"),
    answer("S15", "C15", "Have done so"),
    answer("S16", "C16", "I have another plan"),
    answer("S171", "C17", "I would consider it"),
    answer("S172", "C17", "I have done so"),
]

# account -> (default score, all fifteen added)
EXPECTED = {
    "G01": (0, 0),
    "G02": (-15, -15),
    "G03": (110, 145),
    "G04": (19, 19),
    "G05": (1, 1),
    "G06": (-14, -14),
    "G07": (5, 5),
    "G08": (0, 0),
    "G09": (10, 10),
    "G10": (0, 0),
    "G11": (17, 17),
    "G12": (0, 0),
    "G13": (5, 5),
    "G14": (0, 0),
    "G15": (0, 25),
    "G16": (0, 0),
    "G17": (0, 10),
}


@pytest.fixture(scope="module")
def golden(spark):
    return sources(
        spark,
        accounts=ACCOUNTS,
        contacts=CONTACTS,
        affiliations=AFFILIATIONS,
        opportunities=OPPORTUNITIES,
        programs=PROGRAMS,
        memberships=MEMBERSHIPS,
        form_submissions=SUBMISSIONS,
    )


def test_default_scores(golden):
    got = {r.account_id: r.score for r in scorecard.scores(golden, CFG).collect()}
    assert got == {k: v[0] for k, v in EXPECTED.items()}


def test_all_fifteen_scores(golden):
    got = {r.account_id: r.score for r in scorecard.scores(golden, CFG.with_all_components()).collect()}
    assert got == {k: v[1] for k, v in EXPECTED.items()}


def test_components_add_up(golden):
    rows = scorecard.score_components(golden, CFG).collect()
    assert {r.account_id for r in rows} == set(EXPECTED)
    for r in rows:
        assert sum(r[c] for c in DEFAULT_SUMMED) == EXPECTED[r.account_id][0]
        assert sum(r[c] for c in ALL_COMPONENTS) == EXPECTED[r.account_id][1]


def test_ceiling_account_components(golden):
    row = scorecard.score_components(golden, CFG).where("account_id = 'G03'").first().asDict()
    assert row == {
        "account_id": "G03",
        "rolling_status_points": 5,
        "recurring_status_points": 5,
        "consecutive_years_points": 25,
        "recent_giving_points": 5,
        "early_donor_points": 5,
        "family_foundation_points": 0,
        "giving_years_points": 13,
        "board_member_points": 5,
        "alumni_points": 5,
        "planned_gift_points": 25,
        "stock_gift_points": 7,
        "daf_points": 10,
        "survey_points": 20,
        "business_owner_points": 10,
        "volunteer_points": 5,
    }


def test_orphan_rows_add_nothing(spark, golden):
    # A board affiliation of a missing contact and a fund gift without account are already in
    # the golden rows; dropping them must change nothing.
    trimmed = dict(golden)
    trimmed["affiliations"] = golden["affiliations"].where("contact_id <> 'C-MISSING'")
    trimmed["opportunities"] = golden["opportunities"].where("account_id IS NOT NULL")
    before = sorted(scorecard.scores(golden, CFG).collect())
    after = sorted(scorecard.scores(trimmed, CFG).collect())
    assert before == after


def test_exact_text_switch(spark):
    """With ``ignore_case`` off, extract tests compare text exactly."""
    src = sources(
        spark,
        accounts=[
            household("X1"),
            {"account_id": "X2", "account_type": "household", "billing_country_code": "us"},
            {"account_id": "X3", "account_type": "Household ", "billing_country_code": "CA"},
        ],
        opportunities=[gift("O1", "X1", "stock gift"), gift("O2", "X1", "Donor Advised Fund")],
    )
    loose = {r.account_id: r.score for r in scorecard.scores(src, CFG).collect()}
    strict = {r.account_id: r.score for r in scorecard.scores(src, replace(CFG, ignore_case=False)).collect()}
    assert loose == {"X1": 17, "X2": 0, "X3": 0}
    assert strict == {"X1": 10}
