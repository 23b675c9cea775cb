"""Queries over a few small tables, with the expected rows written out.

The tables hold nulls, repeated rows and keys, unmatched ids, and texts that differ in case or
trailing spaces. All ids, names and answers are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from donorscore.plans import extracts, filters
from sample_sources import sources

BOARD = {"organization_id": "0018W000JMAIjoYpHe", "record_type_id": "0128W000000BoRdQA1", "title": "Board Member", "status": "Former"}

TABLES = {
    "accounts": [
        {"account_id": "A1", "billing_country_code": "US", "rolling_status": "Active", "consecutive_years": 9, "first_gift_date": date(2004, 12, 31)},
        {"account_id": "A2", "billing_country_code": "ca ", "rolling_status": "active", "first_gift_date": date(2005, 1, 1)},
        {"account_id": "A3", "billing_country_code": "USA", "recurring_status": "", "family_foundation": "F"},
        {"account_id": "A3", "billing_country_code": "USA", "recurring_status": "", "family_foundation": "F"},
        {"account_id": None},
    ],
    "contacts": [
        {"contact_id": "C1", "account_id": "A1", "mailing_country": "United States", "phone": "1"},
        {"contact_id": "C2", "account_id": None, "mailing_country": "CANADA  "},
        {"contact_id": "c1", "account_id": "A9", "mailing_country": "Mexico"},
        {"contact_id": None, "account_id": "A8", "mailing_country": None},
    ],
    "opportunities": [
        {"opportunity_id": "O1", "account_id": "A1", "gift_type": "Donor Advised Fund", "amount": Decimal("0.01"), "stage": "Closed Won"},
        {"opportunity_id": "O2", "account_id": "A1", "gift_type": "donor advised fund ", "amount": Decimal("0.00"), "stage": "closed won "},
        {"opportunity_id": "O3", "account_id": None, "gift_type": " Donor Advised Fund", "amount": Decimal("-5.00"), "stage": "Cultivation"},
        {"opportunity_id": "O4", "account_id": None, "gift_type": None, "amount": None, "stage": None},
        {"opportunity_id": "O5", "account_id": "a1", "gift_type": "Stock Gift", "amount": Decimal("7.00"), "stage": ""},
    ],
    "affiliations": [
        {"affiliation_id": "F1", "contact_id": "C1", **BOARD},
        {"affiliation_id": "F2", "contact_id": "C1", **BOARD, "title": "board member "},
        {"affiliation_id": "F3", "contact_id": "C7", **BOARD},
        {"affiliation_id": "F4", "contact_id": None, **BOARD},
        {"affiliation_id": "F5", "contact_id": "C2", **BOARD, "status": "Current"},
        {"affiliation_id": "F6", "contact_id": "C2", **BOARD, "organization_id": "another"},
    ],
    "memberships": [
        {"member_id": "M1", "contact_id": "C1", "program_id": "P1", "role": "Lead"},
        {"member_id": "M2", "contact_id": "C1", "program_id": "P1", "role": "Lead"},
        {"member_id": "M3", "contact_id": None, "program_id": "P2"},
        {"member_id": "M4", "contact_id": "C7", "program_id": None},
        {"member_id": "M5", "contact_id": "C2", "program_id": "p1"},
    ],
    "programs": [
        {"program_id": "P1", "program_name": "Summer VOLUNTEERS", "program_type": "Camp", "record_type_id": "R"},
        {"program_id": "P2", "program_name": "Choir"},
        {"program_id": None, "program_name": "Volunteer without id"},
    ],
    "form_submissions": [
        {"submission_id": "S1", "contact_id": "C1", "answer": "I HAVE done so"},
        {"submission_id": "S2", "contact_id": "C7", "answer": "Would Consider it"},
        {"submission_id": "S3", "contact_id": None, "answer": "I have"},
        {"submission_id": "S4", "contact_id": "C2", "answer": "I have not considered it"},
        {"submission_id": "S5", "contact_id": "C2", "answer": None},
    ],
}

MEMBERSHIP = ("contact_id", "role", "program_id", "program_name", "program_type", "record_type_id", "program_key")
LED = ("C1", "Lead", "P1", "Summer VOLUNTEERS", "Camp", "R", "P1")
SUNG = (None, None, "P2", "Choir", None, None, "P2")
NO_PROGRAM = ("C7", None, None, None, None, None, None)
OTHER_CASE = ("C2", None, "p1", None, None, None, None)

CASES = [
    (filters.filter_equals, ("opportunity_id",), [("O1",), ("O2",)]),
    (filters.filter_in, ("account_id",), [("A1",), ("A2",)]),
    (filters.filter_not_in, ("opportunity_id",), [("O3",), ("O5",)]),
    (filters.filter_null, ("submission_id",), [("S1",), ("S2",), ("S4",), ("S5",)]),
    (filters.filter_range, ("opportunity_id",), [("O1",), ("O5",)]),
    (filters.filter_date, ("account_id",), [("A1",)]),
    (filters.filter_like, ("submission_id",), [("S2",)]),
    (filters.filter_compound, ("submission_id",), [("S1",), ("S2",)]),
    (filters.project_columns, ("account_id", "family_foundation"), [("A1", None), ("A2", None), ("A3", "F"), ("A3", "F"), (None, None)]),
    (filters.rename_columns, ("AccountId", "billing_country_code"), [("A1", "US"), ("A2", "ca "), ("A3", "USA"), ("A3", "USA"), (None, None)]),
    (filters.drop_columns, ("account_id",), [("A1",), ("A1",), (None,), (None,)]),
    (
        filters.add_columns,
        ("account_id", "rolling_status_points", "recurring_status_points", "consecutive_years_points", "early_donor_points", "family_foundation_points"),
        [("A1", 5, 0, 15, 5, 0), ("A2", 0, 0, 0, 0, 0), ("A3", 0, 1, 0, 0, -15), ("A3", 0, 1, 0, 0, -15), (None, 0, 0, 0, 0, 0)],
    ),
    (extracts.cte_subquery, MEMBERSHIP, [LED, LED, SUNG, NO_PROGRAM, OTHER_CASE]),
    (
        extracts.join_left_chain,
        ("member_id", "program_name", "account_id"),
        [("M1", "Summer VOLUNTEERS", "A1"), ("M2", "Summer VOLUNTEERS", "A1"), ("M3", "Choir", None), ("M4", None, None), ("M5", None, None)],
    ),
    (extracts.join_left_filtered, MEMBERSHIP, [LED, LED]),
    (extracts.distinct_keys, ("account_id",), [("A1",), ("a1",), (None,)]),
    (extracts.regional_contacts, ("contact_id", "account_id", "phone"), [("C1", "A1", "1"), ("C2", None, None)]),
    (
        extracts.former_board_members,
        ("contact_id", "matched_contact_id", "account_id"),
        [("C1", "C1", "A1"), ("C1", "C1", "A1"), ("C7", None, None), (None, None, None)],
    ),
    (
        extracts.program_memberships,
        (*MEMBERSHIP, "matched_contact_id", "account_id"),
        [(*LED, "C1", "A1"), (*LED, "C1", "A1"), (*SUNG, None, None), (*NO_PROGRAM, None, None), (*OTHER_CASE, "C2", None)],
    ),
    (extracts.volunteer_memberships, (*MEMBERSHIP, "account_id"), [(*LED, "A1"), (*LED, "A1")]),
    (extracts.volunteer_memberships_sql, (*MEMBERSHIP, "account_id"), [(*LED, "A1"), (*LED, "A1")]),
]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("small_tables")
    for name, rows in sources(spark, **TABLES).items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(("query", "columns", "expected"), CASES, ids=[case[0].__name__ for case in CASES])
def test_rows(spark, small_tables, query, columns, expected):
    rows = query(spark, small_tables).select(*columns).collect()
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_dropped_columns_are_gone(spark, small_tables):
    assert filters.drop_columns(spark, small_tables).columns == ["account_id"]
    assert "account_id" not in filters.rename_columns(spark, small_tables).columns
