"""Data-care jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from donorscore.operators import care, likelihood
from sample_sources import frame, sources


def _household(account_id):
    return {"account_id": account_id, "account_type": "Household", "billing_country_code": "US"}


def test_duplicate_households_follow_chains(spark):
    accounts = frame(spark, "accounts", [_household(f"A{k}") for k in range(1, 7)] + [{"account_id": "A0", "account_type": "Church"}])
    emails = [
        ("A3", "x@example.com"), ("A2", " X@Example.com "), ("A2", "y@example.com"), ("A1", "y@example.com"),
        ("A4", " "), ("A5", ""), ("A5", None), ("A6", "z@example.com"), ("A0", "z@example.com"), (None, "x@example.com"),
    ]
    contacts = frame(spark, "contacts", [{"contact_id": f"C{k}", "account_id": a, "email": e} for k, (a, e) in enumerate(emails)])
    rows = {tuple(r) for r in care.duplicate_households(accounts, contacts).collect()}
    assert rows == {("A1", "A1"), ("A2", "A1"), ("A3", "A1")}
    assert care.duplicate_households(accounts, contacts.limit(0)).collect() == []


def test_giving_history_of_one_account(spark):
    def gift(gift_id, day, stage="Closed Won", account_id="A1"):
        return {"opportunity_id": gift_id, "account_id": account_id, "stage": stage, "close_date": day and dt.date(*day)}

    gifts = [
        gift("O1", (2025, 3, 1)), gift("O1", (2025, 3, 1)), gift("O2", (2025, 1, 1), "closed won "), gift("O3", (2024, 5, 5)),
        gift("O4", (2019, 7, 1)), gift("O5", (2026, 1, 1), "Pledged"), gift("O6", None), gift("O7", (2026, 1, 1), account_id=None),
    ]
    (row,) = care.giving_history(frame(spark, "opportunities", gifts), 2026).collect()
    assert tuple(row) == ("A1", dt.date(2019, 7, 1), dt.date(2025, 3, 1), 4, 0, 2, 1, 0, 0, 0, "2019;2024;2025", 2)


def test_broken_links_name_what_is_missing(spark):
    tables = sources(
        spark,
        accounts=[_household("A1")],
        contacts=[
            {"contact_id": "C1", "account_id": "A1", "business_owner": "Yes"},
            {"contact_id": "C2", "account_id": None, "business_owner": "Yes"},
            {"contact_id": "C3", "account_id": "gone"},
        ],
        opportunities=[
            {"opportunity_id": "O1", "account_id": "gone", "gift_type": "Stock Gift"},
            {"opportunity_id": "O1", "account_id": "gone", "gift_type": "Stock Gift"},
            {"opportunity_id": "O2", "account_id": "A1", "gift_type": "Stock Gift"},
        ],
        programs=[{"program_id": "P1", "program_name": "Volunteer team"}],
        memberships=[
            {"member_id": "M1", "contact_id": None, "program_id": "P1"},
            {"member_id": "M2", "contact_id": "C3", "program_id": "P1"},
            {"member_id": "M3", "contact_id": "C1", "program_id": "P1"},
        ],
    )
    assert {tuple(r) for r in care.broken_signal_links(tables).collect()} == {
        ("business_owner", "C2", "account"), ("stock_gift", "O1", "account"), ("volunteer", "M1", "contact"), ("volunteer", "M2", "account"),
    }


def test_likelihood_matches_the_share_of_planned_gifts(spark):
    """With one informative component of two values, the best model gives each value its own share."""
    rows = [(f"A{k}", 5 * (k % 2), 25 if k % 10 in (0, 1, 3) else 0, 0) for k in range(1000)]
    components = spark.createDataFrame(rows, "account_id string, alumni_points int, planned_gift_points int, daf_points int")
    by_value = defaultdict(set)
    for row in likelihood.planned_gift_likelihood(components).collect():
        by_value[int(row.account_id[1:]) % 2].add(round(row.likelihood, 4))
    assert all(len(values) == 1 for values in by_value.values())
    assert math.isclose(min(by_value[0]), 0.2, abs_tol=0.002) and math.isclose(min(by_value[1]), 0.4, abs_tol=0.002)


def test_likelihood_without_planned_gifts_or_rows(spark):
    schema = "account_id string, alumni_points int, planned_gift_points int"
    none = spark.createDataFrame([("A1", 5, 0), ("A2", 0, 0)], schema)
    assert all(r.likelihood < 0.001 for r in likelihood.planned_gift_likelihood(none).collect())
    assert likelihood.planned_gift_likelihood(none.limit(0)).collect() == []
