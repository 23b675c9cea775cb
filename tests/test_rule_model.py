"""Account rules and text helpers against plain-Python statements of them, on generated rows.

The generated text values mix case, trailing and leading spaces, empty strings and NULLs; the
counts include NULL, zero, negatives and large values.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG as CFG
from donorscore.functions import text
from donorscore.operators import rules, segments
from sample_sources import frame

STATUS = st.sampled_from([None, "", "Active", "active", "Active ", "Lapsed", "Lapsed ", "LAPSED", "Inactive", " Active"])
TEXT = st.one_of(st.none(), st.text(alphabet="ab ;,0129", max_size=60))
COUNT = st.one_of(st.none(), st.integers(min_value=-3, max_value=40))
DATES = st.one_of(st.none(), st.dates(min_value=date(1986, 1, 1), max_value=date(2026, 12, 31)))
TYPES = st.sampled_from([None, "Household", "household", "Household ", "HOUSEHOLD", " Household", "Organization", ""])
COUNTRIES = st.sampled_from([None, "US", "us", "CA ", "Ca", "GB", " US", "USA", ""])

ROW = st.fixed_dictionaries(
    {
        "account_type": TYPES,
        "billing_country_code": COUNTRIES,
        "rolling_status": STATUS,
        "recurring_status": STATUS,
        "consecutive_years": COUNT,
        "gifts_y0": COUNT,
        "gifts_y1": COUNT,
        "gifts_y2": COUNT,
        "gifts_y3": COUNT,
        "gifts_y4": COUNT,
        "gifts_y5": COUNT,
        "first_gift_date": DATES,
        "family_foundation": TEXT,
        "years_donated": TEXT,
    }
)


def expected_points(row: dict) -> dict:
    """The account rules written out case by case."""
    rolling = {"Active": 5, "Lapsed": 3}.get(row["rolling_status"], 0)
    recurring = 5 if row["recurring_status"] == "Active" else (1 if row["recurring_status"] is not None else 0)
    years = row["consecutive_years"]
    if years is None:
        consecutive = 0
    elif 8 <= years <= 10:
        consecutive = 15
    elif 11 <= years <= 14:
        consecutive = 20
    elif years >= 15:
        consecutive = 25
    else:
        consecutive = 0
    gave = sum(1 for i in range(6) if row[f"gifts_y{i}"] is not None and row[f"gifts_y{i}"] >= 1)
    first = row["first_gift_date"]
    text = row["years_donated"]
    if text is None:
        giving = 0
    else:
        estimate = Decimal(len(text)) / 5 + Decimal("0.2")
        giving = 13 if estimate >= 10 else (10 if estimate >= 8 else 0)
    return {
        "rolling_status_points": rolling,
        "recurring_status_points": recurring,
        "consecutive_years_points": consecutive,
        "recent_giving_points": 5 if gave >= 3 else 0,
        "early_donor_points": 5 if first is not None and first <= date(2004, 12, 31) else 0,
        "family_foundation_points": -15 if row["family_foundation"] is not None else 0,
        "giving_years_points": giving,
    }


def expected_eligible(row: dict) -> bool:
    def key(value):
        return None if value is None else value.rstrip(" ").lower()

    return key(row["account_type"]) == "household" and key(row["billing_country_code"]) in ("us", "ca")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_account_rules_match_the_written_rules(spark, rows):
    keyed = [{"account_id": f"A{i:04d}", **row} for i, row in enumerate(rows)]
    df = frame(spark, "accounts", keyed)
    cols = rules.account_point_columns(CFG)
    got = {
        r["account_id"]: r.asDict()
        for r in df.select("account_id", *[c.alias(n) for n, c in cols.items()], segments.is_eligible_account(CFG).alias("eligible")).collect()
    }
    for row in keyed:
        want = expected_points(row)
        have = got[row["account_id"]]
        assert {k: have[k] for k in want} == want, row
        assert bool(have["eligible"]) == expected_eligible(row), row


WORDS = st.text(alphabet="aAbBsSé É", max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), WORDS), min_size=1, max_size=30), targets=st.lists(WORDS, min_size=1, max_size=3))
def test_text_helpers_match_python(spark, values, targets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select(
        "i",
        text.equals_text(F.col("v"), targets[0]).alias("eq"),
        text.in_texts(F.col("v"), targets).alias("isin"),
        text.contains_flag(F.col("v"), targets[0]).alias("has"),
    ).orderBy("i").collect()

    def key(s):
        return s.rstrip(" ").lower()

    for row, value in zip(got, values):
        if value is None:
            assert row.eq is None and row.isin is None and row.has is False
            continue
        assert row.eq == (key(value) == key(targets[0])), (value, targets)
        assert row.isin == (key(value) in {key(t) for t in targets}), (value, targets)
        assert row.has == (targets[0].lower() in value.lower()), (value, targets)
