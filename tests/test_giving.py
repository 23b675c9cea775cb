"""Reports on the course of giving, and partial rescoring, on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from donorscore.operators import backtest, changes, giving, scorecard
from donorscore.sources.tables import read_sources
from sample_sources import frame


def test_lapse_risk_equals_a_life_table_worked_by_hand(spark):
    years = {"A": [2020, 2021, 2024], "B": [2024], "C": [2026], "D": [2022, 2022]}
    gifts = spark.createDataFrame([(a, y) for a, given in years.items() for y in given], "account_id string, year int")
    rows = [tuple(r) for r in giving.lapse_risk(gifts, 2026).orderBy("years_since_gift").collect()]
    # Gaps: A 1, A 3, A open for 2, B open for 2, D open for 4; C's has only begun.
    assert rows == [(1, 5, 1, 0.8), (2, 4, 0, 0.8), (3, 2, 1, 0.4), (4, 1, 0, 0.4)]
    assert giving.lapse_risk(gifts.limit(0), 2026).count() == 0


def best_shift(totals, first_year):
    def rest(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)

    k = min(range(1, len(totals)), key=lambda k: (rest(totals[:k]) + rest(totals[k:]), k))
    return first_year + k, sum(totals[:k]) / k, sum(totals[k:]) / (len(totals) - k)


def test_giving_shifts_equal_trying_every_year(spark):
    random.seed(2)
    histories = {f"A{i}": [random.choice([0, 0, 5, 20, -5]) for _ in range(random.randint(2, 12))] for i in range(200)}
    histories |= {"tie": [7, 0, 7], "same": [5, 5, 5], "new": [9]}
    rows, expected = [], {}
    for account, totals in histories.items():
        totals[0] = totals[0] or 1
        first = 2027 - len(totals)
        rows += [(account, first + k, Decimal(x)) for k, x in enumerate(totals) if x]
        if len(set(totals)) > 1:
            expected[account] = best_shift(totals, first)
    gifts = spark.createDataFrame(rows, "account_id string, year int, amount decimal(18,2)")
    found = {r.account_id: tuple(r)[1:] for r in giving.giving_shifts(gifts, 2026).collect()}
    assert found.keys() == expected.keys()
    assert all(found[a] == pytest.approx(expected[a]) for a in expected)


def test_giving_shifts_take_one_pass_over_the_years(spark):
    """A loop over a household's years inside another one takes minutes for some thousand households."""
    gifts = spark.createDataFrame([("A", 1990, Decimal(5)), ("A", 2020, Decimal(9))], "account_id string, year int, amount decimal(18,2)")
    shifts = giving.giving_shifts(gifts, 2026)
    assert "lambda" not in shifts._jdf.queryExecution().optimizedPlan().toString()
    # 5, then 29 years of 0, 9, and six years of 0.
    assert [tuple(r) for r in shifts.collect()] == [("A", *best_shift([5] + [0] * 29 + [9] + [0] * 6, 1990))]


def test_gifts_of_households(spark):
    accounts = frame(spark, "accounts", [{"account_id": "A1", "account_type": "household ", "billing_country_code": "ca"}, {"account_id": "A2"}])
    gift = {"opportunity_id": "O1", "account_id": "A1", "stage": "closed won ", "close_date": date(2020, 1, 1), "amount": None}
    gifts = [gift, gift, gift | {"opportunity_id": "O2", "close_date": date(2027, 1, 1)}, gift | {"opportunity_id": "O3", "account_id": "A2"}]
    assert [tuple(r) for r in giving.household_gifts(accounts, frame(spark, "opportunities", gifts), 2026).collect()] == [("A1", 2020, 0)]


def test_backtest_counts_planned_gifts_of_the_following_years(spark):
    household = {"account_type": "Household", "billing_country_code": "US"}
    gift = lambda n, account, year, **more: {
        "opportunity_id": f"{account}{n}", "account_id": account, "stage": "Closed Won", "close_date": date(year, 12, 31),
        "created_at": datetime(year, 12, 31, 23, tzinfo=timezone.utc),
    } | more
    planned = {"stage": "Withdrawn", "gift_type": "planned gift ", "amount": Decimal(1)}
    rows = [gift(y, "A", y) for y in range(2004, 2013)] + [gift("p", "A", 2015, **planned)]
    rows += [gift(1, "B", 2013, gift_type="Stock Gift"), gift("p", "B", 2017, **planned), gift(1, "C", 2012), gift(1, "D", 2012)]
    accounts = frame(spark, "accounts", [{"account_id": a} | household for a in "ABC"] + [{"account_id": "D"}])
    found = backtest.score_backtest(accounts, frame(spark, "opportunities", rows + rows), 2012, 2015)
    # A: nine years in a row from 2004 on (15 + 5 + 5 + 10), no run from 2014 on; planned in 2015. B: stock from 2013 on.
    assert {tuple(r) for r in found.collect()} == {
        (2012, 35, 1, 1), (2012, 0, 1, 0), (2013, 35, 1, 1), (2013, 7, 1, 0), (2013, 0, 1, 0),
        (2014, 20, 1, 1), (2014, 7, 1, 1), (2014, 0, 1, 0), (2015, 7, 1, 1), (2015, 0, 1, 0),
    }


def test_partial_rescoring_equals_a_full_run(spark, sf0001):
    current = read_sources(spark, sf0001)
    some = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)) == 0
    previous = current | {
        "accounts": current["accounts"].where(~some("account_id", 30)),
        "contacts": current["contacts"].withColumn("account_id", F.when(~some("contact_id", 40), F.col("account_id"))),
        "opportunities": current["opportunities"].withColumn("stage", F.when(~some("opportunity_id", 90), F.col("stage"))),
        "affiliations": current["affiliations"].where(~some("affiliation_id", 20)),
    }
    before, now = scorecard.scores(previous), {tuple(r) for r in scorecard.scores(current).collect()}
    rescored, table = changes.rescore(current, previous, before)
    assert {tuple(r) for r in table.collect()} == now
    assert {tuple(r) for r in rescored.collect()} < now
    # Order and exact copies are no change.
    copied = {name: rows.union(rows).repartition(3) for name, rows in current.items()}
    assert changes.changed_accounts(current, copied).count() == 0


def test_a_value_that_moves_to_another_column_is_a_change(spark, sf0001):
    empty = {name: rows.limit(0) for name, rows in read_sources(spark, sf0001).items()}
    one = lambda **values: empty | {"contacts": frame(spark, "contacts", [{"contact_id": "C1", "account_id": "A1", **values}])}
    assert [r.account_id for r in changes.changed_accounts(one(phone="x"), one(email="x")).collect()] == ["A1"]
    assert changes.changed_accounts(one(phone="x"), one(phone="x")).collect() == []
