"""Rule boundaries and the column helpers they are built from."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG as CFG
from donorscore.functions import scalar, text
from donorscore.operators import rules
from sample_sources import frame


def _points(spark, rule, rows):
    df = frame(spark, "accounts", [{"account_id": f"A{i}", **row} for i, row in enumerate(rows)])
    return [r.p for r in df.select(rule.alias("p")).orderBy(F.col("account_id").substr(2, 5).cast("int")).collect()]


def test_consecutive_year_bands(spark):
    values = [None, 7, 8, 10, 11, 14, 15, 40, -3]
    got = _points(spark, rules.consecutive_years_points(CFG), [{"consecutive_years": v} for v in values])
    assert got == [0, 0, 15, 15, 20, 20, 25, 25, 0]


def test_bands_on_a_double_column_ignore_nan(spark):
    df = spark.createDataFrame([(10.5,), (float("nan"),), (9.0,), (None,), (16.0,)], "v double")
    expr = scalar.band_values(F.col("v"), CFG.consecutive_year_bands, 0, nan_is_null=True)
    assert [r.p for r in df.select(expr.alias("p")).collect()] == [0, 0, 15, 0, 25]


def test_recent_giving_counts_years_not_gifts(spark):
    def years(n, count=1):
        return {f"gifts_y{i}": count for i in range(n)}

    rows = [years(0), years(2), years(3), years(6), years(2, count=9), {"gifts_y0": 1, "gifts_y5": 1, "gifts_y3": 0}]
    assert _points(spark, rules.recent_giving_points(CFG), rows) == [0, 0, 5, 5, 0, 0]
    assert _points(spark, rules.years_with_gifts(CFG), rows) == [0, 2, 3, 6, 2, 2]


def test_early_donor_cutoff_is_inclusive(spark):
    rows = [{"first_gift_date": d} for d in (None, date(2004, 12, 31), date(2005, 1, 1), date(1986, 1, 1))]
    assert _points(spark, rules.early_donor_points(CFG), rows) == [0, 5, 0, 5]


@pytest.mark.parametrize(
    ("length", "points", "whole"),
    [(None, 0, None), (0, 0, 0), (4, 0, 1), (38, 0, 7), (39, 10, 8), (48, 10, 9), (49, 13, 10), (250, 13, 50)],
)
def test_giving_years_thresholds(spark, length, points, whole):
    row = {"years_donated": None if length is None else "x" * length}
    assert _points(spark, rules.giving_years_points(CFG), [row]) == [points]
    assert _points(spark, rules.giving_years_whole(CFG), [row]) == [whole]


def test_giving_years_estimate_is_length_over_five_plus_a_fifth(spark):
    rows = [{"years_donated": v} for v in (None, "", "2024", " 2023 ; 2024 ")]
    got = _points(spark, rules.giving_years_estimate(CFG), rows)
    assert got[0] is None
    assert got[1:] == [pytest.approx(0.2), pytest.approx(4 / 5 + 0.2), pytest.approx(13 / 5 + 0.2)]


def test_status_lookups_compare_exactly(spark):
    rolling = ["Active", "Lapsed", "active", "Lapsed ", "Inactive", None]
    assert _points(spark, rules.rolling_status_points(CFG), [{"rolling_status": v} for v in rolling]) == [5, 3, 0, 0, 0, 0]
    recurring = ["Active", "active", "", "Cancelled", None]
    assert _points(spark, rules.recurring_status_points(CFG), [{"recurring_status": v} for v in recurring]) == [5, 1, 1, 1, 0]


def test_family_foundation_any_recorded_value(spark):
    rows = [{"family_foundation": v} for v in ("Smith Family Fund", "", "N/A", None)]
    assert _points(spark, rules.family_foundation_points(CFG), rows) == [-15, -15, -15, 0]


def test_answer_points_case_sensitive(spark):
    df = spark.createDataFrame(
        [("I have done so",), ("Have done so",), ("I HAVE done so",), ("haven't decided",), ("I would consider it",), (None,)],
        "answer string",
    )
    assert [r.p for r in df.select(rules.answer_points(CFG).alias("p")).collect()] == [20, 10, 10, 20, 10, 10]


def test_text_equality_ignores_case_and_trailing_spaces_only(spark):
    values = ["Household", "household", "Household ", "HOUSEHOLD", " Household", "House hold", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(text.equals_text(F.col("v"), "Household").alias("m")).collect()]
    assert got == [True, True, True, True, False, False, None]
    exact = [r.m for r in df.select(text.equals_text(F.col("v"), "Household", ignore_case=False).alias("m")).collect()]
    assert exact == [True, False, False, False, False, False, None]


def test_not_in_drops_null(spark):
    df = spark.createDataFrame([("Unknown",), ("unknown ",), ("No",), ("",), (None,)], "v string")
    kept = df.where(text.not_in_texts(F.col("v"), ["Unknown"]))
    assert sorted(r.v for r in kept.collect()) == ["", "No"]


def test_contains_tests(spark):
    df = spark.createDataFrame([("VOLUNTEER Ambassadors",), ("Vol. Corps",), ("Bénévoles",), (None,)], "v string")
    assert [r.m for r in df.select(text.contains_flag(F.col("v"), "volunteer").alias("m")).collect()] == [
        True,
        False,
        False,
        False,
    ]
    negated = df.where(text.contains_none(F.col("v"), ["corps"]))
    assert [r.v for r in negated.collect()] == ["VOLUNTEER Ambassadors", "Bénévoles"]


def test_row_sum_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    expr = scalar.row_sum([F.col("a"), F.col("b"), F.col("c")])
    assert [r.s for r in df.select(expr.alias("s")).collect()] == [4, 0]


def test_map_values_default(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    expr = scalar.map_values(F.col("k"), [("x", 1)], 7)
    assert [r.v for r in df.select(expr.alias("v")).collect()] == [1, 7, 7]
