"""Reports: the spread top-k against a plain sort of each group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from donorscore.__main__ import main
from donorscore.operators.reports import score_changes, top_k_per_group, value_counts
from donorscore.sources.export import read_latest_export


def _brute_force(rows, k):
    by_group = {}
    for group, key, score in rows:
        by_group.setdefault(group, []).append((group, key, score))
    out = set()
    for items in by_group.values():
        items.sort(key=lambda r: (-r[2], r[1]))
        out |= {(g, rank + 1, key, score) for rank, (g, key, score) in enumerate(items[:k])}
    return out


def test_top_k_with_a_hot_group_and_ties(spark):
    rng = random.Random(7)
    # Made-up rows: one group holds most rows, scores repeat often, one group is NULL.
    rows = []
    for i in range(3000):
        group = "CA" if i % 3 else rng.choice(["NY", "TX", None, "WA"])
        rows.append((group, f"K{i:05d}", rng.randint(-15, 40)))
    df = spark.createDataFrame(rows, "state string, key string, score int")
    for k, spread in ((1, 1), (5, 8), (25, 64)):
        got = top_k_per_group(df, "state", [F.col("score").desc()], "key", k, spread=spread)
        assert {tuple(r) for r in got.select("state", "rank", "key", "score").collect()} == _brute_force(rows, k)


def test_value_counts_keeps_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (3,)], "score int")
    assert sorted(value_counts(df, "score").collect(), key=repr) == sorted([(1, 2), (None, 1), (3, 1)], key=repr)


def test_score_changes_lists_new_and_changed(spark):
    current = spark.createDataFrame([("A1", 5), ("A2", 7), ("A3", 9)], "account_id string, score int")
    previous = spark.createDataFrame([("A1", 5), ("A2", 6), ("A4", 1)], "account_id string, score int")
    assert {tuple(r) for r in score_changes(current, previous).collect()} == {("A2", 7), ("A3", 9)}
    assert score_changes(current, current).collect() == []
    assert score_changes(current, previous.limit(0)).count() == 3



def test_score_command_writes_changes_since_the_last_export(spark, sf0001, tmp_path):
    out, changes = tmp_path / "scores", tmp_path / "changes"
    args = ["score", "--sources", sf0001, "--out", str(out), "--changes-out", str(changes)]
    main(args)
    first = spark.read.option("header", True).csv(str(next(changes.glob("v-*"))))
    assert first.count() == read_latest_export(spark, str(out)).count()
    main(args)
    versions_written = sorted(changes.glob("v-*"))
    assert len(versions_written) == 2
    assert spark.read.option("header", True).csv(str(versions_written[-1])).count() == 0
