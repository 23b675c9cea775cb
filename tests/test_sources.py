"""Sources and sinks: schema checks, the CSV export, snapshots, JDBC reads and SQL extracts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import glob
import re
import shutil
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorscore import schemas
from donorscore.__main__ import main
from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import segments
from donorscore.sources import versions
from donorscore.sources.export import read_latest_export, read_score_export, write_score_export
from donorscore.sources.snapshot import latest_snapshot, read_snapshot, snapshot_row_counts, write_snapshot
from donorscore.sources.sql_extracts import EXTRACT_NAMES, extract_row_counts, run_extracts
from donorscore.sources.tables import SchemaMismatchError, read_source, read_sources
from sample_sources import frame, sources


def _write_accounts(spark, path, df):
    df.write.parquet(f"{path}/accounts.parquet")


def test_missing_column_stops_the_read(spark, tmp_path):
    df = frame(spark, "accounts", [{"account_id": "A1"}]).drop("years_donated")
    _write_accounts(spark, tmp_path, df)
    with pytest.raises(SchemaMismatchError, match="missing column years_donated"):
        read_source(spark, str(tmp_path), "accounts")


@pytest.mark.parametrize("source, column", [("accounts", "years_donated"), ("accounts", "gifts_y2"), ("accounts", "last_gift_date"), ("opportunities", "amount"), ("opportunities", None)])
@pytest.mark.parametrize("lacking", ["a", "b"])
def test_column_missing_in_one_file_stops_the_read(spark, tmp_path, source, column, lacking):
    df = frame(spark, source, [{}, {}])
    column = column or next(f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp")
    table = tmp_path / f"{source}.parquet"
    table.mkdir()
    for name in ("a", "b"):
        df.coalesce(1).write.parquet(f"{tmp_path}/full-{name}")
        df.drop(column).coalesce(1).write.parquet(f"{tmp_path}/less-{name}")
        (part,) = glob.glob(f"{tmp_path}/{'less' if name == lacking else 'full'}-{name}/part-*")
        shutil.copy(part, table / f"{name}.parquet")
    with pytest.raises(SchemaMismatchError, match=f"missing column {column}"):
        read_source(spark, str(tmp_path), source)


def test_tables_of_several_files_are_read_whole(spark, sf001, tmp_path):
    for name in schemas.SOURCES:
        df = read_source(spark, sf001, name)
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        assert read_source(spark, str(tmp_path), name).count() == df.count()


def test_retyped_column_stops_the_read(spark, tmp_path):
    df = frame(spark, "accounts", [{"account_id": "A1"}]).withColumn("consecutive_years", F.lit("7"))
    _write_accounts(spark, tmp_path, df)
    with pytest.raises(SchemaMismatchError, match="consecutive_years is string, declared int"):
        read_source(spark, str(tmp_path), "accounts")


def test_extra_columns_are_dropped_and_order_is_declared(spark, tmp_path):
    df = frame(spark, "accounts", [{"account_id": "A1"}]).withColumn("extra", F.lit(1))
    _write_accounts(spark, tmp_path, df.select("extra", *reversed(df.columns[:-1])))
    got = read_source(spark, str(tmp_path), "accounts")
    assert got.columns == [f.name for f in schemas.ACCOUNTS.fields]


def test_export_has_a_header_integer_scores_and_no_index(spark, tmp_path):
    scores = spark.createDataFrame([("A1", 25), ("A2", -15), ("A3", 0)], "account_id string, score int")
    path = write_score_export(scores, str(tmp_path / "export"), DEFAULT_CONFIG, single_file=True)
    lines = open(glob.glob(f"{path}/part-*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "AccountId,Score"
    assert sorted(lines[1:]) == ["A1,25", "A2,-15", "A3,0"]


def test_export_is_replaced_as_a_whole(spark, tmp_path):
    root = str(tmp_path / "export")
    first = spark.createDataFrame([("A1", 1), ("A2", 2)], "account_id string, score int")
    second = spark.createDataFrame([("A3", 3)], "account_id string, score int")
    first_path = write_score_export(first, root)
    write_score_export(second, root)
    assert [tuple(r) for r in read_latest_export(spark, root).collect()] == [("A3", 3)]
    # A write that stopped before publishing leaves the last complete export in force.
    _, unpublished = versions.new_version(root)
    first.write.option("header", True).csv(unpublished)
    assert [tuple(r) for r in read_latest_export(spark, root).collect()] == [("A3", 3)]
    assert glob.glob(f"{first_path}/part-*")


def test_no_export_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_latest_export(spark, str(tmp_path / "nothing"))


def test_snapshot_keeps_every_value(spark, tmp_path):
    src = sources(
        spark,
        accounts=[
            {"account_id": "A1", "recurring_status": "", "family_foundation": "N/A", "years_donated": "2020 ; 2021 "},
            {"account_id": "A1b", "account_type": "household ", "first_gift_date": date(1999, 12, 31)},
        ],
        opportunities=[
            {"opportunity_id": "O1", "account_id": "A1", "amount": Decimal("12.50"), "stage": "Closed Won "},
            {"opportunity_id": "O1", "account_id": "A1", "amount": Decimal("12.50"), "stage": "Closed Won "},
        ],
    )
    root = str(tmp_path / "snap")
    path = write_snapshot(src, root)
    assert latest_snapshot(spark, root) == path
    back = read_snapshot(spark, path)
    for name, df in src.items():
        assert back[name].schema == df.schema
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    counts = {r.table_name: r.row_count for r in snapshot_row_counts(spark, path).collect()}
    assert counts == {"accounts": 2, "contacts": 0, "opportunities": 2, "affiliations": 0, "memberships": 0, "programs": 0, "form_submissions": 0}


def test_sql_extracts_are_available_by_name(spark, sf0001):
    extracts = run_extracts(spark, read_sources(spark, sf0001), DEFAULT_CONFIG, view_prefix="named_")
    assert list(extracts) == list(EXTRACT_NAMES)
    counts = {r.extract_name: r.row_count for r in extract_row_counts(extracts).collect()}
    for name in EXTRACT_NAMES:
        assert spark.table(f"named_{name}").count() == counts[name]


def test_snapshot_from_a_database_equals_the_sources(spark, sf0001, tmp_path):
    src = read_sources(spark, sf0001)
    # An embedded in-memory database inside this JVM: no server and no port.
    url = f"jdbc:derby:memory:crm_{uuid.uuid4().hex[:8]};create=true"
    for name, df in src.items():
        key = schemas.SOURCES[name].fields[0].name
        df.write.option("createTableColumnTypes", f"{key} VARCHAR(64)").jdbc(url, name)
    out = tmp_path / "snap"
    main(["snapshot", "--jdbc-url", url, "--jdbc-partitions", "3", "--out", str(out)])
    back = read_snapshot(spark, latest_snapshot(spark, str(out)))
    for name, df in src.items():
        assert back[name].schema.simpleString() == df.schema.simpleString(), name
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0, name


def test_export_keeps_ids_as_they_are(spark, tmp_path):
    # Made-up ids with outer spaces, and an empty one.
    rows = [("A1 ", 1), (" A2", 2), ("", 3), ("A,4", 4), ('A"5', 5)]
    path = write_score_export(spark.createDataFrame(rows, "account_id string, score int"), str(tmp_path / "scores"))
    assert sorted(map(tuple, read_score_export(spark, path).collect())) == sorted(rows)


def test_exact_text_applies_to_the_sql_extracts(spark, sf0001):
    sources, exact = read_sources(spark, sf0001), replace(DEFAULT_CONFIG, ignore_case=False)
    extracts = run_extracts(spark, sources, exact, view_prefix="exact_")
    board = segments.former_board_members(sources["affiliations"], sources["contacts"], exact)
    assert sorted(map(str, extracts["board_members"].collect())) == sorted(map(str, board.collect()))
    accounts = segments.eligible_accounts(sources["accounts"], exact)
    assert extracts["accounts"].count() == accounts.count() < segments.eligible_accounts(sources["accounts"]).count()
