"""Command line for ``spark-submit`` (or ``python -m donorscore``).

    score     score every eligible account (optionally from a fresh snapshot) and publish the CSV
    snapshot  copy the seven sources (from Parquet or a database) into a new published snapshot
    report    write a review report (score or component distribution, top prospects) as CSV
    stream-gift-signals / stream-survey-points
              bring a streamed signal up to date with every file that has arrived

Scorecard settings default to ``ScoreConfig``; ``--config file.json`` overrides any field by name
(lists as JSON arrays, the cutoff date as ``YYYY-MM-DD``).
"""

from __future__ import annotations

import argparse
import json
import os
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.operators import scorecard
from donorscore.operators.reports import score_changes
from donorscore.plans import reports
from donorscore.session import build_session, work_dir
from donorscore.sources import versions
from donorscore.sources.export import read_score_export, write_csv_version, write_score_export
from donorscore.sources.jdbc import read_jdbc_sources
from donorscore.sources.snapshot import read_snapshot, write_snapshot
from donorscore.sources.tables import read_source, read_sources
from donorscore.streaming.signals_stream import run_gift_signals_stream, run_survey_points_stream

# Review reports the command line can write; each is small (one row per value or per prospect).
REPORTS = {
    "score-distribution": reports.score_distribution,
    "component-distribution": reports.component_distribution,
    "top-prospects": reports.top_prospects,
}


def load_config(path: str | None) -> ScoreConfig:
    """``ScoreConfig`` with the fields named in a JSON file replaced."""
    if not path:
        return DEFAULT_CONFIG
    with open(path, encoding="utf-8") as fh:
        overrides = json.load(fh)
    known = {f.name: f for f in fields(ScoreConfig)}
    values = {}
    for name, value in overrides.items():
        if name not in known:
            raise KeyError(f"unknown setting {name}")
        default = getattr(DEFAULT_CONFIG, name)
        if isinstance(default, date):
            value = date.fromisoformat(value)
        elif isinstance(default, Decimal):
            value = Decimal(str(value))
        elif isinstance(default, tuple):
            value = tuple(tuple(v) if isinstance(v, list) else v for v in value)
        values[name] = value
    return replace(DEFAULT_CONFIG, **values)


def _source_args(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--sources", help="folder holding <table>.parquet for the seven sources")
    where.add_argument("--jdbc-url", help="database holding the seven sources as tables")
    parser.add_argument("--jdbc-user", help="database user")
    parser.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    parser.add_argument("--jdbc-partitions", type=int, default=8, help="parallel connections per table")


def _read(spark: SparkSession, args: argparse.Namespace) -> dict:
    """The seven sources from the folder or the database named on the command line."""
    if args.sources:
        return read_sources(spark, args.sources)
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    return read_jdbc_sources(spark, args.jdbc_url, num_partitions=args.jdbc_partitions, properties=props)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="donorscore", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--config", help="JSON file of ScoreConfig overrides")
    sub = parser.add_subparsers(dest="command", required=True)

    score = sub.add_parser("score", help="score eligible accounts and publish the CSV export")
    _source_args(score)
    score.add_argument("--out", required=True, help="export folder; each run publishes a new version")
    score.add_argument("--snapshot-root", help="copy the sources here first and score from that snapshot")
    score.add_argument("--all-components", action="store_true", help="add survey, business-owner and volunteer points")
    score.add_argument("--single-file", action="store_true", help="write the export as one CSV file")
    score.add_argument("--explain", action="store_true", help="print the physical plan before running it")
    score.add_argument("--changes-out", help="also write the accounts whose score changed since the last export here")

    report = sub.add_parser("report", help="write a review report as a new published CSV version")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--sources", required=True, help="folder holding <table>.parquet for the seven sources")
    report.add_argument("--out", required=True)

    snap = sub.add_parser("snapshot", help="copy the seven sources into a new published snapshot")
    _source_args(snap)
    snap.add_argument("--out", required=True)

    gifts = sub.add_parser("stream-gift-signals", help="update gift signals from arrived opportunity files")
    gifts.add_argument("--landing", required=True, help="folder the opportunity files arrive in")
    gifts.add_argument("--state", required=True, help="folder for progress, state and per-account updates")
    gifts.add_argument("--max-files-per-trigger", type=int)

    survey = sub.add_parser("stream-survey-points", help="update survey points from arrived form-submission files")
    survey.add_argument("--landing", required=True)
    survey.add_argument("--contacts", required=True, help="folder holding contacts.parquet")
    survey.add_argument("--state", required=True)
    survey.add_argument("--max-files-per-trigger", type=int)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    cfg = load_config(args.config)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session()
    if args.command == "score":
        if args.all_components:
            cfg = cfg.with_all_components()
        # A database may change while it is read, so it is always copied first.
        snapshot_root = args.snapshot_root or (f"{work_dir(spark)}/snapshots" if args.jdbc_url else None)
        if snapshot_root:
            sources = read_snapshot(spark, write_snapshot(_read(spark, args), snapshot_root))
        else:
            sources = _read(spark, args)
        result = scorecard.scores(sources, cfg)
        if args.explain:
            result.explain("formatted")
        previous = versions.latest(spark, args.out)
        written = write_score_export(result, args.out, cfg, single_file=args.single_file)
        print(written)
        if args.changes_out:
            current = read_score_export(spark, written, cfg)
            if previous is None:
                before = current.limit(0)
            else:
                before = read_score_export(spark, previous, cfg)
            print(write_csv_version(score_changes(current, before), args.changes_out))
    elif args.command == "report":
        print(write_csv_version(REPORTS[args.name](spark, args.sources, cfg), args.out, single_file=True))
    elif args.command == "snapshot":
        print(write_snapshot(_read(spark, args), args.out))
    elif args.command == "stream-gift-signals":
        run_gift_signals_stream(spark, args.landing, args.state, cfg, args.max_files_per_trigger)
    elif args.command == "stream-survey-points":
        contacts = read_source(spark, args.contacts, "contacts")
        run_survey_points_stream(spark, args.landing, contacts, args.state, cfg, args.max_files_per_trigger)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
