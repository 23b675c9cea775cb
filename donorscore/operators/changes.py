"""Rescoring only the accounts whose source rows changed between two snapshots of the CRM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.operators import scorecard
from donorscore.sources.scratch import written

CONTACT_TABLES = ("affiliations", "memberships", "form_submissions")


def _row_digests(rows: DataFrame, table: str, key: str) -> DataFrame:
    """``key`` and a 128-bit digest of each row; a null differs from every value and from a null elsewhere."""
    values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    return rows.select(key, F.xxhash64(F.lit(table), *values).alias("digest"), F.xxhash64(F.lit(1), F.lit(table), *values).alias("digest_2"))


def account_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``account_id, digest, digest_2`` of every source row that belongs to an account.

    These are the account itself, its gifts and contacts, and what its contacts did: affiliations, form
    submissions, and memberships with the details of their programs.
    """
    programs = sources["programs"]
    detailed = programs.withColumnsRenamed({c: f"of_program_{c}" for c in programs.columns})
    memberships = sources["memberships"].join(detailed, F.col("program_id") == F.col("of_program_program_id"), "left")
    rows = None
    for table in ("accounts", "opportunities", "contacts"):
        part = _row_digests(sources[table].where("account_id IS NOT NULL"), table, "account_id")
        rows = part if rows is None else rows.union(part)
    people = sources["contacts"].where("account_id IS NOT NULL").select("contact_id", "account_id")
    events = None
    for table in CONTACT_TABLES:
        part = _row_digests((memberships if table == "memberships" else sources[table]).where("contact_id IS NOT NULL"), table, "contact_id")
        events = part if events is None else events.union(part)
    return rows.union(events.join(people, "contact_id").select("account_id", "digest", "digest_2"))


def changed_accounts(current: Mapping[str, DataFrame], previous: Mapping[str, DataFrame]) -> DataFrame:
    """``account_id`` of every account with a row that only one of the snapshots has.

    Row order and exact copies don't matter. Rows are compared as digests, reduced inside each task, so an
    account with very many gifts stays spread over tasks.
    """
    sides = account_rows(current).withColumn("side", F.lit(1)).union(account_rows(previous).withColumn("side", F.lit(2)))
    only_one = sides.groupBy("account_id", "digest", "digest_2").agg(F.bit_or("side").alias("sides")).where("sides < 3")
    return only_one.select("account_id").distinct()


def scores_of(accounts: DataFrame, sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(account_id, score)`` of the eligible ones of ``accounts``, from their own source rows alone."""
    own = {name: sources[name].join(accounts, "account_id", "left_semi") for name in ("accounts", "opportunities", "contacts")}
    people = own["contacts"].select("contact_id")
    events = {name: sources[name].join(people, "contact_id", "left_semi") for name in CONTACT_TABLES}
    return scorecard.scores({**sources, **own, **events}, cfg)


def rescore(
    current: Mapping[str, DataFrame], previous: Mapping[str, DataFrame], previous_scores: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """The scores of the changed accounts, and the whole score table brought up to date with them.

    The second table equals a full run. Accounts that are gone or no longer eligible leave it.
    """
    changed = written(changed_accounts(current, previous), "changed-accounts")
    rescored = written(scores_of(changed, current, cfg), "changed-scores")
    kept = previous_scores.select("account_id", "score").join(changed, "account_id", "left_anti")
    return rescored, kept.union(rescored)
