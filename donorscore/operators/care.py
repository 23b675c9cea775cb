"""Data care: records that lost their account, duplicate households, and giving history from the gifts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.text import equals_text
from donorscore.operators import segments
from donorscore.operators.components import connected_components
from donorscore.operators.joins import left_lookup
from donorscore.sources.scratch import written

HISTORY_YEARS = 6


def _per_signal(rows: DataFrame, tests: Mapping[str, Column], *columns: str) -> DataFrame:
    """One row per signal that a record qualifies for."""
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return rows.select(F.explode(names).alias("signal"), *columns)


def broken_signal_links(sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(signal, record_id, missing_link)``: records that qualify for points but lead to no account.

    ``missing_link`` is ``contact`` where the record names no known contact, otherwise ``account``.
    """
    gifts = _per_signal(
        sources["opportunities"],
        {"planned_gift": segments.is_open_planned_gift(cfg), "stock_gift": segments.is_stock_gift(cfg), "daf_gift": segments.is_daf_gift(cfg)},
        "opportunity_id", "account_id",
    )
    people = _per_signal(
        sources["contacts"],
        {
            "alumni": segments.is_regional_contact(cfg) & segments.is_alumni(cfg),
            "business_owner": segments.is_known_business_owner(cfg),
        },
        "contact_id", "account_id",
    )
    programs = sources["programs"].where(segments.is_volunteer_program(cfg)).select("program_id")
    by_contact = [
        ("board_member", "affiliation_id", sources["affiliations"].where(segments.is_former_board_affiliation(cfg))),
        ("volunteer", "member_id", sources["memberships"].join(programs, "program_id", "left_semi")),
        ("survey", "submission_id", sources["form_submissions"].where(segments.is_positive_response(cfg))),
    ]
    events = None
    for signal, key, rows in by_contact:
        part = rows.select(F.lit(signal).alias("signal"), F.col(key).alias("record_id"), "contact_id")
        events = part if events is None else events.union(part)
    found = left_lookup(events, sources["contacts"], "contact_id", "contact_id", segments.CONTACT_MATCH, spread_by="record_id")
    no_contact = F.col("matched_contact_id").isNull()
    records = (
        gifts.withColumnRenamed("opportunity_id", "record_id")
        .union(people.withColumnRenamed("contact_id", "record_id"))
        .withColumn("missing_link", F.lit("account"))
        .union(found.select("signal", "record_id", "account_id", F.when(no_contact, "contact").otherwise("account")))
    )
    # Records without an account id need no lookup, so they don't meet in one task.
    unknown = records.where("account_id IS NOT NULL").join(sources["accounts"].select("account_id"), "account_id", "left_anti")
    broken = records.where("account_id IS NULL").unionByName(unknown)
    return broken.select("signal", "record_id", "missing_link").distinct()


def duplicate_households(accounts: DataFrame, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(account_id, group_id)`` of the eligible accounts that share an email address, directly or by a chain.

    Addresses are compared without regard to case and outer spaces. Every account is linked to the lowest
    one of its address, so an address that thousands share gives thousands of links, not millions.
    """
    email = F.lower(F.trim("email"))
    eligible = segments.eligible_accounts(accounts, cfg).select("account_id")
    held = contacts.select("account_id", email.alias("email")).where("account_id IS NOT NULL AND email <> ''")
    held = held.join(eligible, "account_id", "left_semi").distinct()
    lowest = held.groupBy("email").agg(F.min("account_id").alias("lowest"), F.max("account_id").alias("highest"))
    shared = lowest.where("lowest < highest").select("email", "lowest")
    # Written, the addresses meet their holders straight from a shuffle, so Spark can split one that very many share.
    links = held.join(written(shared, "shared-emails"), "email").where("account_id <> lowest").select("account_id", "lowest").distinct()
    return connected_components(links).select(F.col("node").alias("account_id"), F.col("component").alias("group_id"))


def years_text(years: Column) -> Column:
    """The years of an array in four digits each, joined by ``;``."""
    return F.array_join(F.transform(years, lambda year: F.lpad(year.cast("string"), 4, "0")), ";")


def unbroken_years(years: Column, current_year: Column) -> Column:
    """How many of the ascending ``years`` follow on each other up to this year, or up to last year if this one is missing."""
    end = F.when(F.array_contains(years, current_year), current_year).otherwise(current_year - 1)
    # A year belongs to the run if it is as far back as its place in the list.
    recent = F.reverse(F.filter(years, lambda year: year <= end))
    return F.size(F.filter(recent, lambda year, place: year == end - place))


def giving_history(opportunities: DataFrame, current_year: int, won_stage: str = "Closed Won") -> DataFrame:
    """Per account, its giving history from the gifts themselves, as the account row should hold it.

    Gifts are counted per account and year first, so an account with very many gifts is reduced inside each task.
    """
    won = equals_text(F.col("stage"), won_stage) & F.col("account_id").isNotNull() & F.col("close_date").isNotNull()
    gifts = opportunities.where(won).select("opportunity_id", "account_id", "close_date").dropDuplicates(["opportunity_id"])
    yearly = gifts.groupBy("account_id", F.year("close_date").alias("year")).agg(
        F.count(F.lit(1)).alias("gifts"), F.min("close_date").alias("first"), F.max("close_date").alias("last")
    )
    counts = [
        F.sum(F.when(F.col("year") == current_year - k, F.col("gifts")).otherwise(0)).cast("int").alias(f"gifts_y{k}")
        for k in range(HISTORY_YEARS)
    ]
    history = yearly.groupBy("account_id").agg(
        F.min("first").alias("first_gift_date"),
        F.max("last").alias("last_gift_date"),
        F.sum("gifts").cast("int").alias("gift_count"),
        *counts,
        F.array_sort(F.collect_list("year")).alias("years"),
    )
    return history.select(
        "account_id", "first_gift_date", "last_gift_date", "gift_count", *[f"gifts_y{k}" for k in range(HISTORY_YEARS)],
        years_text(F.col("years")).alias("years_donated"),
        unbroken_years(F.col("years"), F.lit(current_year)).alias("consecutive_years"),
    )
