"""The scorecard: account-row points, the signal join and the totals.

The spine is the eligible accounts. Account-row points are computed before the spine is
shuffled, so only the account id and a few ints cross the network (never the raw text). When
only a total is wanted, the account-row points are added up first and the spine carries one int.
Signals arrive already grouped by account, so the spine join never changes the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscore.config import ACCOUNT_COMPONENTS, ALL_COMPONENTS, DEFAULT_CONFIG, SIGNAL_COMPONENTS, ScoreConfig
from donorscore.functions.scalar import fill_zero, row_sum
from donorscore.operators.rules import account_point_columns
from donorscore.operators.segments import is_eligible_account
from donorscore.operators.signals import signal_table


def account_points(accounts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible accounts with their seven account-row components and subtotal."""
    points = account_point_columns(cfg)
    return accounts.where(is_eligible_account(cfg)).select(
        "account_id",
        *[col.alias(name) for name, col in points.items()],
        row_sum(points.values()).cast("int").alias("account_subtotal"),
    )


def join_signals(spine: DataFrame, signals: DataFrame) -> DataFrame:
    """Left-join per-account signals to the spine; absent signals stay NULL."""
    return spine.join(signals, "account_id", "left")


def score_components(
    sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG, components: Iterable[str] = ALL_COMPONENTS
) -> DataFrame:
    """One row per eligible account with the requested components, zero-filled, in order."""
    components = list(components)
    account_cols = [c for c in components if c in ACCOUNT_COMPONENTS]
    signal_cols = [c for c in components if c in SIGNAL_COMPONENTS]
    points = account_point_columns(cfg)
    spine = sources["accounts"].where(is_eligible_account(cfg)).select(
        "account_id", *[points[c].alias(c) for c in account_cols]
    )
    if signal_cols:
        spine = join_signals(spine, signal_table(sources, cfg, signal_cols))
    return spine.select("account_id", *[fill_zero(F.col(c)).cast("int").alias(c) for c in components])


def spine_signals(sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible account ids with the eight signal columns, NULL where the account has none."""
    spine = sources["accounts"].where(is_eligible_account(cfg)).select("account_id")
    joined = join_signals(spine, signal_table(sources, cfg, SIGNAL_COMPONENTS))
    return joined.select("account_id", *[F.col(c).cast("int").alias(c) for c in SIGNAL_COMPONENTS])


def scores(
    sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG, carry: Iterable[str] = ()
) -> DataFrame:
    """``(account_id, score, *carry)``: the sum of the configured components per eligible account.

    Account-row components are summed before the shuffle; signals are summed after the join.
    ``carry`` names account columns to keep beside the score (for reports that group by them).
    """
    carry = list(carry)
    summed = list(cfg.summed_components)
    account_cols = [c for c in summed if c in ACCOUNT_COMPONENTS]
    signal_cols = [c for c in summed if c in SIGNAL_COMPONENTS]
    points = account_point_columns(cfg)
    spine = sources["accounts"].where(is_eligible_account(cfg)).select(
        "account_id", row_sum([points[c] for c in account_cols]).alias("account_subtotal"), *carry
    )
    if not signal_cols:
        return spine.select("account_id", F.col("account_subtotal").cast("int").alias("score"), *carry)
    joined = join_signals(spine, signal_table(sources, cfg, signal_cols))
    total = F.col("account_subtotal") + row_sum([F.col(c) for c in signal_cols])
    return joined.select("account_id", total.cast("int").alias("score"), *carry)
