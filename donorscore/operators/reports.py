"""Reports over the scores: how they are distributed and who ranks highest where.

``top_k_per_group`` ranks in two phases so no group is ever sorted whole in one task: rows are
spread over ``spread`` buckets by a hash of their unique key, each bucket keeps its own top k per
group, and only those ``spread * k`` candidates per group are ranked again. The global top k of a
group is always among its buckets' top k, so the result is exact; ties are broken by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], key: str, k: int, spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` then ``key``, with their ``rank`` (1..k)."""
    ordering = [*order, F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(spread))
    local = Window.partitionBy(group, "__bucket").orderBy(*ordering)
    candidates = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local_rank", F.row_number().over(local))
        .where(F.col("__local_rank") <= k)
        .drop("__bucket", "__local_rank")
    )
    final = Window.partitionBy(group).orderBy(*ordering)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(column, accounts)``: how many rows hold each value (NULL counted as a value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("accounts"))


def score_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """The rows of ``current`` whose account is new or had another score in ``previous``.

    Only these need to be sent back to the CRM. Accounts that are no longer scored give no row.
    """
    return current.select("account_id", "score").join(previous, ["account_id", "score"], "left_anti")
