"""Join helpers.

Every join in the scorecard is an equi-join on an exact id, and Spark picks its method by the size of
the sides. NULL keys never match, but a plain shuffle join still sends every NULL-key row to the same
task. ``left_lookup`` gives such rows a stand-in key built from the row's own unique id, so they
spread over all tasks and still match nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEFT_KEY = "__lookup_left_key"
_RIGHT_KEY = "__lookup_right_key"


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Mapping[str, str],
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Left outer join that adds ``columns`` (right name -> output name) from ``right``.

    Keys compare exactly. ``right`` must be unique on ``right_key`` so no left row is repeated;
    left rows without a match, or with a NULL key, get NULL lookups. When ``spread_by`` names a
    never-NULL column of ``left``, NULL-key rows are keyed by it for the shuffle instead of all
    landing in one partition; the extra ``IS NOT NULL`` test keeps them from matching anything.
    """
    clashes = set(columns.values()) & set(left.columns)
    if clashes:
        raise ValueError(f"lookup columns already on the left side: {sorted(clashes)}")
    lookups = right.select(
        F.col(right_key).alias(_RIGHT_KEY),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    key = F.col(left_key)
    if spread_by is None:
        keyed = left.withColumn(_LEFT_KEY, key)
        cond = F.col(_LEFT_KEY) == F.col(_RIGHT_KEY)
    else:
        stand_in = F.concat(F.lit("\u0000"), F.col(spread_by).cast("string"))
        keyed = left.withColumn(_LEFT_KEY, F.coalesce(key, stand_in))
        cond = (F.col(_LEFT_KEY) == F.col(_RIGHT_KEY)) & key.isNotNull()
    joined = keyed.join(lookups, cond, "left")
    return joined.select(*[F.col(c) for c in left.columns], *[F.col(dst) for dst in columns.values()])
