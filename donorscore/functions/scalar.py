"""Scalar and per-row helpers used by the scoring rules.

Each helper returns a built-in ``Column`` expression (no Python per row). Every choice has an
explicit ``otherwise`` so a NULL input lands in the default instead of turning the result NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(col: Column, mapping: Iterable[tuple[object, object]], default: object) -> Column:
    """Dictionary lookup with a default; keys compare exactly and NULL takes the default."""
    out = None
    for key, value in mapping:
        out = F.when(col == F.lit(key), F.lit(value)) if out is None else out.when(col == F.lit(key), F.lit(value))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def if_else(cond: Column, then: object, otherwise: object) -> Column:
    """Two-way choice; a NULL condition takes the ``otherwise`` branch."""
    return F.when(cond, _as_col(then)).otherwise(_as_col(otherwise))


def case_tiers(tiers: Sequence[tuple[Column, object]], default: object) -> Column:
    """Nested choice: the first condition that holds wins; none or NULL gives ``default``."""
    out = None
    for cond, value in tiers:
        out = F.when(cond, _as_col(value)) if out is None else out.when(cond, _as_col(value))
    if out is None:
        return _as_col(default)
    return out.otherwise(_as_col(default))


def band_values(
    col: Column,
    bands: Iterable[tuple[object, object | None, object]],
    default: object,
    *,
    nan_is_null: bool = False,
) -> Column:
    """Closed numeric bands ``[low, high]`` to values; ``high=None`` is an open top band.

    Values between bands, below every band or NULL take ``default``. For floating-point input set
    ``nan_is_null`` so NaN (which Spark orders above every number) falls to the default too.
    """
    value = F.when(~F.isnan(col), col) if nan_is_null else col
    tiers = []
    for low, high, points in bands:
        cond = value >= F.lit(low) if high is None else value.between(F.lit(low), F.lit(high))
        tiers.append((cond, points))
    return case_tiers(tiers, default)


def row_count_if(cols: Iterable[Column], minimum: object) -> Column:
    """Per row, how many of ``cols`` reach ``minimum``; NULL counts as not reaching it."""
    total = None
    for c in cols:
        hit = F.when(c >= F.lit(minimum), F.lit(1)).otherwise(F.lit(0))
        total = hit if total is None else total + hit
    return total if total is not None else F.lit(0)


def row_sum(cols: Iterable[Column]) -> Column:
    """Per row, the sum of ``cols`` with NULL taken as 0."""
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def text_length(col: Column) -> Column:
    """Character count, every space and separator included; NULL stays NULL."""
    return F.length(col)


def scale_offset(col: Column, divisor: int, offset: Decimal | float) -> Column:
    """``col / divisor + offset`` as a double (true division)."""
    return col.cast("double") / F.lit(float(divisor)) + F.lit(float(offset))


def exact_scale_offset(col: Column, divisor: int, offset: Decimal) -> Column:
    """``col / divisor + offset`` in decimal arithmetic, so thresholds compare exactly."""
    return col.cast("decimal(20,0)") / F.lit(Decimal(divisor)) + F.lit(Decimal(offset))


def whole_part(col: Column) -> Column:
    """The largest integer not above ``col``, as an int; NULL stays NULL."""
    return F.floor(col).cast("int")


def fill_zero(col: Column) -> Column:
    """Replace NULL with 0."""
    return F.coalesce(col, F.lit(0))


def _as_col(value: object) -> Column:
    return value if isinstance(value, Column) else F.lit(value)
