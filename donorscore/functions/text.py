"""Text predicates.

CRM extracts compare text the way the source database does: ignoring case and trailing spaces
for equality and IN, ignoring case for substring tests. Rules written on the extracted rows
compare exactly. Each helper takes ``ignore_case`` so one switch makes the extracts exact.

All helpers are built-in Spark expressions, so they stay inside whole-stage code generation.
A NULL input never satisfies a positive test (the result is NULL, which a filter drops).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rstrip_spaces(value: str) -> str:
    return value.rstrip(" ")


def normalized(col: Column) -> Column:
    """Lower case with trailing spaces removed: the comparison key of an ignore-case test."""
    return F.lower(F.rtrim(col))


def equals_text(col: Column, value: str, *, ignore_case: bool = True) -> Column:
    """``col = value``; with ``ignore_case`` also ignoring case and trailing spaces."""
    if ignore_case:
        return normalized(col) == F.lit(_rstrip_spaces(value).lower())
    return col == F.lit(value)


def in_texts(col: Column, values: Iterable[str], *, ignore_case: bool = True) -> Column:
    """``col IN (values)``; NULL is never in the list."""
    values = list(values)
    if ignore_case:
        return normalized(col).isin([_rstrip_spaces(v).lower() for v in values])
    return col.isin(values)


def not_in_texts(col: Column, values: Iterable[str], *, ignore_case: bool = True) -> Column:
    """``col NOT IN (values)`` with SQL semantics: NULL is neither in nor out, so it is dropped."""
    return ~in_texts(col, values, ignore_case=ignore_case)


def contains_text(col: Column, text: str, *, ignore_case: bool = True) -> Column:
    """Substring test, like ``col LIKE '%text%'``; NULL gives NULL."""
    if ignore_case:
        return F.lower(col).contains(text.lower())
    return col.contains(text)


def contains_any(col: Column, texts: Iterable[str], *, ignore_case: bool = True) -> Column:
    """True when ``col`` contains at least one of ``texts``."""
    tests = [contains_text(col, t, ignore_case=ignore_case) for t in texts]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def contains_none(col: Column, texts: Iterable[str], *, ignore_case: bool = True) -> Column:
    """True when ``col`` is not NULL and contains none of ``texts``."""
    return ~contains_any(col, texts, ignore_case=ignore_case)


def contains_flag(col: Column, text: str, *, ignore_case: bool = True) -> Column:
    """Substring test that is never NULL: a NULL input is simply not a match."""
    return F.coalesce(contains_text(col, text, ignore_case=ignore_case), F.lit(False))
