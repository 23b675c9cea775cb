"""Build small source tables for tests from dicts; unset columns are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore import schemas


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    declared = schemas.SOURCES[name]
    names = [f.name for f in declared.fields]
    unknown = {k for row in rows for k in row} - set(names)
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], declared)


def sources(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All seven sources; tables not given are empty."""
    return {name: frame(spark, name, tables.get(name, [])) for name in schemas.SOURCES}
