"""Read CRM source tables with their declared schemas.

A source is a Parquet table (a file or a folder of part files) named ``<name>.parquet`` under a
source folder. Its schema is checked against ``donorscore.schemas`` before any job runs: a
missing column or a different type raises ``SchemaMismatchError``, because silently reading a
renamed or retyped column would score every account wrongly. Extra columns are ignored and the
declared columns come back in declared order, so later steps never depend on file layout.

Spark takes the schema of a table from one of its files and reads a column that another file lacks as
null. So tables of several files are searched for such files first. The search runs on the executors and,
for files with column statistics, reads no more than their footers.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscore import schemas


# SQL values that no row holds, at the edge of each type so that column statistics rule them out.
_ABSENT = {
    T.StringType: "'\U0010ffff no such column'",
    T.IntegerType: "-2147483647",
    T.DateType: "DATE '0001-02-03'",
    T.TimestampType: "TIMESTAMP '0001-02-03 04:05:06.070809'",
    T.DecimalType: "-9999999999999999.97BD",
}


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or stores it with another type."""


def source_path(source_dir: str, name: str) -> str:
    """Location of source ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` listing every declared column that is missing or retyped."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"source {name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and keep the declared columns."""
    declared = declared or schemas.SOURCES[name]
    check_schema(name, df.schema, declared)
    return df.select(*[field.name for field in declared.fields])


def check_files(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` if any file of the table at ``path`` lacks a declared column.

    Each column is given a default that no row holds. Spark fills it in for files without the column, and the
    filter on it skips all others by their statistics. Timestamps may be stored in a form that has none;
    they are searched on their own, so that nothing else is read through with them.
    """
    timestamps = [f for f in declared.fields if isinstance(f.dataType, T.TimestampType)]
    for fields in ([f for f in declared.fields if f not in timestamps], timestamps):
        if not fields:
            continue
        absent = {f.name: _ABSENT[type(f.dataType)] for f in fields}
        schema = T.StructType(
            [T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": absent[f.name], "EXISTS_DEFAULT": absent[f.name]}) for f in fields]
        )
        is_absent = {column: F.col(column) == F.expr(value) for column, value in absent.items()}
        missing = F.array_compact(F.array(*[F.when(test, F.lit(column)) for column, test in is_absent.items()]))
        found = spark.read.schema(schema).parquet(path).where(reduce(or_, is_absent.values())).select(missing.alias("columns")).first()
        if found:
            raise SchemaMismatchError(f"source {name}: a file has a missing column {', '.join(found.columns)}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table and check all its files against its declared schema."""
    path = source_path(source_dir, name)
    df = spark.read.parquet(path)
    declared = conform(df, name)
    if len(df.inputFiles()) > 1:
        check_files(spark, path, name, schemas.SOURCES[name])
    return declared


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several sources (all seven by default); every schema is checked before returning.

    The reads list files and inspect footers on the driver, so they run side by side.
    """
    names = list(names) if names is not None else list(schemas.SOURCES)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        frames = list(pool.map(lambda name: read_source(spark, source_dir, name), names))
    return dict(zip(names, frames))
