"""Binary files of any format, written and read by Spark itself.

Spark's text writer puts the bytes of a string column into a file as they are and ends each row with
a separator. With a zero byte as the separator, rows that are known to end in a zero byte make up
exactly the file they were cut from. So the files go wherever Spark can write, and its commit of
finished tasks keeps half-written ones from a lost executor out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary_files(chunks: DataFrame, path: str, chunks_per_file: int = 0) -> None:
    """Write the one binary column of ``chunks`` to files under ``path``, in the order of the rows.

    Every chunk must end in a zero byte. The numbers in the files' names follow the partition
    order; a new file begins after ``chunks_per_file`` chunks, if given.
    """
    (name,) = chunks.columns
    without_end = F.expr(f"substring(`{name}`, 1, length(`{name}`) - 1)")
    chunks.select(without_end.cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", chunks_per_file
    ).text(path)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of the files under ``path``, one row per file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
