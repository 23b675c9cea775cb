"""Quality rules: word and repetition measures of each text, and line frequency across documents.

A line that many different documents of one host carry is boilerplate: a licence notice, a cookie
banner, a footer. Such lines are removed, and a document that has lost more than half of its words
with them is rejected. Copies of a whole text count once here, since dropping copies is the work
of deduplication, and their lines are not boilerplate.

Null and empty texts have no words and fail the base rules. A null host is a host of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import WORD_GAPS, read_table, text_words
from donorscore.sources.scratch import written

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# A line is boilerplate from this many different texts of a host on, however many the host has.
MIN_LINE_DOCUMENTS = 10
# A document is rejected when boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.5


def words_in_repeated_windows(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that the array holds at least twice."""
    windows = F.when(
        F.size(words) > size,
        F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(F.transform(F.array(placed), _positions_of_repeats), F.lit(0), lambda _, p: _span(p, size))

    # The array of one element names an intermediate value, so that it is computed once.
    return F.aggregate(
        F.array(windows),
        F.lit(0),
        lambda _, h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def _positions_of_repeats(placed: Column) -> Column:
    """Ascending positions of the windows whose hash occurs more than once in the sorted array."""
    same = lambda x, i: x["h"] == F.get(placed, i)["h"]
    repeats = F.filter(placed, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    return F.array_sort(F.transform(repeats, lambda x: x["i"]))


def _span(positions: Column, size: int) -> Column:
    """Number of words under windows of ``size`` words that start at ``positions``."""
    return F.aggregate(
        F.transform(positions, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(positions, i + 1) - p, F.lit(size)))),
        F.lit(0),
        lambda total, n: total + n,
    )


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("_words", text_words(F.col(text_column)))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": words_in_repeated_windows(F.col("_words")).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def boilerplate_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text") -> DataFrame:
    """The boilerplate lines of each distinct text, one row per text and host that has any.

    Columns: ``text_key`` (128-bit hash of the text), ``host_key``, ``line_hashes`` (of the
    normalised lines), and ``removed_words``, added up over all copies of the text.
    """
    keyed = docs.select(
        _host_key(host_column),
        _text_key(text_column),
        F.explode(F.split(F.col(text_column), "\n")).alias("line"),
    )
    # One row per distinct text and line: copies of a text meet here and count as one document.
    text_lines = written(
        keyed.select("host_key", "text_key", _line_hash(F.col("line")).alias("line_hash"), F.size(text_words(F.col("line"))).alias("words"))
        .where("words > 0")
        .groupBy("host_key", "line_hash", "text_key")
        .agg(F.sum("words").alias("words")),
        "text-lines",
    )
    # Spark can split a line that very many texts carry over tasks only if neither side of the join was grouped
    # just before it, so the grouped side is written first, here and below.
    frequent = written(
        text_lines.groupBy("host_key", "line_hash")
        .agg(F.count(F.lit(1)).alias("line_texts"))
        .where(F.col("line_texts") >= MIN_LINE_DOCUMENTS)
        .select("host_key", "line_hash"),
        "frequent-lines",
    )
    return (
        text_lines.join(frequent, ["host_key", "line_hash"])
        .groupBy("text_key", "host_key")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line_hash").alias("line_hashes"))
    )


def judge_documents(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text") -> DataFrame:
    """The measures of every document, ``base_failed``, ``removed_share`` of its words, and ``kept``."""
    measured = written(
        text_measures(
            docs.select(F.col(id_column).alias("doc_id"), _host_key(host_column), _text_key(text_column), F.col(text_column).alias("text")), "text"
        ).drop("text"),
        "text-measures",
    )
    # Like the removed words, a text's words are added up over its copies.
    words = measured.groupBy("text_key", "host_key").agg(F.sum("n_words").alias("all_words"))
    shares = written(
        boilerplate_lines(docs, host_column, text_column)
        .join(words, ["text_key", "host_key"])
        .select("text_key", "host_key", (F.col("removed_words") / F.col("all_words")).alias("removed_share")),
        "removed-shares",
    )
    return (
        measured.join(shares, ["text_key", "host_key"], "left")
        .withColumn("removed_share", F.coalesce("removed_share", F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= MAX_REMOVED_SHARE))
        .drop("text_key", "host_key")
    )


def remove_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents with the boilerplate lines of their host taken out of the text."""
    found = written(
        boilerplate_lines(docs, host_column, text_column).select("text_key", "host_key", "line_hashes"), "boilerplate"
    )
    # As one struct, the documents keep columns that are named like the keys.
    text = F.col("document")[text_column]
    kept_lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("line_hashes", _line_hash(line)))
    cleaned = F.when(F.col("line_hashes").isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
    return (
        docs.select(F.struct("*").alias("document"), _host_key(host_column), _text_key(text_column))
        .join(found, ["text_key", "host_key"], "left")
        .select(*[(cleaned if name == text_column else F.col("document")[name]).alias(name) for name in docs.columns])
    )


def _text_key(column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit("")))).alias("text_key")


def _host_key(column: str) -> Column:
    """The host as text that joins on equality; null and the empty host stay apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("")).alias("host_key")


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and amount of white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WORD_GAPS, " "))))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, its source standing for the host."""
    judged = judge_documents(read_table(spark, source_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share"
    )
