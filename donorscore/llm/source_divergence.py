"""Source divergence audit: how far the vocabulary of each source lies from that of the others.

For every language and source the audit lists all other sources of the language, the most different one
first, and the terms that the source uses much more than its language does. That shows sources that
don't belong: another dialect, machine output, a feed of tables.

The distance of two smoothed term shares p and q (in billionths) is ``floor((p - q)^2 / (p + q))``, summed
over all terms of the language that enough documents have. All of it is whole-number arithmetic, so a
rerun gives the same values.

Term texts are materialised late. Counting shuffles 64-bit digests of terms. The smallest and the
largest text of each digest show whether several terms share it, and such digests are split by counting
their terms by text. Texts are joined back only to the terms that are reported.

A term that two sources lack differs between them by a constant. So sources are compared on terms that
both have, and the rest follows from each source's own shares; rare terms cost next to nothing.

Null texts, languages and sources are read as empty ones. Repeated rows count as often as they occur.
A source without any term is compared like the others; without kept terms all its distances are 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorscore.llm.spelling_variants import lower_ascii
from donorscore.llm.tables import read_table
from donorscore.sources.scratch import written

# A term is a run of ASCII letters and characters beyond ASCII; these are the others.
TERM_GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNITS = 1_000_000_000
SMOOTHING = 2
TERM = ["lang", "digest", "split"]


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(text, TERM_GAPS), "")


def _occurrences(docs: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    """``lang, source, key, first``: each occurrence of a term, ``first`` being 1 once per document."""
    keys = F.array_sort(F.transform(_terms(F.col("text")), lambda term: key(lower_ascii(term))))
    # Sorted, the equal keys of a document lie side by side.
    both = docs.select("lang", "source", keys.alias("key")).select(
        "lang", "source", F.explode(F.arrays_zip("key", F.array_prepend("key", F.lit(None)).alias("before"))).alias("k")
    )
    first = (~F.col("k.key").eqNullSafe(F.col("k.before"))).cast("int").alias("first")
    return both.where("k.key IS NOT NULL").select("lang", "source", F.col("k.key").alias("key"), first)


def _counted(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy("lang", "source", *keys).agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("documents"))


def count_terms(docs: DataFrame, min_documents: int, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """Counts ``lang, source, digest, split, n, lang_n`` of the kept terms, and ``digest, text``.

    ``split`` is empty unless several terms share the digest; then it is the term's text.
    """
    counts = written(_counted(_occurrences(docs, digest), "key").withColumnRenamed("key", "digest"), "term-counts")
    frequent = counts.groupBy("lang", "digest").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    texts = (
        docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
        .select(lower_ascii(F.col("term")).alias("term"))
        .select(digest(F.col("term")).alias("digest"), "term")
        .distinct()
        .groupBy("digest")
        .agg(F.min("term").alias("text"), F.max("term").alias("last_text"))
        .join(frequent.select("digest").distinct(), "digest", "left_semi")
    )
    texts = written(texts, "term-texts")
    shared = texts.where("text <> last_text").select("digest")
    counts = counts.withColumn("split", F.lit(""))
    if not shared.isEmpty():
        by_text = _occurrences(docs, lambda term: term).withColumn("digest", digest(F.col("key"))).join(shared, "digest", "left_semi")
        split = _counted(by_text, "digest", "key").select("lang", "source", "digest", "n", "documents", F.col("key").alias("split"))
        counts = counts.join(shared, "digest", "left_anti").unionByName(split)
    kept = counts.groupBy(*TERM).agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")).where(F.col("documents") >= min_documents)
    return written(counts.join(kept.drop("documents"), TERM).drop("documents"), "kept-terms"), texts.select("digest", "text")


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, from 1; decimals hold the product for any count."""
    product = (F.col(n) + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)")
    return 1 + F.call_function("div", product, (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _named(rows: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({c: f"{c}_{suffix}" for c in columns})


def _source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    ``groups`` has ``lang, source, terms, rest`` (the share of a term that the source lacks), ``shares`` a
    row ``lang, source, digest, split, share, rest`` for each term that a source has.
    """
    p, q, rest_p, rest_q = F.col("share"), F.col("share_o"), F.col("rest"), F.col("rest_o")
    others = _named(groups.select("lang", "source", "rest"), "o", "source", "rest")
    # Terms with equal shares in a source differ from any constant by the same.
    levels = shares.groupBy("lang", "source", "rest", "share").agg(F.count(F.lit(1)).alias("terms"))
    own = (
        levels.join(others, "lang")
        .where("source <> source_o")
        .groupBy("lang", "source", "source_o")
        .agg(F.sum(F.col("terms") * (_distance(p, rest_q) - _distance(rest_p, rest_q))).alias("value"))
    )
    both = (
        shares.join(_named(shares, "o", "source", "share", "rest"), TERM)
        .where("source < source_o")
        .groupBy("lang", "source", "source_o")
        .agg(F.sum(_distance(p, q) - _distance(p, rest_q) - _distance(rest_p, q) + _distance(rest_p, rest_q)).alias("value"))
    )
    neither = groups.join(others, "lang").where("source <> source_o").select(
        "lang", "source", "source_o", F.when(F.col("terms") > 0, F.col("terms") * _distance(rest_p, rest_q)).otherwise(0).alias("value")
    )
    turned = lambda rows: rows.select("lang", F.col("source_o").alias("source"), F.col("source").alias("source_o"), "value")
    parts = neither.union(own).union(turned(own)).union(both).union(turned(both))
    return parts.groupBy("lang", "source", F.col("source_o").alias("item")).agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``lang, source, part, item, value, rank``; ``rank`` counts from 1 in each source and part.

    Part ``pair`` has the distance to every other source of the language, part ``term`` the ``top_terms``
    terms whose share in the source exceeds that in the language by the largest distance.
    """
    named = {"lang": lang_column, "source": source_column, "text": text_column}
    docs = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in named.items()])
    counts, texts = count_terms(docs, min_documents, digest)
    lang_totals = counts.select(*TERM, "lang_n").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    source_totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source").distinct().join(lang_totals, "lang", "left").join(source_totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"])
        .withColumn("none", F.lit(0))
    )
    # Without kept terms there is no share, and nothing to compare.
    groups = written(groups.withColumn("rest", F.when(F.col("terms") > 0, _share("none", "total", "terms"))).drop("none"), "term-sources")
    shares = counts.join(groups, ["lang", "source"]).withColumns(
        {"share": _share("n", "total", "terms"), "lang_share": _share("lang_n", "lang_total", "terms")}
    )
    shares = written(shares.select("source", *TERM, "share", "rest", "lang_share"), "term-shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_distances(groups, shares.drop("lang_share")).withColumn("rank", F.row_number().over(ranked))
    value = _distance(F.col("share"), F.col("lang_share")).alias("value")
    typical = (
        shares.where("share > lang_share").select("source", *TERM, value)
        # Equal values are told apart by their texts, which come next.
        .withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"))))
        .where(F.col("place") <= top_terms)
        .join(texts, "digest")
        .withColumn("item", F.when(F.col("split") == "", F.col("text")).otherwise(F.col("split")))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_terms)
    )
    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(typical, "term"))


def document_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, source_dir, "documents"))
