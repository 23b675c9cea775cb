"""Mixing sources to target weights.

Every document gets a random-looking key, the hash of its id. Within each source the documents are
taken in key order until the source's budget of words is spent, starting over when the budget
exceeds the source. The order is cut into equal key ranges, so the running totals come from a
small table of range totals plus a running sum inside each range: no task ever holds a whole
source, however large.

A source's target is its share, by weight, of the mix's size, but at most ``max_epochs`` times what
the source has; what a full source cannot take is shared among the rest by weight. Null and empty
texts have size 0 and nothing is taken from them. A null source is a source of its own, the last in
order. Rows that repeat an id are mixed like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table, text_words
from donorscore.sources.scratch import written

DEFAULT_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20240229
# Key ranges per source: a range of a source with ten billion documents holds a few million rows.
RANGE_BITS = 12

_SOURCE = ["source_name", "no_source"]


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = DEFAULT_WEIGHTS, share: float = MIX_SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Adds ``target`` to ``(source_name, no_source, source_size)`` rows, one row per source.

    Sources in order of name take the weights in turn. The targets are ``min(cap, level * weight)``
    with one level for all, the one at which they add up to the mix's size.
    """
    everything = W.partitionBy()
    in_order = W.orderBy("no_source", "source_name")
    # Sources fill up in the order of cap per weight.
    filling = W.orderBy("cap_per_weight", "no_source", "source_name")
    ahead = filling.rowsBetween(W.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("mix_size", F.sum("source_size").over(everything) * F.lit(share))
    )
    # If all sources ahead are full and the rest share what remains, would this one overflow?
    levelled = weighted.withColumn(
        "level",
        (F.col("mix_size") - F.coalesce(F.sum("cap").over(ahead), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))),
    )
    # The first source that does not overflow sets the level for itself and all behind it.
    level = F.min(F.when(F.col("level") <= F.col("cap_per_weight"), F.struct("cap_per_weight", "no_source", "source_name", "level"))).over(everything)
    return levelled.withColumn("target", F.least("cap", F.coalesce(level["level"] * F.col("weight"), F.col("cap")))).select(
        *_SOURCE, "source_size", "target"
    )


def _keys(id_column: str, source_column: str) -> dict[str, Column]:
    key = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(id_column)), 1)
    return {
        "source_name": F.coalesce(F.col(source_column), F.lit("")),
        "no_source": F.col(source_column).isNull(),
        "mix_key": key,
        "key_range": F.shiftright(key, 63 - RANGE_BITS),
    }


def plan_mix(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", **targets) -> DataFrame:
    """What the mix takes of every document.

    Columns: ``doc_id, source, size, source_size, target, taken``; the mix takes a document's words
    ``taken // size`` times, and the document at which a source's budget ends only in part.
    """
    sized = written(
        docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), size.cast("long").alias("size")).withColumns(
            _keys("doc_id", "source")
        ),
        "document-sizes",
    )
    ranges = sized.groupBy(*_SOURCE, "key_range").agg(F.sum("size").alias("range_size"))
    targeted = source_targets(ranges.groupBy(*_SOURCE).agg(F.sum("range_size").alias("source_size")), **targets)
    before_range = F.sum("range_size").over(W.partitionBy(*_SOURCE).orderBy("key_range").rowsBetween(W.unboundedPreceding, -1))
    ranges = ranges.withColumn("before_range", F.coalesce(before_range, F.lit(0))).join(targeted, _SOURCE)
    in_range = W.partitionBy(*_SOURCE, "key_range").orderBy("mix_key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        sized.join(ranges.drop("range_size"), [*_SOURCE, "key_range"])
        .withColumn("before", F.col("before_range") + F.sum("size").over(in_range) - F.col("size"))
        .withColumn("epochs", epochs)
        .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("before"))))
        .withColumn("taken", (F.col("epochs") * F.col("size") + F.col("part")).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", *_SOURCE, "key_range", "mix_key", "epochs", "part")
    )


def mix_documents(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", **targets) -> DataFrame:
    """The documents of the mix with all their columns, as many rows of each as epochs take it.

    Documents stay whole: the one at which a source's budget ends is taken in full. Documents of
    size 0 are left out.
    """
    plan = plan_mix(docs, size, id_column, source_column, **targets)
    # A source's budget ends at one key, so a document needs no plan of its own, only its range's.
    cuts = plan.groupBy(*_SOURCE, "key_range").agg(
        F.max("epochs").alias("epochs"), F.max(F.when(F.col("part") > 0, F.col("mix_key"))).alias("last_key")
    )
    columns = [F.col(f"row.{name}").alias(name) for name in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[c.alias(name) for name, c in _keys(id_column, source_column).items()], size.alias("size"))
    times = F.when(F.col("size") > 0, F.col("epochs") + F.when(F.col("mix_key") <= F.col("last_key"), 1).otherwise(0)).otherwise(0)
    return (
        rows.join(cuts, [*_SOURCE, "key_range"])
        .withColumn("times", times.cast("int"))
        .where("times > 0")
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
        .select(*columns)
    )


def word_count(text_column: str = "text") -> Column:
    """Number of words of a text, 0 for null."""
    return F.size(text_words(F.col(text_column)))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix over all documents, measured in words."""
    plan = plan_mix(read_table(spark, source_dir, "documents"), word_count())
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
