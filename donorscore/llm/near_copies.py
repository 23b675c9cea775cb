"""Near-duplicate documents by MinHash with tensored banding, confirmed on the full texts.

Two documents are linked when the sets of their word shingles have a Jaccard similarity of 0.8 or
more; documents that links connect form one group, of which one stays.

1. Documents with the same set of shingles are one from here on, so exact copies cost nothing more.
2. Each set gets 32 min-hashes. They form two collections of 8 pairs, and every pair of the first
   with every pair of the second gives a key: 64 hash tables of 4 hashes each from an eighth of the
   256 min-hashes that separate tables would take. Two sets with similarity 0.8 miss each other in
   all 64 with a chance of 1 in 1,800, and far less above.
3. Sets that share a key may be near copies. The tables are worked through in three rounds, and what
   shares a key becomes one candidate group after each, so later rounds only add what joins two groups.
4. Candidate groups are compared on their full shingle sets, in blocks of a few hundred documents. A few
   pivots of a large group stand in each of its blocks, which joins a group of true copies at once.
5. Many documents that share only a passage also make a large group, but few links. Two sets with
   similarity 0.8 share one of the first ``n - ceil(0.8 n) + 1`` shingles in any fixed order. With those
   that several pivots have put last, a passage that doesn't fill most of a document brings nobody
   together. Only documents that still meet are compared further, those outside the largest part of
   their group with all others.

Words are compared without regard to the case of A-Z. A document with fewer words than a shingle has
its whole word sequence as the one shingle. Texts without words (and null texts) have none and are
linked with nothing, like rows without an id. Ids are taken as unique: texts under a repeated id
count as linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table
from donorscore.operators.components import connected_components
from donorscore.sources.scratch import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
PAIRS_OF_HASHES = 8
MIN_HASHES = 4 * PAIRS_OF_HASHES
# The tables of each round, as pairs of a hash pair of the first and one of the second collection.
_DIAGONAL = [(k, k) for k in range(PAIRS_OF_HASHES)]
ROUNDS = [_DIAGONAL[:1], _DIAGONAL[1:], [(i, j) for i in range(PAIRS_OF_HASHES) for j in range(PAIRS_OF_HASHES) if i != j]]
# Documents and shingles in a block, on average, and documents that stand in each block of their group.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000
PIVOTS = 16
# Shared keys that are sent to every executor, about 50 bytes each; more of them are merged with the sets' keys.
BROADCAST_KEYS = 1_000_000
# Words whose hashes a Python worker remembers, and matrix columns handled at once.
REMEMBERED_WORDS = 400_000
COLUMNS_AT_ONCE = 4096

_random = np.random.default_rng(8)
_FACTORS = _random.integers(1, 1 << 63, MIN_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, MIN_HASHES, dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes."""
    # On bytes, lower() and split() know ASCII only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The min-hashes of a non-empty set."""
    least = np.full(MIN_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(hashes), COLUMNS_AT_ONCE):
        part = hashes[None, k : k + COLUMNS_AT_ONCE] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature``; the last two are null for empty sets."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, size)
                if len(found) and doc_id is not None:
                    key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), key, min_hashes(found)))
                else:
                    rows.append((doc_id, len(found), None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(sketch, "doc_id string, n_shingles bigint, set_key binary, signature array<int>")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, group`` of every set; ``group`` is the smallest id that shared table keys lead to."""
    pair = lambda first, k: F.xxhash64(F.lit(k), F.get("signature", F.lit(first + 2 * k)), F.get("signature", F.lit(first + 2 * k + 1)))
    groups = sets.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("group"),
        F.array(*[pair(0, k) for k in range(PAIRS_OF_HASHES)]).alias("left"),
        F.array(*[pair(2 * PAIRS_OF_HASHES, k) for k in range(PAIRS_OF_HASHES)]).alias("right"),
    )
    for tables in ROUNDS:
        keys = groups.select("group", F.explode(F.array(*[F.xxhash64(F.get("left", F.lit(i)), F.get("right", F.lit(j))) for i, j in tables])).alias("key"))
        groups = written(_merged(groups, _shared(keys, "key")), "candidates")
    return groups.select("doc_id", "n_shingles", "group")


def _shared(keys: DataFrame, *columns: str) -> DataFrame:
    """Links ``(group, lowest)`` between the groups that share a key, each with the lowest one of the key."""
    lowest = keys.groupBy(*columns).agg(F.min("group").alias("lowest"), F.max("group").alias("highest")).where("lowest < highest").drop("highest")
    lowest = written(lowest, "shared-keys")
    # Few keys join different groups, and then the keys of all sets needn't move again.
    if lowest.count() <= BROADCAST_KEYS:
        lowest = F.broadcast(lowest)
    return keys.join(lowest, list(columns)).where("group <> lowest").select("group", "lowest").distinct()


def _merged(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with linked groups made one."""
    merged = connected_components(links).withColumnRenamed("node", "group")
    return rows.join(merged, "group", "left").withColumn("group", F.coalesce("component", "group")).select(*rows.columns)


def linked_sets(sets: list[np.ndarray], similar_percent: int) -> np.ndarray:
    """For each set, the first set that links connect it with, comparing all with all."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    _, column, found_in = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    # Shingles of a single set add nothing to any intersection.
    shared = found_in[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    common = np.zeros((n, n), dtype=np.float64)
    for k in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, (k, k + COLUMNS_AT_ONCE))
        part = np.zeros((n, int(column[high - 1]) - k + 1), dtype=np.float32)
        part[row[low:high], column[low:high] - k] = 1
        common += part @ part.T
    linked = 100 * common >= similar_percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        nearer = np.where(linked, first[None, :], n).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def _first_shingles(sets: list[np.ndarray], pivots: list[np.ndarray], similar_percent: int) -> list[np.ndarray]:
    """Of each set as many shingles as two linked sets must share one of, those that several pivots have last."""
    common, found_in = np.unique(np.concatenate(pivots), return_counts=True) if pivots else (np.empty(0, dtype=np.uint64), np.empty(0))
    common, found_in = common[found_in > 1], found_in[found_in > 1]
    first = []
    for own in sets:
        at = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
        times = np.where(common[at] == own, found_in[at], 0) if len(common) else np.zeros(len(own))
        # Rounded up: ceil(n * percent / 100) shingles at least are in both sets.
        most = len(own) + (-len(own) * similar_percent) // 100 + 1
        first.append(own[np.lexsort((own, times))[:most]])
    return first


def _compared(docs: DataFrame, members: DataFrame, size: int, similar_percent: int) -> DataFrame:
    """Links ``(doc_id, other)`` that connect what full shingle sets connect inside each ``meeting``.

    ``members`` has ``doc_id, meeting, group, pivot, home``. Documents of a group with pivots also give a row
    ``(doc_id, group, first, text)`` with their first shingles, in the meeting that is their ``home``. The text
    is for comparing them further, without going through all documents again.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meeting, rows, sets = None, [], []

        def found() -> pd.DataFrame:
            joined = linked_sets(sets, similar_percent)
            out = [(rows[k].doc_id, rows[f].doc_id, None, None, None) for k, f in enumerate(joined) if f != k]
            if rows[0].pivot is not None:
                pivots = [own for row, own in zip(rows, sets, strict=True) if row.pivot]
                first = _first_shingles(sets, pivots, similar_percent)
                out += [(row.doc_id, None, row.group, own.view(np.int64), row.text) for row, own in zip(rows, first, strict=True) if row.home]
            return pd.DataFrame(out, columns=["doc_id", "other", "group", "first", "text"], dtype="object")

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.meeting != meeting:
                    if rows:
                        yield found()
                    meeting, rows, sets = row.meeting, [], []
                sets.append(shingles(row.text, size))
                rows.append(row if row.home and row.pivot is not None else row._replace(text=None))
        if rows:
            yield found()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The members grow with the corpus, so they are merged with the texts and never broadcast.
    found = (
        docs.join(members.hint("merge"), "doc_id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .select(F.col("doc_id").cast("string"), "text", "meeting", F.col("group").cast("string"), "pivot", "home")
        .mapInPandas(compare, "doc_id string, other string, group string, first array<bigint>, text string")
        .withColumns({name: F.col(name).cast(id_type) for name in ("doc_id", "other", "group")})
    )
    return written(found, "compared")


def _blocks(documents: str, n_shingles: str, parts: int = 1) -> Column:
    """Number of blocks that keeps both documents and shingles of a block within bounds."""
    return F.ceil(F.greatest(F.col(documents) * parts / BLOCK_DOCUMENTS, F.col(n_shingles) * parts / BLOCK_SHINGLES)).cast("int")


def _dealt(blocks: str) -> Column:
    """A document's block, from its id."""
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _first_meetings(groups: DataFrame) -> DataFrame:
    """Every document of a candidate group in one block, and a few pivots of a large group in all its blocks."""
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("documents"), F.sum("n_shingles").alias("shingles")).where("documents > 1")
    sizes = written(sizes.withColumn("blocks", _blocks("documents", "shingles")), "group-sizes")
    own = _dealt("blocks")
    pivot = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("documents")) < PIVOTS)
    return (
        groups.join(sizes, "group")
        .withColumns({"own": own, "pivot": pivot})
        .withColumn("block", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))))
        .select("doc_id", "group", "pivot", (F.col("own") == F.col("block")).alias("home"), F.xxhash64("group", "block").alias("meeting"))
    )


def _further_meetings(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks of the documents that are not linked yet but share one of their first shingles.

    In each group of such documents, the largest linked part is compared with the rest, not with itself.
    """
    linked = connected_components(found.where("other IS NOT NULL").select("doc_id", "other")).withColumnRenamed("node", "doc_id")
    parts = found.where("first IS NOT NULL").join(linked, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    parts = written(parts.select("doc_id", F.col("part").alias("group"), F.col("group").alias("candidates"), "first"), "linked-parts")
    links = _shared(parts.select("group", "candidates", F.explode("first").alias("shingle")).distinct(), "candidates", "shingle")
    met = connected_components(links).select(F.col("node").alias("part"), F.col("component").alias("meets"))
    members = parts.select("doc_id", F.col("group").alias("part")).join(groups.select("doc_id", "n_shingles"), "doc_id").join(met, "part")
    sizes = members.groupBy("meets", "part").agg(F.count(F.lit(1)).alias("documents"), F.sum("n_shingles").alias("shingles"))
    total = sizes.groupBy("meets").agg(
        F.max_by(F.struct("part", "documents", "shingles"), F.struct("documents", "part")).alias("largest"),
        F.sum("documents").alias("documents"), F.sum("shingles").alias("shingles"),
    )
    total = total.select(
        "meets", F.col("largest.part").alias("largest"), F.col("largest.documents").alias("d"), F.col("largest.shingles").alias("s"),
        (F.col("documents") - F.col("largest.documents")).alias("rest_d"), (F.col("shingles") - F.col("largest.shingles")).alias("rest_s"),
    )
    total = written(total.select("meets", "largest", _blocks("d", "s", 2).alias("blocks"), _blocks("rest_d", "rest_s", 2).alias("rest_blocks")), "part-sizes")
    in_largest = F.col("part") == F.col("largest")
    own = F.when(in_largest, F.col("rest_blocks") + _dealt("blocks")).otherwise(_dealt("rest_blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("rest_blocks") + F.col("blocks") - 1)
    others = F.when(in_largest, F.sequence(F.lit(0), F.col("rest_blocks") - 1)).otherwise(F.array_remove(all_blocks, F.col("own")))
    return (
        members.join(total, "meets")
        .withColumn("own", own)
        .withColumn("block", F.explode(others))
        .select(
            "doc_id", F.col("meets").alias("group"), F.lit(None).cast("boolean").alias("pivot"), F.lit(False).alias("home"),
            F.xxhash64("meets", F.least("own", "block"), F.greatest("own", "block")).alias("meeting"),
        )
    )


def _confirmed(docs: DataFrame, groups: DataFrame, size: int, similar_percent: int) -> DataFrame:
    """Links ``(doc_id, other)`` that connect what full shingle sets connect inside each candidate group."""
    found = _compared(docs, _first_meetings(groups), size, similar_percent)
    links = found.where("other IS NOT NULL").select("doc_id", "other")
    large = found.where("first IS NOT NULL").select("doc_id", "text")
    if large.isEmpty():
        return links
    return links.union(_compared(large, _further_meetings(groups, found), size, similar_percent).select("doc_id", "other"))


def near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    ``component_id`` is the smallest id that links lead to, and the document with this id stays.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketches = written(_sketches(docs, shingle_words), "sketches")
    # The signature follows from the set, so it may be part of the key.
    sets = written(
        sketches.where("set_key IS NOT NULL").groupBy("set_key", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id")), "shingle-sets"
    )
    components = connected_components(_confirmed(docs, _candidate_groups(sets), shingle_words, similar_percent))
    firsts = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("first_id")
    )
    return (
        sketches.join(firsts, "set_key", "left")
        .withColumn("component_id", F.coalesce("first_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_copies(read_table(spark, source_dir, "documents"), shingle_words=4)
