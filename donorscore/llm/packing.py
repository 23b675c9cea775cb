"""Packing documents into training sequences of fixed length by linear grouping and best fit.

How well pieces pack depends only on how many there are of each length, and there are at most as
many lengths as a sequence has tokens. So the packing is planned on the table of lengths and counts,
in the same time for any corpus, and every piece then looks up its place by its rank among the
pieces of its length:

1. The large lengths are sorted and put into groups of equal cardinality, and each is rounded up to
   the largest of its group, which leaves a few sizes.
2. Sequences are filled with configurations of these few sizes: the largest size left, with those
   others that fill the sequence best, as often as the remaining counts allow it.
3. The actual lengths replace the rounded ones, largest first, which frees some space.
4. The small lengths go, largest first, where they leave the least space.

Documents longer than a sequence are cut into pieces of its length; the last piece may be shorter.
Null texts count as empty and still carry their end token.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table
from donorscore.llm.tokens import ID_BYTES, id_bytes, read_tokenizer, text_encoder, tokenizer_path
from donorscore.sources.scratch import written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Lengths above this share of a sequence count as large, in so many groups of equal cardinality. Planning
# takes a fraction of a second, so all these numbers are tried and the best plan is used.
LARGE_SHARE = 1 / 8
SIZE_GROUPS = (4, 6, 8, 12, 16, 24, 32)
# Pieces of one length are ranked in this many parts, so that a common length is no single task.
RANK_PARTS = 64
DOCUMENTS_AT_ONCE = 1000


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_DOCUMENT, capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The token ids of every document with the end id, cut into pieces of at most ``capacity``.

    Columns: ``doc_id, piece, start, length, token_ids`` (little-endian unsigned 32-bit integers).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_json)
        step, end = capacity * ID_BYTES, id_bytes([end_id])
        for batch in batches:
            for k in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part, rows = batch.iloc[k : k + DOCUMENTS_AT_ONCE], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = encode(text or "") + end
                    rows += [
                        (doc_id, i // step, i // ID_BYTES, min(step, len(ids) - i) // ID_BYTES, ids[i : i + step])
                        for i in range(0, len(ids), step)
                    ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).mapInPandas(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, token_ids binary"
    )


class _Runs:
    """Sequences in runs: a run is so many sequences that hold the same lengths.

    Each run lists its slots ``(length, first rank, pieces per sequence, offset)``: its sequence
    number ``i`` holds the pieces of that length with ranks ``first + i * pieces`` and on.
    """

    def __init__(self):
        self.free: list[int] = []
        self.by_free: dict[int, list[tuple[int, list]]] = {}

    def add(self, sequences: int, free: int, slots: list) -> None:
        if sequences:
            if free not in self.by_free:
                insort(self.free, free)
                self.by_free[free] = []
            self.by_free[free].append((sequences, slots))

    def tightest(self, length: int) -> tuple[int, int, list] | None:
        """Take out the run with the least free space that still holds ``length``."""
        at = bisect_left(self.free, length)
        if at == len(self.free):
            return None
        free = self.free[at]
        sequences, slots = self.by_free[free].pop()
        if not self.by_free[free]:
            del self.by_free[free], self.free[at]
        return sequences, free, slots


def _split(slots: list, sequences: int) -> list:
    """The slots of the part of a run behind its first ``sequences``."""
    return [(length, first + sequences * each, each, offset) for length, first, each, offset in slots]


def _take(group: list[list[int]], pieces: int) -> list[tuple[int, int, int]]:
    """Remove so many pieces from the front of a group; ``(length, first rank, pieces)`` of each length."""
    taken = []
    while pieces:
        length, rank, have = group[0]
        n = min(pieces, have)
        taken.append((length, rank, n))
        group[0] = [length, rank + n, have - n]
        if n == have:
            group.pop(0)
        pieces -= n
    return taken


def _fullest(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, within the counts."""
    # reach[s]: the last size index and number used to arrive at the sum s.
    reach: dict[int, tuple[int, int, int]] = {0: (-1, 0, 0)}
    for k, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        if capacity in reach:
            break
        for total in sorted(reach):
            for n in range(1, min(count, (capacity - total) // size) + 1):
                if total + n * size in reach:
                    break
                reach[total + n * size] = (k, n, total)
    used, total = [0] * len(sizes), max(reach)
    while total:
        k, n, total = reach[total]
        used[k] += n
    return used


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """The plan with the fewest sequences among those for each number of size groups."""
    plans = [_plan(counts, capacity, groups) for groups in SIZE_GROUPS]
    return min(plans, key=lambda plan: (plan["first_sequence"] + plan["pieces"] // plan["each"]).max())


def _plan(counts: dict[int, int], capacity: int, size_groups: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of every length, as few sequences as can be found.

    Columns: ``length, first_rank, pieces, each, first_sequence, offset``: the pieces of a length
    with ranks from ``first_rank`` on, ``pieces`` of them, go ``each`` to a sequence.
    """
    large = sorted((n for n in counts if n > capacity * LARGE_SHARE and counts[n]), reverse=True)
    in_group = max(1, -(-sum(counts[n] for n in large) // size_groups))
    # (rounded size, count) and, per group, the actual lengths it stands for, largest first.
    groups: list[list[list[int]]] = []
    room = 0
    for length in large:
        left, rank = counts[length], 0
        while left:
            if not room:
                groups.append([])
                room = in_group
            n = min(left, room)
            groups[-1].append([length, rank, n])
            left, room, rank = left - n, room - n, rank + n
    sizes, left = [g[0][0] for g in groups], [sum(x[2] for x in g) for g in groups]

    runs = _Runs()
    while any(left):
        largest = next(k for k, have in enumerate(left) if have)
        config = _fullest(sizes, [have - (k == largest) for k, have in enumerate(left)], capacity - sizes[largest])
        config[largest] += 1
        times = min(have // need for have, need in zip(left, config, strict=True) if need)
        left = [have - times * need for have, need in zip(left, config, strict=True)]
        places = [_take(group, times) for group, need in zip(groups, config, strict=True) for _ in range(need)]
        while times:
            # So many sequences get the same actual lengths.
            same = min(place[0][2] for place in places)
            slots, offset = [], 0
            for place in places:
                length, rank, have = place[0]
                slots.append((length, rank, 1, offset))
                offset += length
                place[0] = (length, rank + same, have - same)
                if have == same:
                    place.pop(0)
            runs.add(same, capacity - offset, slots)
            times -= same

    for length in sorted((n for n in counts if n <= capacity * LARGE_SHARE and counts[n]), reverse=True):
        left_over, rank = counts[length], 0
        while left_over:
            sequences, free, slots = runs.tightest(length) or (left_over, capacity, [])
            each = free // length
            if left_over >= each:
                part = min(sequences, left_over // each)
            else:
                part, each = 1, left_over
            runs.add(part, free - each * length, [*slots, (length, rank, each, capacity - free)])
            runs.add(sequences - part if slots else 0, free, _split(slots, part))
            rank, left_over = rank + part * each, left_over - part * each

    rows, sequence = [], 0
    for free in runs.free:
        for sequences, slots in runs.by_free[free]:
            rows += [(length, first, each * sequences, each, sequence, offset) for length, first, each, offset in slots]
            sequence += sequences
    return pd.DataFrame(rows, columns=["length", "first_rank", "pieces", "each", "first_sequence", "offset"], dtype="int64").sort_values(
        ["length", "first_rank"], ignore_index=True
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Every sequence is filled from offset 0 without gaps. All columns of the pieces are kept; those
    besides ``doc_id``, ``piece`` and ``length`` may hold anything.
    """
    pieces = written(pieces, "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    # At most capacity x RANK_PARTS rows, whatever the corpus.
    table = pieces.groupBy("length", part.alias("part")).agg(F.count(F.lit(1)).alias("pieces")).toPandas()
    counts = np.zeros((capacity + 1, RANK_PARTS), dtype=np.int64)
    counts[table["length"], table["part"]] = table["pieces"]
    totals = counts.sum(axis=1)
    plan = plan_sequences({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, capacity)
    before_part = np.cumsum(counts, axis=1) - counts
    lengths, first_ranks, each, first_sequences, offsets = (
        plan[name].to_numpy() for name in ("length", "first_rank", "each", "first_sequence", "offset")
    )
    # One ascending key finds the last row of the plan at or before a rank of a length.
    starts = np.cumsum(totals) - totals
    keys = starts[lengths] + first_ranks

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        length = length.to_numpy()
        rank = before_part[length, part] + number.to_numpy() - 1
        row = np.searchsorted(keys, starts[length] + rank, side="right") - 1
        nth = rank - first_ranks[row]
        return pd.DataFrame({"sequence_id": first_sequences[row] + nth // each[row], "offset": offsets[row] + nth % each[row] * length})

    number = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return (
        pieces.withColumn("part", part)
        .withColumn("place", place("length", "part", number))
        .select(*pieces.columns, "place.sequence_id", "place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Documents packed into training sequences, each piece with the CRC-32 of its token ids."""
    tokenizer = read_tokenizer(tokenizer_file or tokenizer_path("word_bpe_49k.json"))
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
