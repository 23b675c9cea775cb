"""Token files: a corpus as packed token ids in document order.

A file is a row of segments, and each segment can be read on its own. It holds whole documents: their
ids and lengths, an index with the start of every block, and the blocks. A block packs 256 token ids
by patched frame of reference: the smallest is subtracted from all, most of the rest fit a width chosen
by percentile, and those that don't keep their high bits in a list of exceptions.

Segment, all little-endian::

    "PFOR" | uint32 documents, blocks, exceptions | uint64 tokens
    uint8[documents] id is null | int64[documents] id | uint32[documents] tokens
    per block: uint32 start in the packed bytes | uint32 minimum | uint8 width | uint32 first exception
    exceptions: uint8 place in the block | uint32 high bits
    packed bytes | zero byte

Documents come in ascending id order, null ids first, ties by text. Null texts count as empty and
have the end token alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from donorscore.llm.binary_files import read_binary_files, write_binary_files
from donorscore.llm.tables import read_table
from donorscore.llm.tokens import id_bytes, read_tokenizer, text_encoder, tokenizer_path
from donorscore.sources.scratch import new_folder

END_OF_DOCUMENT = 2
BLOCK = 256
# Share of a block's ids that its width must fit.
FITTING = 0.9
# A segment is closed at so many tokens, and a file at so many segments (about 130 MB).
SEGMENT_TOKENS = 1 << 18
SEGMENTS_PER_FILE = 256

_HEAD = struct.Struct("<4sIIIQ")


def encode_blocks(ids: np.ndarray) -> tuple[bytes, int, int]:
    """Block index, exceptions and packed bytes of token ids; the numbers of blocks and exceptions."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    values[: len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1, initial=np.iinfo(np.uint32).max)
    rest = values - least[:, None]
    fitting = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> widths[:, None]
    block, place = np.nonzero(high)
    first = np.searchsorted(block, np.arange(blocks))
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(int(sizes.sum()), dtype=np.uint8)
    for width in np.unique(widths).tolist():
        if width:
            rows = np.flatnonzero(widths == width)
            bits = (rest[rows][:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
            packed[starts[rows][:, None] + np.arange(width * (BLOCK // 8), dtype=np.int64)] = np.packbits(
                bits.astype(np.uint8).reshape(len(rows), -1), axis=1
            )
    parts = [starts.astype("<u4"), least.astype("<u4"), widths, first.astype("<u4"), place.astype(np.uint8), high[block, place].astype("<u4"), packed]
    return b"".join(part.tobytes() for part in parts), blocks, len(block)


def decode_blocks(data: memoryview, blocks: int, exceptions: int, tokens: int) -> np.ndarray:
    """The token ids that ``encode_blocks`` packed."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, dtype=kind, count=n, offset=at)
        at += found.nbytes
        return found

    starts, least, widths, first = take("<u4", blocks).astype(np.int64), take("<u4", blocks), take("u1", blocks), take("<u4", blocks)
    place, high = take("u1", exceptions), take("<u4", exceptions)
    packed = np.frombuffer(data, dtype=np.uint8, offset=at)
    values = np.zeros((blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths).tolist():
        if width:
            rows = np.flatnonzero(widths == width)
            bits = np.unpackbits(packed[starts[rows][:, None] + np.arange(width * (BLOCK // 8))], axis=1)
            bits = bits.reshape(len(rows), BLOCK, width)
            total = np.zeros((len(rows), BLOCK), dtype=np.uint32)
            for bit in range(width):
                total |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
            values[rows] = total
    block = np.repeat(np.arange(blocks), np.diff(np.append(first.astype(np.int64), exceptions)))
    values[block, place] |= high << widths[block]
    return (values + least[:, None]).reshape(-1)[:tokens]


def encode_segment(ids: list[int | None], token_bytes: list[bytes]) -> bytes:
    """A segment with the given documents, each with its token ids as little-endian bytes."""
    tokens = np.frombuffer(b"".join(token_bytes), dtype="<u4")
    blocks, n_blocks, n_exceptions = encode_blocks(tokens)
    return b"".join(
        [
            _HEAD.pack(b"PFOR", len(ids), n_blocks, n_exceptions, len(tokens)),
            np.array([i is None for i in ids], dtype=np.uint8).tobytes(),
            np.array([i or 0 for i in ids], dtype="<i8").tobytes(),
            (np.array([len(b) for b in token_bytes], dtype=np.int64) // 4).astype("<u4").tobytes(),
            blocks,
            b"\0",
        ]
    )


def decode_segments(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of every segment of a file."""
    data, at = memoryview(content), 0
    while at < len(data):
        magic, documents, blocks, exceptions, tokens = _HEAD.unpack_from(data, at)
        if magic != b"PFOR":
            raise ValueError(f"no segment at byte {at}")
        at += _HEAD.size
        missing = np.frombuffer(data, np.uint8, documents, at)
        ids = np.frombuffer(data, "<i8", documents, at + documents)
        lengths = np.frombuffer(data, "<u4", documents, at + 9 * documents)
        at += 13 * documents
        index = 13 * blocks + 5 * exceptions
        widths = np.frombuffer(data, np.uint8, blocks, at + 8 * blocks)
        size = index + int(widths.sum(dtype=np.int64)) * (BLOCK // 8)
        yield [None if m else int(i) for i, m in zip(ids, missing, strict=True)], lengths, decode_blocks(data[at : at + size], blocks, exceptions, tokens)
        at += size + 1


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_OF_DOCUMENT, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write all documents as token files under ``path``, in ascending id order across the files."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer_json), id_bytes([end_id])
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text_ids in zip(batch["doc_id"], encoder.encode_all(batch["text"].tolist()), strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                tokens.append(text_ids + end)
                size += len(tokens[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield pd.DataFrame({"segment": [encode_segment(ids, tokens)]})
                    ids, tokens, size = [], [], 0
        if ids:
            yield pd.DataFrame({"segment": [encode_segment(ids, tokens)]})

    # Texts are encoded behind the shuffle: they are smaller than their ids.
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    in_order = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select(F.col("doc_id").cast("string"), "text")
    write_binary_files(in_order.mapInPandas(segments, "segment binary"), path, SEGMENTS_PER_FILE)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids_crc32, token_ids`` in no set order.

    ``start`` counts the ids of all documents before, ``token_ids`` are little-endian unsigned
    32-bit integers. Without them, only their CRC-32 leaves the files' tasks.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                before = 0
                for ids, lengths, tokens in decode_segments(content):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    data = memoryview(tokens.astype("<u4", copy=False).tobytes())
                    spans = [bytes(data[4 * (end - n) : 4 * end]) for n, end in zip(lengths.tolist(), ends.tolist(), strict=True)]
                    yield pd.DataFrame(
                        {
                            "path": name,
                            "doc_id": pd.array(ids, dtype="Int64"),
                            "in_file": before + ends - lengths,
                            "n_tokens": lengths.astype(np.int64),
                            "ids_crc32": [zlib.crc32(span) for span in spans],
                            "token_ids": spans if with_ids else None,
                        }
                    )
                    before += len(tokens)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "tokens": [count_tokens(content) for content in batch["content"]]})

    files = read_binary_files(spark, path)
    # One row per file, and files are large: this window stays small.
    in_order = W.orderBy(*file_order("path")).rowsBetween(W.unboundedPreceding, -1)
    starts = files.mapInPandas(sizes, "path string, tokens bigint").select(
        "path", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)).alias("file_start")
    )
    rows = files.mapInPandas(documents, "path string, doc_id bigint, in_file bigint, n_tokens bigint, ids_crc32 bigint, token_ids binary")
    start = (F.col("file_start") + F.col("in_file")).alias("start")
    return rows.join(starts, "path").select("doc_id", start, "n_tokens", "ids_crc32", *["token_ids"] * with_ids)


def file_order(path: str) -> list[Column]:
    """What Spark's files sort by: the numbers of partition and file, which outgrow their leading zeros."""
    return [F.regexp_extract(path, number, 1).try_cast("bigint") for number in (r"/part-(\d+)[^/]*$", r"-c(\d+)\.[^/]*$")]


def count_tokens(content: bytes) -> int:
    """Number of token ids in a file, from the heads and block widths alone."""
    at = total = 0
    while at < len(content):
        _, documents, blocks, exceptions, tokens = _HEAD.unpack_from(content, at)
        at += _HEAD.size + 13 * documents
        widths = np.frombuffer(content, np.uint8, blocks, at + 8 * blocks)
        at += 13 * blocks + 5 * exceptions + int(widths.sum(dtype=np.int64)) * (BLOCK // 8) + 1
        total += tokens
    return total


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files and lists them as read back, with the CRC-32 of their ids."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    return read_token_files(spark, path, with_ids=False)
