"""WARC archives: web pages as compressed records, one gzip member each, and their sequential reader.

Pages whose payload equals that of an earlier page are written as revisits: the record names the
page that holds the payload and carries none itself, but its headers still give the length and
digest of the full payload. Payloads under 100 bytes are always written out.

The reader needs no index. It inflates an archive bit by bit, takes the length of every record from
its header, and checks the payload against its digest, if it has one. A damaged record raises an error.
It also reads archives of other writers: records of any type, digests in hexadecimal or base 32, and
pages stored with the HTTP headers they came with, which are not part of the payload.

Null pages have an empty payload, and pages without a url a record without a target. Of equal payloads the page with the
smallest id is the response; rows that repeat this id as well are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.binary_files import read_binary_files, write_binary_files
from donorscore.llm.tables import read_table
from donorscore.sources.scratch import new_folder, written

MIN_REVISIT_BYTES = 100
# Records are written in chunks of about this size, and an archive ends after so many chunks. A record larger
# than a chunk is one by itself, so archives stay below the 2 GB that Spark reads while records stay below 128 MB.
CHUNK_BYTES = 8 << 20
CHUNKS_PER_FILE = 16
# The archive date is a property of the crawl; a fixed one keeps reruns identical.
DEFAULT_DATE = "2024-01-01T00:00:00Z"
_INFLATE_BYTES = 1 << 16


@dataclass
class Record:
    """One record of an archive: its headers in lower case, and its content."""

    headers: dict[str, str]
    content: bytes

    @property
    def payload(self) -> bytes:
        """The content without the HTTP headers that it may begin with."""
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            return self.content.partition(b"\r\n\r\n")[2]
        return self.content

    @property
    def is_damaged(self) -> bool:
        """Whether the content differs from its digest. False where there is none, or one of an unknown kind."""
        stated = [(self.headers.get("warc-block-digest"), self.content)]
        # The payload digest of a revisit is that of another record; sent in chunks, a page has no fixed one.
        http_headers = self.content[: len(self.content) - len(self.payload)].lower()
        if self.headers["warc-type"] == "response" and b"transfer-encoding: chunked" not in http_headers:
            stated.append((self.headers.get("warc-payload-digest"), self.payload))
        return any(digest and not matches_digest(content, digest) for digest, content in stated)


def encode_record(headers: dict[str, str], content: bytes) -> bytes:
    """A record as a gzip member of its own."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head.encode(), len(content), content)
    return zlib.compress(record, 6, wbits=31)


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order, inflating one piece at a time."""
    data, at = memoryview(archive), 0
    while at < len(data):
        inflate, buffer, size, headers = zlib.decompressobj(wbits=31), bytearray(), None, {}
        while not inflate.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            piece = data[at : at + _INFLATE_BYTES]
            buffer += inflate.decompress(piece)
            at += len(piece) - len(inflate.unused_data)
            if size is None and (end := buffer.find(b"\r\n\r\n")) >= 0:
                version, *lines = buffer[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]!r}")
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                start, size = end + 4, int(headers["content-length"])
        if not buffer:
            continue  # an empty member separates records
        if size is None or len(buffer) != start + size + 4:
            raise ValueError(f"record {headers.get('warc-record-id')} has another length than it says")
        record = Record(headers, bytes(buffer[start : start + size]))
        if record.is_damaged:
            raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
        yield record


def payload_digest(payload: bytes) -> str:
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def matches_digest(content: bytes, digest: str) -> bool:
    """Whether ``digest``, such as ``sha1:`` and a value in hexadecimal or base 32, is that of ``content``."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, content)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def mark_revisits(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``(page_id, url, payload, digest, payload_bytes, first_id)`` of each page.

    ``first_id`` is the page that holds the payload of a revisit, whose own ``payload`` is null.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("page_id"), "url", html.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload")})
    # Written, so that Spark can split a payload that very many pages share over tasks in the join below.
    firsts = written(
        rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "first-payloads",
    )
    revisits = F.col("page_id") != F.col("first_id")
    marked = rows.join(firsts, "digest", "left").withColumn("first_id", F.when(revisits, F.col("first_id")))
    return marked.withColumn("payload", F.when(F.col("first_id").isNull(), F.col("payload")))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", date: str = DEFAULT_DATE) -> None:
    """Write one record per row of ``pages`` (an id, ``url`` and ``html``) to archives under ``path``."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                headers = {
                    "WARC-Type": "response" if row.first_id is None else "revisit",
                    "WARC-Record-ID": _record_id(row.page_id),
                    "WARC-Date": date,
                    "WARC-Payload-Digest": f"sha256:{row.digest}",
                    "WARC-Payload-Length": str(row.payload_bytes),
                    "Content-Type": "text/html; charset=utf-8",
                }
                if row.url is not None:
                    headers["WARC-Target-URI"] = quote(row.url, safe="%/:=&?~#+!$,;'@()*[]|")
                if row.first_id is not None:
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    headers["WARC-Refers-To"] = _record_id(row.first_id)
                member = encode_record(headers, row.payload or b"")
                # A member ends in its size, whose last byte is zero below 16 MB.
                if member[-1] != 0:
                    member += zlib.compress(b"", wbits=31)
                if members and size + len(member) > CHUNK_BYTES:
                    yield pd.DataFrame({"members": [b"".join(members)]})
                    members, size = [], 0
                members.append(member)
                size += len(member)
        if members:
            yield pd.DataFrame({"members": [b"".join(members)]})

    as_text = mark_revisits(pages, id_column).withColumns({name: F.col(name).cast("string") for name in ("page_id", "first_id")})
    write_binary_files(as_text.mapInPandas(records, "members binary"), path, CHUNKS_PER_FILE)


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else quote(page_id, safe='')}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Columns: ``record_id, record_type, refers_to`` (ids as written), ``url, payload_bytes``, ``payload_digest``
    (SHA-256 in bare hexadecimal, other kinds as written) and ``payload`` (null for revisits). Null is what a
    record doesn't state; a missing length is that of the payload, if there is one.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for record in read_records(content):
                    h, payload = record.headers, None if record.headers["warc-type"] == "revisit" else record.payload
                    stated = h.get("warc-payload-length", None if payload is None else len(payload))
                    found.append(
                        (
                            h.get("warc-record-id"), h["warc-type"], h.get("warc-refers-to"), h.get("warc-target-uri"),
                            None if stated is None else int(stated), h.get("warc-payload-digest", "").removeprefix("sha256:") or None, payload,
                        )
                    )
                    size += len(record.content)
                    if size > 1 << 24:
                        yield pd.DataFrame(found)
                        found, size = [], 0
                if found:
                    yield pd.DataFrame(found)

    schema = "record_id string, record_type string, refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary"
    return read_binary_files(spark, path).mapInPandas(lambda batches: (x.set_axis(_names(schema), axis=1) for x in rows(batches)), schema)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages and lists the records as read back."""
    path = new_folder(spark, "warc")
    pages = read_table(spark, source_dir, "pages")
    write_archives(pages, path)
    page_id = lambda record_id: F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
        "url",
    )


PAGE_ARCHIVES_SQL = """
WITH sized AS (
    SELECT page_id, url, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM sized
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to, url
FROM firsts
"""
