"""WARC archives of crawled pages: one gzip member per record.

Archives are written and read through Spark's own file sources, so they can lie in
any store that the cluster reaches, and a lost executor leaves no half file."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved, small_side

BUNDLE = 4 << 20        # bytes of neighbouring records that are written as one value
BUNDLES_PER_FILE = 16
CHUNK = 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(record_id: str | None) -> int | None:
    kind, _, number = (record_id or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit that leaves its payload to `refers_to`.

    A page without an id gets a random record id.  Both kinds hold the HTTP headers, which state the full payload's length.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    name = _record_id(page_id)
    target = " ".join((url or "").split()) or name.strip("<>")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(record) + packer.flush()


def _members(data: bytes) -> Iterator[bytes]:
    """The gzip members of an archive, each unpacked chunk by chunk."""
    view, at = memoryview(data), 0
    while at < len(data):
        if data[at] == 0:       # zero padding may follow a member
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(16 + zlib.MAX_WBITS), []
        while not unpacker.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a gzip member")
            chunk = view[at:at + CHUNK]
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(data: bytes) -> Iterator[tuple]:
    """Rows of RECORD from one archive, in order.  A record whose frame or digest
    is wrong raises ValueError, so that a damaged archive is never read in part."""
    for record in _members(data):
        head, found, rest = record.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        name = fields["warc-record-id"]
        if not found or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{name}: the content length does not match the record")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"{name}: the block digest does not match")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        size = int(_fields(http)["content-length"])
        if kind == "response" and (len(payload) != size or digest(payload) != stated):
            raise ValueError(f"{name}: the payload does not match its digest or length")
        yield (_page_id(name), fields["warc-target-uri"], kind, payload if kind == "response" else None,
               size, stated, _page_id(fields.get("warc-refers-to")))


def _pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bundles of members; a bundle ends with the member that fills it."""
    bundle = bytearray()
    for rows in batches:
        for i, url, page, first in zip(rows["page_id"], rows["url"], rows["html"], rows["first_id"]):
            refers_to = None if first is None or first == i else int(first)
            payload = page.encode("utf-8", "surrogatepass")
            bundle += gzip_member(make_record(None if i is None else int(i), url, payload, refers_to))
            if len(bundle) >= BUNDLE:
                yield pd.DataFrame({"members": [bytes(bundle)]})
                bundle.clear()
    if bundle:
        yield pd.DataFrame({"members": [bytes(bundle)]})


def _unpack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    for files in batches:
        for data in files["content"]:
            rows: list[tuple] = []
            for row in read_records(bytes(data)):
                rows.append(row)
                if len(rows) == 256:
                    yield _typed(rows, names)
                    rows = []
            if rows:
                yield _typed(rows, names)


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    # Objects first, since whole numbers beside nulls would pass through floats.
    return pd.DataFrame(rows, columns=names, dtype=object).astype(
        {"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of `pages` (page_id, url, html) to archives
    in the new folder `path`.

    Of pages with equal payloads the one with the smallest page_id is a response
    and the others revisit it.  Null html is an empty payload.  Rows without a page_id
    are stored under random record ids and revisit a page with an id, if there is one.
    A page_id that occurs twice gives two records.  An archive holds at most
    BUNDLES_PER_FILE * BUNDLE bytes, plus what the last record of each bundle is longer.
    """
    payload: Column = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("sha"))
    # Only payloads that repeat need their first page; counting combines copies before the shuffle.
    groups = saved(rows.groupBy(F.col("sha").alias("s")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    rows = rows.join(small_side(groups), F.col("sha") == F.col("s"), "left").select(
        # As strings, since pandas keeps whole numbers beside nulls as floats.
        F.col("page_id").cast("string"), "url", "html", F.col("first_id").cast("string"))
    members = rows.mapInPandas(_pack, "members binary")
    # The text writer puts its separator after each value.  The last byte of a member is
    # the top byte of its length, 0 below 16 MB, so that byte serves as separator;
    # after a longer record it is padding, which gzip allows.
    last = F.expr("substring(members, length(members), 1)") == F.unhex(F.lit("00"))
    value = F.when(last, F.expr("substring(members, 1, length(members) - 1)")).otherwise(F.col("members"))
    (members.select(value.cast("string").alias("value")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", BUNDLES_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in `path`, checked: the columns of RECORD.
    Payloads are null for revisits.  A task holds one archive file at a time."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(_unpack, RECORD)


def new_archive_folder(base: str) -> str:
    return f"{base.rstrip('/')}/warc-{uuid.uuid4().hex[:12]}"
