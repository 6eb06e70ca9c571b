"""Web archives (WARC 1.1): write pages, and read archives back even where damaged.

Each record is a gzip member of its own. A page whose payload equals that of a page
with a smaller id becomes a ``revisit`` record that refers to it.

The reader checks every record: the member's checksum, the header, the declared length
and the payload digest. After a failed check it searches on from there for the next
member that opens with a record, or the next version line, so that later records are
recovered. The bytes in between are reported as a gap with the reason. A member of
several records is searched for version lines once decompressed, as far as that goes;
if its own checksum fails, records count that their payload digest confirms. Archives
are read whole, one per task, so an executor needs memory for its largest archive.

Rows: a null page is an empty one, a null address is left out. Rows that repeat an id
are written each, and both as responses if no smaller id has their payload. Columns
other than ``page_id``, ``url`` and ``html`` play no part.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, sized

VERSION = b"WARC/1.1"
GZIP = b"\x1f\x8b\x08"
NEXT = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/[0-9]")
NEXT_LINE = re.compile(rb"(?<=\n)WARC/[0-9]")
COLUMNS = ("offset long, length long, error string, type string, record_id string, refers_to string, uri string, "
           "payload binary, payload_digest string, payload_length long")
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit that has only its digest."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", date),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Payload-Length", str(len(payload))),
              ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int, confirmed: bool = False) -> tuple[int, dict]:
    """The record at ``at``: where it ends, and its fields. Raises ValueError if damaged.

    With ``confirmed``, a record without a payload digest to check counts as damaged.
    """
    blank = data.find(b"\r\n\r\n", at) if data.startswith(b"WARC/", at) else -1
    if blank < 0:
        raise ValueError("header")
    head = data[at:blank]
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise ValueError("length")
    start = at + len(head) + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length")
    block = data[start:end]
    kind = fields.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    stated = fields.get("warc-payload-digest", "")
    if kind != "revisit" and stated.startswith("sha1:") and stated[5:] != digest(payload):
        raise ValueError("digest")
    if confirmed and (kind == "revisit" or not stated.startswith("sha1:")):
        raise ValueError("digest")
    stated_length = fields.get("warc-payload-length", "")
    return end + 4, {"type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
                     "uri": fields.get("warc-target-uri"), "payload": None if kind == "revisit" else payload,
                     "payload_digest": stated[5:] if stated.startswith("sha1:") else digest(payload),
                     "payload_length": len(payload) if kind != "revisit" else int(stated_length) if stated_length.isdigit() else None}


def _member(archive: bytes, at: int) -> tuple[int | None, bytes, str]:
    """The gzip member at ``at``: where it ends, what it holds, and what is wrong with it.

    A damaged member has no known end; it holds what could be decompressed.
    """
    unzip, parts, size = zlib.decompressobj(31), [], 65536
    while not unzip.eof:
        chunk = archive[at:at + size]
        if not chunk:
            return None, b"".join(parts), "truncated"
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error:
            if size == 1:
                return None, b"".join(parts), "compression"
            unzip, size = before, size // 16  # approach the damaged byte
            continue
        at += len(chunk)
    return at - len(unzip.unused_data), b"".join(parts), ""


def _records(archive: bytes, at: int) -> tuple[int | None, list[dict], str]:
    """The member or plain record at ``at``: its end if known, intact records, first failed check."""
    if not archive.startswith(GZIP, at):
        try:
            end, fields = parse(archive, at)
        except ValueError as reason:
            return None, [], str(reason)
        return end, [fields], ""
    end, plain, error = _member(archive, at)
    own, found, confirmed = 0, [], error == "compression"
    while own < len(plain):
        try:
            own, fields = parse(plain, own, confirmed)
            found.append(fields)
        except ValueError as reason:
            error = error or str(reason)
            following = NEXT_LINE.search(plain, own + 1)
            own = following.start() if following else len(plain)
    return end, found, error


def salvage(archive: bytes) -> Iterator[dict]:
    """Every intact record of an archive, and a dict with ``error`` for each gap.

    Records of one member all have its place; so has the gap if only some are intact.
    """
    at, lost, reason = 0, None, ""
    while at < len(archive):
        end, found, error = _records(archive, at)
        if end is None:
            following = NEXT.search(archive, at + 1)
            end = following.start() if following else len(archive)
        if lost is not None and (found or not error):
            yield {"offset": lost, "length": at - lost, "error": reason}
            lost = None
        for fields in found:
            yield {"offset": at, "length": end - at, **fields}
        if error and lost is None:
            lost, reason = at, error
        at = end
    if lost is not None:
        yield {"offset": lost, "length": at - lost, "error": reason}


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write one record per page below ``path``, an archive per partition.

    Payloads under ``least`` bytes are always written in full.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    payloads = cut_lineage(pages.where(F.octet_length("payload") >= least).select("page_id", F.sha2("payload", 256).alias("sum")))
    firsts = payloads.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    again = (payloads.join(firsts, "sum").where("page_id > refers_to")
             .select(F.col("page_id").alias("of"), "refers_to").distinct())
    rows = pages.join(sized(cut_lineage(again)), F.col("page_id") == F.col("of"), "left").drop("of")

    # Spark's text files take any bytes, but end each row with a separator. An empty
    # member after each record ends with a zero byte, which is left to the separator.
    tail = gzip.compress(b"", mtime=0)[:-1]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                members = [gzip.compress(record(r["page_id"], r["url"], r["payload"], r["refers_to"], date), 4, mtime=0) + tail
                           for r in batch.slice(i, 64).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])

    members = rows.select("page_id", "url", "payload", "refers_to").mapInArrow(each, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``.

    ``error`` is null for records; for a gap it names the first failed check, and only
    ``file``, ``offset`` and ``length`` are set beside it.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), *[pa.binary() if "binary" in c else pa.int64() if "long" in c else pa.string()
                                for c in COLUMNS.split(", ")]]
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for found in salvage(content.as_buffer().to_pybytes()):
                    rows.append([file.as_py(), *[found.get(n) for n in NAMES]])
                    size += len(found.get("payload") or b"")
                    if size > 4 << 20 or len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["file", *NAMES])
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["file", *NAMES])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(each, f"file string, {COLUMNS}")
