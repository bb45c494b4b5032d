"""Web archives (WARC files): write pages, and read them back with split records joined.

A payload goes out in HTTP's chunked framing. Blocks above a size limit are
split into a first segment and continuation records, which name the first one
as their origin. Payloads that occurred before are written as revisits.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import fresh_dir, read_table

#: The end of a record, by which Spark's text writer and reader part an archive's bytes.
RECORD_END = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SEGMENT_BYTES = 65_536
CHUNK_BYTES = 8_192
BATCH = 200

RECORDS = (
    "record_id string, record_type string, uri string, refers_to string, stated_digest string, origin string, segment int, "
    "total_length long, block binary, payload binary, payload_bytes long, payload_digest string"
)
FIELDS = [f.split()[0] for f in RECORDS.split(", ")]
PAGES = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, intact boolean"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken or cut short."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if end < 0 or size < 0:
            return None
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return None
        out.append(body[end + 2 : at])
        at += 2


def digest(payload: bytes) -> str:
    """Base32 SHA-1, the form that archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, block: bytes, headers: dict[str, object]) -> bytes:
    """One record up to but without its closing ``RECORD_END``."""
    lines = {"WARC-Type": kind, **headers, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def response_records(record_id: str, uri: str | None, payload: bytes, segment_bytes: int) -> Iterator[bytes]:
    """A response as one record, or as segments of ``segment_bytes`` at most."""
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    headers = {"WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if len(block) <= segment_bytes:
        yield record("response", block, headers | {"Content-Type": "application/http;msgtype=response"})
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        last = {"WARC-Segment-Total-Length": len(block)} if at + segment_bytes >= len(block) else {}
        if number > 1:
            headers = {"WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Target-URI": uri}
        part = block[at : at + segment_bytes]
        yield record("response" if number == 1 else "continuation", part, headers | {"WARC-Segment-Number": number} | last)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``path``.

    The page with the smallest ``page_id`` of those with equal html is written
    as a response, the others as revisits that refer to it. A null html is an
    empty payload. A row without ``page_id`` is a response only if all rows with
    its html lack one. Rows that repeat the smallest ``page_id`` with the same
    html are all responses.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("payload")).withColumn("sha1", F.sha1("payload"))
    copied = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    first = F.when(F.col("n").isNull() | F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.struct("first_id"))
    rows = rows.join(copied, "sha1", "left").select("page_id", "url", "payload", first.alias("revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                out = []
                for page_id, url, payload, revisits in zip(*(c.to_pylist() for c in whole.slice(start, BATCH).columns), strict=True):
                    sha1 = digest(payload)
                    name = f"urn:page:{page_id}:{sha1}"
                    if revisits is None:
                        out += response_records(name, url, payload, segment_bytes)
                        continue
                    headers = {
                        "WARC-Record-ID": f"<{name}>",
                        "WARC-Target-URI": url,
                        "WARC-Refers-To": f"<urn:page:{revisits['first_id']}:{sha1}>",
                        "WARC-Payload-Digest": f"sha1:{sha1}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    }
                    out.append(record("revisit", HTTP + b"Content-Length: %d\r\n\r\n" % len(payload), headers))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    records = rows.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the archive's bytes cut at every ``RECORD_END``."""
    unread = bytearray()

    def read_until(enough: Callable[[], bool]) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            unread.extend(piece + RECORD_END)
        return True

    while read_until(lambda: unread.strip(b"\r\n")):
        del unread[: len(unread) - len(unread.lstrip(b"\r\n"))]  # line ends between records
        read_until(lambda: RECORD_END in unread)
        head, _, _ = unread.partition(RECORD_END)
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
        start = len(head) + len(RECORD_END)
        end = start + int(headers.get("content-length", 0))
        read_until(lambda: len(unread) >= end)
        yield headers, bytes(unread[start:end])
        del unread[:end]


def described(headers: dict[str, str], block: bytes, with_payload: bool) -> dict[str, object]:
    """One parsed record as a row of ``RECORDS``; whole responses are decoded, segments keep their block."""
    named = lambda key: headers[key].strip("<>") if key in headers else None
    row = dict.fromkeys(FIELDS) | {
        "record_id": named("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "uri": headers.get("warc-target-uri"),
        "refers_to": named("warc-refers-to"),
        "stated_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    if "warc-segment-number" in headers:
        total = headers.get("warc-segment-total-length")
        return row | {
            "origin": named("warc-segment-origin-id") or row["record_id"],
            "segment": int(headers["warc-segment-number"]),
            "total_length": None if total is None else int(total),
            "block": block,
        }
    return row | {"origin": row["record_id"]} | http_payload(block, row, with_payload)


def http_payload(block: bytes, row: dict[str, object], with_payload: bool) -> dict[str, object]:
    """Length and digest of an HTTP response's payload, and the payload if asked for."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if row["record_type"] == "revisit":
        size = fields.get(b"content-length")
        return {"payload_bytes": None if size is None else int(size), "payload_digest": row["stated_digest"]}
    payload = unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    if payload is None:
        return {}
    return {"payload": payload if with_payload else None, "payload_bytes": len(payload), "payload_digest": digest(payload)}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read all responses and revisits of the WARC files below ``path``.

    Segments are grouped by their origin's id, put in order, checked against the
    stated total length and decoded as one response. ``intact`` is false, and the
    payload null, where a segment is missing, the length differs, the framing is
    broken or the payload is not the one that the stated digest names. A record
    written several times is returned as often. Of payloads only length and
    digest are returned unless ``with_payload``.
    """
    pieces = spark.read.option("lineSep", RECORD_END.decode()).text(path).select(F.col("value").cast("binary"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for headers, block in parse_records(p for b in batches for p in b.column(0).to_pylist()):
            if headers.get("warc-type") in ("response", "revisit", "continuation"):
                rows.append(described(headers, block, with_payload))
            if len(rows) >= BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema=records_schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=records_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if group and group[0]["origin"] != row["origin"]:
                    out += joined(group, with_payload)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=pages_schema)
        yield pa.RecordBatch.from_pylist(joined(group, with_payload), schema=pages_schema)

    records_schema, pages_schema = _arrow(spark, RECORDS), _arrow(spark, PAGES)
    records = pieces.mapInArrow(parse, RECORDS)
    return records.repartition("origin").sortWithinPartitions("origin", "segment").mapInArrow(join, PAGES)


def joined(group: list[dict], with_payload: bool) -> list[dict]:
    """The rows of ``PAGES`` for all records of one origin, in order of their segments."""
    rows = [r for r in group if r["segment"] is None]
    segments: dict[int, dict] = {}
    for r in group:
        if r["segment"] is not None:
            segments.setdefault(r["segment"], r)
    if segments:
        first, blocks = segments.get(1), [s["block"] for s in segments.values()]
        row = dict.fromkeys(FIELDS) | (first or {"record_id": group[0]["origin"], "record_type": "response"})
        whole = list(segments) == list(range(1, len(segments) + 1)) and sum(map(len, blocks)) == segments[max(segments)]["total_length"]
        if whole:
            row |= http_payload(b"".join(blocks), row, with_payload)
        rows += [row] * max(1, sum(r["segment"] == 1 for r in group))
    out = []
    for row in rows:
        intact = row["payload_digest"] is not None and row["stated_digest"] in (None, row["payload_digest"])
        out.append({k: row[k] for k in ("record_id", "record_type", "uri", "refers_to", "payload", "payload_bytes", "payload_digest")} | {"intact": intact})
        if not intact:
            out[-1]["payload"] = None
    return out


def _arrow(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a schema in SQL's notation."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's payload."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?\d+):", 1).try_cast("long")
    return read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )
