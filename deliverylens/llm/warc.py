"""Write pages as WARC archives and read them back.

A page's payload goes out as an HTTP response in chunked transfer framing.  A
record that would be longer than a segment is continued in further records,
which name the first one as their origin.  A payload that an earlier page
already holds is written as a revisit that refers to it.

Reading groups the segments of a record by their origin, orders them by number,
verifies the total length and takes the transfer framing off.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = b"\r\n"
RECORD_END = "\r\n\r\n"
#: A file holds so many records of at most a segment each, so it fits in a task.
RECORDS_PER_FILE = 4000
TRANSFER_CHUNK = 8192
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PARSED_SCHEMA = ("record_id string, page_id long, record_type string, refers_to long, digest string, "
                 "segment int, total_length long, payload_bytes long, block binary")


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = []
    for i in range(0, len(payload), TRANSFER_CHUNK):
        part = payload[i:i + TRANSFER_CHUNK]
        parts += [b"%x" % len(part), CRLF, part, CRLF]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(CRLF, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if body[at:at + 2] != CRLF:
            raise ValueError("a transfer chunk does not end where its size says")
        at += 2


def payload_of(block: bytes) -> bytes:
    """Payload of an HTTP response block in chunked framing."""
    return unchunked(block[block.index(b"\r\n\r\n") + 4:])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _page_of(record_id: str) -> int | None:
    page = record_id.split(":")[2]
    return int(page) if page else None


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None,
                 date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of a page: one, or a first one and its continuations."""
    record_id = _record_id(page_id, digest)
    target = "".join((url or "about:blank").split())
    shared = {"WARC-Date": date, "WARC-Target-URI": target}
    if first_id is not None:
        block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": record_id, **shared,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": _record_id(first_id, digest), "WARC-Payload-Digest": f"sha256:{digest}",
                       "Content-Type": "application/http; msgtype=response"}, block)
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    n = -(-len(block) // segment_bytes)
    for i in range(n):
        fields = {"WARC-Type": "continuation" if i else "response", "WARC-Record-ID": f"{record_id[:-1]}:{i + 1}>" if i else record_id, **shared}
        if n > 1:
            fields["WARC-Segment-Number"] = i + 1
        if i:
            fields["WARC-Segment-Origin-ID"] = record_id
        else:
            fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
        if i and i == n - 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _record(fields, block[i * segment_bytes:(i + 1) * segment_bytes])


def _write_records(date: str, segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, digest, first_id = (x.as_py() for x in row)
                records = list(page_records(page_id, url, payload, digest, first_id, date, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return run


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 100, segment_bytes: int = 1 << 16,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files to a new folder.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest page_id is a response and the others are revisits of it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("first_id")
    )
    # The text writer puts out the bytes as they are and ends each record.
    (
        revisits.mapInArrow(_write_records(date, segment_bytes), "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def records_of(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields = {}
        while (line := archive.readline()) not in (CRLF, b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != RECORD_END.encode():
            raise ValueError("a record does not end where its length says")
        yield fields, block


def _parse(fields: dict[str, str], block: bytes) -> tuple:
    kind = fields["warc-type"]
    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    segment = int(fields.get("warc-segment-number", 0))
    total = fields.get("warc-segment-total-length")
    refers_to = fields.get("warc-refers-to")
    size = None
    if kind == "revisit":
        head = block.decode("latin-1").lower()
        size, block = int(head.split("content-length:")[1].split("\r\n")[0]), None
    elif not segment:
        size, digest, block = _measured(block, digest)
    return (origin, _page_of(origin), "revisit" if kind == "revisit" else "response", refers_to and _page_of(refers_to),
            digest, segment, total and int(total), size, block)


def _measured(block: bytes, digest: str | None) -> tuple[int, str, None]:
    """Length and digest of a response's payload, checked against the digest it came with."""
    payload = payload_of(block)
    found = hashlib.sha256(payload).hexdigest()
    if digest and digest != found:
        raise ValueError(f"payload digest {found} differs from the recorded {digest}")
    return len(payload), found, None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_PARSED = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()),
                     ("segment", pa.int32()), ("total_length", pa.int64()), ("payload_bytes", pa.int64()), ("block", pa.binary())])


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for fields, block in records_of(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                rows.append(_parse(fields, block))
                held += len(rows[-1][-1] or b"")
                if len(rows) >= 1000 or held > 1 << 22:
                    yield _batch(rows, _PARSED)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _PARSED)


def _reassemble(total: int | None, digest: str | None, blocks: list[bytes]) -> tuple[int, str]:
    whole = b"".join(blocks)
    if len(whole) != total:
        raise ValueError(f"segments hold {len(whole)} bytes, not {total}")
    return _measured(whole, digest)[:2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per page in the archives of a folder.

    Lengths and digests are taken from the reassembled payload; a revisit has
    those of the payload it stands for.  Missing segments, wrong lengths and
    wrong digests are errors.  Pages written twice come back twice.
    """
    parsed = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(_parse_archives, PARSED_SCHEMA)
    # Segments of equal rows share origin and number: each row has every n-th.
    records = parsed.groupBy("record_id").agg(
        F.first("page_id").alias("page_id"), F.first("record_type").alias("record_type"), F.first("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("payload_bytes").alias("payload_bytes"), F.max("total_length").alias("total"),
        F.count_if(F.col("segment") <= 1).cast("int").alias("n"),
        F.array_sort(F.collect_list(F.when(F.col("segment") > 0, F.struct("segment", "block")))).alias("segments"),
    )

    @F.udf("payload_bytes long, digest string", useArrow=True)
    def reassembled(total, digest, n, segments):
        return _reassemble(total, digest, [bytes(s["block"]) for s in segments[::n]])

    plain = records.where("size(segments) = 0").select("page_id", "payload_bytes", "digest", "record_type", "refers_to", "n")
    whole = records.where("size(segments) > 0").withColumn("whole", reassembled("total", "digest", "n", "segments")).select(
        "page_id", "whole.payload_bytes", "whole.digest", "record_type", "refers_to", "n"
    )
    return plain.union(whole).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to",
        F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("copy"),
    ).drop("copy")
