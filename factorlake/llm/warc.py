"""WARC archives: writing pages with duplicates as revisits, reading in parallel.

Archives are plain WARC/1.1 files. Pages with the same long payload are stored
once: the one with the smallest id is a `response`, the others are `revisit`
records that name it and repeat only the HTTP headers.

Large archives are read in ranges. A task cannot tell a record's first line
from the same bytes inside a payload, so it emits every candidate with the
offset of the record that would follow it. The true records are those that the
chain of successors reaches from the start of the file; pointer jumping follows
the chain of each archive in a number of steps that grows with its logarithm.
A group holds two numbers for each candidate of one archive, and the writer
starts a new archive at `max_bytes`. Headers may have any length. An archive
whose chain does not end where the file does is an error.

A null payload is an empty one. Pages with a null id or url keep them. Rows
that share an id are records of their own. An empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.storage import create_file, open_file, stored
from factorlake.session import fresh_dir

MAGIC = b"WARC/1.1\r\n"
RANGE_BYTES = 32 << 20
#: What is read at first beyond a range, for the header that begins last in it.
READ_ON = 64 << 10
BLANK = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)[ \t]*(?=\r\n)", re.IGNORECASE)

RECORD_COLUMNS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, archive string, offset long, payload_offset long")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> list[bytes]:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [f"WARC-Type: {kind}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
              f"Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (len(payload) if refers_to is None else 0)}"]
    if page is not None:
        fields.append(f"WARC-Record-ID: <urn:page:{page}>")
    if url is not None:  # escaped, so that a line break in a url cannot end the field
        fields.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return [MAGIC, "\r\n".join(fields).encode(), b"\r\n\r\n", http, payload if refers_to is None else b"", b"\r\n\r\n"]


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 100, max_bytes: int = 1 << 30,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Writes a record for each page; a row for each archive: path and bytes."""
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    digests = stored(rows.select("page_id", F.length("payload").alias("size"), "digest"), "payload-digests")
    long = digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    # The revisits alone are joined to the payloads: few rows, so Spark can
    # send them to the payloads instead of moving those. An id may stand for
    # several payloads, so the digest belongs to the key.
    revisits = stored(long.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = path = None
        size = 0
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if stream is None:
                    stream, path = create_file(folder, ".warc")
                for part in _record(page, url, payload, digest, refers_to):
                    stream.write(part)
                    size += len(part)
                if size >= max_bytes:
                    stream.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})
                    stream, size = None, 0
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    joined = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    return stored(joined.mapInArrow(write, "path string, bytes long"), "archive-list")


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in header.split(b"\r\n")[1:])}


def candidates(path: str, begin: int, end: int) -> tuple[list[int], list[int]]:
    """Offsets from `begin` to before `end` at which a record may start, and
    those of the records that would follow."""
    with open_file(path) as file:
        data, more = file.read_at(end - begin + READ_ON, begin), READ_ON
        starts = [match.start() for match in re.finditer(re.escape(MAGIC), data) if match.start() < end - begin]
        while starts and data.find(BLANK, starts[-1]) < 0 and (read := file.read_at(more, begin + len(data))):
            data += read
            more *= 2
    found, after = [], []
    blank, length = -1, None
    for at in starts:
        # Candidates before the same blank line share what was found for it, so
        # many of them in one payload do not search it again and again.
        new = blank < at
        if new and (blank := data.find(BLANK, at)) < 0:
            break
        if new or length and length.start() < at:
            length = LENGTH.search(data, at, blank + 2)
        if length:
            found.append(begin + at)
            after.append(begin + blank + 4 + int(length[1]) + 4)
    return found, after


def reachable(offsets: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the ascending offsets the chain from offset 0 reaches.

    Each round doubles the length of the jumps: what is reached so far also
    reaches what lies one jump on.
    """
    count = len(offsets)
    jump = np.searchsorted(offsets, after)
    jump[(jump < count) & (offsets[np.minimum(jump, count - 1)] != after)] = count
    jump = np.append(jump, count)  # a last place for ends of chains
    reached = np.zeros(count + 1, bool)
    reached[0] = count > 0 and offsets[0] == 0
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        more[count] = False
        jump = jump[jump]
        if (jump == count).all() and (more == reached).all():
            return more[:count]
        reached = more


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row for each record of the archives, with the offsets of the record
    and its payload (see `RECORD_COLUMNS`). Payload digests are computed from
    the stored bytes; those of revisits are the ones that the records name."""
    spark = archives.sparkSession
    size = F.col("bytes")
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / range_bytes))).alias("part"),
                             size).select("path", (F.col("part") * range_bytes).alias("begin"), F.least((F.col("part") + 1) * range_bytes, size).alias("end"))
    ranges = stored(ranges, "archive-ranges")
    count = max(1, ranges.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, end in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found, after = candidates(path, begin, end)
                if begin == 0:  # the end of the file, which the chain has to reach
                    with open_file(path) as file:
                        found.append(file.size())
                        after.append(-1)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(after, pa.int64())],
                                                 ["path", "offset", "after"])

    def chain(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")
        reached = reachable(group["offset"].to_numpy(), group["after"].to_numpy())
        if not reached[-1]:
            raise ValueError(f"the records of {group['path'][0]} do not lead to its end")
        return group.slice(0, len(reached) - 1).filter(pa.array(reached[:-1]))

    found = (ranges.repartitionByRange(count, "path", "begin").mapInArrow(scan, "path string, offset long, after long")
             .groupBy("path").applyInArrow(chain, "path string, offset long, after long"))
    # Neighbouring records are read by one task, in one go.
    found = found.withColumn("part", F.floor(F.col("offset") / range_bytes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            rows = []
            for path, offset, after, _ in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if path != name:
                    name, file = path, open_file(path)
                rows.append({**_parsed(file.read_at(after - offset, offset), offset), "archive": path, "offset": offset})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return (stored(found, "records").repartition(count, "path", "part").sortWithinPartitions("path", "offset")
            .mapInArrow(read, RECORD_COLUMNS))


_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in RECORD_COLUMNS.split(", "))])


def _page(value: bytes | None) -> int | None:
    return int(value[len(b"<urn:page:"):-1]) if value else None


def _parsed(record: bytes, offset: int) -> dict:
    end = record.find(b"\r\n\r\n")
    fields = _fields(record[:end])
    start = record.find(b"\r\n\r\n", end + 4) + 4
    http = _fields(record[end + 4:start - 4])
    kind, url = fields[b"warc-type"].decode(), fields.get(b"warc-target-uri")
    digest = (hashlib.sha256(memoryview(record)[start:-4]).hexdigest() if kind == "response"
              else fields[b"warc-payload-digest"].decode().removeprefix("sha256:"))
    return {"page_id": _page(fields.get(b"warc-record-id")), "url": None if url is None else unquote(url.decode()),
            "payload_bytes": int(http[b"content-length"]), "payload_digest": digest, "record_type": kind,
            "refers_to": _page(fields.get(b"warc-refers-to")), "payload_offset": offset + start}


def read_payload(archive: str, payload_offset: int, payload_bytes: int) -> bytes:
    """The payload of one response record."""
    with open_file(archive) as file:
        return file.read_at(payload_bytes, payload_offset)
