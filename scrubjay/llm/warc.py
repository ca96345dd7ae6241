"""WARC archives: written from page tables, read back in byte ranges.

Writing: each task writes one archive, a gzip member per record, and reports its
path; only reported archives count, so a repeated task leaves nothing behind that
readers see. Pages with the same payload are stored once, under the smallest page
id; the others become revisit records that refer to it.

Reading: a byte range is a task's share, whatever the size of the archive. The
task looks for the gzip magic, takes a place for a member only if the bytes there
unpack to a WARC header, and owns the records that start inside its range. The last
one may end beyond it. Compressed text cannot hold such a header by chance, and
UTF-8 text stored without compression cannot hold the magic.

Defined results: a NULL payload is an empty one; a page without an id, or several
rows of one id with the same payload, are responses, as a record cannot refer to
itself; an empty table gives no archive and no record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.sources.storage import scratch_table

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(key: object) -> str:
    return f"<urn:page:{key}>"


def _record(page_id: object, url: str | None, payload: bytes, refers_to: object,
            date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", _urn("" if pd.isna(page_id) else int(page_id))),
            ("WARC-Date", date),
            # control characters, blanks and '%' would break or change a header line
            ("WARC-Target-URI", None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=~")),
            ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block)))]
    if revisit:
        head += [("WARC-Refers-To", _urn(int(refers_to))),
                 ("WARC-Profile",
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    packer = zlib.compressobj(wbits=31)
    return (packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")
            + packer.flush())


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` into archives below ``folder``; return their
    ``(path, bytes)``."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                out.write(_record(row.page_id, row.url, bytes(row.payload), row.first_id, date))
        if out is not None:
            size = out.tell()
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.encode(payload, "UTF-8"), F.lit(b"")).alias("payload")
                        ).withColumn("sha1", F.sha1("payload"))
    # few payloads repeat, so their list is written and Spark knows its size in the join
    repeated = scratch_table(rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"),
                                                      F.count(F.lit(1)).alias("pages"))
                             .filter(F.col("pages") > 1).drop("pages"))
    first = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    placed = (rows.join(repeated, "sha1", "left")
              .select("page_id", "url", "payload", first.alias("first_id")))
    return scratch_table(placed.mapInPandas(write, "path string, bytes bigint"))


class _Range:
    """Bytes of an archive from ``at`` on, read piece by piece as they are asked for."""

    def __init__(self, file, at: int):
        self.file, self.at, self.held = file, at, b""

    def more(self) -> bool:
        got = self.file.read_at(READ_BYTES, self.at + len(self.held))
        self.held += got
        return bool(got)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]


def _member(data: _Range) -> bytes | None:
    """Unpack the gzip member at the start of ``data`` and step over it; None, without a
    step, if there is no whole WARC record."""
    unpacker, out, at = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpacker.eof:
            if at == len(data.held) and not data.more():
                return None
            out.append(unpacker.decompress(data.held[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data.held))
            if out[0] and not out[0].startswith(b"WARC/1."[:len(out[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(out)
    if not record.startswith(b"WARC/1."):
        return None
    data.skip(at - len(unpacker.unused_data))
    return record


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records whose member starts at ``start`` or later and before ``end``."""
    data = _Range(file, start)
    while data.at < end:
        found = data.held.find(MAGIC)
        if found < 0:
            # the magic may lie across two pieces
            data.skip(max(0, len(data.held) - len(MAGIC) + 1))
            if not data.more():
                return
            continue
        data.skip(found)
        if data.at >= end:
            return
        record = _member(data)
        if record is None:
            data.skip(1)
        else:
            yield record


def _parsed(record: bytes, with_payload: bool) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
    if kind == "revisit":
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n")
                    if line.lower().startswith(b"content-length:"))
    elif payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    bare = lambda name: fields[name][len("<urn:page:"):-1] or None if name in fields else None
    url = fields.get("WARC-Target-URI")
    return (kind, bare("WARC-Record-ID"), bare("WARC-Refers-To"),
            None if url is None else unquote(url), digest, size,
            payload if with_payload and kind != "revisit" else None)


def read_archives(archives: DataFrame, with_payload: bool = True,
                  range_bytes: int = 32 << 20) -> DataFrame:
    """The records of ``archives``, a table of ``(path, bytes)``, read by ranges of
    ``range_bytes``. Digest and length of a revisit are those of the payload it stands for."""
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["bytes"], batch["start"]):
                store, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(place) as file:
                    for record in records_in_range(file, start, min(start + range_bytes, size)):
                        rows.append(_parsed(record, with_payload))
                        held += len(record) if with_payload else 200
                        if held > READ_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    count = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0]
    ranges = archives.select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))
    ).alias("start"))
    return ranges.repartition(int(count or 1)).mapInPandas(read, RECORDS)
