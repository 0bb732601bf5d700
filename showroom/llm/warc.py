"""WARC archives written by Spark tasks and read back in byte ranges.

Each record is a gzip member of its own.  A reading task is given a byte range,
looks for the gzip magic in it, and accepts a candidate only when it inflates to
a WARC header; from there it goes from member to member.  It owns the records
that start inside its range, however far they reach beyond it, so a large archive
is read by many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.files import storage
from showroom.llm.scratch import scratch_dir, stage

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SPLIT_BYTES = 16 << 20
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One record as a gzip member.  A revisit holds the HTTP header alone, which
    still tells the length of the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:  # control characters and percent signs would not survive a header line
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f%]", lambda m: quote(m[0]), url))
    if revisit:
        header += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    header += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(raw: bytes) -> dict:
    """Fields of an inflated record; the digest of a response is computed anew
    from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    digest = stated if revisit else hashlib.sha1(payload).hexdigest()
    if digest != stated or not revisit and len(payload) != length:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": None if url is None else unquote(url),
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload": None if revisit else payload}


def records_between(source, start: int, stop: int, size: int) -> Iterator[bytes]:
    """Inflated records of a seekable archive that start in ``[start, stop)``.

    After damage or at an arbitrary start the magic is searched for; chance
    matches inside compressed data do not inflate to a WARC header."""
    held, at = b"", start  # bytes from offset ``at`` on

    def more() -> bool:
        nonlocal held
        source.seek(at + len(held))
        got = source.read(min(READ_BYTES, size - at - len(held)))
        held += got
        return bool(got)

    while at < stop:
        place = held.find(GZIP_MAGIC)
        if place < 0:
            skip = max(0, len(held) - len(GZIP_MAGIC) + 1)
            held, at = held[skip:], at + skip
            if not more():
                return
            continue
        held, at = held[place:], at + place
        if at >= stop:
            return
        unpack, parts, used = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpack.eof:
                if used == len(held) and not more():
                    raise zlib.error("cut off")
                parts.append(unpack.decompress(held[used:]))
                used = len(held)
                if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    raise zlib.error("not a record")
            raw = b"".join(parts)
            if not raw.startswith(b"WARC/"):
                raise zlib.error("not a record")
        except zlib.error:
            held, at = held[1:], at + 1
            continue
        yield raw
        end = used - len(unpack.unused_data)
        held, at = held[end:], at + end


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add each page's payload length and digest and the page that holds an equal
    payload of at least ``least_bytes``: the one with the largest id (null for
    that page itself, and where no other has it).  Rows that repeat that page all
    keep the payload; a page without an id refers to one that has an id."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.sha1("payload").alias("payload_digest"))
    shared = pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("original"))
    return pages.join(shared.filter("copies > 1").drop("copies"), "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the
    archives' paths and sizes.

    A null html is an empty payload.  Every task attempt writes files of its own;
    only those of attempts that succeeded are returned."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = storage(folder)
        fs.create_dir(path, recursive=True)
        out, name = None, ""
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = fs.open_output_stream(f"{path}/{name}", compression=None)
                out.write(warc_record(row["page_id"], row["url"], row["payload"], row["payload_digest"],
                                      row["refers_to"], date))
                if out.tell() >= file_bytes:
                    size = out.tell()
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return stage(with_originals(pages).select("page_id", "url", "payload", "payload_digest", "refers_to")
                 .mapInArrow(write, "path string, size long"), "archives")


RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long")


def read_archives(archives: DataFrame, payloads: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row for each record of the archives (path, size), read in byte ranges
    of ``split_bytes``.  ``payloads`` adds the payload, null for revisits."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema(fields + [("payload", pa.binary())] * payloads)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                fs, path = storage(split["path"])
                rows, held = [], 0
                with fs.open_input_file(path) as source:
                    for raw in records_between(source, split["start"], split["start"] + split_bytes, split["size"]):
                        row = parse_record(raw)
                        rows.append({f: row[f] for f in schema.names})
                        held += len(raw) * payloads + 200
                        if held > READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    splits = archives.select("path", "size", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
        .alias("start"))
    tasks = max(1, splits.count())
    return splits.repartition(tasks, "path", "start").mapInArrow(
        read, RECORD_SCHEMA + ", payload binary" * payloads)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole page table as WARC archives and list their records."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages, scratch_dir(spark, "warc")))
