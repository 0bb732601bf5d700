import gzip
import hashlib
import io
import random
import tempfile

from showroom.llm.warc import parse_record, read_archives, records_between, warc_record, write_archives

PAGES = "page_id long, url string, html string, payload string"


def test_ranges_own_each_record_once():
    draw = random.Random(3)
    # Payloads hold the gzip magic, which a reader must not take for a record.
    payloads = [draw.randbytes(draw.choice([0, 10, 5000, 90000])) + b"\x1f\x8b\x08" * 3 for _ in range(60)]
    raw = b"".join(warc_record(i, f"http://x/%20 é\n{i}", p, hashlib.sha1(p).hexdigest(), None, "2026-01-01T00:00:00Z")
                   for i, p in enumerate(payloads))
    assert gzip.decompress(raw).count(b"WARC/1.1\r\n") == 60
    for step in (1000, 77_777, len(raw)):
        records = [parse_record(r) for start in range(0, len(raw), step)
                   for r in records_between(io.BytesIO(raw), start, start + step, len(raw))]
        assert [(r["page_id"], r["payload"]) for r in records] == list(enumerate(payloads))
        assert records[7]["url"] == "http://x/%20 é\n7"


def test_round_trip_with_revisits(spark):
    long, other = "ü" * 600, "y" * 1000
    rows = [(1, "u1", long), (2, None, long), (3, "u3", long), (3, "u3", long), (4, "u4", "short"), (5, "u5", "short"),
            (6, "u6", None), (7, "u7", ""), (None, "u8", other), (8, "u8", other), (9, "u9", "z" * 3000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = write_archives(pages, folder, file_bytes=700)
    assert archives.count() > 1
    refers = {1: 3, 2: 3, None: 8}
    expected = [(i, u, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                 "revisit" if i in refers else "response", refers.get(i)) for i, u, h in rows]
    assert sorted(map(tuple, read_archives(archives, split_bytes=100).collect()), key=str) == sorted(expected, key=str)
    full = {r.page_id: r.payload for r in read_archives(archives, payloads=True).collect()}
    assert full[3].decode() == long and full[1] is None
    assert read_archives(write_archives(pages.limit(0), folder)).count() == 0
