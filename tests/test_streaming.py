"""Streaming jobs against their batch counterparts, and resuming from a checkpoint."""

import bisect
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from showroom.plans import monitoring, silver
from showroom.sources.tables import TableStore
from showroom.streaming.behavior import web_behavior_stream
from showroom.streaming.common import upsert_batches
from showroom.streaming.ingest import bronze_incremental_ingest
from showroom.streaming.metrics import SKETCH_SIZE, percentile, request_metrics_stream
from tests.compare import rows_of_spark, same_rows
from tests.conftest import sample


def _split_feed(name: str, parts: int) -> tuple[str, list]:
    """A fresh folder and the feed's rows cut into ``parts`` Arrow tables."""
    table = pq.read_table(f"{sample('sf0.01')}/{name}.parquet")
    step = -(-table.num_rows // parts)
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), [table.slice(i * step, step) for i in range(parts)]


def test_incremental_ingest_appends_each_file_once(spark):
    root, parts = _split_feed("web_events", 3)
    store = TableStore(spark, database="stream_ingest_test")
    pq.write_table(parts[0], f"{root}/web_events-0.parquet")
    first = bronze_incremental_ingest(spark, root, store=store, max_files_per_trigger=1)
    assert first.count() == parts[0].num_rows
    for i in (1, 2):
        pq.write_table(parts[i], f"{root}/web_events-{i}.parquet")
    again = bronze_incremental_ingest(spark, root, store=store, max_files_per_trigger=1)
    rerun = bronze_incremental_ingest(spark, root, store=store, max_files_per_trigger=1)
    expected = spark.read.parquet(f"{sample('sf0.01')}/web_events.parquet")
    assert same_rows(rows_of_spark(again), rows_of_spark(expected))[0]
    assert rerun.count() == expected.count()


def test_request_metrics_stream_equals_batch_when_nothing_is_late(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{sample('sf0.01')}/traces.parquet", f"{root}/traces.parquet")
    stream = request_metrics_stream(spark, root, store=TableStore(spark, database="stream_metrics_test"))
    batch = monitoring.request_metrics(spark, root)
    ok, why = same_rows(rows_of_spark(stream.select(*batch.columns)), rows_of_spark(batch))
    assert ok, why


def test_web_behavior_stream_matches_batch(spark):
    root, parts = _split_feed("web_events", 2)
    for i, part in enumerate(parts):
        pq.write_table(part, f"{root}/web_events-{i}.parquet")
    stream = {r.sf_opportunity_id: r for r in web_behavior_stream(
        spark, root, store=TableStore(spark, database="stream_behavior_test"), max_files_per_trigger=1).collect()}
    batch = {r.sf_opportunity_id: r for r in silver.web_behavior_frame(
        spark.read.parquet(f"{sample('sf0.01')}/web_events.parquet")).collect()}
    assert stream.keys() == batch.keys()
    exact = ["total_events", "search_count", "view_count", "click_count", "favorite_count", "first_event_at",
             "last_event_at"]
    for key, b in batch.items():
        s = stream[key]
        assert [s[c] for c in exact] == [b[c] for c in exact], key
        for c in ("session_count", "unique_vehicles_viewed"):
            assert abs(s[c] - b[c]) <= 0.15 * b[c], (key, c)


def test_small_distinct_counts_are_exact(spark):
    """Every customer of the largest sample: within 15%, and exact up to a few hundred."""
    stream = {r.sf_opportunity_id: r for r in web_behavior_stream(
        spark, sample("sf0.1"), store=TableStore(spark, database="stream_counts_test")).collect()}
    batch = silver.web_behavior_frame(spark.read.parquet(f"{sample('sf0.1')}/web_events.parquet")).collect()
    assert len(stream) == len(batch)
    for b in batch:
        for c in ("session_count", "unique_vehicles_viewed"):
            wrong = abs(stream[b.sf_opportunity_id][c] - b[c])
            assert wrong <= (0.15 * b[c] if b[c] > 300 else 0), (b.sf_opportunity_id, c)


def test_batches_rewrite_only_their_buckets(spark):
    store = TableStore(spark, database="stream_bucket_test")
    write = upsert_batches(store, "t", ["k"], buckets=8)
    rows = lambda pairs: spark.createDataFrame(pairs, "k long, v string")
    write(rows([(i, "old") for i in range(100)]), 0)
    before = store.folders("t")
    assert len(before) == 8
    write(rows([(5, "new")]), 1)
    write(rows([]), 2)
    after = store.folders("t")
    assert len(set(before) - set(after)) == len(set(after) - set(before)) == 1
    assert {r.k: r.v for r in store.read("t").collect()} == {i: "new" if i == 5 else "old" for i in range(100)}
    write(rows([(5, "new"), (100, "more")]), 3)
    assert store.read("t").count() == 101


def test_sketched_percentiles_stay_near_in_rank(spark):
    values = [(i * 7919) % 100_003 for i in range(60_000)] + [None] * 10
    df = spark.createDataFrame([(v, v % 3 if v else 0) for v in values], "x long, g long")
    frame = lambda d: d.agg(F.kll_sketch_agg_bigint("x", SKETCH_SIZE).alias("sketch"), F.count("x").alias("timed"))
    shares = [0.5, 0.95, 0.99]
    found = frame(df).select(*map(percentile, shares)).first()
    known = sorted(v for v in values if v is not None)
    for share, value in zip(shares, found):
        assert abs(bisect.bisect(known, value) / len(known) - share) < 0.01
    few = df.filter("x < 200")
    assert list(frame(few).select(*map(percentile, shares)).first()) == pytest.approx(few.select(F.percentile("x", shares)).first()[0])
    assert frame(df.filter("x IS NULL")).select(percentile(0.5)).first()[0] is None


def test_web_behavior_stream_with_bounded_dedupe_state(spark):
    root, parts = _split_feed("web_events", 2)
    for i, part in enumerate(parts):
        pq.write_table(part, f"{root}/web_events-{i}.parquet")
    stream = {r.sf_opportunity_id: r.total_events for r in web_behavior_stream(
        spark, root, store=TableStore(spark, database="stream_window_test"), max_files_per_trigger=1,
        redelivery_window="1 day").collect()}
    batch = {r.sf_opportunity_id: r.total_events for r in silver.web_behavior_frame(
        spark.read.parquet(f"{sample('sf0.01')}/web_events.parquet")).collect()}
    assert stream == batch


def test_stream_table_survives_a_lost_catalog_entry(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{sample('sf0.01')}/traces.parquet", f"{root}/traces.parquet")
    store = TableStore(spark, database="stream_resume_test")
    first = rows_of_spark(request_metrics_stream(spark, root, store=store))
    # A new process starts with an empty session catalog; the checkpoint says
    # every file is done, so no batch runs and the table must be found again.
    for table in spark.catalog.listTables("stream_resume_test"):
        spark.sql(f"DROP VIEW stream_resume_test.`{table.name}`")
    again = rows_of_spark(request_metrics_stream(spark, root, store=store))
    assert same_rows(first, again)[0] and first
