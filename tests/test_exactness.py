"""Rounding, JSON extraction, span depth and rollups on inputs that once went wrong."""

from pyspark.sql import functions as F

from showroom.functions.columns import pct, ratio
from showroom.functions.jsontext import json_object_payload
from showroom.operators.latest import latest_per_key
from showroom.operators.rollup import rate_aware_rollup
from showroom.plans import assistant, monitoring, silver
from tests.tables import frame, make_root


def test_quotients_are_rounded_once(spark):
    rows = spark.createDataFrame([(51, 102001, 805, 201), (1, 8, -1, 8), (1, 0, None, 3)], "a long, b long, c long, d long")
    found = rows.select(pct("a", "b"), ratio("c", "d", 2)).collect()
    assert [tuple(r) for r in found] == [(0.0, 4.0), (12.5, -0.13), (None, None)]


def test_text_behind_the_object_is_refused(spark):
    texts = ['{"a":1} and {"b":2}', '{"a":1} trailing }', '{"a":1},{"b":2}', 'Here: {"a": {"b": 2}} - done', "[1]", "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(json_object_payload(F.col("t"))).collect()] == [None, None, None, '{"a": {"b": 2}}', None, "{}"]


def test_sections_are_trimmed_of_all_white_space(spark):
    script = "### A \t\n\n x\n\ty \n\n### B\n\n\t\n### C\nz"
    rows = spark.createDataFrame([("o", 1, script)], "output_id string, rank int, talk_script string")
    assert [(r.title, r.body) for r in assistant.script_sections_frame(rows).orderBy("section_no").collect()] == [("A", "x\n\ty"), ("C", "z")]


def test_deep_span_chain(spark):
    span = lambda i, parent: dict(span_id=i, name=i, parent_span_id=parent, start_time_ms=0, end_time_ms=1, status="OK", attributes={})
    chain = [span(f"s{i}", f"s{i - 1}" if i else None) for i in range(1000)]
    trace = dict(trace_id="t", request_id="r", timestamp_ms=0, status="OK", execution_time_ms=1, request=dict(messages=[]), spans=chain[::-1], tags={})
    root = make_root(spark, {"traces": [trace, {**trace, "trace_id": "e", "spans": []}]})
    assert {r.span_id: r.depth for r in monitoring.span_tree_depth(spark, root).collect()} == {f"s{i}": i for i in range(1000)}
    assert [r.trace_id for r in monitoring.trace_lookup(spark, root, "e").collect()] == ["e"]
    assert monitoring.trace_lookup(spark, root, "%").count() == 0


def test_counts_are_summed_at_every_size(spark):
    rows = spark.createDataFrame([("m", 3, 10.0, "-500"), ("m", 4, 20.0, "20"), ("m", 2, 60.0, "x")], "month string, deals long, win double, n string")
    assert tuple(rate_aware_rollup(rows, "month", ["deals", "win", "n"]).first()) == ("m", 9.0, 30.0, -480.0)


def test_web_behavior_of_copies_and_missing_values(spark):
    """Copies count once also without a session; blank and missing texts are in no list."""
    def event(i, opp, session, **more):
        return dict(event_id=i, sf_opportunity_id=opp, session_id=session, event_type="view", device_type="pc",
                    event_timestamp=f"2026-01-0{i}T10:00:00") | more

    rows = [event(1, "a", "s", vehicle_key="k", vehicle_name="Car"), event(2, "a", "s", vehicle_key="", vehicle_name=None),
            event(3, "a", "t", event_type="search", search_keyword="van", device_type=None), event(4, "a", None, event_type=None),
            event(5, "b", "s", event_timestamp="soon"), event(6, "b", None, event_timestamp=None), event(7, None, "s")]
    found = {r.sf_opportunity_id: r for r in silver.web_behavior_frame(frame(spark, "web_events", rows + rows[::-1])).collect()}
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    assert (a.total_events, a.session_count, a.view_count, a.search_count, a.unique_vehicles_viewed) == (4, 2, 2, 1, 1)
    assert (a.viewed_vehicles, a.search_keywords, a.primary_device) == ("Car", "van", "pc")
    assert (a.first_event_at.day, a.last_event_at.day) == (1, 4)
    assert (b.total_events, b.session_count, b.viewed_vehicles, b.first_event_at, b.last_event_at) == (2, 1, "", None, None)


def test_latest_row_of_copies_ties_and_missing_values(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, "z"), ("b", 2, None), ("b", 2, "y"), (None, 1, "u"), (None, None, "v"), ("c", None, None)]
    found = latest_per_key(spark.createDataFrame(rows, "k string, at int, v string"), ["k"], ["at"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 1, "x"), ("b", 2, "y"), (None, 1, "u"), ("c", None, None)], key=str)
