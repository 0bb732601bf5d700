"""Hand-computed results on tiny tables for the rules the jobs implement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from showroom.functions.columns import customer_budget
from showroom.functions.jsontext import json_object_payload, lenient_list
from showroom.operators.upsert import DuplicateSourceKeys, assert_unique_keys, replace_slices, upsert
from showroom.plans import assistant, gold, monitoring, reports, silver
from tests.tables import frame, make_root

D = dt.date


def sale(i, day, outcome="won", email="a@x", reason=None, category="SUV", price=100, store="S1", region="R"):
    return dict(sale_id=f"s{i}", sales_rep_id="r1", sales_rep_name="Rep", sales_rep_email=email, region=region,
                store_name=store, vehicle_key="k", vehicle_name="Maker Model", vehicle_category=category,
                sale_price=price if outcome == "won" else 0, sale_date=day, outcome=outcome,
                loss_reason=reason, updated_at=dt.datetime(2026, 1, 1))


def test_funnel_rounds_estimates_down(spark):
    root = make_root(spark, {"sales_results": [sale(i, D(2026, 1, 5)) for i in range(5)],
                             "stores": [dict(store_id="1", store_name="S1", region="R", prefecture="P", city="C",
                                             latitude=1.5, longitude=2.5)]})
    row = gold.store_daily_activity_frame(spark.read.parquet(f"{root}/sales_results.parquet"),
                                          spark.read.parquet(f"{root}/stores.parquet")).collect()[0]
    assert (row.inquiries, row.test_drives, row.quotes_sent, row.contracts, row.revenue) == (5, 3, 2, 5, 500)
    assert (row.store_lat, row.year) == (1.5, 2026)


def test_call_minutes_round_then_truncate_and_chat_lines_in_order(spark):
    calls = [dict(call_id="c1", sf_opportunity_id="o1", call_date="2026-01-02", duration_seconds=119,
                  call_reason="x", created_at="x"),
             dict(call_id="c2", sf_opportunity_id="o1", call_date="2026-01-03", duration_seconds=90,
                  call_reason="x", created_at="x"),
             dict(call_id="c3", sf_opportunity_id="o9", call_date="bad", duration_seconds=None,
                  call_reason="x", created_at="x")]
    # Made-up chat turns for the test.
    chats = [dict(message_id="m2", sf_opportunity_id="o1", conversation_id="v1", sender="s", message_text="y",
                  sent_at="2026-01-01T10:00:02"),
             dict(message_id="m1", sf_opportunity_id="o1", conversation_id="v1", sender="s", message_text="x",
                  sent_at="2026-01-01T10:00:01"),
             dict(message_id="m1", sf_opportunity_id="o1", conversation_id="v1", sender="s", message_text="x",
                  sent_at="2026-01-01T10:00:01"),
             dict(message_id="m3", sf_opportunity_id="o1", conversation_id="v1", sender="t", message_text=None,
                  sent_at="2026-01-01T10:00:03")]
    opps = [dict(sf_opportunity_id="o1", customer_id="c1", stage="lead", created_date="2026-01-01")]
    root = make_root(spark, {"call_logs": calls, "chat_messages": chats, "opportunities": opps})
    rows = {r.interaction_id: r for r in silver.interactions_from(
        silver.Feeds(spark, root)).collect()}
    assert rows["c1"].duration_minutes == 2 and rows["c2"].duration_minutes == 1
    assert rows["c3"].duration_minutes is None and rows["c3"].customer_id is None
    assert rows["c3"].interaction_date is None
    assert rows["v1"].content == "s: x\ns: y" and rows["v1"].interaction_date == D(2026, 1, 1)
    assert rows["v1"].customer_id == "c1"


def _inventory(prices, ids=None):
    ids = ids or [f"v{i}" for i in range(len(prices))]
    return [dict(vehicle_id=i, vehicle_key=f"k{i}", vehicle_name=f"Mk {i}", body_type="SUV", model_year=2020,
                 mileage_km=1, price=p, fuel_type="gas", image_path=f"/img/{i}/1.jpg", description="d")
            for i, p in zip(ids, prices)]


def _opps(budgets):
    return [dict(sf_opportunity_id=f"o{i}", customer_id=f"c{i}", sales_rep_id="r", stage="lead",
                 created_date="2026-01-01", budget_max=b, budget=None) for i, b in enumerate(budgets)]


def _template(spark, prices, budgets, ids=None):
    root = make_root(spark, {"vehicle_inventory": _inventory(prices, ids), "opportunities": _opps(budgets)})
    feeds = silver.Feeds(spark, root)
    recs = gold.recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs)
    out = {}
    for r in recs.orderBy("customer_id", "rank").collect():
        out.setdefault(r.customer_id, []).append((r.vehicle_id, r.rank, r.match_score, r.is_fallback))
    return out


def test_budget_top_three_fallback_and_ties(spark):
    assert _template(spark, [10, 20, 30, 40], [35])["c0"] == [("v2", 1, 90, False), ("v1", 2, 83, False),
                                                              ("v0", 3, 76, False)]
    assert _template(spark, [10, 40], [15])["c0"] == [("v0", 1, 90, False)]
    assert [x[0] for x in _template(spark, [30, 20, 50, 40], [5])["c0"]] == ["v1", "v0", "v3"]
    assert all(x[3] for x in _template(spark, [30, 20, 50, 40], [5])["c0"])
    assert [x[0] for x in _template(spark, [30, 30], [30], ids=["b", "a"])["c0"]] == ["a", "b"]


def test_budget_top_three_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    prices = [rnd.choice([5, 10, 10, 20, 35, 35, 35, 60, 1_500_000, 2_300_000]) for _ in range(40)]
    budgets = [rnd.choice([0, 4, 10, 34, 35, 36, 1_000_000, 2_300_000, 9_999_999]) for _ in range(30)]
    got = _template(spark, prices, budgets)
    units = sorted(zip([f"v{i}" for i in range(len(prices))], prices), key=lambda u: (-u[1], u[0]))
    cheap = sorted(units, key=lambda u: (u[1], u[0]))[:3]
    for i, b in enumerate(budgets):
        fits = [u for u in units if u[1] <= b][:3]
        want = [u[0] for u in fits] if fits else [u[0] for u in cheap]
        assert [x[0] for x in got[f"c{i}"]] == want, (b, got[f"c{i}"])


def test_budget_falls_back_past_zero_and_null(spark):
    df = spark.createDataFrame([(0, 500), (None, 0), (700, 500)], "budget_max long, budget long")
    assert [r[0] for r in df.select(customer_budget()).collect()] == [500, 0, 700]


def test_cumulative_wins_and_pace(spark):
    rows = ([sale(i, D(2026, 3, 1)) for i in range(2)] + [sale(2, D(2026, 3, 3))]
            + [sale(10 + i, D(2026, 2, 2)) for i in range(4)] + [sale(20, D(2026, 2, 5))])
    scoped = reports.scoped_daily(frame(spark, "sales_results", rows), D(2026, 4, 20))
    curve = {(r.scope, r.day): (r.current, r.last_month)
             for r in reports.cumulative_wins_frame(scoped).collect()}
    assert [curve[("ALL", d)] for d in range(1, 6)] == [(2, 0), (2, 4), (3, 4), (None, 4), (None, 5)]
    pace = {r.scope: r for r in reports.pace_frame(scoped).collect()}["ALL"]
    assert (pace.cur_to_date, pace.prev_to_same_day, pace.same_period_diff_pct) == (3, 4, -25.0)
    assert (pace.projected_total, pace.last_month_total, pace.on_track) == (31, 5, True)


def test_loss_reason_shares(spark):
    rows = [sale(1, D(2026, 4, 2), "lost", reason="a"), sale(2, D(2026, 4, 3), "lost", reason="a"),
            sale(3, D(2026, 4, 4), "lost", reason="b"), sale(4, D(2026, 4, 4), "lost", reason="")]
    scoped = reports.scoped_daily(frame(spark, "sales_results", rows), D(2026, 4, 20))
    shares = {(r.scope, r.loss_reason): (r.cnt, r.share_pct) for r in reports.loss_reasons_frame(scoped).collect()}
    assert shares[("ALL", "a")] == (2, 67) and shares[("ALL", "b")] == (1, 33) and len(shares) == 4


def test_quality_and_evaluation_summaries(spark):
    def log(i, score, flagged, embedded=None):
        return dict(id=f"q{i}", trace_id=f"t{i}", timestamp=dt.datetime(2026, 3, 1), trace_type="chat",
                    question="q", answer="a", execution_time_ms=1, tokens=dict(prompt=1, completion=1, total=2),
                    status="OK", needs_review=flagged, judge_scores=dict(overall=score),
                    human_evaluation=embedded)
    logs = [log(0, 4.7, False), log(1, 2.3, True), log(2, 4.3, False), log(3, 4.7, False,
            dict(rating=4, evaluator="e2", evaluated_at=dt.datetime(2026, 3, 2))), log(4, 4.8, False)]
    evals = [dict(trace_id="t2", rating=5, evaluator="e1", evaluated_at=dt.datetime(2026, 3, 3), ground_truth="g"),
             dict(trace_id="t9", rating=4, evaluator="e1", evaluated_at=dt.datetime(2026, 3, 3)),
             dict(trace_id="t8", rating=5, evaluator="e3", evaluated_at=dt.datetime(2026, 3, 3)),
             dict(trace_id="t8", rating=1, evaluator="e3", evaluated_at=dt.datetime(2026, 3, 1))]
    root = make_root(spark, {"quality_logs": logs, "human_evaluations": evals})
    s = monitoring.quality_summary(spark, root).collect()[0]
    assert (s.total, s.needs_review, s.ok, s.avg_judge_score, s.evaluated, s.unevaluated) == (5, 1, 4, 4.16, 2, 3)
    assert s.evaluators == ["e1", "e2"]
    e = monitoring.evaluation_summary(spark, root).collect()[0]
    assert (e.evaluations, round(e.avg_rating, 6), e.r5, e.r4, e.r3, e.r2, e.r1, e.with_ground_truth) == (
        3, 4.666667, 2, 1, 0, 0, 0, 1)


def test_json_payload_extraction_and_lenient_lists(spark):
    # Made-up model answers for the test.
    texts = ['```json\n{"a": ["x"]}\n```', 'Sure: {"a": "one"} thanks', "garbage", None, '{"a": [1', '[1, 2]',
             '{"a": null, "b": ""}']
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        json_object_payload(F.col("raw")).alias("p"))
    df = df.select("p", lenient_list(F.col("p"), "a").alias("a"), lenient_list(F.col("p"), "b").alias("b"))
    got = [(r.p, r.a, r.b) for r in df.collect()]
    assert got[0] == ('{"a": ["x"]}', ["x"], [])
    assert got[1] == ('{"a": "one"}', ["one"], [])
    assert [g[0] for g in got[2:6]] == [None, None, None, None]
    assert got[6][1:] == ([], [])


def test_script_sections(spark):
    df = spark.createDataFrame([("o", 1, "## t\n### A\nx\n### B\ny\n### C\n### D\n  z  ")],
                               "output_id string, rank int, talk_script string")
    got = [(r.section_no, r.title, r.body) for r in assistant.script_sections_frame(df).orderBy("section_no").collect()]
    assert got == [(1, "A", "x"), (2, "B", "y"), (3, "D", "z")]


def test_quotes_in_text_order(spark):
    df = spark.createDataFrame([("t1", 'He said "hi" then **bold** and 「はい」 and "x" **y**')],
                               "transcript_id string, transcript_text string")
    got = [(r.seq, r.kind, r.text) for r in assistant.quotes_frame(df, "transcript_id", "transcript_text")
           .orderBy("seq").collect()]
    assert got == [(1, "quote", "hi"), (2, "bold", "bold"), (3, "quote", "はい"), (4, "quote", "x"), (5, "bold", "y")]


def test_span_depth_and_width(spark):
    def span(sid, parent, attrs=None):
        return dict(span_id=sid, name=sid, parent_span_id=parent, start_time_ms=0, end_time_ms=10, status="OK",
                    attributes=attrs or {})
    traces = [dict(trace_id="t", request_id="r", timestamp_ms=0, status="OK", execution_time_ms=1000,
                   request=dict(messages=[]), spans=[span("a", None), span("b", "a"), span("c", "b"),
                                                     span("d", "zz", attrs={"warning": "1"})], tags={}),
              dict(trace_id="u", request_id="r", timestamp_ms=0, status="OK", execution_time_ms=0,
                   request=dict(messages=[]), spans=[span("x", "y"), span("y", "x"), span("p", None),
                                                     span("p", None), span("q", "p")], tags={})]
    root = make_root(spark, {"traces": traces})
    depth = {(r.trace_id, r.span_id): r.depth for r in monitoring.span_tree_depth(spark, root).collect()}
    assert [depth[("t", s)] for s in "abcd"] == [0, 1, 2, 0]
    assert [depth[("u", s)] for s in "xypq"] == [None, None, None, None]
    line = {(r.trace_id, r.position): r for r in monitoring.span_timeline(spark, root).collect()}
    assert (line[("t", 0)].duration_ms, line[("t", 0)].width_pct) == (10, 3.0)
    assert line[("t", 3)].severity == "warning" and line[("u", 0)].width_pct == 100.0


def test_upsert_and_slice_replacement(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    merged = upsert(target, source, ["k"])
    assert sorted(merged.collect()) == sorted(spark.createDataFrame([(1, "a"), (2, "B"), (3, "c")], "k int, v string").collect())
    assert sorted(upsert(merged, source, ["k"]).collect()) == sorted(merged.collect())
    with pytest.raises(DuplicateSourceKeys):
        assert_unique_keys(source.unionByName(source), ["k"])
    t = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], "k int, r int")
    s = spark.createDataFrame([(1, 1), (1, 2)], "k int, r int")
    assert sorted(tuple(r) for r in replace_slices(t, s, ["k"]).collect()) == [(1, 1), (1, 2), (2, 1)]
    emptied = replace_slices(t, s.limit(0), ["k"], spark.createDataFrame([(2,)], "k int"))
    assert sorted(tuple(r) for r in emptied.collect()) == [(1, 1), (1, 2), (1, 3)]


def test_dedupe_sum_and_rate_aware_rollup(spark):
    from showroom.operators.rollup import dedupe_sum, rate_aware_rollup
    rows = spark.createDataFrame([("a", "x", 1, 10), ("a", "x", 2, 20), ("b", "x", 5, 1)],
                                 "l1 string, l2 string, n bigint, amount bigint")
    assert sorted(tuple(r) for r in dedupe_sum(rows).collect()) == [("a", "x", 3, 30), ("b", "x", 5, 1)]
    series = spark.createDataFrame([("m1", 50, 200), ("m1", 70, 300), ("m2", "oops", 10)],
                                   "label string, win_rate string, n string")
    got = {r.label: (r.win_rate, r.n) for r in rate_aware_rollup(series, "label", ["win_rate", "n"]).collect()}
    assert got["m1"] == (60.0, 500.0) and got["m2"] == (None, 10.0)


def test_my_customers_for_one_rep(spark):
    from showroom.plans import customers
    from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
    from tests.conftest import sample
    root = sample("sf0.01")
    email = spark.read.parquet(f"{root}/opportunities.parquet").select("sales_rep_email").first()[0]
    df = customers.my_customers(spark, root, me=email)
    sql = f"""
        WITH c AS (SELECT DISTINCT * FROM opportunities WHERE sales_rep_email = '{email}')
        SELECT sf_opportunity_id, customer_id, contact_name AS name, stage, budget_max,
               CAST(try_strptime(last_activity_date, '%Y-%m-%d') AS DATE) AS last_activity_date,
               (SELECT max(sales_rep_name) FROM c) AS rep_name
        FROM c"""
    ok, why = same_rows(rows_of_spark(df), rows_of_duck(duck(root), sql, df.columns))
    assert ok and df.count() > 0, why


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    from tests.conftest import sample
    root = sample("sf0.001")
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")

    def dates(session):
        events = silver.web_events_frame(session.read.parquet(f"{root}/web_events.parquet"))
        chats = silver.chat_conversations(session.read.parquet(f"{root}/chat_messages.parquet"))
        return (sorted((r.event_id, r.event_date) for r in events.select("event_id", "event_date").collect()),
                sorted(tuple(r) for r in chats.select("conversation_id", "interaction_date").collect()))

    assert dates(other) == dates(spark)


def test_pace_change_is_null_without_previous_wins(spark):
    rows = [sale(1, D(2026, 3, 2)), sale(2, D(2026, 2, 20), "lost")]
    pace = {r.scope: r for r in reports.pace_frame(
        reports.scoped_daily(frame(spark, "sales_results", rows), D(2026, 4, 20))).collect()}["ALL"]
    assert (pace.prev_to_same_day, pace.same_period_diff_pct, pace.last_month_total) == (0, None, 0)


def test_gateway_error_rate_and_tier_boundaries(spark):
    from showroom.functions.columns import tier
    now = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
    ms = int((now - dt.timedelta(minutes=2)).timestamp() * 1000)

    def trace(i, status):
        return dict(trace_id=f"t{i}", request_id="r", timestamp_ms=ms + i, status=status, execution_time_ms=100,
                    request=dict(messages=[]), spans=[], tags={},
                    response=dict(usage=dict(total_tokens=10)) if status == "OK" else None)
    root = make_root(spark, {"traces": [trace(i, "ERROR" if i == 0 else "OK") for i in range(200)]})
    g = monitoring.gateway_current(spark, root, now=now).collect()[0]
    assert (g.error_rate, g.requests_per_minute, g.total_requests_1h, g.total_tokens_1h) == (0.005, 40.0, 200, 1990)
    empty = monitoring.gateway_current(spark, make_root(spark, {}), now=now).collect()[0]
    assert (empty.error_rate, empty.total_requests_1h) == (0.0, 0)
    labels = spark.createDataFrame([(80,), (79,), (59,), (None,)], "s int").select(
        tier("s", [(80, "high"), (60, "mid")], "low").alias("t"))
    assert [r.t for r in labels.collect()] == ["high", "mid", "low", None]
