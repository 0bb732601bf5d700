"""Follow-up, scoring and audit jobs on small feeds.  All rows are made up for the tests."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from showroom.plans import customers, followup, monitoring, questions, scoring
from showroom.sources.schemas import LOGS
from tests.tables import frame, make_root


def deal(i, customer="c1", rep="r1", stage="lead", **more):
    return dict(sf_opportunity_id=f"o{i}", customer_id=customer, sales_rep_id=rep, sales_rep_email=f"{rep}@x.example",
                stage=stage, created_date="2026-01-05") | more


def message(i, sender, at, conversation="k1", deal="o1"):
    return dict(message_id=f"m{i}", conversation_id=conversation, sf_opportunity_id=deal, sender=sender, sent_at=at)


def test_response_time_takes_the_next_staff_message(spark):
    root = make_root(spark, {"opportunities": [deal(1), deal(1)], "chat_messages": [
        message(1, "customer", "2026-01-31T23:00:00"), message(2, "customer", "2026-01-31T23:30:00"),
        message(3, "staff", "2026-02-01T01:00:00"), message(3, "staff", "2026-02-01T01:00:00"),
        message(4, "customer", "2026-02-02T00:00:00"), message(5, "staff", ""), message(6, "customer", "bad"),
        message(7, "customer", "2026-02-02T00:00:00", "k2", "unknown")]})
    rows = sorted(tuple(r) for r in followup.rep_response_time(spark, root).collect())
    assert rows == [("r1", dt.date(2026, 1, 1), 1.75, 2, 0), ("r1", dt.date(2026, 2, 1), None, 0, 1)]


@pytest.fixture
def in_tokyo(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_days_and_months_do_not_follow_the_session_zone(spark, in_tokyo):
    sold = dict(outcome="won", vehicle_key="sold", sale_date=dt.date(2026, 4, 19))
    views = [dict(event_id=i, event_type="view", vehicle_key=k, event_timestamp=t) for i, (k, t) in enumerate([
        ("first", "2026-01-20T00:00:00"), ("last", "2026-04-19T23:30:00"), ("early", "2026-01-19T23:30:00"), ("late", "2026-04-20T00:00:00"),
        ("none", "")])]
    root = make_root(spark, {"opportunities": [deal(1)], "web_events": views, "sales_results": [sold], "chat_messages": [
        message(1, "customer", "2026-01-31T23:00:00"), message(2, "staff", "2026-02-01T01:00:00")]})
    assert [tuple(r) for r in followup.rep_response_time(spark, root).collect()] == [("r1", dt.date(2026, 1, 1), 2.0, 1, 0)]
    day = dt.date(2026, 4, 10)
    units = [(k, k, k, "s", "auction", day, None) for k in ("first", "last", "early", "late", "none", "sold")]
    units += [("gone", "x", "x", "s", "auction", day, dt.date(2026, 4, 20)), ("coming", "x", "x", "s", "auction", dt.date(2026, 4, 21), None),
              ("unknown", "x", "x", "s", "auction", None, dt.date(2026, 4, 21))]
    spark.createDataFrame(units, LOGS["stock_arrivals"]).write.parquet(f"{root}/stock_arrivals.parquet")
    assert {r.vehicle_id: r.days_in_stock for r in questions.stale_stock_report(spark, root).collect()} == {
        "early": 10, "late": 10, "none": 10, "unknown": None}


def test_refresh_numbers_items_that_share_a_rank(spark):
    items = [dict(rank=1, vehicle_key=k) for k in ("a", "b")]
    root = make_root(spark, {
        "opportunities": [deal(1)], "vehicle_inventory": [dict(vehicle_id=k, vehicle_key=k, price=5) for k in ("a", "b")],
        "model_outputs": [dict(output_id="a", customer_id="c1", kind="recommendation", generated_at=dt.datetime(2026, 1, 1),
                               raw_text=json.dumps({"recommendations": items}))]})
    assert sorted((r.rank, r.vehicle_key) for r in customers.customer_recommendation_refresh(spark, root).collect()) == [(1, "a"), (2, "b")]


def test_reference_answers_come_from_the_latest_review(spark):
    log = lambda i, embedded=None: dict(id=f"l{i}", trace_id=f"t{i}", question=f"q{i}", answer="a", human_evaluation=embedded and dict(ground_truth=embedded))
    review = lambda i, truth, day: dict(trace_id=f"t{i}", ground_truth=truth, evaluated_at=dt.datetime(2026, 1, day))
    root = make_root(spark, {"quality_logs": [log(1), log(2), log(3, "embedded"), log(4), log(5, "old")], "human_evaluations": [
        review(1, "first", 1), review(1, "second", 2), review(2, "", 1), review(5, None, 3)]})
    assert {r.id: r.expected for r in monitoring.ground_truth_set(spark, root).collect()} == {"l1": "second", "l3": "embedded"}


def test_daily_digest_counts_what_waits(spark):
    sale = dict(sales_rep_email="r1@x.example", outcome="won", sale_price=5)
    root = make_root(spark, {
        "opportunities": [deal(1), deal(2, rep="r2", stage="won"), deal(3, last_activity_date="2026-03-05")],
        "sales_results": [sale | dict(sale_id="a", sale_date=dt.date(2026, 4, 1)), sale | dict(sale_id="b", sale_date=dt.date(2026, 4, 20)),
                          sale | dict(sale_id="c", sale_date=dt.date(2026, 3, 31)), sale | dict(sale_id="d", sale_date=dt.date(2026, 4, 2), outcome="lost")],
        "chat_messages": [message(1, "staff", "2026-04-01T10:00:00"), message(2, "customer", "2026-04-01T10:00:00"),
                          message(3, "staff", "2026-04-20T00:00:00"), message(4, "customer", "2026-04-01T10:00:00", "k2", "o2")]})
    rows = {r.sales_rep_email: tuple(r)[1:5] for r in followup.rep_daily_digest(spark, root).collect()}
    assert rows == {"r1@x.example": (1, 5, 1, 1), "r2@x.example": (0, 0, 0, 0)}


def test_win_scores_learn_from_other_deals_only(spark):
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        source = draw.choice(["referral", "chat"])
        won = draw.random() < (0.8 if source == "referral" else 0.3)
        rows.append(deal(i, stage="lead" if i % 5 == 0 else "won" if won else "lost", lead_source=source, age=draw.choice([None, 30, 50])))
    deals = frame(spark, "opportunities", rows)
    scores = {r.sf_opportunity_id: r for r in scoring.win_scores(deals).collect()}
    assert len(scores) == len(rows) and all(0 <= r.win_probability <= 1 for r in scores.values())
    closed = [(r["stage"] == "won", scores[r["sf_opportunity_id"]].win_probability) for r in rows if r["stage"] != "lead"]
    loss = lambda pairs: -sum(math.log(p if won else 1 - p) for won, p in pairs) / len(pairs)
    share = sum(won for won, _ in closed) / len(closed)
    assert loss(closed) < 0.93 * loss([(won, share) for won, _ in closed])
    turned = deals.withColumn("stage", F.when(F.col("sf_opportunity_id") == "o1", F.when(
        F.col("stage") == "won", "lost").otherwise("won")).otherwise(F.col("stage")))
    again = {r.sf_opportunity_id: r.win_probability for r in scoring.win_scores(turned).collect()}
    assert again["o1"] == pytest.approx(scores["o1"].win_probability, abs=1e-9)


@pytest.mark.parametrize("stages", [[], ["lead"], ["won", "won", "lead"]])
def test_win_scores_without_two_outcomes(spark, stages):
    deals = frame(spark, "opportunities", [deal(i, stage=s) for i, s in enumerate(stages)])
    assert [0 <= r.win_probability <= 1 for r in scoring.win_scores(deals).collect()] == [True] * len(stages)


def test_audit_reports_missing_and_dear_models(spark):
    items = [dict(rank=n, vehicle_key=k) for n, k in ((1, "gone"), (1, "dear"), (2, "fits"))]
    unit = lambda i, key, price: dict(vehicle_id=f"v{i}", vehicle_key=key, vehicle_name=key, price=price)
    root = make_root(spark, {
        "opportunities": [deal(1, budget_max=100)], "vehicle_inventory": [unit(1, "dear", 300), unit(2, "dear", 200), unit(3, "fits", 100)],
        "model_outputs": [dict(output_id="a", customer_id="c1", kind="recommendation", generated_at=dt.datetime(2026, 1, 1),
                               raw_text=json.dumps({"recommendations": items}))]})
    # Two items share a rank, so all are numbered in list order.
    assert sorted(tuple(r) for r in questions.recommendation_audit(spark, root).collect()) == [
        ("c1", 1, "gone", "not_in_stock", 100, None), ("c1", 2, "dear", "over_budget", 100, 200)]


def test_lookup_takes_ids_literally(spark):
    root = make_root(spark, {"opportunities": [deal(1), deal(2, created_date="2026-02-01"), deal(3, customer="")]})
    found = lambda i: [r.sf_opportunity_id for r in customers.customer_lookup(spark, root, i).collect()]
    assert found("c1") == ["o2"]
    assert found("C1") == found("c1 ") == found("c%") == found("'") == found("") == []
