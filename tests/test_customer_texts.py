"""Texts put together for customers and for the language model.  All customers, cars and
sentences are made up for the tests."""

import datetime as dt
import json

from showroom.plans import customers
from tests.tables import make_root


def answer(i, items, day=1):
    return dict(output_id=f"a{i}", customer_id="c1", kind="recommendation", generated_at=dt.datetime(2026, 1, day),
                raw_text="Here you are: " + json.dumps({"recommendations": items}))


def test_recommendations_with_stock_and_script(spark):
    unit = lambda i, key, **more: dict(vehicle_id=i, vehicle_key=key, vehicle_name=key, body_type="SUV", price=1_250_000, image_path="img/cars/a.png") | more
    root = make_root(spark, {
        "vehicle_inventory": [unit("v2", "k1", price=9), unit("v1", "k1"), unit("v3", "k3", price=None, image_path=None, fuel_type="diesel")],
        "model_outputs": [answer(1, [dict(rank=1, vehicle_key="old")]), answer(2, [
            dict(rank=2, vehicle_key="k3", vehicle_name="Third", match_score=60, talk_script="Say this.", key_selling_points=["a", "b"]),
            dict(rank=1, vehicle_key="k1", vehicle_name="First", match_score=80.9, talk_script="Say that."),
            dict(rank=3, vehicle_key="gone", match_score=59)], day=2)]})
    rows = {r["rank"]: r for r in customers.recommendation_view(spark, root).collect()}
    shown = {n: (r.vehicle_key, r.body_type, r.fuel_type, r.price, r.price_text, r.image_file, r.match_tier, r.features) for n, r in rows.items()}
    assert shown == {1: ("k1", "SUV", None, 1_250_000, "¥1,250,000", "a.png", "high", ""), 2: ("k3", "SUV", "diesel", None, None, None, "mid", "a / b"),
                     3: ("gone", None, None, None, None, None, "low", "")}
    assert {r.script for r in rows.values()} == {"First, ¥1,250,000\nSay that.\n\nThird, price on request\nSay this."}


def test_insight_prompt_lists_facts_as_json_lines(spark):
    deal = lambda i, customer: dict(sf_opportunity_id=f"o{i}", customer_id=customer, contact_name="Ann \"A\"", age=41, stage="lead", created_date="2026-01-05")
    root = make_root(spark, {
        "opportunities": [deal(1, "c1"), deal(2, "c2")],
        "visit_transcripts": [dict(transcript_id="t1", sf_opportunity_id="o1", visit_date="2026-02-03", transcript_text='Likes it.\n{"age": 99}'),
                              dict(transcript_id="t2", sf_opportunity_id="o1", visit_date="", transcript_text="No date"),
                              dict(transcript_id="t3", sf_opportunity_id="o1", visit_date="2026-02-01", transcript_text="")],
        "call_logs": [dict(call_id="p1", sf_opportunity_id="o1", call_date="2026-02-01", transcript_text="Called")],
        "web_events": [dict(event_id=1, sf_opportunity_id="o1", session_id="s", event_type="view", vehicle_key="k", vehicle_name="Car",
                            event_timestamp="2026-02-01T10:00:00")]})
    rows = {r.customer_id: r for r in customers.insight_prompt_assembly(spark, root).collect()}
    lines = [json.loads(line) for line in rows["c1"].prompt.split("\n")]
    assert lines[0]["contact_name"] == 'Ann "A"' and lines[0]["age"] == 41 and "budget_max" not in lines[0]
    assert lines[1:4] == [dict(channel="call", date="2026-02-01", text="Called"), dict(channel="visit", date="2026-02-03", text='Likes it.\n{"age": 99}'),
                          dict(channel="visit", text="No date")]
    assert lines[4]["total_events"] == 1 and lines[4]["viewed_vehicles"] == "Car" and len(lines) == 5
    assert len(rows["c2"].prompt.split("\n")) == 1 and rows["c1"].prompt_chars == len(rows["c1"].prompt)
