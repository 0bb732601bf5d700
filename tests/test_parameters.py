"""Search and filter jobs with parameters that leave rows out, against plain Python."""

import datetime as dt

import pytest

from showroom.plans import customers, monitoring, questions
from showroom.sources.raw import Feeds
from tests.conftest import sample


def test_customer_search_text_rep_and_pages(spark):
    root = sample("sf0.001")
    everyone = {r.sf_opportunity_id: r for r in customers.customers_frame(Feeds(spark, root).opportunities).collect()}
    one = min((r for r in everyone.values() if r.occupation), key=lambda r: r.sf_opportunity_id)
    q = one.occupation[1:4]
    want = sorted(i for i, r in everyone.items() if r.sales_rep_email == one.sales_rep_email
                  and (q in (r.contact_name or "") or q in (r.occupation or "")))
    got = customers.customer_search(spark, root, q=q, rep=one.sales_rep_email, limit=2, offset=1).collect()
    assert [r.sf_opportunity_id for r in got] == want[1:3] and {r.filtered_total for r in got} <= {len(want)} and len(want) > 1
    assert customers.customer_search(spark, root, q="%").count() == 0


@pytest.mark.parametrize("given", [dict(body_type="SUV"), dict(min_price=3_000_000), dict(max_price=2_000_000),
                                   dict(body_type="sedan", min_price=1_000_000, max_price=4_000_000)])
def test_vehicle_filter(spark, given):
    root = sample("sf0.001")
    units = Feeds(spark, root).vehicle_inventory.collect()
    want = {u.vehicle_id for u in units if given.get("body_type", u.body_type) == u.body_type
            and u.price >= given.get("min_price", 0) and u.price <= given.get("max_price", u.price)}
    assert {r.vehicle_id for r in questions.vehicle_filter(spark, root, **given).collect()} == want and 0 < len(want) < len(units)


DAY = dt.date(2026, 3, 20)
FILTERS = [
    (dict(review="needs_review"), lambda r: r.needs_review), (dict(review="ok"), lambda r: not r.needs_review),
    (dict(evaluated="yes"), lambda r: r.evaluation is not None), (dict(evaluated="no"), lambda r: r.evaluation is None),
    (dict(trace_type="insight"), lambda r: r.trace_type == "insight"),
    (dict(q="TEST drive"), lambda r: any("test drive" in (t or "").lower() for t in (r.customer_name, r.question, r.answer))),
    (dict(date_from=DAY), lambda r: r.timestamp.date() >= DAY), (dict(date_to=DAY), lambda r: r.timestamp.date() <= DAY),
    (dict(min_latency=3000), lambda r: (r.execution_time_ms or 0) >= 3000), (dict(min_tokens=1500), lambda r: (r.tokens.total or 0) >= 1500)]


@pytest.fixture(scope="module")
def logs(spark):
    feeds = Feeds(spark, sample("sf0.01"))
    return monitoring.merged_logs(feeds.quality_logs, feeds.human_evaluations).collect()


@pytest.mark.parametrize("given, fits", FILTERS, ids=lambda x: "-".join(x) if isinstance(x, dict) else "")
def test_log_filters(spark, logs, given, fits):
    want = {r.id for r in logs if fits(r)}
    rows = monitoring.quality_log_search(spark, sample("sf0.01"), limit=100, **given).collect()
    assert 0 < len(want) < len(logs) and {r.filtered_total for r in rows} == {len(want)}
    assert {r.id for r in rows} <= want and len(rows) == min(100, len(want))


ORDERS = {"newest": (lambda r: r.timestamp.timestamp(), -1), "oldest": (lambda r: r.timestamp.timestamp(), 1),
          "score_asc": (lambda r: r.judge_scores and r.judge_scores.overall, 1), "score_desc": (lambda r: r.judge_scores and r.judge_scores.overall, -1),
          "latency_desc": (lambda r: r.execution_time_ms, -1), "tokens_desc": (lambda r: r.tokens and r.tokens.total, -1)}


@pytest.mark.parametrize("sort", ORDERS)
def test_log_orders_and_pages(spark, logs, sort):
    value, sign = ORDERS[sort]
    want = sorted(logs, key=lambda r: (value(r) is None, sign * (value(r) or 0), r.id))
    rows = monitoring.quality_log_search(spark, sample("sf0.01"), sort=sort, limit=20, offset=7).collect()
    assert [(r.id, r.position) for r in sorted(rows, key=lambda r: r.position)] == [(r.id, n + 8) for n, r in enumerate(want[7:27])]


def test_trace_status(spark):
    root = sample("sf0.001")
    every = monitoring.trace_flat_view(spark, root).collect()
    status = min({r.status for r in every})
    assert {r.trace_id for r in monitoring.trace_flat_view(spark, root, status=status).collect()} == {
        r.trace_id for r in every if r.status == status} and len({r.status for r in every}) > 1
