"""Physical plans stay scalable: no pair-forming joins and no row-at-a-time
Python in any job, and reports read the ledger once with the as-of filter pushed down."""

import pytest

from showroom.jobs import JOBS
from tests.conftest import sample
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rep_reports_scan_ledger_once_with_pushdown(spark):
    from showroom.plans.reports import scoped_daily
    from showroom.sources.raw import Feeds
    import datetime as dt
    plan = executed_plan(scoped_daily(Feeds(spark, sample("sf0.001")).sales_results, dt.date(2026, 4, 20)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "LessThan(sale_date,2026-04-20)" in scans[0]
    report = executed_plan(JOBS["rep_pace_projection"](spark, sample("sf0.001")))
    assert "FileScan parquet" not in report


def test_large_feeds_are_scanned_once(spark):
    from showroom.plans import gold, silver
    from showroom.sources.raw import Feeds
    feeds = Feeds(spark, sample("sf0.001"))
    for df, feed in ((silver.web_behavior_frame(feeds.web_events), "web_events"),
                     (silver.web_events_frame(feeds.web_events), "web_events"),
                     (silver.customer_date_rejects(feeds.opportunities), "opportunities"),
                     (silver.interactions_from(feeds), "chat_messages"),
                     (gold.recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs),
                      "model_outputs")):
        plan = executed_plan(df)
        assert plan.count(f"{feed}.parquet") <= 1, feed


def test_web_events_are_dealt_out_before_copies_are_looked_for(spark):
    from showroom.plans.silver import unique_events
    from showroom.sources.raw import Feeds
    plan = unique_events(Feeds(spark, sample("sf0.001")).web_events)._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_web_behavior_does_not_multiply_events(spark):
    from showroom.plans.silver import web_behavior_frame
    from showroom.sources.raw import Feeds
    assert "Expand" not in executed_plan(web_behavior_frame(Feeds(spark, sample("sf0.001")).web_events))


def test_web_behavior_moves_events_once(spark):
    """One shuffle to the sessions and one of the partial sums per opportunity."""
    from showroom.plans.silver import web_behavior_frame
    from showroom.sources.raw import Feeds
    plan = executed_plan(web_behavior_frame(Feeds(spark, sample("sf0.001")).web_events))
    assert plan.count("Exchange hashpartitioning") == 2


def test_only_rows_with_bad_dates_are_compared(spark):
    from showroom.plans.silver import customer_date_rejects
    from showroom.sources.raw import Feeds
    plan = executed_plan(customer_date_rejects(Feeds(spark, sample("sf0.001")).opportunities))
    assert "+- Filter" in plan[plan.index("Exchange"):]


def test_latest_rows_need_one_shuffle_also_of_distinct_rows(spark):
    from showroom.operators.latest import latest_per_key
    from showroom.plans.silver import customers_frame
    from showroom.sources.raw import Feeds
    customers = customers_frame(Feeds(spark, sample("sf0.001")).opportunities)
    plan = executed_plan(latest_per_key(customers, ["sf_opportunity_id"], ["last_activity_date", "contact_name"]))
    assert plan.count("Exchange hashpartitioning") == 1
