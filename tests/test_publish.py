"""Publication guarantees: checks run before the switch, failures keep the
previous version, upserts and rebuilds are repeatable."""

import pytest

from showroom.operators import quality
from showroom.operators.quality import primary_key_check
from showroom.plans import build, gold, monitoring, silver
from showroom.sources import tables
from showroom.sources.tables import CheckFailed, TableStore
from tests.conftest import sample
from tests.tables import frame, make_root


def test_failed_check_keeps_previous_version(spark):
    store = TableStore(spark, database="publish_test")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.publish(good, "t", checks=[primary_key_check(["k"], "t")])
    bad = spark.createDataFrame([(1, "a"), (1, "c")], "k int, v string")
    with pytest.raises(CheckFailed):
        store.publish(bad, "t", checks=[primary_key_check(["k"], "t")])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_silver_customers_rejects_dates_and_stops_on_conflicting_ids(spark):
    def opp(i, created, name="n"):
        return dict(sf_opportunity_id=f"o{i}", customer_id="c", sales_rep_id="r", stage="lead",
                    created_date=created, contact_name=name, age=30)
    store = TableStore(spark, database="customers_test")
    root = make_root(spark, {"opportunities": [opp(1, "2026-02-30"), opp(2, ""), opp(3, "2026-01-05"),
                                               opp(3, "2026-01-05")]})
    customers = {r.sf_opportunity_id: r for r in silver.silver_customers(spark, root, store=store).collect()}
    assert len(customers) == 3 and customers["o1"].created_date is None and customers["o2"].created_date is None
    rejects = [tuple(r) for r in store.read("sv_customer_date_rejects").collect()]
    assert rejects == [("o1", "created_date", "2026-02-30")]
    conflict = make_root(spark, {"opportunities": [opp(1, "2026-01-01", "x"), opp(1, "2026-01-01", "y")]})
    with pytest.raises(CheckFailed):
        silver.silver_customers(spark, conflict, store=store)
    assert store.read("sv_customers").count() == 3


def test_lakehouse_build_builds_profiles_once_and_checks_keys_only(spark, monkeypatch):
    profiled, checked = [], {}
    profiles, violations = gold.customer_profiles, quality.reference_violations

    def build_profiles(opportunities):
        profiled.append(1)
        return profiles(opportunities)

    def violating(child, column, parent, parent_column, table, row_key):
        checked[table] = child.columns
        return violations(child, column, parent, parent_column, table, row_key)

    monkeypatch.setattr(gold, "customer_profiles", build_profiles)
    monkeypatch.setattr(quality, "reference_violations", violating)
    build.lakehouse_build(spark, sample("sf0.001"), store=TableStore(spark, database="build_once_test"))
    assert len(profiled) == 1
    assert checked == {"sv_interactions": ["interaction_id", "sf_opportunity_id"],
                       "sv_web_browsing_behavior": ["sf_opportunity_id"]}


def test_date_rejects_of_copies_conflicts_and_missing_values(spark):
    """Copies are reported once, rows that differ elsewhere each; missing ids are kept."""
    rows = [dict(sf_opportunity_id=i, created_date=d, close_date=c, contact_name=n) for i, d, c, n in [
        ("a", "2026-02-30", "soon", "x"), ("a", "2026-02-30", "soon", "x"), ("a", "2026-02-30", None, "y"),
        (None, "soon", "", "x"), ("b", None, "", "x"), ("c", "2026-01-05", "2026-01-06", None)]]
    found = silver.customer_date_rejects(frame(spark, "opportunities", rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", "created_date", "2026-02-30"), ("a", "created_date", "2026-02-30"), ("a", "close_date", "soon"),
        (None, "created_date", "soon")], key=str)


def test_lakehouse_build_is_repeatable(spark):
    store = TableStore(spark, database="build_test")
    first = dict(build.lakehouse_build(spark, sample("sf0.001"), store=store).collect())
    second = dict(build.lakehouse_build(spark, sample("sf0.001"), store=store).collect())
    assert first == second
    assert first["bz_web_events"] == spark.read.parquet(f"{sample('sf0.001')}/web_events.parquet").count()
    for table in ("sv_customers", "gd_customer_insights", "gd_recommendations", "gd_store_daily_activity"):
        assert first[table] > 0
    notes = {c.name: c.description for c in spark.catalog.listColumns("build_test.sv_stores")}
    assert notes["store_id"] == "store (primary key)" and all(notes.values())
    insights = store.read("gd_customer_insights").drop("processed_at")
    assert insights.count() == insights.select("customer_id").distinct().count()


def test_append_writes_only_new_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 3)
    store = TableStore(spark, database="append_test")
    rows = lambda *numbers: spark.createDataFrame([(n, "x") for n in numbers], "n long, v string")
    held = []
    for n in range(5):
        store.append(rows(n), "log", comment="numbers")
        assert sorted(r.n for r in store.read("log").collect()) == list(range(n + 1))
        assert set(held) <= set(store.folders("log")) or len(store.folders("log")) == 1
        held = store.folders("log")
        store.append(rows(), "log")
        assert store.folders("log") == held
    assert len(held) == 2  # the fourth append put all rows together


def test_evaluations_sent_again_add_nothing(spark):
    store = TableStore(spark, database="evaluation_test")
    first = monitoring.latest_evaluation(spark, sample("sf0.001"), store=store).count()
    held = store.folders("human_evaluation_log")
    assert monitoring.latest_evaluation(spark, sample("sf0.001"), store=store).count() == first > 0
    assert store.folders("human_evaluation_log") == held
