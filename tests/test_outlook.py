"""Forecasts against plain ones, on the sample and on made-up patterns."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from showroom.plans import outlook
from showroom.sources.raw import Feeds
from tests.conftest import sample
from tests.tables import make_root

AS_OF = dt.date(2025, 12, 20)


def test_forecast_beats_the_monthly_mean(spark):
    sales = [r for r in Feeds(spark, sample("sf0.1")).sales_results.select("store_name", "sale_date", "outcome", "sale_price").collect()]
    months_ago = lambda day: (AS_OF.year - day.year) * 12 + AS_OF.month - day.month
    mean, actual = Counter(), Counter()
    for r in sales:
        if r.outcome == "won":
            if r.sale_date < AS_OF and 1 <= months_ago(r.sale_date) <= 12:
                mean[r.store_name] += 1 / 12
            actual[r.store_name, r.sale_date.replace(day=1)] += 1
    rows = outlook.store_sales_forecast(spark, sample("sf0.1"), AS_OF).collect()
    assert {r.month for r in rows} == {dt.date(2026, m, 1) for m in (1, 2, 3)}
    assert {r.store_name for r in rows} == {r.store_name for r in sales if r.sale_date < AS_OF} and len(rows) == 3 * len({r.store_name for r in rows})
    error = lambda guess: sum((guess(r) - actual[r.store_name, r.month]) ** 2 for r in rows)
    assert error(lambda r: r.wins) < error(lambda r: mean[r.store_name])


def test_forecast_of_few_sales(spark):
    sale = lambda store, day, outcome="won": dict(store_name=store, sale_date=day, outcome=outcome, sale_price=100)
    root = make_root(spark, {"sales_results": [sale("new", dt.date(2025, 11, 5)), sale("new", dt.date(2025, 12, 19)), sale("none", dt.date(2025, 1, 1), "lost"),
                                               sale("later", AS_OF)]})
    assert {(r.store_name, r.wins, r.revenue) for r in outlook.store_sales_forecast(spark, root, AS_OF).collect()} == {("new", 1, 100), ("none", 0, 0)}
    assert outlook.store_sales_forecast(spark, make_root(spark, {}), AS_OF).count() == 0


def test_groups_of_customers_get_their_own_models(spark):
    draw = random.Random(2)
    seen, group = set(), {}
    for c in range(600):
        group[f"c{c}"] = draw.randrange(4)
        seen |= {(f"c{c}", f"m{group[f'c{c}']}-{draw.randrange(12)}") for _ in range(6)} | {(f"c{c}", f"m{draw.randrange(4)}-{draw.randrange(12)}")}
    models = spark.createDataFrame([(f"m{g}-{i}",) for g in range(4) for i in range(12)] + [("unseen",)], "vehicle_key string")
    ranked = defaultdict(list)
    for r in outlook.next_models(spark.createDataFrame(sorted(seen), "customer_id string, vehicle_key string"), models).orderBy("rank").collect():
        ranked[r.customer_id].append(r.vehicle_key)
    assert ranked.keys() == group.keys() and all(len(set(v)) == 3 for v in ranked.values())
    assert not any((c, m) in seen for c, found in ranked.items() for m in found)
    assert sum(m.startswith(f"m{group[c]}-") for c, found in ranked.items() for m in found) > 0.9 * 3 * len(ranked)


def test_customers_get_stock_models_they_have_not_viewed(spark):
    feeds, day = Feeds(spark, sample("sf0.01")), dt.datetime.combine(AS_OF, dt.time())
    models = {r.vehicle_key for r in feeds.vehicle_inventory.collect()}
    left = defaultdict(lambda: set(models))
    for r in outlook.customer_views(feeds).withColumn("at", F.date_format("at", "yyyy-MM-dd")).filter(F.col("at") < str(day.date())).collect():
        left[r.customer_id].discard(r.vehicle_key)
    ranked = defaultdict(dict)
    for r in outlook.next_vehicle_ranking(spark, sample("sf0.01"), AS_OF).collect():
        ranked[r.customer_id][r.rank] = r.vehicle_key
    for customer, open_models in left.items():
        found = ranked.pop(customer, {})
        assert sorted(found) == list(range(1, min(3, len(open_models)) + 1)) and set(found.values()) <= open_models
    assert not ranked


def test_scores_stay_with_their_customer(spark):
    seen = spark.createDataFrame([("c1", "a"), ("c1", "b"), ("c1", "b"), ("c2", "a")], "customer_id string, vehicle_key string")
    ranked = outlook.next_models(seen, spark.createDataFrame([("a",), ("b",), ("c",)], "vehicle_key string"))
    assert {tuple(r) for r in ranked.collect()} == {("c1", 1, "c"), ("c2", 1, "b"), ("c2", 2, "c")}
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "customer_id" in line]
