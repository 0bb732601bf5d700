"""What comes next: the models a customer is likely to look at, and each store's sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import iso_local_timestamp, month_start, non_blank
from showroom.plans.silver import opportunity_customers
from showroom.session import materialize
from showroom.sources.raw import Feeds

OFFERS = 3
# Customers that a pair of models counts as seen by independent ones, so that few
# shared customers prove little.
SHRINK = 30
MONTHS = 12


def next_models(seen: DataFrame, models: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The ``offers`` models (vehicle_key, distinct) of ``models`` that each customer of
    ``seen`` (customer_id, vehicle_key) hasn't seen and is most likely to look at.

    A model counts by how many customers saw it, and more if they are often those who
    also saw what this customer did.  Both are logarithms: independent models add
    nothing, so without any pattern the ranking is that of popularity.  A customer's
    models are scored where their row lies, so only what was seen is moved; every task
    holds one number for each pair of models."""
    baskets = materialize(seen.groupBy("customer_id").agg(F.sort_array(F.collect_set("vehicle_key")).alias("seen")))
    customers = baskets.count()
    each = baskets.select(F.explode("seen").alias("vehicle_key"), "seen")
    known = each.groupBy("vehicle_key").agg(F.count("*").alias("n"))
    both = each.select("vehicle_key", F.explode("seen").alias("model")).groupBy("vehicle_key", "model").agg(F.count("*").alias("both"))
    wanted = models.join(known, "vehicle_key", "left").select(F.col("vehicle_key").alias("model"), F.coalesce("n", F.lit(0)).alias("m"))
    by_chance = F.col("n") * F.col("m") / max(1, customers)
    # Each model that was seen beside every model on offer, in the order of ``catalogue``.
    catalogue = wanted.agg(F.array_sort(F.collect_list(F.struct("model", "m")))).scalar()
    pull = known.select("vehicle_key", "n", F.inline(catalogue)).join(both, ["vehicle_key", "model"], "left").groupBy("vehicle_key").agg(
        F.array_sort(F.collect_list(F.struct("model", F.log((F.coalesce("both", F.lit(0)) + SHRINK) / (by_chance + SHRINK)).alias("pull")))).alias("row"))
    pulls = pull.agg(F.map_from_entries(F.collect_list(F.struct("vehicle_key", F.col("row.pull"))))).scalar()
    nothing = F.transform("catalogue", lambda c: F.lit(0.0))
    total = F.aggregate("seen", nothing, lambda sums, key: F.zip_with(sums, F.col("pulls")[key], lambda a, b: a + b))
    scored = baskets.withColumns({"catalogue": catalogue, "pulls": pulls}).select("customer_id", "seen", F.zip_with(
        "catalogue", total, lambda c, pull: F.struct((-(pull / F.sqrt(F.size("seen")) + F.log(c["m"] + 1))).alias("order"), c["model"].alias("model"))).alias("models"))
    best = F.slice(F.array_sort(F.filter("models", lambda c: ~F.array_contains("seen", c["model"]))), 1, offers)
    # The outer form scores once; the other one would score again to leave out empty lists.
    return scored.select("customer_id", F.posexplode_outer(best)).filter("pos IS NOT NULL").select("customer_id", (F.col("pos") + 1).alias("rank"), F.col("col.model").alias("vehicle_key"))


def customer_views(feeds: Feeds) -> DataFrame:
    """customer_id, vehicle_key and time of views by known customers."""
    views = feeds.web_events.filter((F.col("event_type") == "view") & non_blank("vehicle_key")).select(
        "sf_opportunity_id", "vehicle_key", iso_local_timestamp("event_timestamp").alias("at"))
    return views.join(opportunity_customers(feeds.opportunities), "sf_opportunity_id").select("customer_id", "vehicle_key", "at")


def next_vehicle_ranking(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """The three stock models each customer is most likely to look at next, learned from
    what all customers viewed before ``as_of``."""
    feeds = Feeds(spark, root)
    start = F.lit(_dt.datetime.combine(as_of, _dt.time(), _dt.timezone.utc))
    return next_models(customer_views(feeds).filter(F.col("at") < start), feeds.vehicle_inventory.select("vehicle_key").distinct())


def store_sales_forecast(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF, ahead: int = 3) -> DataFrame:
    """Expected wins and revenue of each store in the ``ahead`` months after ``as_of``'s.

    A store's monthly mean of the last twelve whole months, carried forward by the growth
    of all stores together over the year before.  A store's mean covers the months since
    its first deal, and without two years of deals no growth is assumed."""
    sales = Feeds(spark, root).sales_results.filter(F.col("sale_date") < F.lit(as_of))
    this_month = F.trunc(F.lit(as_of), "month")
    age = F.months_between(this_month, month_start("sale_date")).cast("int")  # 1: last month
    won = lambda value, low, high: F.coalesce(F.sum(F.when((F.col("outcome") == "won") & age.between(low, high), value)), F.lit(0))
    price, one = F.col("sale_price"), F.lit(1)
    stores = sales.groupBy("store_name").agg(
        won(one, 1, MONTHS).alias("wins"), won(price, 1, MONTHS).alias("revenue"), won(one, MONTHS + 1, 2 * MONTHS).alias("wins_before"),
        won(price, MONTHS + 1, 2 * MONTHS).alias("revenue_before"), F.max(age).alias("oldest"))
    total = stores.agg(*(F.sum(c).alias(c) for c in ("wins", "revenue", "wins_before", "revenue_before")), F.max("oldest").alias("oldest")).first()
    months = F.greatest(F.lit(1), F.least(F.lit(MONTHS), F.col("oldest")))

    def expected(name: str):
        whole = total["oldest"] is not None and total["oldest"] >= 2 * MONTHS and total[f"{name}_before"]
        growth = min(2.0, max(0.5, total[name] / total[f"{name}_before"])) if whole else 1.0
        # The mean stands for the middle of its months.
        return F.col(name) / months * F.pow(F.lit(growth), ((months + 1) / 2 + F.col("step")) / MONTHS)

    return stores.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead)))).select(
        "store_name", F.add_months(this_month, F.col("step")).alias("month"), expected("wins").alias("wins"), expected("revenue").alias("revenue"))
