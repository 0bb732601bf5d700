"""Analysis questions asked of the sales, stock and recommendation tables.

Each job answers one recurring business question in a fixed shape so that it
can be scheduled, compared over time and checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import customer_budget, iso_local_timestamp, maker_of, month_start, non_blank, pct, utc_date
from showroom.operators.ranking import numbered
from showroom.plans.gold import customer_profiles, recommendations_frame, store_daily_activity_frame
from showroom.plans.reports import sales_before
from showroom.plans.silver import customers_frame, interactions_from, unique_events
from showroom.session import materialize
from showroom.sources.raw import Feeds

def _won():
    return F.col("outcome") == "won"


def _won_count():
    return F.count_if(_won())


def _won_revenue():
    return F.coalesce(F.sum(F.when(_won(), F.col("sale_price"))), F.lit(0)).cast("bigint")


def _ranked_top(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each partition keeps its
    best k), so only k rows per partition reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def this_month(sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows from the first day of the month holding the day before as_of, up to as_of."""
    start = month_start(F.date_sub(F.lit(as_of), 1))
    return sales.filter((F.col("sale_date") >= start) & (F.col("sale_date") < F.lit(as_of)))


# ---------------------------------------------------------------- sales questions

def avg_won_price_by_category(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Deals, wins and mean won price per vehicle category."""
    sales = sales_before(Feeds(spark, root).sales_results, as_of)
    return sales.groupBy("vehicle_category").agg(
        F.count(F.lit(1)).alias("deals"), _won_count().alias("won"),
        F.avg(F.when(_won(), F.col("sale_price"))).cast("double").alias("avg_won_price"))


def top_reps_best_category(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """The three reps with most wins this month and each one's strongest category."""
    window = this_month(Feeds(spark, root).sales_results, as_of)
    reps = window.groupBy("sales_rep_id").agg(
        _won_count().alias("wins"), _won_revenue().alias("revenue"),
        F.max("sales_rep_name").alias("rep_name"))
    top = _ranked_top(reps, [F.col("wins").desc(), F.col("revenue").desc(), F.col("sales_rep_id")], 3)
    per_cat = (window.filter(_won()).join(top.select("sales_rep_id"), "sales_rep_id", "left_semi")
               .groupBy("sales_rep_id", "vehicle_category").agg(F.count(F.lit(1)).alias("n")))
    best = per_cat.groupBy("sales_rep_id").agg(
        F.min_by(F.struct(F.col("vehicle_category"), F.col("n")),
                 F.struct((-F.col("n")).alias("m"), F.col("vehicle_category"))).alias("b"))
    out = top.join(best, "sales_rep_id", "left")
    return out.select("rank", "sales_rep_id", "rep_name", F.col("wins").cast("bigint").alias("wins"),
                      "revenue", F.col("b.vehicle_category").alias("best_category"),
                      F.coalesce(F.col("b.n"), F.lit(0)).cast("bigint").alias("best_category_wins"))


def lost_deal_mix(spark: SparkSession, root: str, reason: str = "bought_elsewhere",
                  as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Category and price-band mix (1,000,000-yen bands of the model's mean stock
    price) of deals lost for one reason."""
    feeds = Feeds(spark, root)
    lost = sales_before(feeds.sales_results, as_of).filter(
        (F.col("outcome") == "lost") & (F.col("loss_reason") == F.lit(reason)))
    band = (feeds.vehicle_inventory.filter(F.col("price").isNotNull()).groupBy("vehicle_key")
            .agg((F.floor(F.avg("price") / F.lit(1_000_000)) * F.lit(1_000_000)).cast("bigint").alias("price_band")))
    mix = lost.join(band, "vehicle_key", "left").groupBy("vehicle_category", "price_band").agg(
        F.count(F.lit(1)).alias("deals"))
    return mix.select("vehicle_category", "price_band", "deals",
                      pct(F.col("deals"), F.sum("deals").over(Window.partitionBy()), 1).alias("share_pct"))


def region_store_win_rate(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Per region: overall win rate and the mean of its stores' win rates."""
    sales = sales_before(Feeds(spark, root).sales_results, as_of)
    stores = sales.groupBy("region", "store_name").agg(F.count(F.lit(1)).alias("deals"), _won_count().alias("won"))
    store_rate = F.col("won").cast("decimal(20,0)") * 100 / F.col("deals").cast("decimal(20,0)")
    agg = stores.groupBy("region").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("deals").alias("deals"), F.sum("won").alias("won"),
        F.avg(store_rate).alias("_mean"))
    return agg.select("region", F.col("stores").cast("bigint"), F.col("deals").cast("bigint"),
                      F.col("won").cast("bigint"), pct("won", "deals", 1).alias("overall_win_rate"),
                      F.round("_mean", 1).cast("double").alias("mean_store_win_rate"))


def store_revenue_rank(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Stores ranked by won revenue this month (ties share a rank)."""
    window = this_month(Feeds(spark, root).sales_results, as_of)
    stores = window.groupBy("store_name", "region").agg(
        _won_revenue().alias("revenue"), _won_count().alias("won"), F.count(F.lit(1)).alias("deals"))
    return stores.select("store_name", "region", "revenue", F.col("won").cast("bigint"),
                         F.col("deals").cast("bigint"),
                         F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"))


def _funnel(feeds: Feeds) -> DataFrame:
    return store_daily_activity_frame(feeds.sales_results, feeds.stores)


def region_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Inquiry-to-contract conversion per region from the store funnel, best region marked."""
    funnel = _funnel(Feeds(spark, root))
    regions = funnel.groupBy("region").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                             ("inquiries", "test_drives", "quotes_sent", "contracts")])
    regions = regions.withColumn("conversion_pct", pct("contracts", "inquiries", 2))
    best = F.max("conversion_pct").over(Window.partitionBy())
    return regions.withColumn("is_best", F.col("conversion_pct") == best)


def low_quote_conversion_stores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k stores with the lowest test-drive-to-quote conversion."""
    funnel = _funnel(Feeds(spark, root))
    stores = funnel.groupBy("region", "store_name").agg(
        F.sum("test_drives").cast("bigint").alias("test_drives"),
        F.sum("quotes_sent").cast("bigint").alias("quotes_sent"))
    stores = stores.filter(F.col("test_drives") != 0).withColumn(
        "conversion_pct", pct("quotes_sent", "test_drives", 2))
    top = _ranked_top(stores, [F.col("conversion_pct"), F.col("store_name")], k)
    return top.select("rank", "region", "store_name", "test_drives", "quotes_sent", "conversion_pct")


def category_monthly_trend(spark: SparkSession, root: str, category: str = "SUV",
                           as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Monthly deals, wins and revenue of one category, with the change in wins."""
    sales = sales_before(Feeds(spark, root).sales_results, as_of).filter(
        F.col("vehicle_category") == F.lit(category))
    months = sales.groupBy(month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"), _won_count().alias("won"), _won_revenue().alias("revenue"))
    prev = months.select(F.add_months("month", 1).alias("month"), F.col("won").alias("_prev"))
    first = months.select(F.min("month")).scalar()
    out = months.join(prev, "month", "left")
    prev_won = F.when(F.col("month") == first, F.lit(None)).otherwise(
        F.coalesce("_prev", F.lit(0))).cast("bigint")
    return out.select("month", F.col("deals").cast("bigint"), F.col("won").cast("bigint"), "revenue",
                      prev_won.alias("prev_won")).withColumn(
        "won_change_pct", pct(F.col("won") - F.col("prev_won"), F.col("prev_won"), 1))


def rep_period_rollup(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF,
                      monthly_target: int = 10_000_000) -> DataFrame:
    """Deals, wins, revenue and target attainment per rep by month, quarter, year and overall."""
    sales = sales_before(Feeds(spark, root).sales_results, as_of)
    monthly = sales.groupBy("sales_rep_id", F.year("sale_date").alias("year"),
                            F.quarter("sale_date").alias("quarter"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"), _won_count().alias("won"), _won_revenue().alias("revenue"))
    rolled = monthly.rollup("sales_rep_id", "year", "quarter", "month").agg(
        F.sum("deals").cast("bigint").alias("deals"), F.sum("won").cast("bigint").alias("won"),
        F.sum("revenue").cast("bigint").alias("revenue"), F.count(F.lit(1)).alias("_months"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").when(F.col("_g") == 7, "all"))
    target = (F.col("_months") * F.lit(monthly_target)).cast("bigint")
    return rolled.filter(F.col("_g") < 15).select(
        "sales_rep_id", level.alias("level"), F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.col("month").cast("int"), "deals", "won", "revenue", target.alias("target"),
        pct(F.col("revenue"), target, 1).alias("attainment_pct"))


def top_stores_with_total(spark: SparkSession, root: str) -> DataFrame:
    """The twelve stores with most won revenue, and how many stores there are."""
    sales = Feeds(spark, root).sales_results
    stores = sales.groupBy("store_name").agg(_won_revenue().alias("revenue"))
    total = stores.select(F.count(F.lit(1))).scalar()
    top = stores.orderBy(F.col("revenue").desc(), F.col("store_name")).limit(12)
    return top.select("store_name", "revenue", total.alias("total_stores"), (total > 12).alias("truncated"))


# ---------------------------------------------------------------- stock questions

def stock_count_under_price(spark: SparkSession, root: str, max_price: int = 2_000_000) -> DataFrame:
    """Units and distinct models of each body type priced at or under max_price."""
    inv = Feeds(spark, root).vehicle_inventory
    fits = F.col("price").isNotNull() & (F.col("price") <= F.lit(max_price))
    return inv.groupBy("body_type").agg(
        F.count_if(fits).alias("units"),
        F.countDistinct(F.when(fits, F.col("vehicle_key"))).alias("models"))


def vehicle_filter(spark: SparkSession, root: str, body_type: str | None = None,
                   min_price: int | None = None, max_price: int | None = None) -> DataFrame:
    """Stock units by optional body type and price bounds (empty or 0 = no bound)."""
    inv = Feeds(spark, root).vehicle_inventory
    if body_type:
        inv = inv.filter(F.col("body_type") == F.lit(body_type))
    if min_price:
        inv = inv.filter(F.col("price") >= F.lit(min_price))
    if max_price:
        inv = inv.filter(F.col("price") <= F.lit(max_price))
    return inv.select("vehicle_id", "vehicle_key", "vehicle_name", "body_type", "price", "fuel_type")


def body_type_stock_for_customer(spark: SparkSession, root: str,
                                 sf_opportunity_id: str = "OPP-00-0000001",
                                 body_type: str = "SUV") -> DataFrame:
    """Units of one body type that fit one customer's budget, dearest first."""
    feeds = Feeds(spark, root)
    budget = (customers_frame(feeds.opportunities)
              .filter(F.col("sf_opportunity_id") == F.lit(sf_opportunity_id))
              .select(F.max(customer_budget())).scalar())
    # The customer's budget is a scalar subquery: the units are filtered, not joined.
    fit = feeds.vehicle_inventory.filter(
        (F.col("body_type") == F.lit(body_type)) & F.col("price").isNotNull()
        & (budget > 0) & (F.col("price") <= budget))
    return numbered(fit, [F.col("price").desc(), "vehicle_id"], name="before").select(
        (F.col("before") + 1).cast("int").alias("rank"), "vehicle_id", "vehicle_key", "vehicle_name", "price")


# ---------------------------------------------------------------- customer questions

def deals_without_followup(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Open deals last active in the previous month with no later contact on any channel."""
    feeds = Feeds(spark, root)
    month = month_start(F.lit(as_of))
    deals = customers_frame(feeds.opportunities).filter(
        ~F.col("stage").isin("won", "lost") & F.col("stage").isNotNull()
        & (F.col("last_activity_date") >= F.add_months(month, -1)) & (F.col("last_activity_date") < month))
    later = interactions_from(feeds).filter(F.col("interaction_date").isNotNull()).select(
        "sf_opportunity_id", F.col("interaction_date").alias("_d"))
    quiet = deals.join(later, (deals.sf_opportunity_id == later.sf_opportunity_id)
                       & (later._d > deals.last_activity_date), "left_anti")
    return quiet.select("sf_opportunity_id", "customer_id", "contact_name", "sales_rep_email",
                        "last_activity_date",
                        F.datediff(F.lit(as_of), F.col("last_activity_date")).cast("int").alias("days_since"))


def recommended_vehicle_viewed(spark: SparkSession, root: str) -> DataFrame:
    """Open customers whose recommended model is one they viewed on the website."""
    feeds = Feeds(spark, root)
    profiles = materialize(customer_profiles(feeds.opportunities))
    open_customers = profiles.filter(~F.col("stage").isin("won", "lost") | F.col("stage").isNull()).select(
        "customer_id")
    recs = (recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs, profiles)
            .join(open_customers, "customer_id", "left_semi")
            .groupBy("customer_id", "vehicle_key").agg(F.min("rank").alias("best_rank")))
    # Views are counted per (opportunity, model) before meeting the customer
    # map, so a hot opportunity reaches the join as a few rows, not its events.
    views = (unique_events(feeds.web_events.filter(
        (F.col("event_type") == "view") & F.col("sf_opportunity_id").isNotNull()))
             .groupBy("sf_opportunity_id", "vehicle_key").agg(F.count(F.lit(1)).alias("n")))
    opp_customer = customers_frame(feeds.opportunities).select("sf_opportunity_id", "customer_id").distinct()
    per_customer = views.join(opp_customer, "sf_opportunity_id").groupBy("customer_id", "vehicle_key").agg(
        F.sum("n").cast("bigint").alias("views"))
    return recs.join(per_customer, ["customer_id", "vehicle_key"]).select(
        "customer_id", "vehicle_key", F.col("best_rank").cast("int"), "views")


def top_makes(spark: SparkSession, root: str) -> DataFrame:
    """The five makers recommended most often across all customers."""
    feeds = Feeds(spark, root)
    recs = recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs)
    makers = recs.groupBy(maker_of("vehicle_name").alias("maker")).agg(
        F.count(F.lit(1)).alias("recommendations"))
    top = _ranked_top(makers, [F.col("recommendations").desc(), F.col("maker")], 5)
    return top.select("rank", "maker", "recommendations")




# ---------------------------------------------------------------- funnels

def lead_source_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per lead source: deals, open, won and lost deals, and the win rate over
    closed deals (won / (won + lost)), to compare acquisition channels."""
    deals = customers_frame(Feeds(spark, root).opportunities)
    closed = F.col("stage").isin("won", "lost")
    agg = deals.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(~closed | F.col("stage").isNull()).alias("open"),
        F.count_if(F.col("stage") == "won").alias("won"), F.count_if(F.col("stage") == "lost").alias("lost"))
    return agg.withColumn("win_rate", pct("won", F.col("won") + F.col("lost"), 1))


def model_web_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle model on the website: views, clicks and favourites (events
    once per id), distinct known visitors, and view-to-click and
    click-to-favourite rates."""
    ev = unique_events(Feeds(spark, root).web_events.filter(F.col("vehicle_key") != ""))
    agg = ev.groupBy("vehicle_key").agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "favorite").alias("favorites"),
        F.countDistinct("sf_opportunity_id").alias("visitors"))
    return agg.select("vehicle_key", "views", "clicks", "favorites", "visitors",
                      pct("clicks", "views", 1).alias("view_to_click_pct"),
                      pct("favorites", "clicks", 1).alias("click_to_favorite_pct"))


CHANNELS = ("web", "chat", "call", "visit")  # in this order on equal days


def channel_path_conversion(spark: SparkSession, root: str) -> DataFrame:
    """In which order deals first used each channel ("web > visit"), and how often each
    order ends in a won deal.  Contacts after a closed deal's close date don't count."""
    feeds = Feeds(spark, root)
    deals = customers_frame(feeds.opportunities).select("sf_opportunity_id", "stage", F.when(
        F.col("stage").isin("won", "lost"), F.col("close_date")).alias("closed"))
    web = feeds.web_events.select("sf_opportunity_id", F.lit("web").alias("channel"), utc_date(iso_local_timestamp("event_timestamp")).alias("day"))
    contacts = web.union(interactions_from(feeds).select("sf_opportunity_id", "interaction_type", "interaction_date"))
    first = contacts.groupBy("sf_opportunity_id", "channel").agg(F.min("day").alias("day")).filter("day IS NOT NULL")
    used = deals.join(first, "sf_opportunity_id").filter(F.col("closed").isNull() | (F.col("day") <= F.col("closed")))
    place = F.array_position(F.array(*map(F.lit, CHANNELS)), F.col("channel"))
    steps = F.array_sort(F.collect_list(F.struct("day", place.alias("place"), "channel")))
    paths = used.groupBy("sf_opportunity_id").agg(F.array_join(F.transform(steps, lambda s: s["channel"]), " > ").alias("path"))
    won, lost = (F.count_if(F.col("stage") == s) for s in ("won", "lost"))
    return deals.join(paths, "sf_opportunity_id", "left").groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(
        F.count("*").alias("deals"), won.alias("won"), lost.alias("lost")).withColumn("win_rate", pct("won", F.col("won") + F.col("lost")))


def stale_stock_report(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Units in stock whose model had no website view and no sale in the 90 days
    before ``as_of``, with their days in stock."""
    feeds = Feeds(spark, root)
    since = as_of - _dt.timedelta(days=90)
    stock = feeds.stock_arrivals.filter(
        (F.col("arrived_date").isNull() | (F.col("arrived_date") <= F.lit(as_of)))
        & (F.col("left_date").isNull() | (F.col("left_date") > F.lit(as_of))))
    viewed = feeds.web_events.filter(F.col("event_type") == "view").select(
        "vehicle_key", utc_date(iso_local_timestamp("event_timestamp")).alias("day"))
    sold = feeds.sales_results.filter(F.col("outcome") == "won").select("vehicle_key", F.col("sale_date").alias("day"))
    active = viewed.union(sold).filter((F.col("day") >= F.lit(since)) & (F.col("day") < F.lit(as_of))).select("vehicle_key").distinct()
    return stock.join(active, "vehicle_key", "left_anti").select(
        "vehicle_id", "vehicle_key", "vehicle_name", "store_name", "arrived_date",
        F.datediff(F.lit(as_of), "arrived_date").alias("days_in_stock"))


def recommendation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations that a rep can't offer: no unit of the model is in stock, or
    even the cheapest one is above the customer's known budget."""
    feeds = Feeds(spark, root)
    profiles = materialize(customer_profiles(feeds.opportunities))
    recs = recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs, profiles)
    stock = feeds.vehicle_inventory.filter(non_blank("vehicle_key")).groupBy("vehicle_key").agg(
        F.min("price").alias("cheapest_price"), F.lit(True).alias("in_stock"))
    issue = F.when(F.col("in_stock").isNull(), "not_in_stock").when(
        (F.col("budget") > 0) & (F.col("cheapest_price") > F.col("budget")), "over_budget")
    return recs.select("customer_id", "rank", "vehicle_key").join(
        profiles.select("customer_id", customer_budget().alias("budget")), "customer_id").join(
        stock, "vehicle_key", "left").select("customer_id", "rank", "vehicle_key", issue.alias("issue"), "budget",
                                             "cheapest_price").filter(F.col("issue").isNotNull())
