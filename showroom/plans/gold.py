"""Gold layer: per-customer insights and recommendations, and the store funnel.

Insights and recommendations are computed for every customer in one plan
(profiles joined to parsed model answers and to ranked stock) and upserted;
nothing passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions.columns import customer_budget, first_given
from showroom.functions.jsontext import json_field, json_text_or_empty, lenient_list
from showroom.operators.latest import latest_per_key
from showroom.operators.stock import first_fits, rank_stock
from showroom.operators.quality import primary_key_check
from showroom.operators.upsert import replace_slices, upsert
from showroom.plans.assistant import latest_parsed, recommendation_items
from showroom.plans.silver import typed_opportunities
from showroom.sources.raw import Feeds
from showroom.session import materialize
from showroom.sources.tables import TableStore

INSIGHT_COLUMNS = (
    "customer_id", "contact_name", "sales_rep_name", "sales_rep_email", "source", "deep_needs",
    "purchase_signals", "decision_key", "purchase_urgency", "urgency_reason",
    "channel_insight_visit", "channel_insight_line", "channel_insight_cc", "channel_insight_web",
    "key_quotes", "summary")

RECOMMENDATION_COLUMNS = (
    "customer_id", "rank", "source", "vehicle_id", "vehicle_key", "vehicle_name", "match_score",
    "is_fallback", "image_path", "recommendation_reason", "talk_script", "key_selling_points")

TOP_K = 3


def customer_profiles(opportunities: DataFrame) -> DataFrame:
    """One profile per customer: the deal with the latest created_date (null oldest),
    ties to the largest sf_opportunity_id.  Identical repeated rows collapse in
    the same aggregation, so no separate de-duplication pass is needed."""
    return latest_per_key(typed_opportunities(opportunities), ["customer_id"],
                          ["created_date", "sf_opportunity_id"])


def _man(yen: Column) -> Column:
    """Yen as whole units of 10,000 (man-yen), rounded down."""
    return F.floor(F.coalesce(yen, F.lit(0)) / F.lit(10000)).cast("bigint")


# ---------------------------------------------------------------- insights

def insights_frame(opportunities: DataFrame, model_outputs: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Per customer: the latest parseable model insight, else what the profile itself says.

    Profile rows state recorded facts only.  Lists leave out what isn't recorded, and
    nothing is put into the customer's mouth: without a model insight there are no quotes.
    ``profiles`` are those of ``opportunities`` when the caller has them already.
    """
    if profiles is None:
        profiles = customer_profiles(opportunities)
    model = latest_parsed(model_outputs, "insight").select("customer_id", "payload")
    p = F.col("payload")
    from_model = F.col("payload").isNotNull()
    budget = F.format_string("%d man-yen to spend", _man(F.col("budget")))

    def fact(pattern: str, column: str) -> Column:
        return F.when(first_given(column).isNotNull(), F.format_string(pattern, F.col(column).cast("string")))

    def pick(model_value: Column, template_value: Column) -> Column:
        return F.when(from_model, model_value).otherwise(template_value)

    unread = F.lit("")  # no one has read this channel's contacts yet
    joined = profiles.join(model, "customer_id", "left")
    return joined.select(
        "customer_id", "contact_name", "sales_rep_name", "sales_rep_email",
        F.when(from_model, F.lit("model")).otherwise(F.lit("template")).alias("source"),
        pick(lenient_list(p, "deep_needs"), F.array_compact(F.array(
            fact("Asked for: %s", "preferences"), fact("Seats for a household of %s", "family_size"),
            fact("Replaces a car with %s km on the clock", "current_mileage")))).alias("deep_needs"),
        pick(lenient_list(p, "purchase_signals"), F.array_compact(F.array(
            budget, fact("Deal stage: %s", "stage"), fact("Came in through: %s", "lead_source")))).alias("purchase_signals"),
        pick(json_text_or_empty(p, "$.decision_key"), budget).alias("decision_key"),
        pick(F.coalesce(first_given(json_field(p, "$.purchase_urgency")), F.lit("medium")),
             F.lit("medium")).alias("purchase_urgency"),
        pick(json_text_or_empty(p, "$.urgency_reason"), F.coalesce(
            fact("Not assessed; last active on %s", "last_activity_date"), F.lit("Not assessed"))).alias("urgency_reason"),
        pick(json_text_or_empty(p, "$.channel_insights.visit"), F.coalesce(
            fact("Visit planned for %s", "visit_scheduled_date"), unread)).alias("channel_insight_visit"),
        pick(json_text_or_empty(p, "$.channel_insights.line"), unread).alias("channel_insight_line"),
        pick(json_text_or_empty(p, "$.channel_insights.callcenter"), unread).alias("channel_insight_cc"),
        pick(json_text_or_empty(p, "$.channel_insights.web"), unread).alias("channel_insight_web"),
        pick(lenient_list(p, "key_quotes"), F.array().cast("array<string>")).alias("key_quotes"),
        pick(json_text_or_empty(p, "$.summary"), F.concat_ws(
            ", ", first_given("occupation"), first_given("city"), budget)).alias("summary"))


def _run_stamp() -> Column:
    return F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")


def gold_customer_insights(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Upsert this run's insights into ``gd_customer_insights`` by customer_id."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    source = insights_frame(feeds.opportunities, feeds.model_outputs).withColumn("processed_at", _run_stamp())
    target = store.read("gd_customer_insights") if store.exists("gd_customer_insights") else None
    merged = upsert(target, source, ["customer_id"])
    # Target keys are unique, so a repeated key in the merged table means the
    # source repeated it: the check on the written version stops publication.
    published = store.publish(merged, "gd_customer_insights",
                              checks=[primary_key_check(["customer_id"], "gd_customer_insights")])
    return published.select(*INSIGHT_COLUMNS)


# ---------------------------------------------------------------- recommendations

def first_units_by_key(inventory: DataFrame) -> DataFrame:
    """``vehicle_key -> image_path`` of the unit with the lowest vehicle_id ('' when null)."""
    first = inventory.groupBy("vehicle_key").agg(F.min_by("image_path", "vehicle_id").alias("image_path"))
    return first.select("vehicle_key", F.coalesce("image_path", F.lit("")).alias("image_path"))


def template_recommendations(profiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Top three units per customer at or under the budget (price desc, vehicle_id asc);
    the three cheapest units, flagged ``is_fallback``, when nothing fits."""
    units = inventory.withColumn("price", F.coalesce(F.col("price"), F.lit(0)))
    ranked = rank_stock(units)
    customers = profiles.withColumn("_budget", customer_budget())
    fits = first_fits(customers, "_budget", ranked, TOP_K)
    fit_rows = fits.join(ranked, "pos").withColumn("is_fallback", F.lit(False))
    # Budgets nothing fits get the cheapest units, chosen by position, no pairs formed.
    no_fit = customers.select("_budget").distinct().join(fits.select("_budget").distinct(), "_budget",
                                                          "left_anti")
    cheapest = (no_fit.select("_budget", F.explode(F.sequence(F.lit(1), F.lit(TOP_K))).alias("cheap_pos"))
                .join(ranked, "cheap_pos").withColumn("rank", F.col("cheap_pos").cast("int"))
                .withColumn("is_fallback", F.lit(True)))
    cols = ["_budget", "rank", "is_fallback", "vehicle_id", "vehicle_key", "vehicle_name",
            "model_year", "mileage_km", "price", "fuel_type"]
    per_budget = fit_rows.select(*cols).unionByName(cheapest.select(*cols))
    recs = customers.join(per_budget, "_budget")
    room = _man(F.col("_budget") - F.col("price"))
    return recs.select(
        "customer_id", "rank", F.lit("template").alias("source"), "vehicle_id", "vehicle_key",
        "vehicle_name",
        F.greatest(F.lit(60), F.lit(90) - F.lit(7) * (F.col("rank") - 1)).cast("int").alias("match_score"),
        "is_fallback",
        F.when(F.col("is_fallback"), F.format_string("No unit fits the budget; this is number %d by lowest price", "rank"))
        .otherwise(F.format_string("Leaves %d man-yen of the budget for options and insurance", room))
        .alias("recommendation_reason"),
        F.concat_ws(" ", F.when(first_given("current_vehicle").isNotNull(), F.format_string(
            "What should your next car do better than the %s?", "current_vehicle")),
            F.format_string("We have a %s here that you can drive today.", "vehicle_name")).alias("talk_script"),
        F.array_compact(F.array(
            F.when(F.col("model_year").isNotNull(), F.format_string("built in %d", "model_year")),
            F.when(F.col("mileage_km").isNotNull(), F.format_string("%d km driven", "mileage_km")),
            F.col("fuel_type"))).alias("key_selling_points"))


def model_recommendations(profiles: DataFrame, model_outputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First three items of each profiled customer's latest parseable recommendation
    answer, and the customers that have such an answer (their set is replaced even
    when the answer lists no items).  Items that share a rank are numbered in list order."""
    latest = materialize(latest_parsed(model_outputs, "recommendation").join(
        profiles.select("customer_id"), "customer_id", "left_semi"))
    items = recommendation_items(latest, max_items=TOP_K)
    return items.select(
        "customer_id", F.when(F.col("ranks_repeat"), F.col("item_no")).otherwise(F.col("rank")).alias("rank"),
        F.lit("model").alias("source"), F.lit(None).cast("string").alias("vehicle_id"),
        "vehicle_key", "vehicle_name", "match_score", F.lit(False).alias("is_fallback"),
        "recommendation_reason", "talk_script", "key_selling_points"), latest.select("customer_id")


def recommendations_frame(opportunities: DataFrame, inventory: DataFrame,
                          model_outputs: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Template top three per customer, with a customer's model answer replacing
    its whole template set, plus each vehicle's image.

    The profiles feed several branches (budget lookup, join back, model
    override), so they are materialized once rather than re-derived per branch.
    """
    if profiles is None:
        profiles = materialize(customer_profiles(opportunities))
    template = template_recommendations(profiles, inventory)
    model, answered = model_recommendations(profiles, model_outputs)
    cols = [c for c in RECOMMENDATION_COLUMNS if c != "image_path"]
    combined = replace_slices(template.select(*cols), model.select(*cols), ["customer_id"], answered)
    with_image = combined.join(first_units_by_key(inventory), "vehicle_key", "left")
    return with_image.select(*[F.coalesce("image_path", F.lit("")).alias("image_path")
                               if c == "image_path" else F.col(c) for c in RECOMMENDATION_COLUMNS])


def gold_recommendations(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Upsert this run's recommendations into ``gd_recommendations`` by (customer_id, rank)."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    source = recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs)
    source = source.withColumn("generated_at", _run_stamp())
    target = store.read("gd_recommendations") if store.exists("gd_recommendations") else None
    merged = upsert(target, source, ["customer_id", "rank"])
    published = store.publish(merged, "gd_recommendations",
                              checks=[primary_key_check(["customer_id", "rank"], "gd_recommendations")])
    return published.select(*RECOMMENDATION_COLUMNS)


# ---------------------------------------------------------------- store funnel

def store_daily_activity_frame(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Funnel per (date, region, store, category): inquiries, estimated test drives
    (70%) and quotes (50%) rounded down, contracts and won revenue."""
    daily = sales.groupBy(F.col("sale_date").alias("activity_date"), "region", "store_name",
                          "vehicle_category").agg(
        F.count(F.lit(1)).alias("inquiries"),
        F.count_if(F.col("outcome") == "won").alias("contracts"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "won", F.col("sale_price"))), F.lit(0)).alias("revenue"))
    loc = stores.select("store_name", F.col("latitude").alias("store_lat"),
                        F.col("longitude").alias("store_lon"))
    out = daily.join(loc, "store_name", "left")
    inquiries = F.col("inquiries").cast("decimal(20,0)")
    return out.select(
        "activity_date", F.year("activity_date").alias("year"), "region", "store_name", "store_lat",
        "store_lon", "vehicle_category", "inquiries",
        F.floor(inquiries * F.expr("CAST(0.7 AS DECIMAL(2,1))")).cast("bigint").alias("test_drives"),
        F.floor(inquiries * F.expr("CAST(0.5 AS DECIMAL(2,1))")).cast("bigint").alias("quotes_sent"),
        "contracts", F.col("revenue").cast("bigint").alias("revenue"))


def gold_store_daily_activity(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``gd_store_daily_activity`` with the funnel over all sales."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    return store.publish(store_daily_activity_frame(feeds.sales_results, feeds.stores),
                         "gd_store_daily_activity")
