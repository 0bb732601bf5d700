"""Customer-facing views: 360 profile, search, a rep's own customers, interaction
timelines, stock candidates, recommendation display, model prompts, and the
jobs that replace or refresh recommendation and insight sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import first_given, iso_local_timestamp, non_blank, text_before, tier
from showroom.functions.sql import register_sql_functions
from showroom.functions.jsontext import json_text_or_empty, lenient_list
from showroom.operators.latest import latest_per_key
from showroom.operators.stock import first_fits, rank_stock
from showroom.operators.upsert import assert_unique_keys, replace_slices, upsert
from showroom.plans.assistant import (key_quotes_frame, latest_parsed, parsed_outputs,
                                      recommendation_items)
from showroom.plans.gold import customer_profiles, first_units_by_key
from showroom.plans.silver import customers_frame, interactions_from, web_behavior_frame
from showroom.sources.raw import Feeds
from showroom.session import materialize
from showroom.sources.tables import TableStore

CANDIDATES = 20


def _date_order(date: str = "interaction_date", key: str = "interaction_id") -> list[Column]:
    """Ascending dates with nulls last, then the key."""
    return [F.col(date).isNull(), F.col(date), F.col(key)]


# ---------------------------------------------------------------- 360 and lists

def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per opportunity: profile, ordered interactions, web summary."""
    feeds = Feeds(spark, root)
    customers = latest_per_key(customers_frame(feeds.opportunities), ["sf_opportunity_id"],
                               ["last_activity_date", "contact_name"])
    inter = interactions_from(feeds).filter(non_blank("content"))
    item = F.struct(F.col("interaction_date").isNull().alias("_late"), "interaction_date", "interaction_id",
                    "interaction_type")
    lists = inter.groupBy("sf_opportunity_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    lists = lists.select("sf_opportunity_id", F.transform("_items", lambda x: F.struct(
        x["interaction_id"].alias("interaction_id"), x["interaction_type"].alias("interaction_type"),
        x["interaction_date"].alias("interaction_date"))).alias("interactions"))
    web = web_behavior_frame(feeds.web_events).select("sf_opportunity_id", "total_events", "session_count",
                                                      F.col("last_event_at"))
    out = customers.join(lists, "sf_opportunity_id", "left").join(web, "sf_opportunity_id", "left")
    empty = F.array().cast(lists.schema["interactions"].dataType)
    return out.select(
        "sf_opportunity_id", "customer_id", F.col("contact_name").alias("name"),
        F.col("family_detail").alias("family_structure"), "budget_max", "stage",
        text_before("preferences", "、", "-").alias("first_preference"),
        F.coalesce("interactions", empty).alias("interactions"),
        "total_events", "session_count", "last_event_at")


def customer_lookup(spark: SparkSession, root: str, customer_id: str = "CUST-00-0000014") -> DataFrame:
    """The profile of one customer; an unknown or empty id gives no rows.

    The id is compared before profiles are built, so the scan skips other customers."""
    deals = Feeds(spark, root).opportunities.filter((F.col("customer_id") == F.lit(customer_id)) & non_blank("customer_id"))
    profile = customer_profiles(deals).withColumnsRenamed({"contact_name": "name", "family_detail": "family_structure"})
    return profile.select("customer_id", *(c for c in profile.columns if c != "customer_id"))


def customer_search(spark: SparkSession, root: str, q: str = "", rep: str = "ALL", limit: int = 20,
                    offset: int = 0) -> DataFrame:
    """A page of customers whose name or occupation contains ``q`` (literal,
    case-sensitive), optionally for one rep, with the match count before paging."""
    if not 1 <= limit <= 100 or offset < 0:
        raise ValueError("limit must be 1..100 and offset >= 0")
    customers = customers_frame(Feeds(spark, root).opportunities)
    if q:
        # contains() is a literal substring test: '%' and '_' have no meaning here.
        matches = customers.filter(F.col("contact_name").contains(q) | F.col("occupation").contains(q))
    else:
        matches = customers
    if rep != "ALL":
        matches = matches.filter(F.col("sales_rep_email") == F.lit(rep))
    total = matches.select(F.count(F.lit(1))).scalar()
    page = matches.orderBy("sf_opportunity_id").offset(offset).limit(limit)
    return page.select("sf_opportunity_id", F.col("contact_name").alias("name"), "occupation",
                       F.col("family_detail").alias("family_structure"), "stage",
                       total.alias("filtered_total"))


def my_customers(spark: SparkSession, root: str, me: str | None = None) -> DataFrame:
    """The signed-in rep's customers; without ``me`` the rep is the session's
    user, read through the ``me()`` table function."""
    customers = customers_frame(Feeds(spark, root).opportunities)
    if me is not None:
        mine = customers.filter(F.col("sales_rep_email") == F.lit(me))
    else:
        register_sql_functions(spark)
        who = spark.sql("SELECT email FROM me()").scalar()
        mine = customers.filter(F.col("sales_rep_email") == who)
    rep_name = mine.select(F.max("sales_rep_name")).scalar()
    return mine.select("sf_opportunity_id", "customer_id", F.col("contact_name").alias("name"), "stage",
                       "budget_max", "last_activity_date", rep_name.alias("rep_name"))


def latest_contacts(interactions: DataFrame) -> DataFrame:
    """Each customer's most recent interaction (undated ones only when nothing is dated)."""
    inter = interactions.filter(F.col("customer_id").isNotNull())
    return latest_per_key(inter.select("customer_id", "interaction_id", "interaction_type", "interaction_date", "content"),
                          ["customer_id"], [F.col("interaction_date").isNotNull(), "interaction_date", "interaction_id"])


def latest_interaction_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """The most recent visit, chat or call of every customer."""
    return latest_contacts(interactions_from(Feeds(spark, root)))


def interaction_timeline_with_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's interactions in date order, carrying the key quotes of the
    latest insight."""
    feeds = Feeds(spark, root)
    inter = interactions_from(feeds).filter(F.col("customer_id").isNotNull())
    quotes = key_quotes_frame(feeds.model_outputs)
    seq = F.row_number().over(Window.partitionBy("customer_id").orderBy(*_date_order()))
    out = inter.join(quotes, "customer_id", "left")
    return out.select("customer_id", seq.cast("int").alias("seq"), "interaction_id", "interaction_type",
                      "interaction_date",
                      F.coalesce("key_quotes", F.array().cast("array<string>")).alias("key_quotes"))


# ---------------------------------------------------------------- stock candidates

def candidates_frame(opportunities: DataFrame, inventory: DataFrame) -> DataFrame:
    """Up to twenty units per customer within the budget band, dearest first; the
    twenty lowest vehicle ids when none fit."""
    profiles = materialize(customer_profiles(opportunities).select(
        "customer_id",
        F.coalesce(first_given("budget_min"), F.lit(0)).cast("bigint").alias("_lo"),
        F.coalesce(first_given("budget_max"), F.lit(defaults.NO_UPPER_BUDGET)).cast("bigint").alias("_hi")))
    priced = inventory.filter(F.col("price").isNotNull())
    ranked = rank_stock(priced)
    cols = ["vehicle_id", "vehicle_key", "vehicle_name", "body_type", "price"]
    under_hi = first_fits(profiles, "_hi", ranked, CANDIDATES).join(ranked.select("pos", *cols), "pos")
    fits = (profiles.join(under_hi, "_hi").filter(F.col("price") >= F.col("_lo"))
            .select("customer_id", "rank", *cols, F.lit(False).alias("is_fallback")))
    lowest_ids = inventory.orderBy("vehicle_id").limit(CANDIDATES).select(*cols).withColumn(
        "rank", F.row_number().over(Window.orderBy("vehicle_id")).cast("int"))
    no_fit = profiles.select("customer_id").join(fits.select("customer_id"), "customer_id", "left_anti")
    fallback = (no_fit.select("customer_id", F.explode(F.sequence(F.lit(1), F.lit(CANDIDATES))).alias("rank"))
                .join(lowest_ids, "rank").select("customer_id", "rank", *cols, F.lit(True).alias("is_fallback")))
    return fits.unionByName(fallback)


def candidate_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Per customer up to twenty stock units priced within the budget band."""
    feeds = Feeds(spark, root)
    return candidates_frame(feeds.opportunities, feeds.vehicle_inventory)


# ---------------------------------------------------------------- recommendation display

def _yen(c: Column) -> Column:
    return F.concat(F.lit("¥"), F.format_number(c, 0))


def recommendation_view(spark: SparkSession, root: str) -> DataFrame:
    """Per customer the ranked model recommendations with stock details, price
    text, image file, match tier, and the customer's assembled talk script."""
    feeds = Feeds(spark, root)
    items = recommendation_items(latest_parsed(feeds.model_outputs, "recommendation"))
    first_unit = feeds.vehicle_inventory.groupBy("vehicle_key").agg(F.min_by(F.struct(
        "body_type", "fuel_type", "price", "image_path"), "vehicle_id").alias("u"))
    view = items.join(first_unit, "vehicle_key", "left").select(
        "customer_id", "rank", "vehicle_key", "vehicle_name", F.col("u.body_type").alias("body_type"),
        F.col("u.fuel_type").alias("fuel_type"), F.col("u.price").alias("price"),
        _yen(F.col("u.price")).alias("price_text"),
        F.element_at(F.split(F.col("u.image_path"), "/"), -1).alias("image_file"),
        "match_score", tier("match_score", [(80, "high"), (60, "mid")], "low").alias("match_tier"),
        F.array_join("key_selling_points", " / ").alias("features"), "talk_script")
    # The customer's talk script: each vehicle with its price, then what to say, by rank.
    title = F.concat_ws(", ", F.coalesce("vehicle_name", "vehicle_key"), F.coalesce("price_text", F.lit("price on request")))
    section = F.struct("rank", F.concat_ws("\n", title, "talk_script").alias("text"))
    scripts = (view.filter(non_blank("talk_script")).groupBy("customer_id")
               .agg(F.array_sort(F.collect_list(section)).alias("_s"))
               .select("customer_id", F.array_join(F.transform("_s", lambda s: s["text"]), "\n\n")
                       .alias("script")))
    return view.drop("talk_script").join(scripts, "customer_id", "left")


# ---------------------------------------------------------------- prompts

PROFILE_FACTS = ("contact_name", "age", "occupation", "family_detail", "family_size", "current_vehicle", "current_mileage",
                 "budget_min", "budget_max", "preferences", "stage", "last_activity_date")


def _profile_json() -> Column:
    """Recorded facts about a customer as one JSON object; unknown ones are left out."""
    return F.to_json(F.struct(*PROFILE_FACTS))


def insight_prompt_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Per customer the text sent to the language model for insights.

    It is a list of JSON lines: the profile, each interaction in date order with its
    channel, date and whole text, and the web summary.  Quotes and line breaks in
    what customers wrote are escaped, so no text can pass for another line."""
    feeds = Feeds(spark, root)
    profiles = customer_profiles(feeds.opportunities)
    inter = interactions_from(feeds).filter(F.col("customer_id").isNotNull() & non_blank("content"))
    entry = F.struct(F.col("interaction_date").isNull().alias("_late"), "interaction_date", "interaction_id", F.to_json(F.struct(
        F.col("interaction_type").alias("channel"), F.col("interaction_date").alias("date"),
        F.col("content").alias("text"))).alias("line"))
    history = inter.groupBy("customer_id").agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        "customer_id", F.array_join(F.col("_e.line"), "\n").alias("history"))
    web = web_behavior_frame(feeds.web_events).select("sf_opportunity_id", F.to_json(F.struct(
        "total_events", "session_count", "viewed_vehicles", "search_keywords", "last_event_at")).alias("web"))
    out = profiles.join(history, "customer_id", "left").join(web, "sf_opportunity_id", "left")
    prompt = F.concat_ws("\n", _profile_json(), "history", "web")
    return out.select("customer_id", "sf_opportunity_id", prompt.alias("prompt"),
                      F.char_length(prompt).alias("prompt_chars"))


PROMPT_CHARS = 2000


def recommendation_prompt_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Per customer the recommendation prompt: profile, insight and one line per
    stock unit (by vehicle id), cut to 2000 characters.

    Every prompt lists the same stock, so the stock block is built once, only
    as far as any prompt can reach before the cut, and attached as a scalar.
    """
    feeds = Feeds(spark, root)
    profiles = customer_profiles(feeds.opportunities)
    insight = latest_parsed(feeds.model_outputs, "insight").select("customer_id", F.to_json(F.struct(
        lenient_list(F.col("payload"), "deep_needs").alias("needs"),
        json_text_or_empty(F.col("payload"), "$.summary").alias("summary"))).alias("insight"))
    units = feeds.vehicle_inventory
    line = F.concat_ws(" | ", "vehicle_key", "vehicle_name", "body_type",
                       F.coalesce(F.col("price").cast("string"), F.lit("-")),
                       F.coalesce("fuel_type", F.lit("-")))
    lines = units.select("vehicle_id", line.alias("line"))
    # Only the first lines can appear before the cut: keep those whose start
    # offset is below the cut, by the 2000 lowest vehicle ids at most.
    head = lines.orderBy("vehicle_id").limit(PROMPT_CHARS)
    start = F.sum(F.char_length("line") + 1).over(
        Window.orderBy("vehicle_id").rowsBetween(Window.unboundedPreceding, -1))
    head = head.withColumn("_start", F.coalesce(start, F.lit(0))).filter(F.col("_start") < PROMPT_CHARS)
    block = head.select(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("vehicle_id", "line"))),
                                                 lambda x: x["line"]), "\n")).scalar()
    out = profiles.join(insight, "customer_id", "left")
    body = F.concat_ws("\n", _profile_json(), "insight", F.concat(F.lit("Stock:\n"), block))
    return out.select("customer_id", F.substring(body, 1, PROMPT_CHARS).alias("prompt"))


# ---------------------------------------------------------------- replace and refresh

def _split_outputs(parsed: DataFrame, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = parsed.filter(F.col("generated_at") < F.lit(cutoff))
    after = parsed.filter(F.col("generated_at") >= F.lit(cutoff))
    order = ["generated_at", "output_id"]
    return (latest_per_key(before, ["customer_id"], order), latest_per_key(after, ["customer_id"], order))


def recommendation_replace(spark: SparkSession, root: str,
                           cutoff: _dt.datetime = defaults.REFRESH_CUTOFF) -> DataFrame:
    """Replace each customer's whole recommendation set with the newest one.

    Sets come from the latest parseable answer before the cutoff (current) and
    at or after it (new); items naming vehicles not in stock are dropped, and
    a customer with a new answer loses all earlier rows even if the new set is empty.
    """
    feeds = Feeds(spark, root)
    parsed = parsed_outputs(feeds.model_outputs).filter(
        F.col("parsed_ok") & (F.col("kind") == "recommendation"))
    target_out, source_out = _split_outputs(parsed, cutoff)
    known = feeds.vehicle_inventory.select("vehicle_key").distinct()

    def rows(outputs: DataFrame) -> DataFrame:
        return (recommendation_items(outputs, max_items=3).join(known, "vehicle_key", "left_semi")
                .select("customer_id", "rank", "vehicle_key", "match_score"))

    return replace_slices(rows(target_out), rows(source_out), ["customer_id"],
                          source_out.select("customer_id"))


def insights_incremental_refresh(spark: SparkSession, root: str,
                                 cutoff: _dt.datetime = defaults.REFRESH_CUTOFF,
                                 store: TableStore | None = None) -> DataFrame:
    """Upsert insights generated since the cutoff into the insight set built before it."""
    store = store or TableStore.for_root(spark, root)
    parsed = parsed_outputs(Feeds(spark, root).model_outputs).filter(
        F.col("parsed_ok") & (F.col("kind") == "insight"))
    target_out, source_out = _split_outputs(parsed, cutoff)
    target = target_out.select("customer_id", "output_id", "generated_at", F.lit(False).alias("from_source"))
    source = source_out.select("customer_id", "output_id", "generated_at", F.lit(True).alias("from_source"))
    assert_unique_keys(source, ["customer_id"], "insight refresh")
    return store.publish(upsert(target, source, ["customer_id"]), "insight_refresh_state",
                         comment="Latest insight of each customer")


def customer_recommendation_refresh(spark: SparkSession, root: str, customer_ids: list[str] | None = None,
                                    store: TableStore | None = None) -> DataFrame:
    """Regenerate recommendation sets from each customer's latest model answer.

    For the given customers (default: every customer with a parseable answer):
    the answer's items are kept when a stock unit of the vehicle is priced within the
    customer's budget band, they are stamped with the customer's latest contact, and the
    customer's whole set in ``customer_recommendations`` is replaced in one write.  Items
    of an answer that repeats a rank are numbered in list order.
    """
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    answers = latest_parsed(feeds.model_outputs, "recommendation")
    if customer_ids is not None:
        answers = answers.filter(F.col("customer_id").isin(list(customer_ids)))
    asked = answers.select("customer_id")
    bands = customer_profiles(feeds.opportunities.join(asked, "customer_id", "left_semi")).select(
        "customer_id", F.coalesce(first_given("budget_min"), F.lit(0)).alias("low"),
        F.coalesce(first_given("budget_max"), F.lit(defaults.NO_UPPER_BUDGET)).alias("high"))
    units = feeds.vehicle_inventory.select("vehicle_key", "price").distinct()
    contact = latest_contacts(interactions_from(feeds).join(asked, "customer_id", "left_semi")).select(
        "customer_id", F.col("interaction_id").alias("based_on_interaction"),
        F.col("interaction_date").alias("based_on_date"))
    items = recommendation_items(answers).withColumn("rank", F.when(F.col("ranks_repeat"), F.col("item_no")).otherwise(F.col("rank")))
    items = items.join(bands, "customer_id")
    items = items.join(units, (items["vehicle_key"] == units["vehicle_key"]) & units["price"].between(
        items["low"], items["high"]), "left_semi")
    new_sets = items.join(contact, "customer_id", "left").select(
        "customer_id", "rank", "vehicle_key", "vehicle_name", "match_score", "recommendation_reason",
        "talk_script", "key_selling_points", "based_on_interaction", "based_on_date",
        F.col("output_id").alias("source_output_id"))
    assert_unique_keys(new_sets, ["customer_id", "rank"], "recommendation refresh")
    current = store.read("customer_recommendations") if store.exists("customer_recommendations") else None
    merged = replace_slices(current, new_sets, ["customer_id"], answers.select("customer_id"))
    published = store.publish(merged, "customer_recommendations",
                              comment="Recommendation sets regenerated per customer")
    return published.join(answers.select("customer_id"), "customer_id", "left_semi")


# ---------------------------------------------------------------- conversations

def _messages(feeds: Feeds) -> DataFrame:
    return feeds.chat_messages.distinct().withColumn("_ts", iso_local_timestamp("sent_at"))


def conversation_user_turns(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages, all messages, first and last send time per conversation."""
    msgs = _messages(Feeds(spark, root))
    return msgs.groupBy("conversation_id").agg(
        F.count_if(F.col("sender") == "customer").alias("customer_turns"),
        F.count(F.lit(1)).alias("messages"),
        F.min("_ts").alias("first_sent_at"), F.max("_ts").alias("last_sent_at"))


def conversation_index(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Newest conversations holding a customer message, with a 60-character preview."""
    msgs = _messages(Feeds(spark, root))
    is_customer = (F.col("sender") == "customer") & F.col("message_text").isNotNull()
    convs = msgs.groupBy("conversation_id").agg(
        F.max("sf_opportunity_id").alias("sf_opportunity_id"),
        F.min_by(F.when(is_customer, F.col("message_text")),
                 F.when(is_customer, F.struct("_ts", "message_id"))).alias("_first"),
        F.count_if(is_customer).alias("_n"), F.max("_ts").alias("last_sent_at"))
    listed = convs.filter(F.col("_n") > 0)
    order = [F.col("last_sent_at").desc(), F.col("conversation_id")]
    top = listed.orderBy(*order).limit(limit)
    return top.select("conversation_id", "sf_opportunity_id", F.substring("_first", 1, 60).alias("preview"),
                      "last_sent_at", F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))
