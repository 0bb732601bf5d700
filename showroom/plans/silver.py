"""Silver layer: typed, de-duplicated and checked tables built from the raw feeds.

Builders (``*_frame``) are pure DataFrame functions used by other jobs too;
the ``silver_*`` jobs publish them with key and reference checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.functions.columns import iso_date, iso_day_of, iso_local_timestamp, non_blank, utc_date
from showroom.operators import quality
from showroom.sources.raw import Feeds
from showroom.sources.tables import TableStore

INT_COLUMNS = ("age", "family_size", "current_mileage")
LONG_COLUMNS = ("budget", "budget_min", "budget_max")
DATE_COLUMNS = ("visit_scheduled_date", "created_date", "last_activity_date", "close_date")


# ---------------------------------------------------------------- customers

def typed_opportunities(opportunities: DataFrame) -> DataFrame:
    """Opportunities with numeric casts and ISO dates (empty or impossible dates
    become null), other columns untouched; repeated rows are kept."""
    cast = {c: F.col(c).cast("int") for c in INT_COLUMNS}
    cast.update({c: F.col(c).cast("bigint") for c in LONG_COLUMNS})
    cast.update({c: iso_date(c) for c in DATE_COLUMNS})
    return opportunities.select(*[cast.get(c, F.col(c)).alias(c) for c in opportunities.columns])


def customers_frame(opportunities: DataFrame) -> DataFrame:
    """Typed customers: identical repeated rows once, numeric casts, ISO dates
    (empty or impossible dates become null), other columns untouched."""
    return typed_opportunities(opportunities.distinct())


def customer_date_rejects(opportunities: DataFrame) -> DataFrame:
    """``(sf_opportunity_id, column, raw_value)`` for non-empty dates that do not parse.

    One pass: each distinct row is unpivoted into its four date cells.  Few rows have such
    a date, so only these are compared with each other.
    """
    def bad(value):
        return non_blank(value) & iso_date(value).isNull()

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value"))
                                for c in DATE_COLUMNS]))
    rows = opportunities.filter(F.greatest(*[bad(c) for c in DATE_COLUMNS])).distinct()
    unpivoted = rows.select("sf_opportunity_id", cells.alias("cell")).select(
        "sf_opportunity_id", "cell.column", "cell.raw_value")
    return unpivoted.filter(bad("raw_value"))


def silver_customers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_customers`` (primary key checked) and ``sv_customer_date_rejects``."""
    store = store or TableStore.for_root(spark, root)
    opps = Feeds(spark, root).opportunities
    published = store.publish(
        customers_frame(opps), "sv_customers",
        checks=[quality.primary_key_check(["sf_opportunity_id"], "sv_customers")])
    store.publish(customer_date_rejects(opps), "sv_customer_date_rejects")
    return published


# ---------------------------------------------------------------- interactions

def opportunity_customers(opportunities: DataFrame) -> DataFrame:
    """``sf_opportunity_id -> customer_id`` (one row per opportunity)."""
    return (opportunities.filter(F.col("sf_opportunity_id").isNotNull())
            .groupBy("sf_opportunity_id").agg(F.max("customer_id").alias("customer_id")))


def chat_conversations(chat_messages: DataFrame) -> DataFrame:
    """One row per conversation: earliest message date and the transcript as
    ``sender: text`` lines in send order (ties by message id); a null text drops its line."""
    msgs = chat_messages.distinct().withColumn("_ts", iso_local_timestamp("sent_at"))
    line = F.struct(F.col("_ts").alias("ts"), F.col("message_id").alias("id"),
                    F.concat(F.col("sender"), F.lit(": "), F.col("message_text")).alias("line"))
    grouped = msgs.groupBy("conversation_id").agg(
        F.max("sf_opportunity_id").alias("sf_opportunity_id"),
        F.min("_ts").alias("_first"),
        F.array_sort(F.collect_list(line)).alias("_lines"))
    return grouped.select(
        "conversation_id", "sf_opportunity_id",
        utc_date("_first").alias("interaction_date"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("content"))


def interactions_frame(opportunities: DataFrame, visits: DataFrame, chats: DataFrame,
                       calls: DataFrame) -> DataFrame:
    """Visits, chat conversations and calls as one interaction history."""
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    v = visits.select(
        F.col("transcript_id").alias("interaction_id"), "sf_opportunity_id",
        F.lit("visit").alias("interaction_type"), iso_day_of("visit_date").alias("interaction_date"),
        "store_name", "sales_rep_name", F.col("transcript_text").alias("content"),
        F.col("duration_minutes").cast("int").alias("duration_minutes"))
    c = calls.select(
        F.col("call_id").alias("interaction_id"), "sf_opportunity_id",
        F.lit("call").alias("interaction_type"), iso_day_of("call_date").alias("interaction_date"),
        null_s.alias("store_name"), null_s.alias("sales_rep_name"),
        F.col("transcript_text").alias("content"),
        # Minutes rounded half-up to one decimal, then truncated: 119 s -> 2, 90 s -> 1.
        F.round(F.col("duration_seconds").cast("decimal(20,0)") / F.lit(60), 1).cast("int")
        .alias("duration_minutes"))
    t = chat_conversations(chats).select(
        F.col("conversation_id").alias("interaction_id"), "sf_opportunity_id",
        F.lit("chat").alias("interaction_type"), "interaction_date",
        null_s.alias("store_name"), null_s.alias("sales_rep_name"), "content",
        null_i.alias("duration_minutes"))
    unified = v.unionByName(t).unionByName(c)
    linked = unified.join(opportunity_customers(opportunities), "sf_opportunity_id", "left")
    return linked.select("interaction_id", "sf_opportunity_id", "customer_id", "interaction_type",
                         "interaction_date", "store_name", "sales_rep_name", "content",
                         "duration_minutes")


def interactions_from(feeds: Feeds) -> DataFrame:
    return interactions_frame(feeds.opportunities, feeds.visit_transcripts, feeds.chat_messages,
                              feeds.call_logs)


def silver_interactions(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_interactions`` (key checked) and ``sv_interaction_reference_errors``."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    frame = interactions_from(feeds)
    published = store.publish(
        frame, "sv_interactions",
        checks=[quality.primary_key_check(["interaction_id"], "sv_interactions")])
    errors = quality.reference_violations(
        published.select("interaction_id", "sf_opportunity_id"), "sf_opportunity_id", feeds.opportunities,
        "sf_opportunity_id", "sv_interactions", "interaction_id")
    store.publish(errors, "sv_interaction_reference_errors")
    return published


# ---------------------------------------------------------------- web events

def unique_events(web_events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Web events once per event id (repeated deliveries are identical copies).

    Few events are copies, so rows are dealt out by id before copies are looked for: a
    task then holds its share of the ids, not every event of the files that it reads.
    Callers that group by some columns next name them in ``within``: copies agree in
    them, so rows are dealt out by these columns and the grouping moves no row again."""
    return web_events.repartition(*(within or ["event_id"])).dropDuplicates([*within, "event_id"])


def web_events_frame(web_events: DataFrame) -> DataFrame:
    """Clean events with ``event_time`` (UTC) and ``event_date``; unparsable times dropped.

    Copies of an event are identical, so rows are filtered before they are moved."""
    typed = web_events.withColumn("event_time", iso_local_timestamp("event_timestamp"))
    return (unique_events(typed.filter(F.col("event_time").isNotNull()))
            .select("event_id", "sf_opportunity_id", "session_id", "event_type", "vehicle_key",
                    "vehicle_name", "search_keyword", "device_type", "event_time",
                    utc_date("event_time").alias("event_date")))


def web_event_quarantine(web_events: DataFrame) -> DataFrame:
    bad = unique_events(web_events.filter(iso_local_timestamp("event_timestamp").isNull()))
    return bad.withColumn("reason", F.when(F.col("event_timestamp") == "", F.lit("empty_timestamp"))
                          .otherwise(F.lit("unparsable_timestamp")))


def silver_web_events(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_web_events`` partitioned by event date, and the quarantine table.

    One row for each event id is left by construction; only a missing id could break the key."""
    store = store or TableStore.for_root(spark, root)
    events = Feeds(spark, root).web_events
    store.publish(web_event_quarantine(events), "sv_web_event_quarantine",
                  comment="Web events whose timestamp is empty or not ISO")
    published = store.publish(
        web_events_frame(events), "sv_web_events", partition_by=["event_date"],
        comment="Web events once per event id with typed UTC event time",
        checks=[quality.not_null_check("event_id", "sv_web_events")])
    return published.select("event_id", "sf_opportunity_id", "session_id", "event_type",
                            "vehicle_key", "vehicle_name", "search_keyword", "device_type",
                            "event_time", "event_date")


def web_behavior_frame(web_events: DataFrame) -> DataFrame:
    """Per-opportunity browsing summary.

    Map-side partial aggregation keeps a hot opportunity (a demo account can
    hold a tenth of all events) from concentrating raw rows in one task; the
    distinct sets hold vehicles and keywords, not events.  Sessions can be as many as
    events, so each is counted at its first event instead of being kept in a set.
    Events move once, to their session, where copies are dropped and sessions counted.
    """
    session = ["sf_opportunity_id", "session_id"]
    first = F.row_number().over(Window.partitionBy(*session).orderBy("event_id")) == 1
    ev = unique_events(web_events.filter(F.col("sf_opportunity_id").isNotNull()), session).withColumn(
        "_opens", F.col("session_id").isNotNull() & first)
    # Parsed after copies are dropped: with texts Spark does that by sorting, without hash tables.
    ts = iso_local_timestamp("event_timestamp")

    def count_type(t):
        return F.count_if(F.col("event_type") == t).alias(f"{t}_count")

    def distinct_text(c):
        return F.array_join(F.array_sort(F.collect_set(F.when(non_blank(c), F.col(c)))), ", ")

    return ev.groupBy("sf_opportunity_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if("_opens").alias("session_count"),
        count_type("search"), count_type("view"), count_type("click"), count_type("favorite"),
        F.size(F.collect_set(F.when(non_blank("vehicle_key"), F.col("vehicle_key")))).cast("long").alias("unique_vehicles_viewed"),
        distinct_text("vehicle_name").alias("viewed_vehicles"),
        distinct_text("search_keyword").alias("search_keywords"),
        F.mode("device_type", True).alias("primary_device"),
        F.min(ts).alias("first_event_at"),
        F.max(ts).alias("last_event_at"))


def silver_web_behavior(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_web_browsing_behavior`` and its reference errors against customers."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    published = store.publish(
        web_behavior_frame(feeds.web_events), "sv_web_browsing_behavior",
        checks=[quality.primary_key_check(["sf_opportunity_id"], "sv_web_browsing_behavior")])
    errors = quality.reference_violations(
        published.select("sf_opportunity_id"), "sf_opportunity_id", feeds.opportunities, "sf_opportunity_id",
        "sv_web_browsing_behavior", "sf_opportunity_id")
    store.publish(errors, "sv_web_behavior_reference_errors")
    return published


# ---------------------------------------------------------------- sales and masters

def sales_facts_frame(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales rows with the store master's location (null for stores not in the master)."""
    loc = stores.select("store_name", F.col("latitude").alias("store_lat"),
                        F.col("longitude").alias("store_lon"))
    return sales.join(loc, "store_name", "left").select(*sales.columns, "store_lat", "store_lon")


def silver_sales_facts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_sales_results``: key-checked sales with store locations."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    stores = feeds.stores
    quality.require_none(quality.unique_violations(stores, "store_name", "stores"),
                         "unique store_name of stores")
    return store.publish(
        sales_facts_frame(feeds.sales_results, stores), "sv_sales_results",
        checks=[quality.primary_key_check(["sale_id"], "sv_sales_results")])


def silver_masters(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``sv_vehicle_inventory`` and ``sv_stores`` after their key checks.

    Both checks run before either table is published, so a failure publishes nothing.
    """
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    inventory, stores = feeds.vehicle_inventory, feeds.stores
    quality.require_none(quality.key_gate_violations(inventory, ["vehicle_id"], "vehicle_inventory")
                         .unionByName(quality.key_gate_violations(stores, ["store_id"], "stores"))
                         .unionByName(quality.unique_violations(stores, "store_name", "stores")),
                         "master keys")
    counts = []
    for frame, name in ((inventory, "sv_vehicle_inventory"), (stores, "sv_stores")):
        published = store.publish(frame, name)
        counts.append((name, published.count()))
    return spark.createDataFrame(counts, "table string, row_count bigint")
