"""Follow-up of customers by the sales reps: the daily digest and answering times."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import iso_local_timestamp, month_start, non_blank, utc_date
from showroom.plans.questions import deals_without_followup
from showroom.sources.raw import Feeds


def _timed_messages(feeds: Feeds) -> DataFrame:
    """Chat messages with a readable time, each once, without their texts."""
    return feeds.chat_messages.select(
        "conversation_id", "message_id", "sf_opportunity_id", "sender", iso_local_timestamp("sent_at").alias("at")).filter(
        F.col("at").isNotNull()).distinct()


def rep_daily_digest(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """The morning mail of every sales rep: wins and revenue of the month before
    ``as_of``'s day, deals to follow up, and chats whose last word is the customer's."""
    feeds = Feeds(spark, root)
    rep = "sales_rep_email"
    deals = feeds.opportunities.select("sf_opportunity_id", rep, "stage").filter(non_blank(rep)).distinct()
    reps = deals.select(rep).union(feeds.sales_results.select(rep).filter(non_blank(rep))).distinct()

    sold = feeds.sales_results.filter(
        (F.col("outcome") == "won") & (F.col("sale_date") >= month_start(F.lit(as_of))) & (F.col("sale_date") < F.lit(as_of)))
    wins = sold.distinct().groupBy(rep).agg(F.count("*").alias("wins"), F.sum("sale_price").alias("revenue"))
    quiet = deals_without_followup(spark, root, as_of).groupBy(rep).agg(F.count("*").alias("unfollowed_deals"))

    start_of_day = F.lit(_dt.datetime.combine(as_of, _dt.time(), _dt.timezone.utc))
    last = _timed_messages(feeds).filter(F.col("at") < start_of_day).groupBy("conversation_id").agg(
        F.max_by(F.struct("sender", "sf_opportunity_id"), F.struct("at", "message_id")).alias("last")).select("last.*")
    open_deals = deals.filter(~F.col("stage").isin("won", "lost") | F.col("stage").isNull())
    waiting = last.filter(F.col("sender") == "customer").join(open_deals, "sf_opportunity_id").groupBy(rep).agg(
        F.count("*").alias("waiting_chats"))

    numbers = ["wins", "revenue", "unfollowed_deals", "waiting_chats"]
    digest = reps.join(wins, rep, "left").join(quiet, rep, "left").join(waiting, rep, "left").select(
        rep, *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers))
    return digest.withColumn("message", F.format_string(
        "Won this month: %d (%d yen).\nDeals without follow-up: %d.\nCustomers waiting for an answer: %d.", *numbers))


def rep_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and month, the median hours from a customer's message to the next staff
    message of the conversation, and how many messages were answered or not."""
    feeds = Feeds(spark, root)
    # Read backwards, the last staff message seen is the next one in time.
    later = Window.partitionBy("conversation_id").orderBy(F.desc("at"), F.desc("message_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    reply = F.last(F.when(F.col("sender") == "staff", F.col("at")), ignorenulls=True).over(later)
    asked = _timed_messages(feeds).withColumn("reply", reply).filter(F.col("sender") == "customer")
    reps = feeds.opportunities.groupBy("sf_opportunity_id").agg(F.max("sales_rep_id").alias("sales_rep_id"))
    seconds = F.unix_micros("reply") / 1e6 - F.unix_micros("at") / 1e6
    return asked.join(reps, "sf_opportunity_id").groupBy("sales_rep_id", month_start(utc_date("at")).alias("month")).agg(
        (F.median(seconds) / 3600).alias("median_hours"), F.count("reply").alias("answered"),
        F.count_if(F.col("reply").isNull()).alias("unanswered"))
