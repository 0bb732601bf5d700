"""Result-set views: collapsing, rate-aware rollups, tier labels and
approximate interest counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import month_start, pct, tier
from showroom.operators.rollup import dedupe_sum as collapse
from showroom.operators.rollup import rate_aware_rollup as rollup
from showroom.plans.gold import recommendations_frame
from showroom.plans.reports import category_win_rate_frame, sales_before, scoped_once
from showroom.plans.silver import web_events_frame
from showroom.sources.raw import Feeds


def dedupe_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sales listed by region, store, category and outcome, collapsed so each
    label combination appears once with its deals and amounts summed."""
    sales = Feeds(spark, root).sales_results
    listing = sales.select("region", "store_name", "vehicle_category", "outcome",
                           F.lit(1).cast("bigint").alias("deals"), F.col("sale_price").alias("amount"))
    return collapse(listing)


def rate_aware_rollup(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Monthly store series (deals, wins, win rate) rolled up per month: counts
    summed, the rate averaged over the stores."""
    sales = sales_before(Feeds(spark, root).sales_results, as_of)
    series = sales.groupBy(month_start("sale_date").cast("string").alias("month"), "store_name").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(F.col("outcome") == "won").alias("won"))
    series = series.withColumn("win_rate", pct("won", "deals", 1))
    return rollup(series.drop("store_name"), "month", ["deals", "won", "win_rate"])


def recommendation_match_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Each recommended vehicle's match score as high (>= 80), mid (>= 60) or low."""
    feeds = Feeds(spark, root)
    recs = recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs)
    return recs.select("customer_id", "rank", "match_score",
                       tier("match_score", [(80, "high"), (60, "mid")], "low").alias("match_tier"))


def category_rate_tiers(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Category win rates of each scope's latest month as strong (>= 30), average (>= 20) or weak."""
    rates = category_win_rate_frame(scoped_once(spark, root, as_of))
    return rates.select("scope", "vehicle_category", "rate",
                        tier("rate", [(30, "strong"), (20, "average")], "weak").alias("tier"))


def vehicle_interest_approx(spark: SparkSession, root: str, sketch_bits: int = 12) -> DataFrame:
    """Per day and model: interest events, distinct viewers and distinct sessions.

    Distinct values are gathered in sketches that hold them one by one while they are
    few, so counts up to some hundreds are exact; larger ones are within 2% as a rule
    (``2**sketch_bits`` registers).  Sketches merge, so no group meets in one task.
    """
    wanted = Feeds(spark, root).web_events.filter(F.col("event_type").isin("view", "click", "favorite") & (F.col("vehicle_key") != ""))
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_bits))
    return web_events_frame(wanted).groupBy("event_date", "vehicle_key").agg(
        F.count(F.lit(1)).alias("events"), distinct("sf_opportunity_id").alias("viewers"), distinct("session_id").alias("sessions"))
