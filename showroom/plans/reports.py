"""Sales-rep reports for every rep and for all reps together ("ALL"), in one pass.

All reports derive from one pre-aggregate of the sales ledger at
(scope, day, category, outcome, loss reason) grain.  The scan and the
map-side partial aggregation are the only steps that touch raw rows; the
"ALL" scope, which holds every row, is formed by re-aggregating that
pre-aggregate, so no window or join ever sees a scope's raw rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import month_start, non_blank, pct, ratio
from showroom.operators.ranking import numbered
from showroom.sources.raw import Feeds
from showroom.session import materialize
from showroom.sources.tables import TableStore

ALL = "ALL"


def sales_before(sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Sales strictly before the as-of date (a range predicate the scan can push down)."""
    return sales.filter(F.col("sale_date") < F.lit(as_of))


def scoped_daily(sales: DataFrame, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """``(scope, sale_date, vehicle_category, outcome, loss_reason, n, amount)``.

    Rep scopes are the non-null sales_rep_email values (exact text); scope
    "ALL" covers every row, null emails included.  Both come from one scan as
    grouping sets: each row is expanded once per set before the map-side
    partial aggregation, so the ledger is read once and the "ALL" groups are
    pre-aggregated on every partition.
    """
    dims = ["sale_date", "vehicle_category", "outcome", "loss_reason"]
    grouped = sales_before(sales, as_of).groupingSets(
        [["sales_rep_email", *dims], dims], "sales_rep_email", *dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("amount"), F.grouping_id().alias("_g"))
    everyone = F.col("_g") > 0
    return (grouped.filter(everyone | F.col("sales_rep_email").isNotNull())
            .select(F.when(everyone, F.lit(ALL)).otherwise(F.col("sales_rep_email")).alias("scope"),
                    *dims, "n", "amount"))


def scoped_once(spark: SparkSession, root: str, as_of: _dt.date) -> DataFrame:
    """The scope pre-aggregate of the ledger, computed once for a report that
    reads it in several branches."""
    return materialize(scoped_daily(Feeds(spark, root).sales_results, as_of))


def _won_n():
    return F.when(F.col("outcome") == "won", F.col("n")).otherwise(F.lit(0))


def monthly(scoped: DataFrame) -> DataFrame:
    """Per (scope, month) counts by outcome and won amount."""
    return scoped.groupBy("scope", month_start("sale_date").alias("month")).agg(
        F.sum("n").alias("total"),
        F.sum(_won_n()).alias("contracted"),
        F.sum(F.when(F.col("outcome") == "lost", F.col("n")).otherwise(0)).alias("lost"),
        F.sum(F.when(F.col("outcome") == "in_progress", F.col("n")).otherwise(0)).alias("in_progress"),
        F.sum(F.when(F.col("outcome") == "won", F.col("amount"))).alias("won_amount"),
        F.max(F.dayofmonth("sale_date")).alias("max_day"))


def performance_frame(scoped: DataFrame) -> DataFrame:
    months = monthly(scoped)
    latest_two = Window.partitionBy("scope").orderBy(F.col("month").desc())
    top = months.withColumn("_i", F.row_number().over(latest_two)).filter(F.col("_i") <= 2)
    return top.select(
        "scope", "month", F.col("total").cast("bigint").alias("total"),
        F.col("contracted").cast("bigint").alias("contracted"), F.col("lost").cast("bigint").alias("lost"),
        F.col("in_progress").cast("bigint").alias("in_progress"),
        pct("contracted", "total", 1).alias("contract_rate"),
        ratio("won_amount", "contracted", 0).cast("bigint").alias("avg_amount"))


def rep_monthly_performance(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Deal counts, win rate and average won price of the two latest months, per rep and ALL."""
    return performance_frame(scoped_once(spark, root, as_of))


def latest_month_rows(scoped: DataFrame) -> DataFrame:
    """Rows of each scope's latest month (the month of its largest sale_date)."""
    latest = scoped.groupBy("scope").agg(month_start(F.max("sale_date")).alias("_latest"))
    return (scoped.join(latest, "scope")
            .filter(month_start("sale_date") == F.col("_latest")).drop("_latest"))


def loss_reasons_frame(scoped: DataFrame) -> DataFrame:
    lost = latest_month_rows(scoped).filter((F.col("outcome") == "lost") & non_blank("loss_reason"))
    counts = lost.groupBy("scope", "loss_reason").agg(F.sum("n").cast("bigint").alias("cnt"))
    in_scope = Window.partitionBy("scope")
    return counts.select("scope", "loss_reason", "cnt",
                         pct(F.col("cnt"), F.sum("cnt").over(in_scope), 0).cast("int").alias("share_pct"))


def rep_loss_reasons(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Loss reasons of each scope's latest month with counts and share of the total."""
    return loss_reasons_frame(scoped_once(spark, root, as_of))


def category_win_rate_frame(scoped: DataFrame) -> DataFrame:
    rows = latest_month_rows(scoped)
    agg = rows.groupBy("scope", "vehicle_category").agg(
        F.sum("n").cast("bigint").alias("total"), F.sum(_won_n()).cast("bigint").alias("contracted"))
    return agg.select("scope", "vehicle_category", "total", "contracted",
                      pct("contracted", "total", 1).alias("rate"))


def rep_category_win_rate(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Win rate by vehicle category in each scope's latest month."""
    return category_win_rate_frame(scoped_once(spark, root, as_of))


def _month_pair(scoped: DataFrame) -> DataFrame:
    """Per scope: current month (latest with rows), previous calendar month and
    the last active day of each (0 when the previous month has no rows)."""
    months = monthly(scoped)
    cur = months.groupBy("scope").agg(F.max("month").alias("current_month"))
    cur = cur.join(months.select("scope", F.col("month").alias("current_month"),
                                 F.col("max_day").alias("cur_max_day"),
                                 F.col("contracted").alias("cur_won")), ["scope", "current_month"])
    prev = months.select("scope", F.col("month").alias("prev_month"), F.col("max_day").alias("prev_max_day"),
                         F.col("contracted").alias("prev_won"))
    pair = cur.withColumn("prev_month", F.add_months("current_month", -1)).join(
        prev, ["scope", "prev_month"], "left")
    return pair.withColumn("prev_max_day", F.coalesce("prev_max_day", F.lit(0)))


def _daily_won(scoped: DataFrame, pair: DataFrame) -> DataFrame:
    """Won counts per (scope, day) in the current and the previous month."""
    won = scoped.filter(F.col("outcome") == "won").join(
        pair.select("scope", "current_month", "prev_month"), "scope")
    m = month_start("sale_date")
    return won.groupBy("scope", F.dayofmonth("sale_date").alias("day")).agg(
        F.sum(F.when(m == F.col("current_month"), F.col("n")).otherwise(0)).alias("cur_n"),
        F.sum(F.when(m == F.col("prev_month"), F.col("n")).otherwise(0)).alias("prev_n"))


def cumulative_wins_frame(scoped: DataFrame) -> DataFrame:
    pair = _month_pair(scoped)
    spine = pair.select("scope", "cur_max_day", "prev_max_day", F.explode(
        F.sequence(F.lit(1), F.greatest("cur_max_day", "prev_max_day"))).alias("day"))
    days = spine.join(_daily_won(scoped, pair), ["scope", "day"], "left")
    running = Window.partitionBy("scope").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cur = F.sum(F.coalesce("cur_n", F.lit(0))).over(running)
    prev = F.sum(F.coalesce("prev_n", F.lit(0))).over(running)
    return days.select(
        "scope", F.col("day").cast("int").alias("day"),
        F.when(F.col("day") <= F.col("cur_max_day"), cur).cast("bigint").alias("current"),
        F.when(F.col("day") <= F.col("prev_max_day"), prev).cast("bigint").alias("last_month"))


def rep_daily_cumulative_wins(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Cumulative wins by day of month, current against previous month, per scope."""
    return cumulative_wins_frame(scoped_once(spark, root, as_of))


def pace_frame(scoped: DataFrame) -> DataFrame:
    pair = _month_pair(scoped)
    daily = _daily_won(scoped, pair)
    prev_same = (daily.join(pair.select("scope", "cur_max_day"), "scope")
                 .filter(F.col("day") <= F.col("cur_max_day"))
                 .groupBy("scope").agg(F.sum("prev_n").alias("prev_to_same_day")))
    perf = performance_frame(scoped)
    rate = F.col("contract_rate").cast("decimal(10,1)")
    rate_diff = perf.groupBy("scope").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(rate, "month").alias("_latest"),
        F.min_by(rate, "month").alias("_earlier")).select(
        "scope", F.when(F.col("_n") == 2, F.round(F.col("_latest") - F.col("_earlier"), 1))
        .cast("double").alias("rate_diff"))
    out = pair.join(prev_same, "scope", "left").join(rate_diff, "scope", "left")
    cur_to_date = F.col("cur_won").cast("bigint")
    prev_to_same = F.coalesce("prev_to_same_day", F.lit(0)).cast("bigint")
    days_in_month = F.dayofmonth(F.last_day("current_month"))
    projected = ratio(cur_to_date * days_in_month, F.col("cur_max_day"), 0).cast("bigint")
    last_total = F.when(F.col("prev_max_day") > 0, F.col("prev_won")).cast("bigint")
    return out.select(
        "scope", "current_month", F.col("cur_max_day").cast("int").alias("cur_max_day"),
        cur_to_date.alias("cur_to_date"), prev_to_same.alias("prev_to_same_day"),
        pct(cur_to_date - prev_to_same, prev_to_same, 1).alias("same_period_diff_pct"),
        projected.alias("projected_total"), last_total.alias("last_month_total"),
        (projected >= last_total).alias("on_track"), "rate_diff")


def rep_pace_projection(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF) -> DataFrame:
    """Month-to-date pace against the previous month, month-end projection and rate change."""
    return pace_frame(scoped_once(spark, root, as_of))


def roster_frame(sales: DataFrame) -> DataFrame:
    reps = (sales.filter(F.col("sales_rep_email").isNotNull())
            .groupBy(F.col("sales_rep_email").alias("rep_id"))
            .agg(F.max("sales_rep_name").alias("rep_name")))
    ordered = numbered(reps, ["rep_name", "rep_id"], name="before").withColumn("sort_order", F.col("before") + 1)
    everyone = reps.sparkSession.createDataFrame([(ALL, ALL, 0)], "rep_id string, rep_name string, sort_order int")
    return everyone.unionByName(ordered.select("rep_id", "rep_name", F.col("sort_order").cast("int")))


def rep_roster(spark: SparkSession, root: str) -> DataFrame:
    """Selectable reps by email with display name, after an ALL entry."""
    return roster_frame(Feeds(spark, root).sales_results)


REPORTS = {
    "rep_monthly_performance": performance_frame,
    "rep_loss_reasons": loss_reasons_frame,
    "rep_category_win_rate": category_win_rate_frame,
    "rep_daily_cumulative_wins": cumulative_wins_frame,
    "rep_pace_projection": pace_frame,
}


def rep_stats_refresh(spark: SparkSession, root: str, as_of: _dt.date = defaults.AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """Write the five rep reports for one as_of, each replacing its previous version.

    The shared pre-aggregate is written once and all five reports read it, so
    the sales ledger is scanned once per refresh.
    """
    store = store or TableStore.for_root(spark, root)
    scoped = store.publish(scoped_daily(Feeds(spark, root).sales_results, as_of), "rep_scoped_daily",
                           comment=f"Sales pre-aggregated per scope and day before {as_of}")
    counts = []
    for name, build in REPORTS.items():
        published = store.publish(build(scoped), name, comment=f"{name} as of {as_of}")
        counts.append((name, published.count()))
    return spark.createDataFrame(counts, "table string, row_count bigint")
