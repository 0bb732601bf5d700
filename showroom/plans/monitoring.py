"""Assistant monitoring: human evaluations, judged-answer quality, trace
metrics per time bucket, gateway health and span trees."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom import defaults
from showroom.functions.columns import non_blank, pct, ratio, tier, utc_date
from showroom.operators.latest import latest_per_key
from showroom.operators.ranking import numbered
from showroom.sources.raw import Feeds
from showroom.sources.tables import TableStore

EVALUATION_COLUMNS = ("trace_id", "rating", "feedback", "ground_truth", "evaluator", "evaluated_at")


# ---------------------------------------------------------------- evaluations

def latest_evaluations_frame(evaluations: DataFrame) -> DataFrame:
    """Current evaluation per trace: latest evaluated_at, ties to the highest
    rating, then greatest feedback, ground truth and evaluator (nulls lowest)."""
    return latest_per_key(evaluations.distinct(), ["trace_id"],
                          ["evaluated_at", "rating", "feedback", "ground_truth", "evaluator"])


def new_rows(log: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Rows not already in the log (whole-row identity, nulls equal), each once, so
    that submitting the same batch again adds nothing."""
    fresh = rows.distinct()
    if log is None:
        return fresh
    same = None
    for c in rows.columns:
        cond = fresh[c].eqNullSafe(log[c])
        same = cond if same is None else same & cond
    return fresh.join(log, same, "left_anti")


def latest_evaluation(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append new human evaluations to the evaluation log and return the current one per trace."""
    store = store or TableStore.for_root(spark, root)
    incoming = Feeds(spark, root).human_evaluations.select(*EVALUATION_COLUMNS)
    log = store.read("human_evaluation_log") if store.exists("human_evaluation_log") else None
    return latest_evaluations_frame(store.append(new_rows(log, incoming), "human_evaluation_log",
                                                 comment="Append-only log of human evaluations"))


def merged_logs(quality_logs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Quality logs with ``evaluation``: the trace's latest human evaluation,
    else the one embedded in the log (may be null)."""
    latest = latest_evaluations_frame(evaluations)
    ev = latest.select("trace_id", F.struct("rating", "feedback", "ground_truth", "evaluator",
                                            "evaluated_at").alias("_latest"))
    out = quality_logs.join(ev, "trace_id", "left")
    return out.withColumn("evaluation", F.coalesce("_latest", "human_evaluation")).drop("_latest")


def ground_truth_set(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish ``ground_truth_set``: judged answers whose current evaluation says what
    the answer should have been, as the reference set for improving prompts."""
    store = store or TableStore.for_root(spark, root)
    feeds = Feeds(spark, root)
    rows = merged_logs(feeds.quality_logs, feeds.human_evaluations).filter(non_blank("evaluation.ground_truth"))
    return store.publish(rows.select(
        "id", "trace_id", "trace_type", "question", "answer", F.col("evaluation.ground_truth").alias("expected"),
        "evaluation.rating", "evaluation.feedback", "evaluation.evaluator"), "ground_truth_set",
        comment="Answers that reviewers expect, with question and given answer")


def judge_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How well the judge's scores agree with reviewers' ratings, per trace type and, with
    trace_type null, over all: means, mean difference, correlation, bad answers that the
    judge missed (score 4 or more, rating below 3) and false alarms (the reverse)."""
    feeds = Feeds(spark, root)
    pairs = merged_logs(feeds.quality_logs, feeds.human_evaluations).select(
        "trace_type", F.col("judge_scores.overall").alias("score"), F.col("evaluation.rating").cast("double").alias("rating")).filter(
        F.col("score").between(1, 5) & F.col("rating").between(1, 5))
    varied = (F.min("score") < F.max("score")) & (F.min("rating") < F.max("rating"))
    measures = [F.count("*").alias("pairs"), F.avg("score").alias("mean_judge"), F.avg("rating").alias("mean_rating"),
                F.avg(F.abs(F.col("score") - F.col("rating"))).alias("mean_gap"), F.when(varied, F.corr("score", "rating")).alias("correlation"),
                F.count_if((F.col("score") >= 4) & (F.col("rating") < 3)).alias("missed"),
                F.count_if((F.col("score") < 3) & (F.col("rating") >= 4)).alias("false_alarms")]
    return pairs.groupBy("trace_type").agg(*measures).union(pairs.agg(*measures).select(F.lit(None).cast("string").alias("trace_type"), "*"))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals, open alerts, mean judge score, evaluation coverage and evaluators."""
    feeds = Feeds(spark, root)
    logs = merged_logs(feeds.quality_logs, feeds.human_evaluations)
    evaluated = F.col("evaluation").isNotNull()
    overall = F.col("judge_scores.overall").cast("decimal(30,10)")
    agg = logs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("needs_review") & ~evaluated).alias("needs_review"),
        F.avg(overall).alias("_avg"), F.count_if(evaluated).alias("evaluated"),
        F.array_sort(F.collect_set("evaluation.evaluator")).alias("evaluators"))
    return agg.select(
        "total", "needs_review", (F.col("total") - F.col("needs_review")).alias("ok"),
        F.coalesce(F.round("_avg", 2).cast("double"), F.lit(0.0)).alias("avg_judge_score"),
        "evaluated", (F.col("total") - F.col("evaluated")).alias("unevaluated"), "evaluators")


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean rating, rating distribution 5..1 (empty buckets 0) and ground-truth coverage."""
    latest = latest_evaluations_frame(Feeds(spark, root).human_evaluations)
    buckets = [F.count_if(F.col("rating") == r).alias(f"r{r}") for r in (5, 4, 3, 2, 1)]
    return latest.agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.coalesce(F.avg("rating"), F.lit(0.0)).cast("double").alias("avg_rating"), *buckets,
        F.count_if(F.col("ground_truth").isNotNull() & (F.col("ground_truth") != "")).alias("with_ground_truth"))


# Sort modes of the reviewer list: (column, direction); nulls always sort last.
SORTS = {
    "newest": [("timestamp", "desc")],
    "oldest": [("timestamp", "asc")],
    "score_asc": [("overall", "asc")],
    "score_desc": [("overall", "desc")],
    "latency_desc": [("execution_time_ms", "desc")],
    "tokens_desc": [("tokens.total", "desc")],
}


def _sort_columns(sort: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in SORTS[sort]]


def quality_log_search(spark: SparkSession, root: str, review: str | None = None,
                       evaluated: str | None = None, evaluator: str | None = None,
                       trace_type: str | None = None, q: str | None = None,
                       date_from: _dt.date | None = None, date_to: _dt.date | None = None,
                       min_latency: int | None = None, min_tokens: int | None = None,
                       sort: str = "newest", limit: int = 50, offset: int = 0) -> DataFrame:
    """Filter, sort and page merged quality logs for reviewers, with the count before paging."""
    if sort not in SORTS:
        raise ValueError(f"sort must be one of {sorted(SORTS)}")
    if not 1 <= limit <= 100 or offset < 0:
        raise ValueError("limit must be 1..100 and offset >= 0")
    feeds = Feeds(spark, root)
    logs = merged_logs(feeds.quality_logs, feeds.human_evaluations).withColumn(
        "overall", F.col("judge_scores.overall"))
    conds: list[Column] = []
    if review == "needs_review":
        conds.append(F.col("needs_review"))
    elif review == "ok":
        conds.append(~F.col("needs_review"))
    if evaluated == "yes":
        conds.append(F.col("evaluation").isNotNull())
    elif evaluated == "no":
        conds.append(F.col("evaluation").isNull())
    if evaluator:
        conds.append(F.col("evaluation.evaluator") == F.lit(evaluator))
    if trace_type:
        conds.append(F.col("trace_type") == F.lit(trace_type))
    if q:
        needle = F.lit(q.lower())
        conds.append(F.lower(F.coalesce("customer_name", F.lit(""))).contains(needle)
                     | F.lower(F.coalesce("question", F.lit(""))).contains(needle)
                     | F.lower(F.coalesce("answer", F.lit(""))).contains(needle))
    day = utc_date("timestamp")
    if date_from:
        conds.append(day >= F.lit(date_from))
    if date_to:
        conds.append(day <= F.lit(date_to))
    if min_latency is not None:
        conds.append(F.col("execution_time_ms") >= F.lit(min_latency))
    if min_tokens is not None:
        conds.append(F.col("tokens.total") >= F.lit(min_tokens))
    for cond in conds:
        logs = logs.filter(cond)
    order = _sort_columns(sort) + [F.col("id").asc()]
    total = logs.select(F.count(F.lit(1))).scalar()
    page = logs.orderBy(*order).offset(offset).limit(limit)
    position = (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("int")
    return page.select("id", "trace_id", "timestamp", "trace_type", "overall",
                       F.col("evaluation.evaluator").alias("evaluator"), position.alias("position"),
                       total.alias("filtered_total"))


def score_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Quality tier of each judged answer: good (>= 4), fair (>= 3), poor."""
    logs = Feeds(spark, root).quality_logs
    return logs.select("id", F.col("judge_scores.overall").alias("overall"),
                       tier("judge_scores.overall", [(4, "good"), (3, "fair")], "poor").alias("judge_tier"))


# ---------------------------------------------------------------- traces

def event_time(ms: str = "timestamp_ms") -> Column:
    return F.timestamp_millis(F.col(ms))


def request_metrics_frame(traces: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per time bucket: requests, latency mean and exact interpolated percentiles,
    errors and tokens."""
    t = traces.select(event_time().alias("event_time"), "execution_time_ms", "status",
                      F.col("response.usage.total_tokens").alias("tokens"))
    agg = t.groupBy(F.window("event_time", width).start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("execution_time_ms").alias("avg_latency_ms"),
        F.percentile("execution_time_ms", [0.5, 0.95, 0.99]).alias("_p"),
        F.count_if(F.col("status") == "ERROR").alias("error_count"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("token_throughput"))
    return agg.select("bucket_start", "requests", F.col("avg_latency_ms").cast("double"),
                      F.col("_p")[0].alias("p50_latency_ms"), F.col("_p")[1].alias("p95_latency_ms"),
                      F.col("_p")[2].alias("p99_latency_ms"), "error_count", "token_throughput")


def request_metrics(spark: SparkSession, root: str, width: str = "1 minute") -> DataFrame:
    """Request rate, latency mean and percentiles, errors and tokens per time bucket."""
    return request_metrics_frame(Feeds(spark, root).traces, width)


def error_rate_alerts(spark: SparkSession, root: str, width: str = "1 minute") -> DataFrame:
    """Buckets whose error rate exceeds five percent."""
    m = request_metrics_frame(Feeds(spark, root).traces, width)
    rate = F.col("error_count") / F.col("requests")
    return m.filter(rate > 0.05).select("bucket_start", "requests", "error_count", rate.alias("error_rate"))


def gateway_current(spark: SparkSession, root: str, now: _dt.datetime = defaults.NOW) -> DataFrame:
    """Gateway health at ``now``: last five minutes' mean rate and latencies,
    error rate, and the last hour's requests, tokens and cost.

    Minutes without traffic count as zero requests and contribute no latency,
    so five-minute means divide by five whatever the number of active minutes.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    # Whole minutes that start within the hour before ``now``.
    end_ms = -(-int(now.timestamp() * 1000) // 60_000) * 60_000
    start_ms = end_ms - 3_600_000
    hour = Feeds(spark, root).traces.filter((F.col("timestamp_ms") >= start_ms) & (F.col("timestamp_ms") < end_ms))
    m = request_metrics_frame(hour, "1 minute")
    last5 = F.col("bucket_start") >= F.lit(now - _dt.timedelta(minutes=5))

    def mean5(c: str) -> Column:
        return (F.coalesce(F.sum(F.when(last5, F.col(c))), F.lit(0)) / F.lit(5.0)).cast("double")

    agg = m.agg(
        mean5("requests").alias("requests_per_minute"), mean5("avg_latency_ms").alias("avg_latency_ms"),
        mean5("p50_latency_ms").alias("p50_latency_ms"), mean5("p95_latency_ms").alias("p95_latency_ms"),
        mean5("p99_latency_ms").alias("p99_latency_ms"),
        F.sum(F.when(last5, F.col("error_count"))).alias("_err"),
        F.sum(F.when(last5, F.col("requests"))).alias("_req"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("total_requests_1h"),
        F.coalesce(F.sum("token_throughput"), F.lit(0)).cast("bigint").alias("total_tokens_1h"))
    cost = (F.col("total_tokens_1h") * F.lit(defaults.USD_PER_TOKEN)).cast("double")
    return agg.select(
        "requests_per_minute", "avg_latency_ms", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms",
        F.when(F.coalesce("_req", F.lit(0)) > 0, F.col("_err") / F.col("_req")).otherwise(0.0)
        .cast("double").alias("error_rate"),
        "total_requests_1h", "total_tokens_1h", cost.alias("estimated_cost_1h_usd"),
        (cost * 24).alias("daily_cost_usd"))


def metrics_systematic_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every tenth one-minute bucket (0-based position) plus the last one."""
    series = request_metrics_frame(Feeds(spark, root).traces, "1 minute").select("bucket_start", "requests")
    series = numbered(series, ["bucket_start"], name="position").withColumn("position", F.col("position").cast("bigint"))
    last = series.agg(F.max("position")).scalar()
    return series.filter((F.col("position") % 10 == 0) | (F.col("position") == last))


def ops_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One-row operations summary of traces, ratings, usage by type and alerts."""
    feeds = Feeds(spark, root)
    ok = F.col("status") == "OK"
    name = F.coalesce(F.col("tags")["trace_name"], F.lit(""))
    rated = latest_evaluations_frame(feeds.human_evaluations).filter(F.col("rating").isNotNull())
    evaluations = rated.select(F.count(F.lit(1))).scalar()
    avg_rating = rated.select(F.coalesce(ratio(F.sum("rating"), F.count("rating"), 2), F.lit(0.0))).scalar()
    alerts = feeds.quality_logs.select(F.count_if(F.col("needs_review"))).scalar()
    agg = feeds.traces.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == "ERROR").alias("error"),
        ratio(F.sum(F.when(ok, F.col("execution_time_ms"))), F.count(F.when(ok, F.col("execution_time_ms"))), 1).alias("_lat"),
        F.coalesce(F.sum(F.when(ok, F.col("response.usage.total_tokens"))), F.lit(0)).cast("bigint")
        .alias("total_tokens"),
        *[F.count_if(name.contains(k)).alias(f"usage_{k}") for k in ("recommendation", "insight", "chat")])
    cost = F.round(F.col("total_tokens").cast("decimal(20,0)") * F.expr("CAST(0.000015 AS DECIMAL(10,6))"), 4)
    return agg.select(
        "total", "ok", "error",
        F.when(F.col("total") > 0, F.col("error") / F.col("total")).otherwise(0.0).cast("double").alias("error_rate"),
        F.coalesce("_lat", F.lit(0.0)).alias("avg_latency_ms"),
        "total_tokens", cost.cast("double").alias("estimated_cost_usd"),
        evaluations.alias("evaluations"), avg_rating.alias("avg_rating"),
        "usage_recommendation", "usage_insight", "usage_chat", alerts.alias("alert_count"))


def trace_flat_view(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """One flat row per trace: name, customer tag, last request message, error
    text, token counts, span count and model; optionally only one status."""
    t = Feeds(spark, root).traces
    if status:
        t = t.filter(F.col("status") == F.lit(status))
    name = F.col("tags")["trace_name"]
    with_model = F.filter("spans", lambda s: F.map_contains_key(s["attributes"], F.lit("model")))
    return t.select(
        "trace_id", event_time().alias("event_time"), "status",
        F.when(name.isNull() | (name == ""), F.lit("unknown")).otherwise(name).alias("trace_name"),
        F.col("tags")["customer_id"].alias("customer_id"),
        F.try_element_at(F.col("request.messages"), F.lit(-1))["content"].alias("last_message"),
        F.when(F.col("error").isNotNull(), F.concat_ws(": ", F.col("error.code"), F.col("error.message")))
        .alias("error_text"),
        F.col("response.usage.prompt_tokens").alias("prompt_tokens"),
        F.col("response.usage.completion_tokens").alias("completion_tokens"),
        F.col("response.usage.total_tokens").alias("total_tokens"),
        F.size("spans").cast("int").alias("span_count"),
        F.try_element_at(with_model, F.lit(1))["attributes"]["model"].alias("model"))


# ---------------------------------------------------------------- spans

def span_depths() -> Column:
    """Depth of each element of ``spans``: 0 when its parent is null or not in the
    trace, else the parent's depth + 1; null for repeated span ids, loops and spans
    below them.

    Every span points to its parent's place, a root to its own.  Following all
    pointers at once doubles the distance covered, so a chain of a thousand spans
    takes ten steps.  Parents are searched in the sorted ids, so a trace of many spans
    takes little more time than its share, and everything stays within its own row."""
    key = lambda name: F.concat(F.lit("="), name)
    by_id = F.array_sort(F.transform("spans", lambda s, i: F.struct(F.coalesce(key(s["span_id"]), F.lit("")).alias("id"), i.alias("at"))))
    halves = F.filter(F.array(*(F.lit(1 << k) for k in range(30, -1, -1))), lambda step: step <= F.size("spans"))

    def parents(tree: Column) -> Column:
        ids = tree["ids"]
        repeated = F.array_sort(F.transform(ids, lambda x, i: F.struct(x["at"].alias("at"), F.coalesce(
            (x["id"] == F.get(ids, i - 1)["id"]) | (x["id"] == F.get(ids, i + 1)["id"]), F.lit(False)).alias("is"))))
        # The last id up to the parent's in order, found by halving steps.
        above = F.transform("spans", lambda s: F.struct(key(s["parent_span_id"]).alias("id"), F.when(
            s["parent_span_id"].isNotNull(), F.aggregate(tree["halves"], F.lit(-1), lambda at, step: F.when(
                F.get(ids, at + step)["id"] <= key(s["parent_span_id"]), at + step).otherwise(at))).alias("at")))
        return F.zip_with(repeated, above, lambda r, p: F.when(r["is"], -2).when(
            F.get(ids, p["at"])["id"] == p["id"], F.get(ids, p["at"])["at"]).otherwise(-1))

    parent = F.transform(F.array(F.struct(by_id.alias("ids"), halves.alias("halves"))), parents)[0]

    def depths(parent: Column) -> Column:
        start = F.struct(F.transform(parent, lambda p, i: F.when(p >= 0, p).otherwise(i)).alias("to"),
                         F.transform(parent, lambda p: (p >= 0).cast("int")).alias("steps"))
        doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(parent) + 1)).cast("int"))
        reached = F.aggregate(doublings, start, lambda at, _: F.struct(
            F.transform(at["to"], lambda j: at["to"][j]).alias("to"),
            F.transform(at["steps"], lambda n, i: n + at["steps"][at["to"][i]]).alias("steps")))
        return F.transform(F.array(reached), lambda r: F.transform(
            r["steps"], lambda n, i: F.when(parent[r["to"][i]] == -1, n)))[0]

    return F.transform(F.array(parent), depths)[0]


def _spans_with_depth(traces: DataFrame) -> DataFrame:
    """One row per span with its 0-based position in the trace's span list."""
    pairs = traces.select("trace_id", "execution_time_ms", F.posexplode(
        F.arrays_zip(F.col("spans").alias("s"), span_depths().alias("depth"))).alias("position", "pair"))
    return pairs.select("trace_id", "execution_time_ms", "position", "pair.s.*", "pair.depth")


def span_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every span in its trace's call tree."""
    spans = _spans_with_depth(Feeds(spark, root).traces)
    first = F.min_by(F.struct("name", "depth"), "position").alias("first")
    return spans.groupBy("trace_id", "span_id").agg(first).select("trace_id", "span_id", "first.*")


def span_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One row per span: duration, width as a share of the trace time (at least
    3%), severity and tree depth."""
    spans = _spans_with_depth(Feeds(spark, root).traces)
    duration = F.col("end_time_ms") - F.col("start_time_ms")
    total = F.col("execution_time_ms")
    width = F.when(total <= 0, F.lit(100.0)).otherwise(
        F.greatest(duration / total * 100, F.lit(3.0)))
    severity = (F.when(F.col("status") == "ERROR", "error")
                .when((F.col("status") == "WARNING") | F.map_contains_key("attributes", F.lit("warning")), "warning")
                .otherwise("ok"))
    return spans.select(
        "trace_id", "position", "span_id", "name", duration.cast("bigint").alias("duration_ms"),
        width.cast("double").alias("width_pct"), severity.alias("severity"), "depth")


def trace_lookup(spark: SparkSession, root: str, trace_id: str = "tr-00-00000000") -> DataFrame:
    """The trace with exactly this id, with all its columns; no row when unknown."""
    return Feeds(spark, root).traces.filter(F.col("trace_id") == F.lit(trace_id))
