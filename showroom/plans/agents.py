"""Runs of the multi-agent assistant: what was said and looked up, by which agent and
with which tool, and a check of request roles.

A run is recorded either as a list of finished items or as the event lines of its
stream.  Both are read as the same steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.functions.jsontext import json_table
from showroom.sources.raw import Feeds
from showroom.sources.schemas import AGENT_ITEM

ROLES = ("user", "assistant", "system")


ADDED, TEXT, ARGUMENTS, CALLED = (f"response.{name}" for name in (
    "output_item.added", "output_text.delta", "function_call_arguments.delta", "function_call_arguments.done"))

# A message can open with the name of the agent that takes over.
NAME_TAG = r"(?sU)^<name>([^<]*)</name>\s*(.*)$"
STEP_KINDS = {"message": "message", "function_call": "call", "function_call_output": "result"}


def run_events() -> Column:
    """What a run put out, in order: its event lines where it was streamed, else its
    items, each as the event that adds it.  Lines that are no complete JSON are left
    out."""
    event = f"struct<type:string,item:{AGENT_ITEM.simpleString()},delta:string>"
    whole = F.filter("events", lambda line: F.try_parse_json(line).isNotNull())
    streamed = F.filter(F.transform(whole, lambda line: F.from_json(line, event)), lambda e: F.when(
        e["type"] == ADDED, e["item"].isNotNull()).when(e["type"].isin(TEXT, ARGUMENTS), e["delta"] != "")
        .otherwise(e["type"] == CALLED))
    return F.coalesce(F.transform("output_items", lambda item: F.struct(
        F.lit(ADDED).alias("type"), item.alias("item"), F.lit(None).cast("string").alias("delta"))), streamed)


def run_items() -> Column:
    """Items that a run put out as such, without the text and arguments streamed in parts."""
    return F.transform(F.filter(run_events(), lambda e: e["type"] == ADDED), lambda e: e["item"])


def agent_source(agent: Column | str) -> Column:
    """Where an agent looks things up, judged by its name."""
    name = F.lower(agent)
    has = lambda *words: F.greatest(*(name.contains(w) for w in words), F.lit(False))
    return F.when(has("knowledge"), "knowledge").when(has("assistant", "genie"), "company_data") \
        .when(has("tavily", "search"), "web").when(name.isNotNull(), "other")


def run_steps(agent_runs: DataFrame) -> DataFrame:
    """Steps of every run in order: run_id, trace_id, step_no, kind (message, call or
    result), tagged (the message names an agent), agent, tool, listed (not only pieced
    together from a stream) and text.

    ``text`` is what was said, a call's arguments or a result's output, null where there
    is none.  A name tag is taken off the message, and its agent stands on all steps up to
    the next tag.  A result has the tool of the last call before it.

    Streamed text between other events is a message of its own, because streams do not
    announce messages.  Streamed arguments belong to the call before them, or are a call
    without a tool if the line that announced it is lost."""
    events = agent_runs.select("run_id", "trace_id", F.posexplode(run_events()).alias("place", "event")) \
        .select("run_id", "trace_id", "place", "event.*")
    in_order = Window.partitionBy("run_id").orderBy("place")
    before, item_before = F.lag("type").over(in_order), F.lag("item.type").over(in_order)
    continues = F.when(F.col("type") == TEXT, before == TEXT).when(
        F.col("type") == ARGUMENTS, (before == ARGUMENTS) | (item_before == "function_call")).otherwise(F.col("type") == CALLED)
    steps = events.withColumn("begins", ~F.coalesce(continues, F.lit(False))).withColumn(
        "step_no", F.sum(F.col("begins").cast("int")).over(in_order)).filter("step_no > 0")
    parts = F.array_sort(F.collect_list(F.when(F.col("delta").isNotNull(), F.struct("place", "delta"))))
    steps = steps.groupBy("run_id", "trace_id", "step_no").agg(F.min_by(F.struct("type", "item"), "place").alias("first"), parts.alias("parts"))

    item = F.col("first.item")
    kind = F.when(F.col("first.type") == TEXT, "message").when(F.col("first.type") == ARGUMENTS, "call").when(
        (item["type"] != "message") | (item["role"] == "assistant"), F.create_map(*map(F.lit, sum(STEP_KINDS.items(), ())))[item["type"]])
    said = F.filter(item["content"], lambda part: (part["type"] == "output_text") & (part["text"] != ""))
    streamed = F.when(F.size("parts") > 0, F.array_join(F.transform("parts", lambda part: part["delta"]), ""))
    steps = steps.select("run_id", "trace_id", "step_no", kind.alias("kind"), item["name"].alias("name"), item.isNotNull().alias("listed"),
                         F.coalesce(F.get(said, 0)["text"], item["output"], streamed).alias("text")).filter("kind IS NOT NULL")
    tagged = F.coalesce((F.col("kind") == "message") & F.regexp_like("text", F.lit(NAME_TAG)), F.lit(False))
    steps = steps.withColumn("tagged", tagged)
    agent = F.last(F.when(F.col("tagged"), F.regexp_extract("text", NAME_TAG, 1)), ignorenulls=True)
    tool = F.last(F.when(F.col("kind") == "call", F.coalesce("name", F.lit(""))), ignorenulls=True)
    so_far = Window.partitionBy("run_id").orderBy("step_no")
    text = F.when(F.col("tagged"), F.regexp_extract("text", NAME_TAG, 2)).otherwise(F.col("text"))
    return steps.select("run_id", "trace_id", "step_no", "kind", "tagged", agent.over(so_far).alias("agent"), F.when(
        F.col("kind") != "message", F.nullif(tool.over(so_far), F.lit(""))).alias("tool"), "listed",
        F.when(F.regexp_like(text, F.lit(r"(?U)\S")) | (F.col("kind") != "message"), text).alias("text"))


def _answer_no(partition: Column | None = None) -> Column:
    """Number of the step that answers: the last message with text, if no call follows."""
    last = lambda condition: F.max(F.when(condition, F.col("step_no"))) if partition is None else \
        F.max(F.when(condition, F.col("step_no"))).over(Window.partitionBy(partition))
    said, called = last((F.col("kind") == "message") & F.col("text").isNotNull()), last(F.col("kind") == "call")
    return F.when(called.isNull() | (said > called), said)


def agent_output_flatten(spark: SparkSession, root: str) -> DataFrame:
    """What to show of each run, in order, one row per step: messages, calls with their
    arguments where streamed, results, and handovers to another agent, with that agent
    and the source it looks things up in.

    A message that only names an agent is a handover and has no text.  The last message
    with text is the run's answer, unless a call follows it: such a run ended before it
    answered."""
    steps = run_steps(Feeds(spark, root).agent_runs)
    steps = steps.withColumn("is_answer", F.coalesce(F.col("step_no") == _answer_no(F.col("run_id")), F.lit(False)))
    shown = steps.filter((F.col("kind") != "message") | F.col("tagged") | F.col("text").isNotNull())
    kind = F.when((F.col("kind") == "message") & F.col("text").isNull(), "handover").otherwise(F.col("kind"))
    return shown.select("run_id", "trace_id", F.row_number().over(Window.partitionBy("run_id").orderBy("step_no")).alias("step_no"),
                        kind.alias("type"), "agent", agent_source("agent").alias("source"), "tool", "text", "is_answer")


def agent_event_fold(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: planning (what was said before the first call), calls (tool and
    arguments), results (tool and output), both in order, and the answer.

    Planning is null for a run that answers without a call, and the answer for one that
    ended on a call or its result.  A run that put out nothing has empty lists."""
    runs = Feeds(spark, root).agent_runs
    steps = run_steps(runs).groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("step_no", "kind", "tool", "text"))).alias("steps"),
                                                  _answer_no().alias("answer_no"),
                                                  F.min(F.when(F.col("kind") == "call", F.col("step_no"))).alias("first_call"))
    of_kind = lambda kind, name: F.coalesce(F.transform(
        F.filter("steps", lambda s: s["kind"] == kind), lambda s: F.struct(s["tool"].alias("tool"), s["text"].alias(name))),
        F.array().cast(f"array<struct<tool:string,{name}:string>>"))
    planned = F.filter("steps", lambda s: (s["kind"] == "message") & (s["step_no"] < F.col("first_call")) & s["text"].isNotNull())
    answer = F.get(F.filter("steps", lambda s: s["step_no"] == F.col("answer_no")), 0)["text"]
    return runs.select("run_id", "trace_id").join(steps, "run_id", "left").select(
        "run_id", "trace_id", F.when(F.size(planned) > 0, F.array_join(F.transform(planned, lambda s: s["text"]), "\n")).alias("planning"),
        of_kind("call", "arguments").alias("calls"), of_kind("result", "output").alias("results"), answer.alias("answer"))


def agent_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: the source it looks things up in, runs with its name tag, tagged
    messages, those that only hand over, calls up to the run's next tag, and the mean
    judge score of these runs' answers, each judged answer counted once."""
    feeds = Feeds(spark, root)
    steps = run_steps(feeds.agent_runs).filter("agent IS NOT NULL")
    counts = steps.groupBy("agent").agg(
        F.count_distinct(F.when(F.col("tagged"), F.col("run_id"))).alias("runs"), F.count_if("tagged").alias("messages"),
        F.count_if(F.col("tagged") & F.col("text").isNull()).alias("notices"),
        F.count_if((F.col("kind") == "call") & F.col("listed")).alias("calls"))
    scores = feeds.quality_logs.select("trace_id", F.col("judge_scores.overall").alias("score")).filter("score IS NOT NULL")
    judged = steps.select("agent", "trace_id").distinct().join(scores, "trace_id").groupBy("agent").agg(F.avg("score").alias("avg_judge_score"))
    return counts.join(judged, "agent", "left").select("agent", agent_source("agent").alias("source"), "runs", "messages", "notices", "calls",
                                                       "avg_judge_score")


def tool_output_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Each tool result of every run as a table: run_id, result_no, tool, columns and rows
    (see :func:`json_table`; both null when the output is no table)."""
    results = run_steps(Feeds(spark, root).agent_runs).filter("kind = 'result'")
    number = F.row_number().over(Window.partitionBy("run_id").orderBy("step_no"))
    return results.select("run_id", number.alias("result_no"), "tool", json_table(F.col("text")).alias("table")).select(
        "run_id", "result_no", "tool", "table.columns", "table.rows")


def agent_tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per tool: runs that used it, calls, results, and how many results were tables
    with how many rows.  A result belongs to the last call before it in its run."""
    items = Feeds(spark, root).agent_runs.select("run_id", F.posexplode(run_items()).alias("place", "item")).filter(
        F.col("item.type").isin("function_call", "function_call_output"))
    is_call = F.col("item.type") == "function_call"
    # Outputs are measured before the shuffle, which then carries numbers only.
    steps = items.select("run_id", "place", is_call.alias("is_call"), F.when(is_call, F.coalesce("item.name", F.lit(""))).alias("name"),
                         F.when(~is_call, F.array_size(json_table(F.col("item.output"))["rows"])).alias("rows"))
    so_far = Window.partitionBy("run_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tool = F.coalesce(F.last("name", ignorenulls=True).over(so_far), F.lit(""))
    return steps.withColumn("tool", tool).groupBy("tool").agg(
        F.countDistinct("run_id").alias("runs"), F.count_if("is_call").alias("calls"), F.count_if(~F.col("is_call")).alias("results"),
        F.count("rows").alias("table_results"), F.coalesce(F.sum("rows"), F.lit(0)).alias("result_rows"))


def message_role_check(spark: SparkSession, root: str) -> DataFrame:
    """Request messages whose role is not exactly user, assistant or system."""
    feeds = Feeds(spark, root)

    def listed(table: str, rows: DataFrame, key: str, messages: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table"), F.col(key).alias("row_key"),
                           F.posexplode(messages).alias("place", "message"))

    messages = listed("traces", feeds.traces, "trace_id", "request.messages").union(
        listed("agent_runs", feeds.agent_runs, "run_id", "messages"))
    role = F.col("message.role")
    return messages.filter(role.isNull() | ~role.isin(*ROLES)).select(
        "table", "row_key", (F.col("place") + 1).alias("position"), role.alias("role"))
