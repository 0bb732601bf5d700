"""Runs of the multi-agent assistant.  All runs and answers here are made up for the tests."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from showroom.functions.jsontext import is_json, json_object_payload, json_table, lenient_list
from showroom.plans import agents
from showroom.sources.schemas import LOGS
from tests.conftest import sample
from tests.tables import make_root


def column_of(spark, texts, make):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", make(F.col("t")).alias("x")).collect()
    return {r.t: r.x for r in rows}


def test_only_whole_json_is_json(spark):
    good = ['{"a": 1}', '{"a": 1, "a": 2}', ' [1, {"b": "]"}] ', '"x"', "0"]
    bad = ['{"a": 1} ] and {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}}', '{"a": 1}, "z": 1', '{"a": 1}], "k": [2', "{'a': 1}", '{"a": 1} x',
           '{"a": NaN}', '{"a": 1', "", "text", None]
    assert column_of(spark, good + bad, is_json) == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
    answers = {'Here: {"a": 1} ] and {"b": 2}': None, '{"a": 1, "a": 2}': '{"a": 1, "a": 2}', 'So: {"a": "}"}.': '{"a": "}"}',
               '```json\n[{"a": 1}]\n```': None, '```\n {"a": 1} \n``` {': '{"a": 1}'}
    assert column_of(spark, answers, json_object_payload) == answers


def test_text_that_looks_like_a_list_is_one_text(spark):
    lists = {'{"x": "[\\"a\\"]"}': ['["a"]'], '{"x": ["a", 1, null]}': ["a", "1", None], '{"x": ""}': [], '{"x": null}': [], "{}": [], '{"x": []}': [],
             '{"x": "a"}': ["a"]}
    assert column_of(spark, lists, lambda t: lenient_list(t, "x")) == lists


def test_tables_in_tool_outputs(spark):
    tables = {
        '[{"b": 1, "a": null}, {"a": "x", "c": 2}]': (["b", "a"], [["1", None], [None, "x"]]), '[{"a": 1}, 2]': (["a"], [["1"], [None]]),
        '{"columns": ["a", "b"], "data": [[1, null], ["x", {"y": 1}]]}': (["a", "b"], [["1", None], ["x", '{"y":1}']]),
        '{"columns": [], "data": [[1], [2], [3]]}': ([], [["1"], ["2"], ["3"]]), '{"schema": {"fields": []}, "rows": []}': ([], []),
        '{"schema": {"fields": [{"name": "q"}]}, "rows": [[1]]}': (["q"], [["1"]]),
        '{"columns": ["a"], "schema": {"fields": [{"name": "q"}]}, "rows": [[1]]}': (["q"], [["1"]])}
    others = ["[]", '[1, {"a": 1}]', '["{}"]', '{"data": [1]}', '[{"a": 1}] more', '[{"a": 1}] ] more', '[{"a": 1', "", "text", None]
    found = column_of(spark, [*tables, *others], json_table)
    assert {t: x and (x.columns, x.rows) for t, x in found.items()} == tables | dict.fromkeys(others)


def run_of(spark, items=None, events=None):
    """A feed folder with one run."""
    root = make_root(spark, {})
    spark.createDataFrame([("run", "t", None, None, None, items, events)], LOGS["agent_runs"]).write.parquet(f"{root}/agent_runs.parquet")
    return root


def item(kind, name=None, output=None, text=None):
    return dict(type=kind, role="assistant" if kind == "message" else None, name=name, output=output,
                content=None if text is None else [dict(type="output_text", text=text)])


def test_tool_usage_counts_results_for_the_last_call(spark):
    items = [item("function_call_output", output="x"), item("function_call", "find"), item("message"),
             item("function_call_output", output='[{"a": 1}]'), item("function_call")]
    assert sorted(tuple(r) for r in agents.agent_tool_usage(spark, run_of(spark, items)).collect()) == [("", 1, 1, 1, 0, 0), ("find", 1, 1, 1, 1, 1)]


def streamed_run():
    add = lambda **item: {"type": "response.output_item.added", "item": item}
    said, arguments = ({"type": f"response.{kind}.delta"} for kind in ("output_text", "function_call_arguments"))
    done = {"type": "response.function_call_arguments.done"}
    # The last call was announced by a line that is cut off.
    return [json.dumps(e) for e in (
        said | {"delta": "Let me "}, said | {"delta": "look."}, add(type="function_call", name="find"), arguments | {"delta": '{"a"'},
        arguments | {"delta": ": 1}"}, done, add(type="function_call_output", output="x"), said | {"delta": "Two "},
        said | {"delta": "cars."})], ['{"type": "response.output_item.ad', json.dumps(arguments | {"delta": "{}"}), json.dumps(done), "[DONE]"]


def test_streamed_parts_are_joined_into_steps(spark):
    events, lost_call = streamed_run()
    steps = [(1, "message", None, "Let me look."), (2, "call", "find", '{"a": 1}'), (3, "result", "find", "x"), (4, "message", None, "Two cars.")]
    shown = lambda root: sorted((r.step_no, r.type, r.tool, r.text, r.is_answer) for r in agents.agent_output_flatten(spark, root).collect())
    assert shown(run_of(spark, events=events)) == [(*s, s[0] == 4) for s in steps]
    # A run that goes on with a call has not answered.
    assert shown(run_of(spark, events=events + lost_call)) == [(*s, False) for s in [*steps, (5, "call", None, "{}")]]


def test_runs_are_folded(spark):
    events, lost_call = streamed_run()
    fold = lambda **run: tuple(agents.agent_event_fold(spark, run_of(spark, **run)).first())
    calls, results = [("find", '{"a": 1}')], [("find", "x")]
    assert fold(events=events) == ("run", "t", "Let me look.", calls, results, "Two cars.")
    assert fold(events=events + lost_call) == ("run", "t", "Let me look.", [*calls, (None, "{}")], results, None)
    assert fold(events=[]) == fold() == ("run", "t", None, [], [], None)
    assert fold(items=[item("message", text="Hello")]) == ("run", "t", None, [], [], "Hello")


def test_name_tags_become_agents(spark):
    items = [item("message", text="<name>web-search</name>"), item("function_call", "find"), item("function_call_output", output="x"),
             item("message", text="<name>Boss</name>\n Buy it."), item("message", text=" "), item("message", text="<name>genie</name> \n")]
    rows = [tuple(r)[2:] for r in agents.agent_output_flatten(spark, run_of(spark, items)).orderBy("step_no").collect()]
    assert rows == [(1, "handover", "web-search", "web", None, None, False), (2, "call", "web-search", "web", "find", None, False),
                    (3, "result", "web-search", "web", "find", "x", False), (4, "message", "Boss", "other", None, "Buy it.", True),
                    (5, "handover", "genie", "company_data", None, None, False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contribution_matches_runs_read_one_by_one(spark, folder):
    found = defaultdict(lambda: dict(runs=set(), traces=set(), messages=0, notices=0, calls=0))
    for run in spark.read.parquet(f"{sample(folder)}/agent_runs.parquet").collect():
        items, before = [], None
        for line in run.events or []:
            try:
                event = json.loads(line)
            except ValueError:
                continue
            if event["type"] == "response.output_item.added":
                items.append((event["item"]["type"], ""))
            elif event["type"] == "response.output_text.delta":
                text = items.pop()[1] if before == event["type"] else ""
                items.append(("message", text + event["delta"]))
            before = event["type"]
        for i in run.output_items or []:
            items.append((i.type, next((c.text for c in i.content or [] if c.text), "")))
        agent = None
        for kind, text in items:
            tag = re.match("<name>([^<]*)</name>", text) if kind == "message" else None
            if tag:
                agent = found[tag[1]]
                agent["runs"].add(run.run_id), agent["traces"].add(run.trace_id)
                agent["messages"] += 1
                agent["notices"] += not text[tag.end():].strip()
            elif agent and kind == "function_call":
                agent["calls"] += 1
    logs = [(r.trace_id, r.judge_scores.overall) for r in spark.read.parquet(f"{sample(folder)}/quality_logs.parquet").collect()
            if r.judge_scores and r.judge_scores.overall is not None]
    result = {r.agent: r for r in agents.agent_contribution(spark, sample(folder)).collect()}
    assert result.keys() == found.keys() and result
    for name, a in found.items():
        r, scores = result[name], [s for t, s in logs if t in a["traces"]]
        assert (r.runs, r.messages, r.notices, r.calls) == (len(a["runs"]), a["messages"], a["notices"], a["calls"])
        assert r.avg_judge_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def test_normalised_outputs_agree_with_tool_usage(spark):
    tables = agents.tool_output_normalise(spark, sample("sf0.01"))
    counts = {r.tool: (r.n, r.tables, r.rows) for r in tables.groupBy(F.coalesce("tool", F.lit("")).alias("tool")).agg(
        F.count("*").alias("n"), F.count("columns").alias("tables"), F.sum(F.array_size("rows")).alias("rows")).collect()}
    usage = {r.tool: (r.results, r.table_results, r.result_rows) for r in agents.agent_tool_usage(spark, sample("sf0.01")).collect()}
    assert counts == usage


def test_roles_are_compared_exactly(spark):
    root = make_root(spark, {"traces": [dict(trace_id="a", request=dict(messages=[dict(role=r) for r in ("user", "User", None, "system ", "")])),
                                        dict(trace_id="b", request=dict(messages=[])), dict(trace_id="c")]})
    spark.createDataFrame([("r", None, None, None, [("assistant", "x"), ("tool", "y")], None, None)], LOGS["agent_runs"]).write.parquet(
        f"{root}/agent_runs.parquet")
    assert {tuple(r) for r in agents.message_role_check(spark, root).collect()} == {
        ("traces", "a", 2, "User"), ("traces", "a", 3, None), ("traces", "a", 4, "system "), ("traces", "a", 5, ""), ("agent_runs", "r", 2, "tool")}
