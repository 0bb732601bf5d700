"""Jobs without expected-result SQL, against brute-force versions or invariants."""

import json
import re

import pyarrow.parquet as pq

from showroom import defaults
from showroom.plans import assistant, customers, reports
from showroom.sources.tables import TableStore
from tests.compare import rows_of_spark, same_rows
from tests.conftest import sample


def test_rep_stats_refresh_writes_the_reports(spark):
    root = sample("sf0.01")
    store = TableStore(spark, database="rep_stats_test")
    counts = dict(reports.rep_stats_refresh(spark, root, store=store).collect())
    assert set(counts) == set(reports.REPORTS)
    for name, job in (("rep_monthly_performance", reports.rep_monthly_performance),
                      ("rep_pace_projection", reports.rep_pace_projection),
                      ("rep_daily_cumulative_wins", reports.rep_daily_cumulative_wins)):
        direct = job(spark, root)
        written = store.read(name).select(*direct.columns)
        assert counts[name] == direct.count()
        assert same_rows(rows_of_spark(written), rows_of_spark(direct))[0], name


def test_quotes_match_python_regex_over_sample(spark):
    root = sample("sf0.01")
    visits = pq.read_table(f"{root}/visit_transcripts.parquet").to_pylist()
    want = set()
    for v in visits:
        text = v["transcript_text"]
        if not text:
            continue
        found = [(m.start(), "bold", m.group(1)) for m in re.finditer(assistant.BOLD_PATTERN, text)]
        found += [(m.start(), "quote", m.group(1) or m.group(2)) for m in re.finditer(assistant.QUOTE_PATTERN, text)]
        for seq, (_, kind, inner) in enumerate(sorted(found, key=lambda f: (f[0], f[1])), start=1):
            want.add((v["transcript_id"], seq, kind, inner))
    got = {tuple(r) for r in assistant.quote_extraction(spark, root).collect()}
    assert got == want and got


def test_script_sections_match_python_over_sample(spark):
    root = sample("sf0.01")
    parsed = assistant.parsed_outputs(spark.read.parquet(f"{root}/model_outputs.parquet")).filter("parsed_ok")
    want = set()
    for row in parsed.collect():
        recs = json.loads(row.payload).get("recommendations")
        if not isinstance(recs, list):
            continue
        for item in recs:
            if not isinstance(item, dict) or not item.get("talk_script"):
                continue
            sections, title, lines = [], None, []
            for line in re.split(r"\r?\n", item["talk_script"]):
                if line.startswith("## "):
                    continue
                if line.startswith("### "):
                    if title is not None:
                        sections.append((title, "\n".join(lines).strip()))
                    title, lines = line[4:].strip(), []
                elif title is not None:
                    lines.append(line)
            if title is not None:
                sections.append((title, "\n".join(lines).strip()))
            kept = [s for s in sections if s[1]]
            for no, (t, b) in enumerate(kept, start=1):
                want.add((row.output_id, int(item.get("rank", 0)), no, t, b))
    got = {tuple(r) for r in assistant.script_sections(spark, root).collect()}
    assert got == want and got


def test_recommendation_prompt_is_the_cut_of_the_full_text(spark):
    root = sample("sf0.001")
    prompts = {r.customer_id: r.prompt for r in customers.recommendation_prompt_assembly(spark, root).collect()}
    stock = sorted(pq.read_table(f"{root}/vehicle_inventory.parquet").to_pylist(), key=lambda v: v["vehicle_id"])
    block = "\n".join(" | ".join([v["vehicle_key"], v["vehicle_name"], v["body_type"],
                                  str(v["price"]) if v["price"] is not None else "-", v["fuel_type"] or "-"])
                      for v in stock)
    for prompt in prompts.values():
        assert len(prompt) <= customers.PROMPT_CHARS
        head, _, listed = prompt.partition("Stock:\n")
        assert block.startswith(listed) or len(head) >= customers.PROMPT_CHARS - len("Stock:\n")


def test_customer_recommendation_refresh_invariants(spark):
    root = sample("sf0.01")
    store = TableStore(spark, database="refresh_test")
    first = customers.customer_recommendation_refresh(spark, root, store=store)
    rows = first.collect()
    assert rows and len({(r.customer_id, r.rank) for r in rows}) == len(rows)
    bands = {r.customer_id: (r.budget_min or 0, r.budget_max or defaults.NO_UPPER_BUDGET) for r in customers.customer_profiles(
        spark.read.parquet(f"{root}/opportunities.parquet")).collect()}
    prices = {}
    for unit in pq.read_table(f"{root}/vehicle_inventory.parquet").to_pylist():
        prices.setdefault(unit["vehicle_key"], set()).add(unit["price"])
    answers = assistant.recommendation_items(assistant.latest_parsed(
        spark.read.parquet(f"{root}/model_outputs.parquet"), "recommendation")).collect()
    fitting = {(i.customer_id, i.rank) for i in answers if i.customer_id in bands and any(
        p is not None and bands[i.customer_id][0] <= p <= bands[i.customer_id][1] for p in prices.get(i.vehicle_key, ()))}
    assert {(r.customer_id, r.rank) for r in rows} == fitting
    latest = {r.customer_id: r.output_id for r in assistant.latest_parsed(
        spark.read.parquet(f"{root}/model_outputs.parquet"), "recommendation").collect()}
    assert all(latest[r.customer_id] == r.source_output_id for r in rows)
    again = customers.customer_recommendation_refresh(spark, root, store=store)
    assert same_rows(rows_of_spark(again), rows_of_spark(first))[0]
    one = rows[0].customer_id
    only = customers.customer_recommendation_refresh(spark, root, customer_ids=[one], store=store)
    assert {r.customer_id for r in only.collect()} == {one}
    assert store.read("customer_recommendations").count() == len(rows)
