"""Language-model answers as data: JSON extraction, insight and recommendation
read views, talk-script sections and quoted phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.functions.jsontext import json_object_payload, json_text_or_empty, lenient_list
from showroom.operators.latest import latest_per_key
from showroom.sources.raw import Feeds

REC_ITEM = ("array<struct<rank:string,vehicle_key:string,vehicle_name:string,match_score:string,"
            "recommendation_reason:string,talk_script:string,key_selling_points:array<string>>>")


def parsed_outputs(model_outputs: DataFrame) -> DataFrame:
    """Each model answer with its JSON payload (null when none parses) and ``parsed_ok``."""
    payload = json_object_payload(F.col("raw_text"))
    return model_outputs.select("output_id", "customer_id", "kind", "generated_at",
                                payload.alias("payload")).select(
        "output_id", "customer_id", "kind", "generated_at",
        F.col("payload").isNotNull().alias("parsed_ok"), "payload")


def model_output_parse(spark: SparkSession, root: str) -> DataFrame:
    """One row per model answer: the extracted JSON object text, or a parse failure."""
    return parsed_outputs(Feeds(spark, root).model_outputs)


def latest_parsed(model_outputs: DataFrame, kind: str) -> DataFrame:
    """Per customer, the latest answer of ``kind`` whose payload parses
    (latest generated_at, ties to the largest output_id)."""
    ok = parsed_outputs(model_outputs).filter(F.col("parsed_ok") & (F.col("kind") == kind))
    return latest_per_key(ok, ["customer_id"], ["generated_at", "output_id"])


def int_or_zero(text: Column | str) -> Column:
    """JSON number text to int (fractions truncated), 0 when missing or not a number."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.try_cast("double").try_cast("int"), F.lit(0))


def recommendation_items(parsed: DataFrame, max_items: int | None = None) -> DataFrame:
    """Explode the ``recommendations`` list of parsed answers into one row per item,
    keeping list order as ``item_no`` (1..) and at most ``max_items`` items (default: all).
    ``ranks_repeat`` tells that two of an answer's items have the same rank."""
    items = F.from_json(F.get_json_object("payload", "$.recommendations"), REC_ITEM)
    if max_items is not None:
        items = F.slice(items, 1, max_items)
    ranks = F.transform(items, lambda item: int_or_zero(item["rank"]))
    exploded = parsed.select("output_id", "customer_id", "generated_at",
                             (F.size(F.array_distinct(ranks)) < F.size(ranks)).alias("ranks_repeat"),
                             F.posexplode(F.coalesce(items, F.array())).alias("_i", "item"))
    return exploded.select(
        "output_id", "customer_id", "generated_at", (F.col("_i") + 1).alias("item_no"), "ranks_repeat",
        int_or_zero("item.rank").alias("rank"),
        F.col("item.vehicle_key").alias("vehicle_key"),
        F.col("item.vehicle_name").alias("vehicle_name"),
        int_or_zero("item.match_score").alias("match_score"),
        F.coalesce(F.col("item.recommendation_reason"), F.lit("")).alias("recommendation_reason"),
        F.coalesce(F.col("item.talk_script"), F.lit("")).alias("talk_script"),
        F.coalesce(F.col("item.key_selling_points"), F.array().cast("array<string>"))
        .alias("key_selling_points"))


# ---------------------------------------------------------------- insight view

def insight_view_frame(model_outputs: DataFrame) -> DataFrame:
    latest = latest_parsed(model_outputs, "insight")
    needs = lenient_list(F.col("payload"), "deep_needs")
    urgency = json_text_or_empty(F.col("payload"), "$.purchase_urgency")
    reason = json_text_or_empty(F.col("payload"), "$.urgency_reason")
    view = latest.select(
        "customer_id", needs.alias("needs"),
        lenient_list(F.col("payload"), "purchase_signals").alias("priorities"),
        F.when(reason != "", F.concat(urgency, F.lit("："), reason)).otherwise(urgency)
        .alias("purchase_intent"),
        json_text_or_empty(F.col("payload"), "$.summary").alias("key_insight"),
        json_text_or_empty(F.col("payload"), "$.decision_key").alias("decision_key"))
    return view.select(
        "customer_id", "needs", "priorities", "purchase_intent",
        F.slice("needs", 1, 2).alias("headline_needs"),
        F.when(F.size("needs") <= 2, F.array_join("needs", "、"))
        .otherwise(F.array_join(F.slice("needs", 3, F.size("needs")), "、")).alias("latent_needs"),
        "key_insight", "decision_key")


def insight_read_view(spark: SparkSession, root: str) -> DataFrame:
    """Customer-facing insight: needs and priorities parsed leniently, purchase
    intent text, two headline needs and the remaining (latent) needs."""
    return insight_view_frame(Feeds(spark, root).model_outputs)


def key_quotes_frame(model_outputs: DataFrame) -> DataFrame:
    """Per customer, ``key_quotes`` of the latest parseable insight ([] when missing)."""
    latest = latest_parsed(model_outputs, "insight")
    return latest.select("customer_id", lenient_list(F.col("payload"), "key_quotes").alias("key_quotes"))


# ---------------------------------------------------------------- text sections

def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def script_sections_frame(scripts: DataFrame, text: str = "talk_script",
                          keys: tuple[str, ...] = ("output_id", "rank")) -> DataFrame:
    """Split markdown-ish scripts into ``(title, body)`` sections.

    ``## `` lines are ignored, ``### `` opens a section, lines before the
    first title are dropped, and sections with an empty body are dropped.
    """
    keys = list(keys)
    lines = scripts.select(*keys, F.posexplode(F.split(F.col(text), r"\r?\n")).alias("line_no", "line"))
    lines = lines.filter(~F.col("line").startswith("## "))
    is_title = F.col("line").startswith("### ")
    running = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_section", F.sum(is_title.cast("int")).over(running))
    lines = lines.filter(F.col("_section") > 0)
    part = F.struct("line_no", F.when(is_title, _stripped(F.substring(F.col("line"), 5, 1 << 30)))
                    .alias("title"), F.when(~is_title, F.col("line")).alias("body_line"))
    sections = lines.groupBy(*keys, "_section").agg(F.array_sort(F.collect_list(part)).alias("_parts"))
    sections = sections.select(
        *keys, "_section",
        F.element_at(F.col("_parts"), 1)["title"].alias("title"),
        _stripped(F.array_join(F.transform(F.filter("_parts", lambda p: p["body_line"].isNotNull()),
                                        lambda p: p["body_line"]), "\n")).alias("body"))
    kept = sections.filter(F.col("body") != "")
    numbering = Window.partitionBy(*keys).orderBy("_section")
    return kept.select(*keys, F.row_number().over(numbering).alias("section_no"), "title", "body")


def script_sections(spark: SparkSession, root: str) -> DataFrame:
    """Talk scripts of every parsed recommendation item, split into titled sections."""
    parsed = parsed_outputs(Feeds(spark, root).model_outputs).filter("parsed_ok")
    items = recommendation_items(parsed, max_items=None)
    # Items of one answer may share a rank: their scripts are split one by one, and
    # numbered on in list order.
    sections = script_sections_frame(items, keys=("output_id", "rank", "item_no"))
    order = Window.partitionBy("output_id", "rank").orderBy("item_no", "section_no")
    return sections.select("output_id", "rank", F.row_number().over(order).alias("section_no"), "title", "body")


# Bold: text between a pair of '**' on one line.  Quotes: straight double
# quotes or Japanese corner brackets, on one line.
BOLD_PATTERN = r"\*\*([^\n]+?)\*\*"
QUOTE_PATTERN = r"\"([^\"\n]+)\"|「([^」\n]+)」"


def quotes_frame(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, seq, kind, text)`` for every bold span and quotation, in text order."""
    src = texts.filter(F.col(text).isNotNull() & (F.col(text) != "")).select(key, F.col(text).alias("_t"))

    def matches(kind: str, pattern: str, groups: int) -> DataFrame:
        whole = F.regexp_extract_all(F.col("_t"), F.lit(pattern), 0)
        inner = [F.regexp_extract_all(F.col("_t"), F.lit(pattern), g) for g in range(1, groups + 1)]
        return src.select(key, "_t", F.lit(kind).alias("kind"), whole.alias("_m"),
                          *[g.alias(f"_g{i}") for i, g in enumerate(inner)])

    rows = matches("bold", BOLD_PATTERN, 1).withColumn("_g1", F.col("_g0")).unionByName(
        matches("quote", QUOTE_PATTERN, 2))
    # Start offsets of the matches: matches of one kind do not overlap, so each
    # one is the first occurrence of its text after the end of the previous one.
    offsets = F.expr(
        "aggregate(_m, named_struct('next', 1, 'starts', cast(array() as array<int>)), "
        "(acc, m) -> named_struct('next', locate(m, _t, acc.next) + char_length(m), "
        "'starts', concat(acc.starts, array(locate(m, _t, acc.next))))).starts")
    zipped = rows.select(key, "kind", F.arrays_zip(offsets.alias("start"), F.col("_g0").alias("a"),
                                                   F.col("_g1").alias("b")).alias("_z"))
    flat = zipped.select(key, "kind", F.explode("_z").alias("z")).select(
        key, "kind", F.col("z.start").alias("_start"),
        F.coalesce(F.when(F.col("z.a") != "", F.col("z.a")),
                   F.when(F.col("z.b") != "", F.col("z.b"))).alias("text"))
    order = Window.partitionBy(key).orderBy("_start", "kind")
    return flat.select(key, F.row_number().over(order).alias("seq"), "kind", "text")


def quote_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Bold phrases and quoted speech of every visit transcript, in text order."""
    visits = Feeds(spark, root).visit_transcripts
    return quotes_frame(visits, "transcript_id", "transcript_text")
