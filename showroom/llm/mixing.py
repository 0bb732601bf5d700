"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words, and so each of its documents an
expected number of copies.  The whole copies are taken; the fractions that remain
are probabilities, rounded in pairs: one document's probability rises and the
other's falls, by amounts that keep the expected words of both together, until one
of them is 0 or 1.  The other goes on to the next pair.  Buckets of documents are
rounded in parallel and hand their one open document to the next level of a tree,
so that a source misses its target by no more than the last document left.
All steps are DataFrame operations, and the draws are hashes, so reruns agree.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.llm.scratch import stage, unused_name
from showroom.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKET = 64  # documents that one step of the tree rounds after one another
_NEAR = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size, rows and target from rows of (source, size).

    Sources in code point order, null last, get ``weights`` in turn and share the
    total; none gets over ``most`` times its own size, and what it can't take goes
    to the others by weight.  The windows run over one row for each source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)) \
        .withColumn("most", F.lit(most) * F.col("source_size"))
    everything = Window.partitionBy()
    # Sources reach their limit in order of limit by weight; the first that does
    # not sets the words per weight for itself and all after it.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(everything) - full) \
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("share", share)
    open_share = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))
    share = F.first(open_share, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return sources.withColumn("share", share).select("source", "source_size", "rows", F.least(
        F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))


def _draw(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _pivot(state: Column, unit: Column) -> Column:
    """Round the open document against the next one."""
    held = state["open"]
    by_words = unit["words"] / held["words"]
    rise = F.least(1 - held["p"], unit["p"] * by_words)
    fall = F.least(held["p"], (1 - unit["p"]) * by_words)
    moved = _let(F.struct(rise.alias("rise"), fall.alias("fall")), lambda m: F.when(
        _draw(held["doc_id"], unit["doc_id"], held["words"], unit["words"]) * (m["rise"] + m["fall"]) < m["fall"],
        m["rise"]).otherwise(-m["fall"]))

    def settle(step: Column) -> Column:
        first, second = held["p"] + step, unit["p"] - step / by_words
        integral = lambda p: (p < _NEAR) | (p > 1 - _NEAR)
        decided = lambda u, p: u.withField("p", F.round(p))
        return F.when(integral(first) & integral(second), F.struct(
            F.lit(None).cast(_UNIT).alias("open"),
            F.concat(state["done"], F.array(decided(held, first), decided(unit, second))).alias("done"))) \
            .when(integral(first), F.struct(unit.withField("p", second).alias("open"),
                                            F.concat(state["done"], F.array(decided(held, first))).alias("done"))) \
            .otherwise(F.struct(held.withField("p", first).alias("open"),
                                F.concat(state["done"], F.array(decided(unit, second))).alias("done")))

    return F.when(held.isNull(), F.struct(unit.alias("open"), state["done"].alias("done"))) \
        .otherwise(_let(moved, settle))


_UNIT = "struct<doc_id:bigint,size:bigint,rows:bigint,words:double,p:double>"


def round_copies(units: DataFrame, most_units: int, bucket: int = BUCKET) -> DataFrame:
    """Round the probabilities ``p`` of units (source, units, unit) to 0 or 1.

    ``units`` tells how many the source has at first; ``most_units`` is its
    largest value and fixes the depth of the tree."""
    done, width = [], 1
    start = F.struct(F.lit(None).cast(_UNIT).alias("open"), F.array().cast(f"array<{_UNIT}>").alias("done"))
    while True:
        width *= bucket
        key = F.pmod(F.xxhash64("unit.doc_id", "unit.size", F.lit(width)),
                     F.ceil(F.col("units") / width).cast("long")).alias("bucket")
        level = stage(units.groupBy("source", "units", key).agg(F.aggregate(
            F.sort_array(F.collect_list("unit")), start, _pivot).alias("state")), "mixing")
        done.append(level.select("source", F.explode("state.done").alias("unit")))
        units = level.filter("state.open IS NOT NULL").select("source", "units", F.col("state.open").alias("unit"))
        if width >= most_units:
            break
    last = F.when(_draw(F.col("unit.doc_id"), F.col("unit.words")) < F.col("unit.p"), 1.0).otherwise(0.0)
    done.append(units.select("source", F.col("unit").withField("p", last).alias("unit")))
    return functools.reduce(DataFrame.union, done)


def mix_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, rows,
    source_size, target and copies (0 to ``most``).

    Rows that agree in doc_id, source and size are one entry with their number in
    ``rows``, and are taken equally often.  A null text has no words; documents
    without words are not taken.  Null ids and sources are values like others."""
    sizes = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size"))
                  .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = stage(source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, most)
                    .withColumnRenamed("rows", "units"), "targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(expected + _NEAR)
    known = sizes.join(targets.withColumn("whole", whole).withColumn("p", F.greatest(expected - whole, F.lit(0.0)))
                       .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    open_units = known.filter((F.col("p") > _NEAR) & (F.col("size") > 0)).select("source", "units", F.struct(
        "doc_id", "size", "rows", (F.col("size") * F.col("rows")).cast("double").alias("words"), "p").alias("unit"))
    most_units = targets.agg(F.max("units")).first()[0] or 0
    rounded = round_copies(open_units, most_units).select("source", "unit.*").drop("words")
    settled = known.filter((F.col("p") <= _NEAR) | (F.col("size") == 0)).select(
        "source", "doc_id", "size", "rows", F.lit(0.0).alias("p"))
    copies = rounded.unionByName(settled).join(
        targets.withColumn("whole", whole).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return copies.select("doc_id", "source", "size", "rows", "source_size", "target", F.when(
        F.col("size") > 0, (F.col("whole") + F.col("p")).cast("int")).otherwise(0).alias("copies"))


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, source, text) with the words taken
    from it, repeats counted."""
    return mix_copies(docs, weights, most).withColumn("row", F.explode(F.expr("sequence(1L, rows)"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows that the mix takes, each as often as it is taken."""
    copies = mix_copies(docs, weights, most)
    size = word_count(F.col("text"))
    # Documents are told apart by their size only where they share id and source, so that
    # few words are counted again.  Those without an id are many, and joined by size too.
    spread = lambda doc_id, size: F.when(doc_id.isNull(), size)
    entries = copies.groupBy("doc_id", "source", spread(F.col("doc_id"), F.col("size")).alias("spread")).agg(
        F.collect_list(F.struct("size", "copies")).alias("entries"))
    of, entry, times = (unused_name(docs, name) for name in ("mixed_as", "mixed_entries", "times_taken"))
    taken = entries.filter(F.exists("entries", lambda e: e["copies"] > 0)).select(
        F.struct("doc_id", "source", "spread").alias(of), F.col("entries").alias(entry))
    doc_id = docs["doc_id"].cast("long")
    own = {"doc_id": doc_id, "source": docs["source"].cast("string"), "spread": spread(doc_id, size)}
    rows = docs.join(taken, functools.reduce(Column.__and__, (c.eqNullSafe(taken[of][f]) for f, c in own.items())))
    number = F.when(F.size(entry) == 1, F.col(entry)[0]["copies"]).otherwise(
        F.filter(entry, lambda e: e["size"] == size)[0]["copies"])
    return rows.withColumn(times, number).filter(F.col(times) > 0).withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the whole document table."""
    return mix_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
