"""Depths of spans in traces of unusual size and shape."""

from pyspark.sql import functions as F

from showroom.plans.monitoring import span_depths


def test_long_chains_and_odd_parents(spark):
    chain = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(19_999)), lambda i: F.struct(
        F.concat(F.lit("s"), i).alias("span_id"), F.when(i > 0, F.concat(F.lit("s"), i - 1)).alias("parent_span_id"))).alias("spans"))
    assert chain.select(span_depths()).first()[0] == list(range(20_000))
    # A root, its child, a missing parent, a loop of two, a repeated id with a child, and a span without id.
    odd = [("a", None), ("b", "a"), ("c", "zz"), ("x", "y"), ("y", "x"), ("r", None), ("r", "a"), ("q", "r"), (None, "b"), ("", "b")]
    spans = spark.createDataFrame([(odd,), ([],)], "spans array<struct<span_id:string,parent_span_id:string>>")
    assert [r[0] for r in spans.select(span_depths()).collect()] == [[0, 1, 0, None, None, None, None, None, 2, 2], []]
