"""Positions over a whole table, numbered in ranges."""

import random

from showroom.operators.ranking import numbered


def test_positions_match_a_sort(spark):
    draw = random.Random(1)
    rows = [(draw.choice([None, "a", "b"]), draw.choice([None, *range(500)]), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, x long, id long").repartition(5)
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    expected = {r: i for g in (None, "a", "b") for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=order))}
    assert {tuple(r)[:3]: r.pos for r in numbered(df, ["x", "id"], within=["g"]).collect()} == expected
    found = numbered(df, [df.x.desc_nulls_last(), "id"], name="place").collect()
    order = lambda r: (r[1] is None, -(r[1] or 0), r[2])
    assert [tuple(r)[:3] for r in sorted(found, key=lambda r: r.place)] == sorted(rows, key=order)
    assert sorted(r.place for r in found) == list(range(900))


def test_empty_table(spark):
    assert numbered(spark.createDataFrame([], "x long"), ["x"]).columns == ["x", "pos"]
