import random
import re

import pytest

from showroom.llm import neardup
from showroom.llm.components import connected_components
from showroom.llm.neardup import duplicate_groups, one_of_each_group


def by_hand(rows, size):
    """Set sizes and components, comparing all pairs."""
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = {i: i for i, _, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (i, _, _) in enumerate(rows):
        for b, (j, _, _) in enumerate(rows[:a]):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i), find(i) == i) for (i, _, _), s in zip(rows, sets)}


def corpus():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [[draw.choice(words) for _ in range(draw.randint(20, 120))] for _ in range(12)]
    for i in range(260):  # copies with more and more changes, so that chains arise
        text = list(base[i % 12])
        for _ in range(draw.randint(0, len(text) // 10)):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i * 3 + 5, " ".join(text).replace("w1", "W1" if i % 2 else "w1"), "a"))
    return rows + [(1, None, "a"), (2, " ", "a"), (3, "one", "a"), (4, "ONE", "a"), (900, "", None), (901, "x y", "a"), (902, "y x", "a")]


@pytest.mark.parametrize("size,group", [(2, 1024), (5, 1024), (2, 8)])
def test_groups_match_all_pairs(documents, monkeypatch, size, group):
    monkeypatch.setattr(neardup, "GROUP", group)
    rows = corpus()
    assert {tuple(r) for r in duplicate_groups(documents(rows), size).collect()} == by_hand(rows, size)


def test_repeated_and_missing_ids(documents):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = documents([(7, a, "s"), (7, b, "s"), (8, b + " c", "s"), (9, a + " c", "s"), (9, a + " c", "s"), (None, a, "s"), (10, "z", "s"), (10, "z", "s")])
    found = sorted(map(tuple, duplicate_groups(docs).collect()), key=str)
    assert {(r[0], r[2], r[3]) for r in found} == {(7, 7, True), (8, 7, False), (9, 7, False), (None, None, True), (10, 10, True)}
    assert len(found) == 8
    stayed = one_of_each_group(docs)
    assert stayed.columns == docs.columns
    assert sorted(str(r.doc_id) for r in stayed.collect()) == ["10", "7", "None"]
    assert one_of_each_group(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 400), (300, 300)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 500: 400}
