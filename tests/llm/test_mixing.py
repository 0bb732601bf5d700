import random
from collections import Counter, defaultdict

import pytest

from showroom.llm.mixing import mix_report, mixed_documents, source_targets


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        free = [s for s in order if s not in full]
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in free) for s in order}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500, "é": 1, None: 3}, {"a": 7}, {"a": 0, "b": 0}, {"a": 0, "b": 9}])
def test_targets_share_what_full_sources_leave(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(targets_by_hand(sizes))


def test_taken_words_come_near_targets(documents):
    draw = random.Random(5)
    rows = [(i, " ".join("w" * draw.choice([1, 2, 5, 40])), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(0, None, "a"), (None, "x y", "b"), (None, "x y", "b"), (5, "", "c")]
    docs = documents(rows)
    found = mix_report(docs).collect()
    assert len(found) == len(rows)
    taken, target, most = Counter(), {}, defaultdict(int)
    for r in found:
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
        taken[r.source] += r.taken
        target[r.source] = r.target
        most[r.source] = max(most[r.source], r.size)
    for source in target:
        assert abs(taken[source] - target[source]) <= 2 * most[source] + 1
    assert sorted(map(str, found)) == sorted(map(str, mix_report(docs.repartition(3)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in found if r.size)


def test_no_documents(documents):
    assert mix_report(documents([])).count() == 0


def test_documents_that_share_an_id_are_taken_by_their_own_size(documents):
    draw = random.Random(7)
    rows = [(draw.choice([None, 1, 2, i]), "w " * draw.choice([0, 1, 2, 3, 7]), draw.choice(["a", "b", None])) for i in range(300)]
    docs = documents(rows)
    taken = Counter()
    for r in mix_report(docs).collect():
        taken[r.doc_id, r.source, r.size] += r.taken // r.size if r.size else 0
    mixed = Counter((r.doc_id, r.source, len(r.text.split())) for r in mixed_documents(docs).collect())
    assert mixed == +taken
