import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showroom.llm.classlm import exchange_classes, score_documents


def test_exchange_finds_classes_of_like_units():
    kind = np.arange(30) % 3  # a unit follows only units of the kind before its own
    pairs = np.where((kind[:, None] + 1) % 3 == kind[None], 50.0, 0.0)
    pairs = np.pad(pairs, (0, 1), constant_values=1.0)
    label = exchange_classes(pairs, classes=4)
    assert all(len(set(label[:30][kind == k])) == 1 for k in range(3)) and len(set(label)) == 4


def test_scores(documents):
    draw = random.Random(3)
    kinds = [[f"{p}{i}{p}" for i in range(40)] for p in "xyz"]  # words of three kinds take turns
    rows = [(i, " ".join(draw.choice(kinds[j % 3]) for j in range(draw.randint(5, 90))), "a") for i in range(200)]
    rows += [(1000, None, "a"), (1001, "X1X  never\nseen", "a"), (None, "x1x", "a"), (3, rows[3][1], "a")]
    found = score_documents(documents(rows), F.col("doc_id") % 4 == 1, classes=8).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    held = lambda i: i is not None and i % 4 == 1
    seen = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    total = seen.total()
    expected = sorted(((i, held(i), len(tokens(t)), sum(w in seen for w in tokens(t)), total,
                        sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in tokens(t)))
                       for i, t, _ in rows), key=str)
    for row, wanted in zip(sorted(map(tuple, found), key=str), expected, strict=True):
        assert row[:6] == pytest.approx(wanted)
    # Held-out text is likelier than under single word counts.
    assert sum(r.score for r in found if r.held_out) > 0.9 * sum(r.base_score for r in found if r.held_out)
    assert score_documents(documents([]), F.lit(True)).count() == 0
    unseen = score_documents(documents([(1, "a b", "a")]), F.lit(True)).first()
    assert unseen.n_known == 0 and unseen.train_tokens == 0 and unseen.score < 0


def test_every_training_word_gets_a_class_by_its_neighbours(documents):
    draw = random.Random(5)
    # Far more words than are clustered at first, all with the same ending; three kinds take turns.
    kinds = [[f"{p}{i}aaa" for i in range(600)] for p in "xyz"]
    rows = [(i, " ".join(draw.choice(kinds[j % 3]) for j in range(60)), "a") for i in range(1000)]
    found = score_documents(documents(rows), F.col("doc_id") % 10 == 1, classes=8).filter("held_out").collect()
    # A token is one of the 600 words of its kind.
    assert sum(r.score for r in found) / sum(r.n_tokens - 1 for r in found) > -math.log10(600) - 0.1
