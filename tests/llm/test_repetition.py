import re

import numpy as np
import pyarrow as pa

from showroom.llm.repetition import RepetitionLimits, keep_unrepetitive, measure, repetition_report


def by_hand(text):
    text = text or ""
    words, n = re.findall(r"[^\x20\x09-\x0D]+", text), len(re.findall(r"[^\x20\x09-\x0D]+", text))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)

    def covered(least):
        return len({i + k for i in range(n) if longest[i] >= least for k in range(longest[i])})

    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered(3),
            covered(8), max([x for x in longest if x >= 8], default=0))


def test_counts_match_brute_force():
    random = np.random.default_rng(0)
    texts = [None, "", " ", "a", "a\n", "a b a b a b a", "é#\n\n é#\né#", "  x y", "a\x0bb\x1cc"]
    texts += [" ".join(random.choice(list("abcé"), random.integers(0, 60))) + "\n" * (i % 3) for i in range(120)]
    for text, row in zip(texts, measure(pa.array(texts)).to_pylist()):
        assert tuple(row.values())[:7] == by_hand(text), text


def test_verdict(documents):
    prose = " ".join(f"w{i}" for i in range(100))
    long_repeat = " ".join(f"v{i}" for i in range(40))
    rows = documents([(1, prose, "a"), (1, prose, "a"), (2, "too short", None), (3, None, "a"), (None, "a b c " * 30, "a"),
                      (4, f"{prose} {long_repeat} x {long_repeat}", "a")])
    kept = {(r.doc_id, r.n_words, r.base_failed, r.kept) for r in repetition_report(rows).collect()}
    assert kept == {(1, 100, False, True), (2, 2, True, False), (3, 0, True, False), (None, 90, True, False),
                    (4, 181, False, False)}
    stayed = keep_unrepetitive(rows)
    assert stayed.columns == rows.columns
    assert [r.doc_id for r in stayed.collect()] == [1, 1]
    assert repetition_report(rows.limit(0)).count() == 0
    loose = RepetitionLimits(max_covered=1.0, max_longest=1.0)
    assert 4 in {r.doc_id for r in keep_unrepetitive(rows, loose).collect()}
