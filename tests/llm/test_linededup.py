import random
import re

from showroom.llm.linededup import deduplicate_lines


def by_hand(rows, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(holders.get(key(line), ())) < min_docs or doc_id == max(holders[key(line)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_lines_compared_by_hand(documents):
    draw = random.Random(5)
    shared = ["All rights reserved", "É est un mot", "short", "", "x" * 30, "日本語の長い行がここにある", "tab\there and there"]
    decorate = [str.upper, str.lower, lambda s: f" \t{s}\r", lambda s: s + "　", str]
    rows = [(i, "\n".join(draw.choice(decorate)(draw.choice(shared)) if draw.random() < .4 else f"line {draw.random()}"
                          for _ in range(draw.randint(1, 9)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "all rights reserved\n" * 3000), (None, "All rights reserved\nshort"), (7, rows[7][1]),
             (8, "another text of the same number\nall rights reserved"), (904, "x" * 30 + "\n" + "x" * 30)]
    for limits in [(10, 3), (5, 2)]:
        found = deduplicate_lines(documents([(i, t, "s") for i, t in rows]), *limits)
        assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept", "n_lines", "n_dropped"]
        assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=str) == by_hand(rows, *limits)


def test_empty_table_and_clashing_names(documents):
    assert deduplicate_lines(documents([])).count() == 0
    docs = documents([(i, "the same line in every text\n" + str(i), "s") for i in range(4)])
    docs = docs.withColumnsRenamed({"kept": "n_lines", "lang": "n_dropped", "source": "key1", "n_chars": "place"})
    found = deduplicate_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_", "n_dropped_"]
    assert sorted((r.n_lines, r.n_lines_, r.n_dropped_, r.key1) for r in found.collect()) == [("x", 2, 0, "s")] + [("x", 2, 1, "s")] * 3
