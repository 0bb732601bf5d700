import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from showroom.llm import merkle
from showroom.llm.merkle import FIELDS, lower_ascii, manifest, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of a tree and each leaf's (left, right) siblings on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes, at = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def by_hand(rows):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([digest(r) for r in groups[g]]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    out = []
    for g, upper in zip(order, above):
        for row, path in zip(groups[g], trees[g][1]):
            path = path + upper
            shown = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                shown = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = digest(shown)
            for left, right in path:
                folded = h(left, folded, right)
            out.append((row[0], digest(row), trees[g][0], root, h(*(x for p in path for x in p)), folded, folded == root))
    return sorted(out, key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, pos string")
    fields = [F.col(f) for f in FIELDS]
    leaf, lower = row_digest(*fields), row_digest(*fields[:4], lower_ascii(F.col("text")))
    shown = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lower).otherwise(leaf)
    return sorted(map(tuple, manifest(docs, "lang", "doc_id", leaf, shown).collect()), key=str)


ODD = [(None, None, None, None, None), (5, "a", None, 3, "ÄbC"), (5, "a", None, 3, "ÄbC"), (5, "a", "", 3, "Z"), (-7, "s", "é", 0, ""),
       (8, None, "zh", 1, "文" * 50)]


@pytest.mark.parametrize("levels", [1, 3])
def test_matches_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    rows = ODD + [(i * 3 % 1009, f"s{i % 5}", "en", i, f"Text {i}") for i in range(601)]
    rows += [(i, "s", f"l{i % 11}", i, "Aa" if i % 2 else "aa") for i in range(100)]
    assert found(spark, rows) == by_hand(rows)


def test_small_tables(spark):
    assert found(spark, []) == []
    assert found(spark, ODD[1:2]) == by_hand(ODD[1:2])
    assert found(spark, ODD[1:3]) == by_hand(ODD[1:3])
