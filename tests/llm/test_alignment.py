import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from showroom.llm import alignment
from showroom.llm.alignment import MEASURES, Aligner, align_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, tokens):
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends))


def by_hand(rows):
    """Whole texts encoded at once, and every pair of tokens compared."""
    tool = Aligner(*FILES)
    bytes_a, bytes_b = alignment.byte_level_tokens(tool.a), alignment.piece_tokens(tool.b)
    links, groups, sizes = [], [], []
    for _, text in rows:
        a = tool.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tool.b.encode(text) if text else []
        if not text or not b"".join(bytes_a[i] for i in a) == (" " + text).encode() == b"".join(bytes_b[i] for i in b):
            a, b = [], []
        at_a, at_b = spans(a, bytes_a), spans(b, bytes_b)
        links.append([(i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e])
        parts, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            parts.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))))
            start = end
        groups.append(parts)
        sizes.append((len(a), len(b)))
    count = Counter(link for found in links for link in found)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return sorted([(doc_id, *size, len(parts), len(found), sum(count[x] == most[x[1]] for x in found), sum(count[x] for x in found),
                    hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
                   for (doc_id, _), size, parts, found in zip(rows, sizes, groups, links)], key=str)


TEXTS = [None, "", " ", "a  b ", " a", "x\n\n  y\tz", "it's  'll", "<|endoftext|> <s> </s> <unk> <0x0A>", "▁ is a sign", "a ▁b", "naïve   café　 w  ",
         "日本語の文 です。", "\x00 \x1c", "Ⅳ ﬁ é é", "the car " * 40, "unbelievable transformations", "12345 67,8"]


@pytest.mark.parametrize("common", [1 << 20, 20])
def test_matches_whole_texts(documents, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    random = np.random.default_rng(3)
    texts = TEXTS + ["".join(random.choice(list(" \n\tabé.'1日") + ["the", " car", "ing"], random.integers(1, 40))) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts * 2)] + [(5, "again"), (None, "no id")]
    found = align_documents(documents([(i, t, "s") for i, t in rows]), *FILES)
    assert found.columns == ["doc_id", *MEASURES, "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_empty_table(documents):
    assert align_documents(documents([]), *FILES).count() == 0
