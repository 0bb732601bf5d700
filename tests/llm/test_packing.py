from collections import Counter, defaultdict

from showroom.llm.packing import OpenSequences, pack_documents


def test_tightest_compatible_sequence():
    fits = OpenSequences(10, per_source=1)
    assert fits.place(7, 1, 0) == (0, 0)  # room for 3
    assert fits.place(5, 2, 0) == (1, 0)  # room for 5
    assert fits.place(3, 4, 0) == (0, 1)  # the tightest
    assert fits.place(3, 2, 0) == (2, 0)  # the only one with room holds its source
    assert fits.place(4, 1, 1) == (1, 1)


def test_whole_texts_are_packed(documents):
    text = lambda n, w="w": " ".join(f"{w}{i}" for i in range(n))
    rows = [(i, text(5 + i % 40, f"d{i}_"), f"s{i % 7}") for i in range(300)]
    rows += [(1000 + i, text(30), "s0") for i in range(20)]  # copies
    rows += [(2000, text(333, "é"), None), (None, "one  two\nthree", "s1"), (3, None, "s1"), (4, " ", "s1"), (5, text(9), "s1"), (5, text(9), "s1")]
    pieces = pack_documents(documents(rows), capacity=100, per_source=2, block_bytes=5000).collect()
    words, sources, copies = Counter(), Counter(), Counter()
    found = defaultdict(list)
    for p in pieces:
        assert len(p.text.split()) == p.n_words and (p.sequence_id is None) == (p.n_words == 0)
        found[p.doc_id].append((p.start_word, p.text))
        if p.n_words:
            words[p.sequence_id] += p.n_words
            sources[p.sequence_id, p.source] += 1
            copies[p.sequence_id, p.text if p.n_words < 100 else p.doc_id, p.start_word] += 1
    assert max(words.values()) <= 100 and max(sources.values()) <= 2 and max(copies.values()) == 1
    assert len(pieces) == len(rows) + 3
    assert " ".join(t for _, t in sorted(found[2000])) == text(333, "é")
    assert found[None] == [(0, "one  two\nthree")]
    assert pack_documents(documents([])).count() == 0
