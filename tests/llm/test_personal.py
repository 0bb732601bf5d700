import hashlib
import random
import re

from showroom.llm.personal import (KINDS, fit_potentials, learn_potentials, mask_personal_data, passes_luhn,
                                   pattern_spans, personal_data, repeated_mentions, token_field, training_field)

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_hand(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == 0 or kind == 1 and max(map(int, match[0].split("."))) <= 255 \
                    or kind == 2 and 13 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15:
                spans.append((kind, *match.span()))
    return spans


def test_patterns_match_plain_regular_expressions():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice(draw.choice(["ab.@", "12. ", "+1 ()-9", "0123456789-. ", "a@b.c"])) for _ in range(draw.randint(0, 40)))
        assert pattern_spans(text) == by_hand(text), text
    assert pattern_spans("1" * 100_000 + "@" * 1000 + "a" * 100_000) == []  # linear time


# Numbers and addresses below are made up for the test.
PHONE, CARD = "+1 (243) 555-5526", "4111 1111 1111 1111"


def test_field_adds_repeated_mentions_only():
    texts = [f"Call +1 ({i}43) 555-{i}526 or mail a.b{i}@mail.example.com, in 20{i} we sold {i}5 cars." for i in range(10, 60)]
    potentials = learn_potentials([token_field(t, pattern_spans(t)) for t in texts])
    text = f"Call {PHONE} today. Later dial (243) 555-5526 again, 2020 or 12 times."
    spans = pattern_spans(text)
    added = repeated_mentions(text, spans, potentials)
    assert [text[a:b] for _, a, b in added] == ["(243) 555-5526"] and added[0][0] == KINDS.index("phone")
    clean = "In 2020 we sold 2020 cars to 12 people and 12 dogs."
    assert repeated_mentions(clean, pattern_spans(clean), potentials) == []
    assert repeated_mentions(f"{PHONE}. {clean}", pattern_spans(f"{PHONE}. {clean}"), potentials) == []


def test_numbers_with_the_same_ending_are_one():
    texts = [f"Call +1-{i}3-555-{i}26, +1 ({i}7) 555-{i}62 or mail a.b{i}@mail.example.com, "
             f"part {i}8-551-{i}34, in 20{i} we sold {i}5 cars." for i in range(10, 60)]
    potentials = learn_potentials([training_field(t) for t in texts])
    for text, again in (("Call +1-243-555-5526 today. Later dial {} again, part 888-555-1234.", "243-555-5526"),
                        ("Call +1-243-555-5526 today. Later dial {} again in 2020.", "(243) 555-5526"),
                        ("Call +1 243 555 5526 today. Later dial {} again in 2020.", "243-555-5526"),
                        ("Call +12435555526 today. Later dial {} again in 2020.", "2435555526")):
        text = text.format(again)
        added = repeated_mentions(text, pattern_spans(text), potentials)
        assert [(KINDS[k], text[a:b]) for k, a, b in added] == [("phone", again)]


def test_field_learns_from_rare_usable_documents(documents):
    rows = [(i, f"Call {PHONE}" if i == 77 else "nothing here", "a") for i in range(300)]
    assert fit_potentials(documents(rows), labelled_documents=3) is not None


def test_report_and_mask(documents):
    rows = [(1, f"é {PHONE}, {CARD}; 10.0.0.1 a@b.co", "a"), (1, None, "a"), (None, "", "a"), (2, "nothing here", None)]
    docs = documents(rows)
    found = personal_data(docs).collect()
    assert [tuple(r)[:5] for r in found] == [(1, 1, 1, 1, 1), (1, 0, 0, 0, 0), (None, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    assert found[0].spans == "email:51:57,ip:42:50,card:21:40,phone:2:19"
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.collect()] == ["é <PHONE>, <CARD>; <IP> <EMAIL>", None, "", "nothing here"]
    assert personal_data(docs.limit(0)).count() == 0
