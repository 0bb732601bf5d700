"""Personal data found by patterns and by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers.  People repeat such
data in other forms, without the country code or in parts, which no pattern may
safely match alone.  A conditional random field over the tokens with digits or
``@`` labels these: neighbours share transition potentials, and equal tokens and
numbers that end in the same digits, anywhere in the document, share skip potentials,
so that loopy message passing carries the label of a sure mention to its repetitions.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.llm.scratch import drawn
from showroom.llm.words import WORD_PATTERN

KINDS = ("email", "ip", "card", "phone")
LABELLED_DOCUMENTS = 2000
# Numbers are alike from so many common last digits on; no more than MOST_DIGITS are compared.
ALIKE_DIGITS, MOST_DIGITS = 7, 19

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]*")
_WORD = re.compile(WORD_PATTERN)
_SIGNAL = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # kind, start, end in code points


def _emails(text: str) -> list[Span]:
    """Local part, ``@`` and a dotted domain, leftmost first, in linear time."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", free)
    return found


def _addresses(text: str) -> list[Span]:
    """Four dotted numbers up to 255: a longer chain is cut into fours."""
    found = []
    for chain in _DOTTED.finditer(text):
        if chain[0].count(".") < 3:
            continue
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append((1, at, end))
            at = end + 1
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _numbers(pattern: re.Pattern, kind: int, least: int, most: int, text: str) -> list[Span]:
    found = []
    for match in pattern.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if least <= len(digits) <= most and (kind != 2 or passes_luhn(digits)):
            found.append((kind, *match.span()))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of all patterns, by kind and start."""
    if not _SIGNAL.search(text):
        return []
    return [*_emails(text), *_addresses(text), *_numbers(_DIGITS, 2, 13, 19, text), *_numbers(_PHONE, 3, 9, 15, text)]


@dataclass
class Field:
    """Tokens of a document that may be personal data; all others are none."""

    tokens: list[tuple[int, int]]
    features: np.ndarray
    chain: np.ndarray  # pairs of neighbouring words
    skip: np.ndarray  # pairs of equal or alike tokens, each with the next one like it
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # 0: none, else kind + 1


def _features(token: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in token)
    return [1.0, "@" in token, token.count(".") >= 3, digits >= 4, digits >= 7, digits >= 13,
            any(c.isalpha() for c in token), token[0] == "+", token[0] == "(", "-" in token, digits == len(token)]


def alike_numbers(keys: list[str], words: list[int]) -> list[tuple[int, int]]:
    """Pairs of tokens that hold the same digits of two numbers with the same ending,
    one pair for each common digit: the longer the ending, the stronger the link.

    ``keys`` are the tokens' letters and digits, ``words`` their places.  A number may
    be spread over neighbouring words, and may end with any of them."""
    pairs, last = [], {}
    for i in range(len(keys)):
        digits: list[tuple[str, int]] = []  # from the number's end, each with its token
        at = i
        while at >= 0 and len(digits) < MOST_DIGITS and keys[at].isdecimal() and words[i] - words[at] == i - at:
            digits += [(d, at) for d in reversed(keys[at])]
            at -= 1
        if len(digits) >= ALIKE_DIGITS:
            ending = "".join(d for d, _ in digits[:ALIKE_DIGITS])
            for (a, one), (b, other) in zip(last.get(ending, ()), digits[:MOST_DIGITS]):
                if a != b:
                    break
                if one != other:
                    pairs.append((one, other))
            last[ending] = digits[:MOST_DIGITS]
    return pairs


def token_field(text: str, spans: list[Span]) -> Field:
    """The document's field, labelled by the spans that its tokens touch."""
    tokens, words, keys = [], [], []
    for number, match in enumerate(_WORD.finditer(text)):
        if _SIGNAL.search(match[0]):
            bare = match[0].strip(".,;:!?\"'")
            start = match.start() + match[0].find(bare)
            tokens.append((start, start + len(bare)))
            words.append(number)
            keys.append(re.sub(r"[\W_]", "", bare).lower())
    chain = [(i, i + 1) for i in range(len(words) - 1) if words[i + 1] == words[i] + 1]
    skip, last = [], {}
    for i, key in enumerate(keys):
        if len(key) >= 3:
            if key in last:
                skip.append((last[key], i))
            last[key] = i
    skip += alike_numbers(keys, words)
    labels = np.zeros(len(tokens), np.int64)
    starts = np.array([t[0] for t in tokens], np.int64)
    ends = np.array([t[1] for t in tokens], np.int64)
    for kind, start, end in spans:
        labels[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end)] = kind + 1
    pairs = lambda p: np.array(p, np.int64).reshape(-1, 2)
    return Field(tokens, np.array([_features(text[a:b]) for a, b in tokens], float).reshape(len(tokens), -1),
                 pairs(chain), pairs(skip), labels)


@dataclass(frozen=True)
class Potentials:
    token: np.ndarray  # feature x label
    chain: np.ndarray  # label x next label
    skip: np.ndarray  # label x label of the token like it


def learn_potentials(fields: list[Field], steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Potentials:
    """Fit by pseudo-likelihood: each label given its token and its neighbours' labels."""
    n = len(KINDS) + 1
    base = np.concatenate([[0], np.cumsum([len(f.labels) for f in fields])])
    x, y = np.concatenate([f.features for f in fields]), np.concatenate([f.labels for f in fields])
    chain = np.concatenate([f.chain + b for f, b in zip(fields, base)])
    skip = np.concatenate([f.skip + b for f, b in zip(fields, base)])
    one = np.eye(n)[y]
    before, after, like = (np.zeros((len(y), n)) for _ in range(3))
    np.add.at(before, chain[:, 1], one[chain[:, 0]])
    np.add.at(after, chain[:, 0], one[chain[:, 1]])
    np.add.at(like, skip[:, 1], one[skip[:, 0]])
    np.add.at(like, skip[:, 0], one[skip[:, 1]])
    w, c, s = np.zeros((x.shape[1], n)), np.zeros((n, n)), np.zeros((n, n))
    for _ in range(steps):
        logits = x @ w + before @ c + after @ c.T + like @ s
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (one - p / p.sum(axis=1, keepdims=True)) / len(y)
        w += rate * (x.T @ error - decay * w)
        c += rate * (before.T @ error + (after.T @ error).T - decay * c)
        step = like.T @ error
        s += rate * ((step + step.T) / 2 - decay * s)
    return Potentials(w, c, s)


def marginals(graph: Field, potentials: Potentials, rounds: int = 20) -> np.ndarray:
    """Label probabilities by loopy message passing, with labelled tokens held fixed."""
    unary = graph.features @ potentials.token
    fixed = graph.labels > 0
    unary[fixed] = -50.0
    unary[fixed, graph.labels[fixed]] = 0.0
    source = np.concatenate([graph.chain[:, 0], graph.chain[:, 1], graph.skip[:, 0], graph.skip[:, 1]])
    target = np.concatenate([graph.chain[:, 1], graph.chain[:, 0], graph.skip[:, 1], graph.skip[:, 0]])
    c, s = len(graph.chain), len(graph.skip)
    back = np.concatenate([np.arange(c, 2 * c), np.arange(c), np.arange(2 * c + s, 2 * (c + s)), np.arange(2 * c, 2 * c + s)])
    pair = np.concatenate([np.repeat(m[None], k, axis=0) for m, k in (
        (potentials.chain, c), (potentials.chain.T, c), (potentials.skip, 2 * s))])
    messages = np.zeros((len(source), unary.shape[1]))
    belief = unary.copy()
    for _ in range(rounds):
        sent = (belief[source] - messages[back])[:, :, None] + pair
        top = sent.max(axis=1, keepdims=True)
        new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max(initial=0)
        messages = (messages + new) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        if change < 1e-3:
            break
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def linked(known: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which tokens are known or linked to a known one, also by way of others."""
    near: dict[int, list[int]] = {}
    for a, b in pairs.tolist():
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    reached, todo = known.copy(), np.flatnonzero(known).tolist()
    while todo:
        for other in near.get(todo.pop(), ()):
            if not reached[other]:
                reached[other] = True
                todo.append(other)
    return reached


def repeated_mentions(text: str, spans: list[Span], potentials: Potentials, sure: float = 0.9) -> list[Span]:
    """Further spans: tokens that the field labels as personal data, with a
    probability of at least ``sure``, like an equal or alike token that a pattern found.

    A run of such words is one span.  Without an unlabelled token linked to a
    labelled one nothing can be added, and no messages are passed."""
    if not spans:
        return []
    graph = token_field(text, spans)
    known = graph.labels > 0
    backed = ~known & linked(known, graph.skip)
    if not backed.any():
        return []
    belief = marginals(graph, potentials)
    label = np.where(backed & (belief.max(axis=1) >= sure), belief.argmax(axis=1), 0)
    joined = {int(b): int(a) for a, b in graph.chain}
    found: list[Span] = []
    previous = -1
    for i in np.flatnonzero(label):
        start, end = graph.tokens[i]
        if found and joined.get(int(i)) == previous and found[-1][0] == label[i] - 1:
            found[-1] = (found[-1][0], found[-1][1], end)
        else:
            found.append((int(label[i]) - 1, start, end))
        previous = int(i)
    return found


def training_field(text: str) -> Field:
    """The field of a text in which every phone number comes a second time, without
    its country code.  No pattern labels that form, so from the text as it is the
    field would learn that it is no personal data."""
    spans = pattern_spans(text)
    for kind, start, end in [s for s in spans if KINDS[s[0]] == "phone"]:
        short = _COUNTRY.sub("", text[start:end])
        if sum(c.isdecimal() for c in short) >= ALIKE_DIGITS:
            text += f"\nor {short}"
            spans.append((kind, len(text) - len(short), len(text)))
    return token_field(text, spans)


def fit_potentials(docs: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS) -> Potentials | None:
    """Fit the field on at most ``labelled_documents`` of the documents that have a
    number or ``@``, drawn by a hash of id and source.  None without any."""
    sample = drawn(docs, labelled_documents, *(c for c in ("doc_id", "source") if c in docs.columns),
                   usable=F.col("text").rlike("@|[0-9]{3}")).select("text")
    fields = [training_field(row.text) for row in sample.toLocalIterator()]
    return learn_potentials(fields) if any(len(f.tokens) for f in fields) else None


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def personal_data(docs: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (doc_id, text).

    Counts and ``base_sha256`` describe the patterns' spans; ``spans`` lists these
    and the ``n_added`` repeated mentions.  A null text is empty.  Repeated rows
    stay, other columns play no part."""
    potentials = potentials or fit_potentials(docs)
    fields = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]

    @arrow_udf("struct<n_email:long,n_ip:long,n_card:long,n_phone:long,base_sha256:string,spans:string,n_added:long>")
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            text = value.as_py() or ""
            base = pattern_spans(text)
            more = repeated_mentions(text, base, potentials) if potentials else []
            kinds = [s[0] for s in base]
            rows.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(joined(base).encode()).hexdigest(),
                         joined(base + more), len(more)))
        columns = zip(*rows) if rows else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=fields)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as ``<PHONE>``; overlapping
    spans are one, named by the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """``docs`` with personal data masked in ``text``; a null text stays null, and
    ``n_chars``, where there is such a column, follows the new text."""
    potentials = potentials or fit_potentials(docs)

    @arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            text = value.as_py()
            spans = pattern_spans(text) if text else []
            out.append(masked(text, spans + (repeated_mentions(text, spans, potentials) if potentials else []))
                       if spans else text)
        return pa.array(out, pa.string())

    clean = docs.withColumn("text", mask("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole document table."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
