"""The whole pipeline over a small folder.  Numbers and addresses are made up for the test."""

import random
import tempfile
from collections import defaultdict

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents):
    draw = random.Random(11)
    text = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    good = {i: text(120) for i in range(60)}
    good[7] += " write to ann@mail.example or call +1 212 555 0187 today"
    rows = [(i, t, f"s{i % 3}") for i, t in good.items()]
    rows += [(100 + i, good[i] + " end", "s0") for i in range(20)]  # near copies
    rows += [(200, "too short", "s1"), (201, "buy it now " * 80, "s1"), (202, None, "s1"), (203, "", None), (204, good[9], "s2"), (204, good[9], "s2")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    documents(rows).write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(step(spark, docs, folder).collect(), docs.schema)
        kept[name] = sorted((r.doc_id, r.text) for r in docs.collect())
    ids = {name: {i for i, _ in found} for name, found in kept.items()}
    assert ids["quality"] == {*range(60), *range(100, 120), 204}
    assert ids["near_duplicates"] == ids["personal_data"] == set(range(60)) and len(kept["near_duplicates"]) == 60
    masked = dict(kept["personal_data"])
    assert masked[7].endswith(" write to <EMAIL> or call <PHONE> today") and all(masked[i] == t for i, t in good.items() if i != 7)
    assert ids["mix"] <= set(range(60)) and {t for _, t in kept["mix"]} <= set(masked.values())

    sequences = defaultdict(int)
    for piece in corpus_pipeline.run(spark, folder).collect():
        assert masked[piece.doc_id].split()[piece.start_word:piece.start_word + piece.n_words] == piece.text.split()
        sequences[piece.sequence_id] += piece.n_words
    assert sum(sequences.values()) == sum(len(t.split()) for _, t in kept["mix"])


def test_empty_table(spark, documents):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
