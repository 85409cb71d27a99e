"""The toxicity classifier on held-out documents and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from riskloom.llm import toxicity


def corpus():
    """Made-up texts: a tenth holds a few of ten marked stems with changing endings."""
    rng = random.Random(8)
    stems = ["grumf", "snarl", "blurk", "vexxo", "drotz", "qualk", "morbz", "zikka", "fropp", "hulgh"]
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu") for b in range(400)]
    rows = []
    for i in range(3000):
        text = rng.choices(words, k=rng.randint(20, 200))
        toxic = i % 10 == 0
        for _ in range(rng.randint(2, 5) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(stems) + rng.choice(["", "a", "en", "ish"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "a") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3 == 0 or y], "doc_id long, toxic int")
    # Labels of held-out documents must not matter.
    held = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    wrong = spark.createDataFrame([(i, 1 - y if i in held else y) for i, _, y in rows if i % 3 == 0 or y],
                                  "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, prior=0.1)
    assert model == toxicity.fit_toxicity(docs, wrong, prior=0.1)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs.text)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i in held])
    assert right > 0.98
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.select("doc_id").collect()}
    assert np.mean([(i in left) != bool(y) for i, _, y in rows]) > 0.98


def test_unlabelled_texts_that_hide_toxic_ones():
    """With the prior's correction, toxic texts among the unlabelled keep their high score."""
    toxic = [[0, 1 + i % 50] for i in range(200)]
    hidden = [[0, 1 + i % 50] for i in range(300)]
    harmless = [[1 + i % 50] for i in range(700)]
    weights = toxicity.fit_weights(toxic, hidden + harmless, 51, prior=0.3)
    assert weights[-1] + weights[0] > 0 > weights[-1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x"), (3, "long " * 50_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(2, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit_toxicity(docs, known)
        assert [0 <= r[0] < 0.5 for r in docs.select(model.score(docs.text)).collect()] == [True] * 5
        assert toxicity.drop_toxic(docs.limit(0), known).count() == 0


def test_scores_of_all_documents(spark, sf_mid):
    found = toxicity.document_toxicity(spark, sf_mid).toPandas()
    assert list(found.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert len(found) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in zip(found.doc_id, found.held_out))
    assert ((found.score >= 0.5) == found.predicted).all()
