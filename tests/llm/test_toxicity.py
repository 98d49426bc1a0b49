"""Toxic passages on small rows; insults and sentences are made up for the tests."""

import random

import numpy as np

from comanda.llm import toxicity

DOCS = "doc_id long, text string, toxicity string, row string"
LABELS = "doc_id long, toxic int"


def best_first(scores):
    """The best run, then the same on either side of it."""
    runs = [(sum(scores[i:j + 1]), i, j) for i in range(len(scores)) for j in range(i, len(scores))]
    top, i, j = max(runs, default=(0, 0, 0))
    if top <= 0:
        return []
    return best_first(scores[:i]) + [(i, j)] + [(a + j + 1, b + j + 1) for a, b in best_first(scores[j + 1:])]


def test_runs_are_those_of_repeated_search():
    rng = random.Random(1)
    for _ in range(500):
        scores = [rng.uniform(-4, 4) for _ in range(rng.randint(0, 14))]
        assert [r[:2] for r in toxicity.best_runs(np.array(scores))] == best_first(scores)


def test_toxic_texts_and_their_passages_are_found(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    endings = ["", "a", "en", "os", "ito"]
    rows, labels = [], []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(5, 80))
        toxic = i % 6 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), "Zurpel" + rng.choice(endings))
        rows.append((i, " ".join(text), "own", "kept"))
        labels.append((i, int(toxic)))
    # Unseen form, nothing to read, a very long text, and a row twice.
    odd = [(5000, "abc zurpelissimo abc", "own", "kept"), (5001, None, "own", "kept"), (5002, "", "own", None),
           (5003, "the cat " * 100_000, "own", "kept"), (None, "12 34 !!", "own", "kept"), (None, "12 34 !!", "own", "kept")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    teaching = [row for row in labels if row[0] % 5] + [(None, 1), (7, None), (5001, 0), (5001, 0)]
    model = toxicity.train_detector(docs, spark.createDataFrame(teaching, LABELS))
    scored = toxicity.toxic_passages(docs, model)
    assert scored.columns == ["doc_id", "row", "toxicity", "toxic_passages"]
    found = scored.collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.toxicity <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    right = [(by_id[i].toxicity >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert "zurpelissimo" in [odd[0][1][p.start:p.end] for p in by_id[5000].toxic_passages]
    assert all(by_id[i].toxicity < 0.5 and not by_id[i].toxic_passages for i in (5001, 5002, 5003, None))


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "some words", "", "")], DOCS)
    model = toxicity.train_detector(docs, spark.createDataFrame([], LABELS))
    assert [r.toxicity < 0.5 for r in toxicity.toxic_passages(docs, model).collect()] == [True]
    assert toxicity.toxic_passages(docs.limit(0), model).count() == 0
