"""The class model against plain counting, and its gain on held-out texts. Texts are made up."""

from __future__ import annotations

from collections import Counter
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatrack.llm.brown import brown_scores, exchange_classes, fit_brown, score_texts, tokens


def likelihood(pairs, of, k):
    member = np.eye(k)[of]
    b = member.T @ pairs @ member
    gain = lambda x: sum(v * log(v) for v in x.ravel() if v > 0)
    return gain(b) - gain(b.sum(0)) - gain(b.sum(1))


def test_no_single_move_is_better():
    rng = np.random.default_rng(3)
    pairs = rng.integers(0, 6, (14, 14)) * rng.integers(0, 2, (14, 14))
    of = exchange_classes(pairs, 4, rounds=100)
    best = likelihood(pairs, of, 4)
    assert of[0] == 0 and (of[1:] > 0).all()
    for u in range(1, 14):
        for c in (1, 2, 3):
            other = of.copy()
            other[u] = c
            assert likelihood(pairs, other, 4) <= best + 1e-6


@pytest.mark.parametrize("frequent", [1, 3, 1000])
def test_base_score_is_exact(spark, frequent):
    texts = ["a b a", None, "", "B c \x85d", "a"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, "new a words"])], "doc_id long, text string, score string")
    learned = docs.where("doc_id < 5").select("text")
    rows = score_texts(docs, fit_brown(learned, classes=4, clustered=min(2, frequent), endings=5, frequent=frequent)).collect()
    count = Counter(t for text in texts for t in tokens(text))
    total = sum(count.values())
    for r in rows:
        words = tokens([*texts, "new a words"][r.doc_id])
        want = sum(log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert r.base_score == pytest.approx(want, abs=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert r.score < 0
    assert score_texts(docs, fit_brown(learned.limit(0))).count() == 6


def test_words_beyond_the_first_get_their_class_from_context(spark):
    rng = np.random.default_rng(5)
    things, deeds = [f"t{i}xyz" for i in range(40)], [f"d{i}xyz" for i in range(40)]
    texts = [" ".join(f"the {rng.choice(things)} will {rng.choice(deeds)}" for _ in range(5)) for _ in range(300)]
    learned = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = ["the t1xyz will d1xyz", "the d1xyz will t1xyz", "t2xyz d2xyz new unseen t3xyz"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = []
    for frequent in (3, 1000):
        model = fit_brown(learned, classes=5, clustered=2, endings=3, frequent=frequent)
        of = {bytes(r.word).decode(): r["class"] for r in model.counts.collect()}
        assert len({of[w] for w in things}) == 1 == len({of[w] for w in deeds}) and of["t1xyz"] != of["d1xyz"]
        scores.append([r.score for r in score_texts(docs, model).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert scores[0][0] > scores[0][1] + 1


def test_classes_help_on_held_out_texts(spark, sf001):
    base, score, n = brown_scores(spark, sf001).where("held_out").agg(F.sum("base_score"), F.sum("score"), F.count("*")).first()
    assert n > 100 and score > 0.97 * base
