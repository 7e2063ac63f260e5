"""Toxicity scores on held-out documents, and on odd rows. Texts are made up."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from math import log, prod

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatrack.llm.toxicity import END, START, ToxicityModel, WordValues, _grams, _Shared, fit_toxicity, scored_documents, toxicity_score, toxicity_scores, without_toxic
from tests.conftest import data_root


def test_probabilities_sum_to_one():
    grams = Counter(g for w in ("abba", "baab", "cab") for g in _grams(w, 3))
    shared = _Shared(grams)
    letters = {g[-1] for g in grams}
    for context in ("", "a", "b", START, START + "b", "ab"):
        assert sum(shared(context + c) for c in letters) == pytest.approx(1, abs=0.2 if context == "" else 0.1)
    assert END in letters


def slow_likelihoods(text, ordinary, toxic, order, share):
    """Both log-likelihoods of a text by the word, each from its class's own counts."""

    def both(gram):
        if not gram:
            return 1 / (1 + len({g[-1] for g in ordinary + toxic}))
        whole = len(gram) == order or gram[0] == START
        pooled = ordinary + toxic
        tails = {g[i:] for g in pooled for i in range(len(g))}
        times = lambda g: pooled[g] if whole else len({t[0] for t in tails if t[1:] == g})
        after = [n for c in {g[-1] for g in pooled} if (n := times(gram[:-1] + c))]
        back = both(gram[1:])
        return (max(times(gram) - 0.75, 0) + 0.75 * len(after) * back) / sum(after) if after else back

    def of_class(counts, gram):
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        return (max(counts[gram] - 0.75, 0) + 0.75 * len(after) * both(gram)) / sum(after) if after else both(gram)

    words = text.lower().split()
    as_ordinary = [prod(of_class(ordinary, g) for g in _grams(w, order)) for w in words]
    as_toxic = [(1 - share) * p + share * prod(of_class(toxic, g) for g in _grams(w, order)) for p, w in zip(as_ordinary, words)]
    return sum(map(log, as_toxic)) / len(words), sum(map(log, as_ordinary)) / len(words)


def test_both_likelihoods_are_compared():
    count = lambda words, order: Counter(g for w in words for g in _grams(w, order))
    for order in (2, 3, 5):
        ordinary, toxic = count(["stone", "stair", "river", "river"], order), count(["zork", "zorks", "stone"], order)
        model = ToxicityModel.from_counts(ordinary, toxic, order, 0.05)
        for text in ("River stone", "zorks", "the zorking river", "é"):
            as_toxic, as_ordinary = slow_likelihoods(text, ordinary, toxic, order, 0.05)
            assert model.evidence([text], WordValues(model)) == [pytest.approx(as_toxic - as_ordinary, abs=1e-9)]
        assert model.word("zork") > 0 > model.word("river")


def test_held_out_labels(spark):
    folder = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right / len(rows) > 0.95
    assert sum(r.predicted and r.toxic for r in rows) / sum(r.toxic for r in rows) > 0.85
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("toxic", F.lit("x")).withColumn("score", F.lit(1))
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    assert scored_documents(docs, labels).where("score is not null").count() == docs.count()
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    none = labels.limit(0)
    assert without_toxic(docs, none).count() == docs.count()
    assert scored_documents(docs.limit(0), none).count() == 0


def test_one_class_gives_its_share(spark):
    docs = spark.createDataFrame([("a b", 1), ("c", 1), (None, 1), ("d", None)], "text string, toxic int")
    model = fit_toxicity(docs)
    assert docs.select(toxicity_score(F.col("text"), model).alias("s")).where("s < 0.99").count() == 0


def test_fit_takes_little_memory_a_gram(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.md5(F.concat_ws("-", "id", i)))
    docs = spark.range(100).select(F.array_join(words, " ").alias("text"), (F.col("id") % 2).alias("toxic"))
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    tracemalloc.start()
    try:
        fit_toxicity(docs, least=1)
        peak = tracemalloc.get_traced_memory()[1] + counted.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(usual)
    grams = 100 * 40 * 33  # one for each character and the end of a word; nearly all differ
    assert peak / grams < 1000
