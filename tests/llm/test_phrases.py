"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa

from seatrack.llm import phrases


def plain(rows, least, top):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        ranked, longest = [], Counter()
        for phrase, a in counts.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], a)
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= least and (len(phrase) == 3 or 100 * longest[phrase] < 50 * a):
                parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


def test_odd_texts(spark):
    # Made-up texts: phrases across breaks, ties, copies, and no language.
    texts = ["New York City. new york, city\nNEW YORK  city\tÉté", None, "", "...", "a a a a a", "é 漢 字 x\x00y é 漢 字", "New York", "b a;b a"]
    rows = [(lang, text) for lang in ("en", None, "de") for text in texts * 3]
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, rank int").repartition(3)
    for least, top in ((3, 4), (6, 2000)):
        assert sorted(map(tuple, phrases.collocations(df, least=least, top=top).collect())) == plain(rows, least, top)
    assert phrases.collocations(df.limit(0)).isEmpty()


def test_texts_are_counted_in_portions_of_one_language(monkeypatch):
    monkeypatch.setattr(phrases, "TOGETHER", 10)
    texts = pa.table({"lang": ["en", "de", "en", "de"], "text": ["a b c", "a", "d e f g h", "b"]})
    assert list(phrases._by_language(iter(texts.to_batches()))) == [("en", ["a b c", "d e f g h"]), ("de", ["a", "b"])]


def test_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.document_collocations(spark, sf001).collect())) == plain(rows, 10, 2000)


def test_counts_may_pass_64_bits(spark, monkeypatch):
    row = lambda *words: ("en", *words, *[None] * (3 - len(words)), 3_000_000_000_001)
    counts = spark.createDataFrame([row(), row("a"), row("b"), row("a", "b")], "lang string, first string, second string, third string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda texts, least: counts)
    assert [r.score for r in phrases.collocations(counts.withColumn("text", counts["first"])).collect()] == [1_000_000]
