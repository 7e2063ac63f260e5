"""Sharding, mixing and packing against their laws and brute-force versions. Texts are made up."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatrack.llm.cuts import weighted_cuts
from seatrack.llm.kdtree import kd_partition, kd_shards, with_rank
from seatrack.llm.mixing import fill, in_turn, mixed, mixed_documents, with_copies
from seatrack.llm.packing import best_bounds, packed


def test_cuts_come_nearest(spark):
    rows = [("a", i * 7919 % 1000, i % 5) for i in range(500)] + [(None, 3, 10), (None, 4, 10), ("b", 1 << 61, 2)]
    df = spark.createDataFrame(rows, "group string, key long, weight long")
    want = {"a": 333.0, None: 9.0, "b": 0.5, "absent": 1.0}
    for group, cut in weighted_cuts(df, want).items():
        total = lambda k: sum(w for g, key, w in rows if g == group and key <= k)
        best = min(abs(total(k) - want[group]) for k in [-1] + [key for g, key, _ in rows if g == group])
        assert abs(total(cut) - want[group]) == best


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_even(spark, shards):
    rows = [(i, "en" if i % 3 else "de", None if i % 50 == 0 else i % 7, 1 + i % 90) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, lang string, part int, bytes long")
    sums = Counter()
    for r in kd_partition(df, "bytes", ["lang", "part"], ["id"], shards=shards).collect():
        sums[r.shard] += r.bytes
    assert sorted(sums) == list(range(shards))
    assert max(sums.values()) - min(sums.values()) <= 4 * 90
    assert kd_partition(df.limit(0), "bytes", ["lang"], ["id"], target_bytes=10).count() == 0


def test_sources_that_begin_alike_are_told_apart(spark):
    rows = [(i, ("common_books", "common_crawl", None)[i % 3], 1 + i % 3 % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, source string, bytes long")
    assert [r[0] for r in with_rank(df, "source", "at").groupBy("source").agg({"at": "max"}).orderBy("source").select("max(at)").collect()] == [None, 0, 1]
    shards = {(r.source, r.shard) for r in kd_partition(df.where("source is not null"), "bytes", ["source"], ["id"], shards=3).collect()}
    assert shards == {("common_books", 0), ("common_crawl", 1), ("common_crawl", 2)}  # the second holds twice the bytes


def test_document_shards(spark, odd_dir):
    rows = kd_shards(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_filling_respects_caps():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0}
    targets = fill(sizes, in_turn(list(sizes)), 3)
    assert targets["a"] == 30 and targets[None] == 0 and targets["b"] == 300
    assert sum(targets.values()) == pytest.approx(1000)
    assert fill({}, {}, 3) == {}
    assert fill({"a": 4}, {"a": 1}, 3) == {"a": 4}


def test_mix_comes_near_its_targets(spark, odd_dir):
    rows = mixed_documents(spark, odd_dir).collect()
    taken, wanted, longest = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        wanted[r.source_size] = r.target
        longest[r.source_size] = max(longest[r.source_size], r.size)
    assert all(abs(taken[s] - wanted[s]) <= longest[s] for s in wanted)
    assert rows and sorted(rows, key=str) == sorted(mixed_documents(spark, odd_dir).collect(), key=str)


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 9), (2, None, None, 9), (None, "c " * 40, "y", 9)], "doc_id long, text string, source string, size int")
    copies = {r.doc_id: r.copies for r in with_copies(docs).collect()}
    mix = mixed(docs)
    assert mix.columns == docs.columns
    assert Counter(r.doc_id for r in mix.collect()) == Counter({k: v for k, v in copies.items() if v})
    assert mixed(docs.limit(0)).count() == 0


def test_bounds_are_the_best():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(0, 60, 12)), None
    counts = rng.integers(1, 9, len(lengths))
    volume = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    for k in (1, 2, 3, 4):
        options = (set(c) | {lengths[-1]} for c in itertools.combinations(lengths[:-1], k - 1))
        assert volume(best_bounds(lengths, counts, k)) == min(map(volume, options))


def test_one_long_text_leaves_the_bounds_of_others(spark):
    rows = [(i, "w " * (1 if i % 2 else 50)) for i in range(100)] + [(100, "w " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.padded == r.n_tokens for r in packed(docs, buckets=3).collect())


def test_batches_fit_the_budget(spark):
    rows = [(i, "w " * (i % 40)) for i in range(300)] + [(7, None), (None, ""), (8, "w " * 500), (8, "w " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("batch", F.lit("x"))
    batches = defaultdict(list)
    for r in packed(docs, buckets=4, token_budget=100).collect():
        assert r.n_tokens == len((r.text or "").split()) <= r.padded
        batches[r.bucket, r.batch].append(r)
    assert sum(map(len, batches.values())) == len(rows)
    for batch in batches.values():
        assert len(batch) == 1 or len(batch) * batch[0].padded <= 100 or batch[0].padded == 0
        assert sorted(r.place for r in batch) == list(range(len(batch)))
    assert packed(docs.limit(0)).count() == 0
