"""SimHash groups against a comparison of every pair. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seatrack.operators.graphs import connected_components
from seatrack.llm.simhash import linked_fingerprints, near_duplicates, one_of_each_group, simhash


def slow_simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, near):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one Two", "a b c", "É A a b c d\te f", "the cat sat on the mat " * 9])
def test_fingerprint_bits(text):
    assert simhash(text) % (1 << 64) == slow_simhash(text)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("crowd", [1, 4, 1000])
@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_like_all_pairs(spark, crowd, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(6)}
    for base in list(values):
        for _ in range(12):
            near = base
            for _ in range(rng.randint(1, 4)):
                near ^= 1 << rng.randrange(64)
            values.add(near)
    values = sorted(signed(v) for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    got = {r.node: r.component for r in connected_components(linked_fingerprints(prints, bits, crowd=crowd)).collect()}
    want = slow_components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= bits)
    assert {v: got.get(v, v) for v in values} == want


def test_a_bit_in_every_segment(spark):
    prints = spark.createDataFrame([(0,), (0x0101010101010101,)], "print long")
    assert linked_fingerprints(prints, max_bits=8).distinct().count() == 1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 91: 90}


def test_groups_of_odd_rows(spark):
    rows = [(4, "a b c d"), (2, "A B c D"), (9, None), (7, " "), (None, "a b c d"), (4, "a b c d"), (None, "lone words here"), (5, "other text at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x"))
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == [("2", "2"), ("4", "2"), ("4", "2"), ("5", "5"), ("7", "7"), ("9", "7"), ("None", "2"), ("None", "None")]
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "7", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
