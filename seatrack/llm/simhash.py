"""Near-duplicate groups from SimHash fingerprints, searched by pigeonring chains."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seatrack.llm.common import documents, pin
from seatrack.operators.graphs import connected_components

BITS = 64
#: Shingles whose bits are counted at once, so that a very long text needs no more memory.
BLOCK = 1 << 15


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text: bit i is 1 if it is 1 in over half the shingle hashes.

    Words are lower-cased in A-Z only. A shingle is ``shingle`` consecutive words joined
    by spaces, counted as often as it occurs, and hashed by XXH64 with seed 42. A text of
    fewer words is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = map(partial(xxh64_intdigest, seed=42), map(b" ".join, runs))
    hashes = np.fromiter(digest, np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`simhash` as a column of signed longs."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _turned(prints: Column, by: int) -> Column:
    """Rotate 64 bits to the left, so that bit ``by`` from the top comes first."""
    return prints if by == 0 else F.shiftleft(prints, by).bitwiseOR(F.shiftrightunsigned(prints, BITS - by))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2, segments: int = 8, crowd: int = 32) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    Pigeonring: cut the bits into a ring of ``segments``. If two fingerprints differ in at
    most ``max_bits`` bits, then from some segment on, the first n segments differ in at
    most ``n * max_bits / segments`` bits together, for every n. While that budget is below
    one, the segments must be equal, so these opening segments are the join key; the longer
    chains are then checked one after the other, the last being the whole ring.
    ``segments`` is doubled until it exceeds ``max_bits``, so that one segment is equal.

    More than ``crowd`` fingerprints with one key are not paired. Two fingerprints at most
    two bits apart always share a neighbour at most one bit from each, so crowded ones are
    linked through such neighbours, 65 for each. For other distances, crowded keys are
    paired like the rest.
    """
    if max_bits >= BITS:
        raise ValueError(f"max_bits must be below {BITS}")
    while segments <= max_bits:
        segments *= 2
    width = BITS // segments
    opening = max(1, -(-segments // max_bits) - 1) if max_bits else segments
    turns = F.explode(F.array(*[F.struct(F.lit(i).alias("start"), _turned(F.col("print"), i * width).alias("ring")) for i in range(segments)]))
    rings = prints.select("print", turns.alias("t")).select("print", "t.start", "t.ring")
    rings = rings.withColumn("key", F.shiftrightunsigned("ring", BITS - opening * width))
    shared = rings.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = pin(rings.join(shared, ["start", "key"]))

    by_neighbour = max_bits in (1, 2)
    few = met.where(F.col("n") <= crowd) if by_neighbour else met
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = F.lit(True)
    for n in range(opening + 1, segments + 1):
        within &= F.bit_count(F.shiftrightunsigned(differ, BITS - n * width)) <= n * max_bits // segments
    same = (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.print") < F.col("b.print"))
    links = few.alias("a").join(few.alias("b"), same & within).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
    if not by_neighbour:
        return links

    crowded = met.where(F.col("n") > crowd).select("print").distinct()
    if max_bits == 1:  # here the shared neighbour is one of the two themselves
        flipped = crowded.select("print", F.explode(F.array(*[F.col("print").bitwiseXOR(F.lit(_bit(i))) for i in range(BITS)])).alias("b"))
        near = flipped.join(crowded.select(F.col("print").alias("b")), "b").select(F.col("print").alias("a"), "b")
    else:
        around = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(_bit(i))) for i in range(BITS)])
        meeting = crowded.select("print", F.explode(around).alias("via"))
        ball = meeting.groupBy("via").agg(F.collect_list("print").alias("all")).where(F.size("all") > 1)  # 65 at most
        near = ball.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return links.union(near.distinct())


def _bit(i: int) -> int:
    return 1 << i if i < BITS - 1 else -(1 << (BITS - 1))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_bits``
    apart, ``component`` a number that the group's members share even without ids, and
    ``text_hash`` Spark's ``xxhash64`` of the text. NULL and wordless texts have
    fingerprint 0 and link like any other. Rows with a NULL id stay; their component_id is
    that of the group, NULL if none of its rows has an id. Repeated rows stay repeated.
    """
    text = F.col(text_col)
    prints = pin(docs.select(F.col(id_col).alias(id_col), fingerprint(text, shingle).alias("print"), F.xxhash64(text).alias("text_hash")))
    distinct = pin(prints.groupBy("print").agg(F.min(id_col).alias("least")))
    parts = connected_components(linked_fingerprints(distinct.select("print"), max_bits))
    roots = distinct.join(parts, distinct["print"] == parts["node"], "left")
    roots = roots.select("print", "least", F.coalesce("component", "print").alias("component"))
    ids = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    return (
        prints.join(roots.join(ids, "component").drop("least"), "print")
        .select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_hash")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    A group without any id keeps one of its texts; repeated rows are kept once.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("text_hash").alias("hash")))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first.id", "first.hash")
    marked = docs.withColumn("_hash", F.xxhash64(text_col))
    same = marked[id_col].eqNullSafe(kept["id"]) & (marked["_hash"] == kept["hash"])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "_hash"]).drop("_hash")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "fingerprint", "component_id")
