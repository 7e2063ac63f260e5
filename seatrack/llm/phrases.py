"""Collocations: phrases whose words occur together more often than by chance.

Counts of words and phrases are kept as two sorted streams. In prefix order a phrase
stands beside those that begin alike, in suffix order beside those that end alike. Merging
these streams in step gives how often the parts of a phrase occur and which longer phrases
hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seatrack.llm.common import Numbers, documents, pin

#: Characters counted at once, unless one text is longer.
TOGETHER = 1 << 23
#: log2 of the bits in which frequent pairs are marked. Pairs that share a bit are only
#: counted in vain.
MARK_BITS = 27
#: White space and punctuation; phrases don't reach across the latter and line ends.
BREAKS = b".,;:!?\n\v\f\r"
LOW = (1 << 32) - 1
_TO_LINE_ENDS = bytes(10 if b in BREAKS else b for b in range(256))
_COUNTS = "lang string, first string, second string, third string, n long"


def _numbered(texts: list[str]) -> tuple[dict[bytes, int], np.ndarray]:
    """The different words of the texts in lower case, and each word's number; breaks are 0."""
    numbers = Numbers({b".": 0})
    line = "\n".join(texts).encode().lower().translate(_TO_LINE_ENDS)
    words = line.replace(b"\n", b" . ").split()
    return numbers, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language each, about ``TOGETHER`` characters at once."""
    waiting: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sum(sizes.values()) > TOGETHER:
                most = max(sizes, key=sizes.get)
                sizes.pop(most)
                yield most, waiting.pop(most)
    yield from waiting.items()


def _rows(lang: str, words: pa.Array, columns: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
    """Counts of phrases whose words have the numbers in ``columns``."""
    taken = [words.take(pa.array(c)) for c in columns]
    nulls = [pa.nulls(len(n), pa.string())] * (3 - len(columns))
    langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), np.int64)))
    return pa.RecordBatch.from_arrays([langs, *taken, *nulls, pa.array(n, pa.int64())], ["lang", "first", "second", "third", "n"])


def _strings(words: dict[bytes, int]) -> pa.Array:
    return pa.array(list(words), pa.binary()).cast(pa.string())


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, and without any word, the number of all words."""
    for lang, texts in _by_language(batches):
        numbers, at = _numbered(texts)
        words = _strings(numbers)
        n = np.bincount(at, minlength=len(numbers))[1:]
        yield _rows(lang, words, [], np.array([n.sum()]))
        yield _rows(lang, words, [np.arange(1, len(numbers))], n)
        inside = (at[:-1] > 0) & (at[1:] > 0)
        pairs, n = np.unique(at[:-1][inside] << 32 | at[1:][inside], return_counts=True)
        yield _rows(lang, words, [pairs >> 32, pairs & LOW], n)


def _marked(pairs: DataFrame) -> np.ndarray:
    """An array of a fixed size with one bit set for each pair of words."""
    low = F.xxhash64("second").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    bits = pairs.select((F.shiftrightunsigned(F.xxhash64("first"), 64 - MARK_BITS).bitwiseXOR(low) + 1).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for part, found in parts.collect():
        marks[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    return marks


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """How often each word, pair and triple occurs in a language, if at least ``least`` times.

    ``texts`` has ``lang`` and ``text``, without NULL. Rows without words hold a language's
    number of words. A triple can only be frequent if both of its pairs are, so the texts
    are read once for words and pairs, and once more for triples of frequent pairs.
    """
    kept = ["lang", "first", "second", "third"]
    short = texts.mapInArrow(_count_words_and_pairs, _COUNTS).groupBy(kept).agg(F.sum("n").alias("n"))
    short = pin(short.where((F.col("n") >= least) | F.col("first").isNull()))
    shared = texts.sparkSession.sparkContext.broadcast(_marked(short.where("second is not null")))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for lang, held in _by_language(batches):
            numbers, at = _numbered(held)
            hashes = np.fromiter((xxh64_intdigest(w, 42) for w in numbers), np.uint64, len(numbers))
            front = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
            back = (hashes & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)
            bit = front[at[:-1]] ^ back[at[1:]]
            frequent = (at[:-1] > 0) & (at[1:] > 0) & ((marks[bit >> 3] >> (bit & 7) & 1) > 0)
            inside = np.flatnonzero(frequent[:-1] & frequent[1:])
            pairs, which = np.unique(at[inside] << 32 | at[inside + 1], return_inverse=True)
            triples, n = np.unique(which << 32 | at[inside + 2], return_counts=True)
            pairs = pairs[triples >> 32]
            yield _rows(lang, _strings(numbers), [pairs >> 32, pairs & LOW, triples & LOW], n)

    long = texts.mapInArrow(count_triples, _COUNTS).groupBy(kept).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return short.unionByName(pin(long))


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000) -> DataFrame:
    """The phrases of two and three words whose words belong together most, by language.

    A phrase that occurs ``a`` times is cut in two; with parts that occur ``l`` and ``r``
    times, its score is the whole part of 1,000,000 a^2 / (l r). The cut with the lowest
    score counts, the earlier of equal ones. Pairs of which at least half lie inside one
    longer phrase are left out. ``n`` is the number of words in the language.

    Words are compared in lower case (A to Z only); phrases never reach across punctuation
    or line ends. NULL and empty texts have no words, and documents without a language form
    the language ``und``. Repeated documents count each time. Other columns are not read.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = phrase_counts(texts, least)
    size = counts.where("first is null").select("lang", F.col("n").alias("words"))
    words = counts.where("first is not null and second is null").select("lang", F.col("first").alias("word"), "n")
    pairs = counts.where("second is not null and third is null").select("lang", "first", "second", F.col("n").alias("a"))
    triples = counts.where("third is not null").select("lang", "first", "second", "third", F.col("n").alias("a"))

    def merged(stream: DataFrame, other: DataFrame, on: list[str], name: str, how: str = "inner") -> DataFrame:
        """Add the counts of another stream, both sorted by language and the columns ``on``."""
        return stream.join(other.toDF("lang", *on, name).hint("merge"), ["lang", *on], how)

    # In prefix order for the part before the cut, in suffix order for the part after it.
    triples = merged(merged(triples, pairs, ["first", "second"], "l2"), words, ["first"], "l1")
    triples = pin(merged(merged(triples, pairs, ["second", "third"], "r1"), words, ["third"], "r2"))
    pairs = merged(merged(pairs, words, ["first"], "l1"), words, ["second"], "r1")
    for held in (["first", "second"], ["second", "third"]):
        most = triples.groupBy("lang", *held).agg(F.max("a"))
        pairs = merged(pairs, most, ["first", "second"], f"in_{held[0]}", "left")
    pairs = pairs.where("100 * coalesce(greatest(in_first, in_second), 0) < 50 * a")

    def cut(k: int) -> Column:
        # Products have up to 36 digits, so they are taken as decimals.
        square, parts = (F.expr(f"cast({x} as decimal(15,0)) * cast({y} as decimal(15,0))") for x, y in (("a", "a"), (f"l{k}", f"r{k}")))
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * square, parts)
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))

    every = pairs.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", cut(1).alias("cut")).unionByName(
        triples.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.least(cut(1), cut(2)).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(size), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(documents(spark, data_dir))
