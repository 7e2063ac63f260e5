"""Text probabilities from a class-based bigram model with exchange clustering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import Numbers, documents, fold_of, pin, portions
from seatrack.session import discard, fresh_folder
from seatrack.sources.sinks import materialize

#: The token after the last word of each text. No word is empty.
END = b""
#: Characters whose tokens a task counts together, unless one text is longer.
TOGETHER = 1 << 22
#: Words besides the given ones whose endings a task remembers.
REMEMBERED = 100_000


def tokens(text: str | None) -> list[bytes]:
    """Words, lower-cased in A-Z only, and one end."""
    return [*(text or "").encode().lower().split(), END]


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Different tokens of some texts, the end first, and the number of each token in order."""
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for a, b in portions(texts, TOGETHER, len(texts)):
            numbers = Numbers({END: 0})
            at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(map(tokens, texts[a:b]))), np.int64)
            yield list(numbers), at


def words_at(words: list[bytes], at: np.ndarray) -> pa.Array:
    return pa.array(words, pa.binary()).take(pa.array(at))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the only column of ``texts``, as (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, at in numbered(batches):
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(np.bincount(at))], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[Row]:
    """The most frequent words, ``most`` at the utmost, by falling count.

    A histogram of the counts, in steps of about one percent, gives the count from which
    words are taken. So no task or Spark's driver sorts more than it returns.
    """
    step = F.floor(F.log2("n") * 64)
    taken, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    chosen = counts.where(step >= F.lit(least)).collect() if least is not None else []
    return sorted(chosen, key=lambda r: (-r.n, bytes(r.word)))


class Units(dict):
    """Numbers of the given words; any other word gets the number of its ending.

    ``endings`` numbers follow those of the words, so that unseen words still belong to a
    unit that can be clustered.
    """

    def __init__(self, words: list[bytes], endings: int):
        super().__init__((w, i) for i, w in enumerate(words))
        self.words, self.endings = len(words), endings

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.words + REMEMBERED:
            for other in list(self)[self.words :]:
                del self[other]
        unit = self[word] = self.words + crc32(word[-3:]) % self.endings
        return unit

    def __reduce__(self):
        return Units, (list(self)[: self.words], self.endings)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Class of each unit, from the matrix of how often one unit follows another.

    Exchange clustering: units start in classes by frequency; each in turn moves to the
    class that raises the likelihood of the class bigrams most, until none moves. Unit 0,
    the end, keeps class 0 to itself.
    """
    n = len(pairs)
    pairs = pairs.astype(float)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight[1:], kind="stable") + 1
    of = np.zeros(n, np.int64)
    of[order] = 1 + np.arange(n - 1) % max(1, classes - 1)
    if classes < 3:
        return of
    member = np.eye(classes)[of]
    follows = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1e-300))
    to, fro = pairs @ member, pairs.T @ member  # of each unit: into each class, out of each class
    for _ in range(rounds):
        moved = 0
        for u in order:
            old, own = of[u], pairs[u, u]
            after, before = to[u].copy(), fro[u].copy()
            after[old] -= own
            before[old] -= own
            follows[old] -= after
            follows[:, old] -= before
            follows[old, old] -= own
            rows, cols = follows.sum(1) + before, follows.sum(0) + after  # these grow wherever u goes
            diagonal = np.diag(follows)
            better = (gain(follows + after) - gain(follows)).sum(1) + (gain(follows.T + before) - gain(follows.T)).sum(1)
            better -= gain(diagonal + after) - gain(diagonal) + gain(diagonal + before) - gain(diagonal)
            better += gain(diagonal + after + before + own) - gain(diagonal)
            better -= gain(rows + after.sum() + own) - gain(rows) + gain(cols + before.sum() + own) - gain(cols)
            better[0] = -np.inf
            new = int(better.argmax())
            if better[new] <= better[old] + 1e-9:
                new = old
            follows[new] += after
            follows[:, new] += before
            follows[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                to[:, old] -= pairs[:, u]
                to[:, new] += pairs[:, u]
                fro[:, old] -= pairs[u]
                fro[:, new] += pairs[u]
        if not moved:
            break
    return of


def contexts(texts: DataFrame, seed: Units, of: np.ndarray, classes: int) -> DataFrame:
    """How often each word that ``seed`` lacks stands after and before each class, as (word, code, n).

    Codes below ``classes`` are classes before the word, the others classes after it. The rows
    of one word are in one partition.
    """

    codes = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, at in numbered(batches):
            units = seed.of(words)
            near = np.concatenate([[0], of[units][at]])
            others = np.flatnonzero((units >= seed.words)[at])
            beside = np.concatenate([near[others], near[others + 2] + classes])
            beside, n = np.unique(np.tile(at[others], 2) * codes + beside, return_counts=True)
            first = np.flatnonzero(np.diff(beside // codes, prepend=-1))
            packed = pa.ListArray.from_arrays(pa.array(np.append(first, len(n)).astype(np.int32)), pa.array(n * codes + beside % codes))
            yield pa.RecordBatch.from_arrays([words_at(words, beside[first] // codes), packed], ["word", "packed"])

    counted = texts.mapInArrow(count, "word binary, packed array<long>").repartition("word")
    each = counted.select("word", F.explode("packed").alias("p"))
    code = F.pmod("p", F.lit(2 * classes)).cast("int")
    return each.groupBy("word", code.alias("code")).agg(F.sum(F.expr(f"p div {2 * classes}")).alias("n"))


def best_classes(near: DataFrame, between: np.ndarray) -> DataFrame:
    """The likeliest class of each word, from its ``contexts`` and the class bigrams ``between``; as (word, n, class)."""
    classes = len(between)
    moves, emitted = _logs(between, np.zeros(classes))
    gains = np.concatenate([moves - emitted, moves.T])  # the first half has each occurrence once
    gains[:, 0] = -np.inf

    @F.pandas_udf("int")
    def best(codes: pd.Series, counts: pd.Series) -> pd.Series:
        sizes = codes.map(len).to_numpy()
        each = gains[np.concatenate(codes.to_list())] * np.concatenate(counts.to_list())[:, None]
        return pd.Series(np.add.reduceat(each, np.cumsum(sizes) - sizes).argmax(axis=1))

    lists = near.groupBy("word").agg(F.sum(F.when(F.col("code") < classes, F.col("n"))).alias("n"), F.array_sort(F.collect_list(F.struct("code", "n"))).alias("near"))
    return lists.select("word", "n", best("near.code", "near.n").alias("class"))


def _logs(between: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the chances from class to class, and of the weight of each class of ``held`` words."""
    moves = np.log10((between + 0.5) / (between.sum(1, keepdims=True) + 0.5 * len(between)))
    return moves, np.log10(between.sum(0) + 0.5 * (held + 1))


@dataclass
class BrownModel:
    """Class bigrams, and the count and class of each word.

    ``counts`` holds every training word as (word, n, class) and stays a table; ``units``,
    ``of`` and ``unit_n`` have the frequent words once more, and the classes of endings.
    """

    counts: DataFrame
    units: Units
    of: np.ndarray
    unit_n: np.ndarray
    moves: np.ndarray
    emitted: np.ndarray
    total: int
    types: int


#: A word outside the frequent ones: the class of its ending, and the classes beside it, -1 beside another such word.
RARE = "word binary, own int, before int, after int"
#: Two such words in a row.
LINK = "word binary, own int, next binary, next_own int"


def with_class(rare: DataFrame, counts: DataFrame, word: str = "word", own: str = "own", name: str = "class") -> DataFrame:
    """Add the class of ``word``, that of its ending if it is unseen, and its count as ``n``."""
    known = counts.select(F.col("word").alias(word), "n", F.col("class").alias("_class"))
    return rare.join(known, word, "left").withColumn(name, F.coalesce("_class", own)).drop("_class", word, own)


def class_bigrams(texts: DataFrame, counts: DataFrame, units: Units, of: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows another in ``texts``."""

    names = ["pair", "n", "word", "own", "before", "after", "next", "next_own"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def rows(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(n, kind) for c, kind in zip(names, kinds)], names)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of frequent words by class, each other word with the classes beside it, and pairs of those."""
        for words, at in numbered(batches):
            ids = units.of(words)
            own, at = of[ids], np.concatenate([[0], at])  # each text starts after an end
            known = (ids < units.words)[at]
            near = np.where(known, own[at], -1)
            both = known[:-1] & known[1:]
            n = np.bincount((near[:-1] * classes + near[1:])[both], minlength=classes * classes)
            yield rows(pair=np.arange(len(n)), n=n)
            rare = np.flatnonzero(~known)
            yield rows(word=words_at(words, at[rare]), own=own[at[rare]], before=near[rare - 1], after=near[rare + 1])
            rare = rare[~known[rare + 1]]
            yield rows(word=words_at(words, at[rare]), own=own[at[rare]], next=words_at(words, at[rare + 1]), next_own=own[at[rare + 1]])

    found = texts.mapInArrow(follow, "pair long, n long, word binary, own long, before long, after long, next binary, next_own long")
    folder = fresh_folder(texts.sparkSession, "word-classes")
    found = materialize(found, folder)  # takes less room than a checkpoint, and goes when the pairs are counted
    pair = lambda a, b: F.col(a) * classes + F.col(b)
    local = found.where("pair is not null").select("pair", "n")
    rare = with_class(found.where("before is not null").select("word", "own", "before", "after"), counts)
    beside = F.array(F.when(F.col("before") >= 0, pair("before", "class")), F.when(F.col("after") >= 0, pair("class", "after")))
    links = found.where("next is not null").select("word", "own", "next", "next_own")
    links = with_class(with_class(links, counts).drop("n"), counts, "next", "next_own", "next_class")
    every = local.union(rare.select(F.explode(beside).alias("pair"), F.lit(1))).union(links.select(pair("class", "next_class"), F.lit(1)))
    pairs = np.zeros(classes * classes)
    for row in every.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n
    discard(texts.sparkSession, folder)
    return pairs.reshape(classes, classes)


def fit_brown(texts: DataFrame, classes: int = 32, clustered: int = 800, endings: int = 200, frequent: int = 100_000) -> BrownModel:
    """Count all ``texts`` (one column) and cluster their words.

    The ``clustered`` most frequent words and the other words' ``endings`` get classes by
    exchange. Then every other word gets the class that suits the classes beside it best, and
    endings are left to unseen words. Only counts between the first units and the ``frequent``
    most frequent words come to Spark's driver, so what it holds is bounded whatever the texts.
    """
    words = pin(word_counts(texts))
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(words.where(F.octet_length("word") > 0), frequent)
    end = words.where(F.octet_length("word") == 0).collect()
    first = [(END, end[0].n if end else 0), *((bytes(r.word), r.n) for r in top[:clustered])]
    seed = Units([w for w, _ in first], endings)
    size = seed.words + endings

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for words, at in numbered(batches):
            ids = seed.of(words)[np.concatenate([[0], at])]  # each text starts after an end
            np.add.at(seen, *np.unique(ids[:-1] * size + ids[1:], return_counts=True))
        pairs = seen.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], ["pair", "n"])

    pairs = np.zeros(size * size, np.int64)
    summed = texts.mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs[summed["pair"].to_numpy(np.int64)] = summed["n"].to_numpy(np.int64)
    pairs = pairs.reshape(size, size)
    of = exchange_classes(pairs, classes)
    member = np.eye(classes)[of]

    others = best_classes(contexts(texts, seed, of, classes), member.T @ pairs @ member)
    start = texts.sparkSession.createDataFrame([(w, n, int(c)) for (w, n), c in zip(first, of) if n], "word binary, n long, class int")
    counts = pin(others.union(start))
    top = frequent_words(counts.where(F.octet_length("word") > 0), frequent)
    units = Units([END, *(bytes(r.word) for r in top)], endings)
    every = np.array([0, *(r["class"] for r in top), *of[seed.words :]], np.int64)
    n = np.array([first[0][1], *(r.n for r in top)], float)

    held = np.zeros(classes)
    for row in counts.groupBy("class").agg(F.count("*").alias("n")).collect():
        held[row["class"]] = row.n
    moves, emitted = _logs(class_bigrams(texts, counts, units, every, classes), held)
    return BrownModel(counts, units, every, n, moves, emitted, total, types)


def score_texts(docs: DataFrame, model: BrownModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``perplexity``.

    ``score`` is the log10 probability of a text: each token's class after the class before,
    times the token within its class. ``base_score`` does without classes. Half a count is
    added throughout, so unseen words have a probability too. Frequent words are looked up
    in the task; the others are joined with the counts. The text column is dropped, columns
    of the added names are replaced, and NULL counts as empty text.
    """
    units, of, moves, emitted = model.units, model.of, model.moves, model.emitted
    known, logs = model.unit_n > 0, np.log10(model.unit_n + 0.5)

    def lists(ends: np.ndarray, at: np.ndarray, **columns: pa.Array | np.ndarray) -> pa.Array:
        """What stands at the places ``at``, as one list of structs for each text."""
        values = [c if isinstance(c, pa.Array) else pa.array(c.astype(np.int32)) for c in columns.values()]
        offsets = pa.array(np.searchsorted(at, ends, "right").astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, list(columns)))

    @F.arrow_udf(f"struct<n_tokens:long,found:long,logs:double,rest:double,rare:array<struct<{RARE}>>,links:array<struct<{LINK}>>>")
    def local(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, at in numbered(pa.RecordBatch.from_arrays([a], ["text"]) for a in arrays):
            ids = units.of(words)
            own, frequent = of[ids], ids < units.words
            unit = np.where(frequent, ids, 0)
            at = np.concatenate([[0], at])  # each text starts after an end
            ends = np.flatnonzero(at == 0)
            near = np.where(frequent, own, -1)[at]
            moved = np.where((near[:-1] >= 0) & (near[1:] >= 0), moves[near[:-1], near[1:]], 0.0)
            each = lambda of_word: np.where(frequent, of_word, 0)[at[1:]]
            summed = [each(known[unit]), each(logs[unit]), moved - each(emitted[own])]
            found, log, rest = (np.add.reduceat(x, ends[:-1]) for x in summed)
            rare = np.flatnonzero(near < 0)
            link = rare[near[rare + 1] < 0]
            first = lists(ends, rare, word=words_at(words, at[rare]), own=own[at[rare]], before=near[rare - 1], after=near[rare + 1])
            pairs = {"word": words_at(words, at[link]), "own": own[at[link]], "next": words_at(words, at[link + 1]), "next_own": own[at[link + 1]]}
            columns = [pa.array(np.diff(ends)), pa.array(found.astype(np.int64)), pa.array(log), pa.array(rest), first, lists(ends, link, **pairs)]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "found", "logs", "rest", "rare", "links"])

    mine = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    others = [c for c in docs.columns if c != text_col and c not in mine]
    seen = docs.select(*others, F.monotonically_increasing_id().alias("_row"), local(F.col(text_col)).alias("_seen"))
    seen = materialize(seen, fresh_folder(docs.sparkSession, "word-scores"))
    weight = F.array(*map(F.lit, emitted.tolist()))
    chances = F.array(*map(F.lit, moves.ravel().tolist()))
    move = lambda a, b: F.when((F.col(a) >= 0) & (F.col(b) >= 0), F.get(chances, F.col(a) * len(moves) + F.col(b))).otherwise(0.0)
    rare = with_class(seen.select("_row", F.inline("_seen.rare")), model.counts)
    links = with_class(with_class(seen.select("_row", F.inline("_seen.links")), model.counts).drop("n"), model.counts, "next", "next_own", "next_class")
    rare = rare.select(
        "_row",
        F.col("n").isNotNull().cast("int").alias("known"),
        F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("logs"),
        (move("before", "class") + move("class", "after") - F.get(weight, F.col("class"))).alias("rest"),
    )
    both = rare.union(links.select("_row", F.lit(0), F.lit(0.0), move("class", "next_class")))
    more = both.groupBy("_row").agg(F.sum("known").alias("_known"), F.sum("logs").alias("_logs"), F.sum("rest").alias("_rest"))
    logs_sum = F.col("_seen.logs") + F.coalesce("_logs", F.lit(0.0))
    unit = float(np.log10(model.total + 0.5 * (model.types + 1)))
    return (
        seen.join(more, "_row", "left")
        .select(
            *others,
            F.col("_seen.n_tokens").alias("n_tokens"),
            (F.col("_seen.found") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            F.lit(model.total).cast("long").alias("train_tokens"),
            (logs_sum - F.col("_seen.n_tokens") * unit).alias("base_score"),
            (logs_sum + F.col("_seen.rest") + F.coalesce("_rest", F.lit(0.0))).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )


def brown_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four of five folds."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold_of(F.col("doc_id"), 5) == 1).alias("held_out"))
    return score_texts(docs, fit_brown(docs.where(~F.col("held_out")).select("text")))
