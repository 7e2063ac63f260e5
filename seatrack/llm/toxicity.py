"""Toxicity scores from two Kneser-Ney models of how words are spelled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents, fold_of, pin
from seatrack.sources.tables import read_table, table_path

DISCOUNT = 0.75
START, END = "\x02", "\x03"
#: Words whose value a task remembers at once.
REMEMBERED = 300_000


def _grams(word: str, order: int) -> list[str]:
    """Each character of a word and its end, after up to ``order - 1`` characters before it."""
    spelled = START + word + END
    whole = min(order, len(spelled))
    return [*(spelled[:i] for i in range(2, whole)), *(spelled[i : i + whole] for i in range(len(spelled) - whole + 1))]


#: Different strings and a number for each. Arrow keeps strings at the size of their text.
Numbered = tuple[pa.Array, np.ndarray]
NONE: Numbered = (pa.array([], pa.string()), np.zeros(0))


def _by_context(grams: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different contexts (grams without their last character), and which one each gram has."""
    contexts = pc.utf8_slice_codeunits(grams, 0, -1).dictionary_encode()
    return contexts.dictionary, contexts.indices.to_numpy()


class _Shared:
    """Kneser-Ney probabilities of both classes together, which each class backs off to.

    Grams as long as a model counts them have their own counts. A shorter one counts once
    for each different character seen before it. ``likely`` has the probability of every
    gram's last character after the others: first the grams given, in their order, then
    shorter ones, then the empty one.
    """

    def __init__(self, counts: Counter[str] | Numbered):
        if isinstance(counts, Counter):
            counts = pa.array(counts.keys(), pa.string()), np.array([*counts.values()], float)
        grams, seen = [counts[0]], [counts[1]]
        while len(grams[-1]):
            longer = grams[-1].filter(pc.greater(pc.utf8_length(grams[-1]), 1))
            shorter = pc.utf8_slice_codeunits(longer, 1).value_counts()
            grams.append(shorter.field("values"))
            seen.append(shorter.field("counts").to_numpy())
        every = pa.chunked_array(grams).dictionary_encode().combine_chunks()
        self.grams = every.dictionary
        times = np.bincount(every.indices.to_numpy(), np.concatenate(seen), len(self.grams))
        del grams, seen, every
        self.contexts, at = _by_context(self.grams)
        total, kinds = np.bincount(at, times, len(self.contexts)), np.bincount(at, minlength=len(self.contexts))
        self.left = DISCOUNT * kinds / total
        own = np.maximum(times - DISCOUNT, 0) / total[at]
        tails = pc.index_in(pc.utf8_slice_codeunits(self.grams, 1), self.grams).fill_null(-1).to_numpy()
        sizes = pc.utf8_length(self.grams).to_numpy()
        self.likely = np.full(len(self.grams) + 1, 1 / (np.count_nonzero(sizes == 1) + 1))
        for size in range(1, sizes.max(initial=0) + 1):
            now = np.flatnonzero(sizes == size)
            self.likely[now] = own[now] + self.left[at[now]] * self.likely[tails[now]]

    def __call__(self, gram: str) -> float:
        """The probability for any gram, seen or not."""
        found = self.grams.index(gram).as_py()
        if found >= 0 or not gram:
            return float(self.likely[found])
        context = self.contexts.index(gram[:-1]).as_py()
        return self(gram[1:]) * (float(self.left[context]) if context >= 0 else 1.0)


@dataclass
class ToxicityModel:
    """Compares how likely a text is as toxic and as ordinary text.

    Ordinary text draws every word from one spelling model. Toxic text draws a ``share`` of
    its words from a second one and the rest from the first, as most words of a toxic text
    are ordinary too. A document's evidence is its log-likelihood as toxic text less that as
    ordinary text, each divided by the number of words; ``slope`` and ``offset`` turn that
    into a probability.

    ``ratio`` has the difference of the spelling models for every gram seen in either class.
    For any other gram both back off to the same probability, so only the weight they give
    it differs: ``unseen``, by context. Tasks that value words look both up in ``lookup``.
    """

    order: int = 8
    share: float = 0.003
    ratio: Numbered = NONE
    unseen: Numbered = NONE
    slope: float = 0.0
    offset: float = -30.0

    @classmethod
    def from_counts(cls, ordinary: Counter[str], toxic: Counter[str], order: int, share: float) -> ToxicityModel:
        grams = [*(ordinary | toxic)]
        return cls.from_columns(pa.array(grams, pa.string()), [np.array([c[g] for g in grams], float) for c in (ordinary, toxic)], order, share)

    @classmethod
    def from_columns(cls, grams: pa.Array, counts: list[np.ndarray], order: int, share: float) -> ToxicityModel:
        """From different grams and their counts in ordinary and in toxic texts."""
        back = _Shared((grams, counts[0] + counts[1])).likely[: len(grams)]
        contexts, at = _by_context(grams)
        likely, weights = [], []
        for count in counts:
            total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, count > 0, len(contexts))
            weights.append(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0))
            likely.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[at] + weights[-1][at] * back)
        return cls(order, share, (grams, np.log(likely[1] / likely[0])), (contexts, np.log(weights[1] / weights[0])))

    @cached_property
    def lookup(self) -> tuple[dict[str, float], dict[str, float]]:
        ratio, unseen = (dict(zip(keys.to_pylist(), values.tolist())) for keys, values in (self.ratio, self.unseen))
        return ratio, unseen

    def word(self, word: str) -> float:
        """Log-likelihood of one lower-case word in toxic text less that in ordinary text."""
        spelled, (ratios, unseen) = 0.0, self.lookup
        for gram in _grams(word, self.order):
            ratio = ratios.get(gram)
            spelled += unseen.get(gram[:-1], 0.0) if ratio is None else ratio
        top = max(spelled, 0.0)
        return top + log((1 - self.share) * exp(-top) + self.share * exp(spelled - top))

    def evidence(self, texts: pd.Series, known: WordValues) -> list[float]:
        split = ((text or "").lower().split() for text in texts)
        return [sum(map(known.__getitem__, words)) / max(1, len(words)) for words in split]

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the probability of the toxic label to the evidence (Newton's method)."""
        x = np.column_stack([[self._scaled(e) for e in evidence], np.ones(len(evidence))])
        w, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
            w += step
            if abs(step).max() < 1e-6:
                break
        self.slope, self.offset = float(max(w[0], 0.0)), float(w[1])

    def _scaled(self, evidence: float) -> float:
        """Log of what the evidence exceeds its least possible value, log(1 - share)."""
        return log(max(evidence - log(1 - self.share), 0.0) + 0.01)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * self._scaled(evidence) + self.offset))))


class WordValues(dict):
    """Values of words under a model; the first ``REMEMBERED`` different words are kept."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self.model.word(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def fit_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", order: int = 8, share: float = 0.003, least: int = 2
) -> ToxicityModel:
    """Learn from rows of text and label (0 or 1; other labels are ignored).

    The scale of the probability is set on a quarter of the texts, chosen by hash, with a
    model of the other three quarters. The final model counts all of them. Grams seen fewer
    than ``least`` times are left to the backoff. The model grows with the vocabulary of the
    rows, so give it a bounded number of them (see :func:`labelled_sample`). With fewer than two texts of either label, every score is the share of toxic labels.
    """
    rows = pin(labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")))
    rows = rows.withColumn("scale", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (toxic, scale), texts in batch.groupby(["toxic", "scale"])["text"]:
                words: Counter[str] = Counter()
                for text in texts:
                    words.update((text or "").lower().split())
                grams: Counter[str] = Counter()
                for word, n in words.items():
                    for gram in _grams(word, order):
                        grams[gram] += n
                if grams:
                    yield pd.DataFrame({"toxic": toxic, "scale": scale, "gram": list(grams), "n": list(grams.values())})

    counted = rows.select("toxic", "scale", "text").mapInPandas(count, "toxic int, scale boolean, gram string, n long")
    picked = lambda toxic, used: F.coalesce(F.sum(F.when((F.col("toxic") == toxic) & used, F.col("n"))), F.lit(0))
    sums = [picked(0, F.lit(True)), picked(1, F.lit(True)), picked(0, ~F.col("scale")), picked(1, ~F.col("scale"))]
    counted = counted.groupBy("gram").agg(*[n.alias(f"n{i}") for i, n in enumerate(sums)]).where(F.col("n0") + F.col("n1") >= least)
    counted = counted.toArrow()
    grams = counted["gram"].combine_chunks()
    counts = [counted[f"n{i}"].to_numpy().astype(float) for i in range(4)]
    used = counts[2] + counts[3] >= max(least, 1)
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    model = ToxicityModel(order, share)
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 2 or not counts[2][used].any() or not counts[3][used].any():
        share = sizes.get(1, 0) / max(1, sum(sizes.values()))
        model.offset = log(max(share, 1e-12) / max(1 - share, 1e-12))
        return model
    model = ToxicityModel.from_columns(grams.filter(pa.array(used)), [n[used] for n in counts[2:]], order, share)
    held = rows.where("scale").select("toxic", _evidence(F.col("text"), model).alias("evidence")).toPandas()
    model.calibrate(held["evidence"].to_numpy(float), held["toxic"].to_numpy(float))
    final = ToxicityModel.from_columns(grams, counts[:2], order, share)
    final.slope, final.offset = model.slope, model.offset
    return final


def _evidence(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordValues(model)
        for texts in batches:
            yield pd.Series(model.evidence(texts, known), dtype="float64")

    return weigh(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text would be labelled toxic. NULL counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordValues(model)
        for texts in batches:
            yield pd.Series([model.probability(e) for e in model.evidence(texts, known)], dtype="float64")

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> DataFrame:
    """Texts and labels to learn from: at most ``max_rows`` labelled documents, picked by hash.

    Leaves out every document whose id is in the held-out fold (2 of 4). The bound keeps the
    model small, and the label side small enough to send to every task, so that no text is
    shuffled.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & (fold_of(F.col("doc_id"), 4) != 2)).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def scored_documents(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``cutoff`` on, ``held_out`` marks the test fold."""
    model = fit_toxicity(labelled_sample(docs, labels))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """Keep the documents that score below ``cutoff``, with their columns as they are."""
    model = fit_toxicity(labelled_sample(docs, labels))
    return docs.where(toxicity_score(F.col("text"), model) < cutoff)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return scored_documents(documents(spark, data_dir), read_table(spark, table_path(data_dir, "labels")))
