"""Mixing sources towards target weights without repeating any document too often."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents, n_words, pin
from seatrack.llm.cuts import KEY_BITS, weighted_cuts


def fill(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_epochs: float, total: float | None = None) -> dict[str | None, float]:
    """Share ``total`` (by default all sizes) among sources by weight, capped by their size.

    A source gets ``max_epochs`` times its size at most. What it would get beyond is shared
    again among the others by weight, until none is above its cap.
    """
    left = float(sum(sizes.values()) if total is None else total)
    open_, targets = {s for s in sizes if weights[s] > 0}, dict.fromkeys(sizes, 0.0)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= max_epochs * sizes[s]}
        for source in full or open_:
            targets[source] = float(max_epochs * sizes[source]) if full else weights[source] * level
            left -= targets[source]
        open_ -= full or open_
    return targets


def in_turn(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt out in turn to the sources in code-point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: weights[i % len(weights)] for i, source in enumerate(ordered)}


def with_copies(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, max_epochs: int = 3, seed: int = 7, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Add how often the mix takes each document: ``copies``, with ``size`` in words,
    ``source_size`` and ``target`` of its source. Columns of these names are replaced.

    Each source is repeated whole as often as its target allows; the rest is made up by the
    documents that come first in an order set by ``seed``. The order depends on a document's
    id and text alone, so reruns agree and rows repeated in the input are taken together.
    One row a source comes to Spark's driver; texts are not moved. Without ``weights``,
    sources weigh 5, 2 and 1 in turn.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - KEY_BITS)
    sized = docs.withColumns({"size": n_words(F.col(text_col)), "_order": order})
    rows = pin(sized.select(F.col(source_col).alias("group"), F.col("_order").alias("key"), F.col("size").alias("weight")))
    sizes = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("weight").alias("size")).collect()}
    targets = fill(sizes, weights or in_turn(list(sizes)), max_epochs)
    epochs = {s: int(min(max_epochs, targets[s] / size)) if size else 0 for s, size in sizes.items()}
    parts = {s: targets[s] - epochs[s] * size for s, size in sizes.items()}
    cuts = weighted_cuts(rows, {s: part for s, part in parts.items() if part > 0})
    plan = docs.sparkSession.createDataFrame(
        [(s, size, targets[s], epochs[s], cuts.get(s, -1)) for s, size in sizes.items()],
        f"_source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double, _epochs int, _cut long",
    )
    joined = sized.drop("source_size", "target").join(F.broadcast(plan), sized[source_col].eqNullSafe(plan["_source"]))
    return joined.withColumn("copies", F.col("_epochs") + (F.col("_order") <= F.col("_cut")).cast("int")).drop("_source", "_epochs", "_cut", "_order")


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns as they are."""
    repeated = with_copies(docs.withColumn("_row", F.struct(*docs.columns)), weights, max_epochs, seed)
    return repeated.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, with sources weighing 5, 2 and 1 in turn."""
    mix = with_copies(documents(spark, data_dir).select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
