"""Nearest vectors by cosine, from balanced posting lists around searched centroids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.llm.common import pin
from seatrack.sources.tables import read_table, table_path

#: Vectors and queries that one task compares at once.
SLICE, PART, BLOCK = 20_000, 5_000, 256


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Unit centroids of ``lists`` groups of equal size, by halving along two means."""
    cells, means = [(np.arange(len(vectors)), lists)], []
    while cells:
        rows, n = cells.pop()
        own = vectors[rows]
        if n == 1 or len(rows) < 2:
            means.append(own.mean(0))
            continue
        half = max(1, len(rows) * (n // 2) // n)
        a, b = own[0], own[-1]
        for _ in range(6):
            order = np.argsort(own @ (b - a), kind="stable")
            a, b = own[order[:half]].mean(0), own[order[half:]].mean(0)
        cells += [(rows[order[:half]], n // 2), (rows[order[half:]], n - n // 2)]
    centroids = np.array(means)
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Finds the nearest centroids of a vector by walking from neighbour to neighbour.

    Each centroid is linked to its nearest ones. A search starts from every few centroids,
    keeps the ``width`` nearest met so far, and looks at their neighbours until none is
    nearer.
    """

    def __init__(self, centroids: np.ndarray, width: int = 64, degree: int = 16):
        self.centroids, self.width = centroids.astype(np.float32), min(width, len(centroids))
        near = [np.argsort(-(self.centroids[i : i + BLOCK] @ self.centroids.T), axis=1)[:, 1 : degree + 1] for i in range(0, len(centroids), BLOCK)]
        self.links = np.concatenate(near)
        self.entries = np.arange(0, len(centroids), max(1, len(centroids) // max(self.width, int(len(centroids) ** 0.5))))

    def _best(self, likeness: np.ndarray, lists: np.ndarray) -> np.ndarray:
        order = np.argsort(-likeness, axis=1, kind="stable")[:, : self.width]
        return np.take_along_axis(lists, order, axis=1)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest lists of each unit vector and the distances to them, nearest first."""
        rows = np.arange(len(vectors))[:, None]
        beam = self._best(vectors @ self.centroids[self.entries].T, np.broadcast_to(self.entries, (len(vectors), len(self.entries))))
        while True:
            met = np.sort(np.concatenate([beam, self.links[beam].reshape(len(vectors), -1)], axis=1), axis=1)
            likeness = np.einsum("rcd,rd->rc", self.centroids[met], vectors, optimize=True)
            likeness[:, 1:][met[:, 1:] == met[:, :-1]] = -np.inf
            better = self._best(likeness, met)
            if better.shape == beam.shape and (np.sort(better) == np.sort(beam)).all():
                break
            beam = better
        close = (self.centroids[better] * vectors[rows]).sum(-1)
        return better, np.sqrt(np.maximum(2 - 2 * close, 0))


def _lists(vector: Column, graph: CentroidGraph, ratio: float, most: int) -> Column:
    """Lists whose centroid is at most ``ratio`` times as far as the nearest, ``most`` of them."""

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), BLOCK):
                vectors = np.stack(batch.iloc[at : at + BLOCK]).astype(np.float64)
                vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
                lists, far = graph.search(vectors)
                kept = far[:, :most] <= ratio * far[:, :1] + 1e-6
                found += [row[k] for row, k in zip(lists[:, :most], kept)]
            yield pd.Series(found, dtype=object)

    return route(vector)


def _pieces(rows: DataFrame, limit: int) -> dict[int, int]:
    """How many pieces each list's rows are cut into, so that none exceeds ``limit`` by much."""
    return {r["list"]: -(-r["count"] // limit) for r in rows.groupBy("list").count().collect()}


def nearest(vectors: DataFrame, every: int, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding", sample: int = 50_000, build_ratio: float = 1.4, copies: int = 8, search_ratio: float = 1.35, width: int = 64) -> DataFrame:
    """The ``k`` nearest other rows of each row whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score.

    Nearness is the cosine in double precision, ties go to the smaller id. Rows whose id or
    vector is NULL, whose vector is zero, has a NULL or non-finite part, or a length other
    than the most common one, take no part. Equal vectors are indexed once, with their
    smallest ``k + 1`` ids.

    There are about as many lists as the square root of the number of vectors, up to a
    tenth of the ``sample`` that the centroids are fitted on. A vector is written to up to
    ``copies`` lists whose centroid is nearly as close as the nearest (``build_ratio``), and
    a query reads the lists within ``search_ratio``, up to ``width``. Long lists and lists
    with many queries are compared in pieces.
    """
    part = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).where(F.col("id").isNotNull() & F.forall("vec", part) & F.exists("vec", lambda x: x != 0))
    usual = sound.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").first()
    sound = sound.where(F.size("vec") == (usual["size"] if usual else 0))
    by_vec = Window.partitionBy("vec").orderBy("id")
    firsts = sound.distinct().withColumn("nth", F.row_number().over(by_vec)).where(F.col("nth") <= k + 1)
    index = pin(firsts.groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("node", F.xxhash64("vec")))

    n = index.count()
    some = index.where(F.col("node") <= min((1 << 63) - 1, int(-(1 << 63) + (1 << 64) * sample / max(n, 1))))  # node is a hash
    fitted = np.array([r.vec for r in some.select("vec").limit(sample).collect()] or [[1.0]], np.float64)
    fitted /= np.maximum(np.linalg.norm(fitted, axis=1, keepdims=True), 1e-300)
    lists = 1 if n < 1000 else min(int(n**0.5), sample // 10)
    graph = CentroidGraph(balanced_centroids(fitted, lists), width)

    asked = pin(sound.where(F.col("id") % every == 0).distinct().join(index.select("vec", "node"), "vec").select(F.col("id").alias("query_id"), "node", "vec"))
    posted = pin(index.select("node", "vec", F.col("ids")[0].alias("first"), F.explode(_lists(F.col("vec"), graph, build_ratio, copies)).alias("list")))
    queries = pin(asked.select("node", "vec").dropDuplicates(["node"]).select("node", "vec", F.explode(_lists(F.col("vec"), graph, search_ratio, width)).alias("list")))
    slices, parts = _pieces(posted, SLICE), _pieces(queries, PART)
    cut = vectors.sparkSession.createDataFrame([(i, s, parts[i]) for i, s in slices.items() if i in parts], "list int, slices int, parts int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(F.broadcast(cut), "list").select("list", F.pmod("node", "parts").cast("int").alias("part"), each("slices").alias("slice"), F.col("node").alias("query"), F.col("vec").alias("asked"))
    right = posted.join(F.broadcast(cut), "list").select("list", F.pmod("node", "slices").cast("int").alias("slice"), each("parts").alias("part"), "node", "vec", "first")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("first")  # the sort below keeps this order in ties
            base, nodes, firsts = np.stack(held["vec"]).astype(np.float64), held["node"].to_numpy(), held["first"].to_numpy()
            base /= np.linalg.norm(base, axis=1, keepdims=True)
            for at in range(0, len(asked), BLOCK):
                some = np.stack(asked["asked"].iloc[at : at + BLOCK]).astype(np.float64)
                scores = some / np.linalg.norm(some, axis=1, keepdims=True) @ base.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                found.append(pd.DataFrame({"query": np.repeat(asked["query"].iloc[at : at + BLOCK].to_numpy(), best.shape[1]), "node": nodes[best].ravel(), "first": firsts[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "node": [], "first": [], "score": []})

    keys = ["list", "slice", "part"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query long, node long, first long, score double")
    met = met.groupBy("query", "node", "first").agg(F.max("score").alias("score"))
    top = met.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))).where(F.col("nth") <= k + 1)
    named = top.join(index.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    pairs = asked.select("query_id", F.col("node").alias("query")).join(named, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, table_path(data_dir, "embeddings")), every=50)
