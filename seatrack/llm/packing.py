"""Padded batches from length buckets that waste the least padding."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents, n_words, numbered


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges that pad ``counts`` texts of ``lengths`` the least.

    Lengths are ascending and counts positive. ``cost[j]`` is the least padded volume of the
    first j lengths. A range that starts after the first i lengths costs a line in its upper
    bound; as the slopes fall and the bounds rise, the lowest line is found in one pass.
    """
    n = len(lengths)
    lengths = [int(x) for x in lengths]
    through = [0, *accumulate(int(c) for c in counts)]
    cost = [0, *(x * c for x, c in zip(lengths, through[1:]))]
    steps = [np.zeros(n, np.int64)]
    for _ in range(min(buckets, n) - 1):
        lines, low = [], 0
        fewer, step = [0], np.zeros(n, np.int64)
        for j, length in enumerate(lengths):
            while len(lines) - low > 1:
                a, b = lines[-2:]
                if (cost[j] - cost[a]) * (through[b] - through[a]) > (cost[b] - cost[a]) * (through[j] - through[a]):
                    break
                lines.pop()
            lines.append(j)
            volume = lambda i: cost[i] + (through[j + 1] - through[i]) * length
            while low + 1 < len(lines) and volume(lines[low + 1]) <= volume(lines[low]):
                low += 1
            step[j] = lines[low]
            fewer.append(volume(lines[low]))
        steps.append(step)
        cost = fewer
    bounds, at = [], n
    for step in reversed(steps):
        if at == 0:
            break
        bounds.append(int(lengths[at - 1]))
        at = int(step[at - 1])
    return bounds[::-1]


def packed(docs: DataFrame, buckets: int = 12, token_budget: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``bucket``, ``padded`` (the bucket's length), ``batch`` and ``place``.

    Tokens are words. Bucket bounds come from the exact lengths of all texts. A batch holds as
    many texts of one bucket as fit ``token_budget`` at the padded length; a text longer than
    the budget has a batch to itself. Empty and NULL texts have length 0 and go to the first
    bucket. Batches are numbered from 0 in each bucket, and rows of one batch by ``place``.
    Columns of these names are replaced.
    """
    sized = docs.withColumn("n_tokens", n_words(F.col(text_col)))
    counted = sized.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    bounds = best_bounds(counted["n_tokens"].to_numpy(), counted["count"].to_numpy(), buckets) if len(counted) else [0]

    upper = F.array(*[F.lit(b) for b in bounds])
    bucket = sum(((F.col("n_tokens") > b).cast("int") for b in bounds[:-1]), F.lit(0))
    hashed = sized.withColumns({"bucket": bucket, "_text": F.xxhash64(text_col)})  # so that texts nobody asks for stay put
    dealt = numbered(hashed, "bucket", [id_col, "_text"], "_slot").drop("_text")
    dealt = dealt.withColumn("padded", F.element_at(upper, F.col("bucket") + 1))
    held = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded", F.lit(1))))
    return dealt.withColumns({"batch": F.floor(F.col("_slot") / held), "place": (F.col("_slot") % held).cast("int")}).drop("_slot")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket, batch and place of every document."""
    return packed(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "n_tokens", "bucket", "padded", "batch", "place")
