"""Weighted quantiles of many groups at once, from histograms that narrow in."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys must lie from 0 to this, so that differences of keys fit a long.
KEY_BITS = 62
BINS = 1024


def weighted_cuts(rows: DataFrame, wanted: dict[Any, float]) -> dict[Any, int]:
    """For each group, the key up to which the weights add up nearest to the wanted sum.

    ``rows`` has ``group``, ``key`` (a long of at most ``KEY_BITS`` bits) and ``weight``
    (not negative), and must be the same whenever it is read. ``wanted`` has a sum for each
    group to cut; one row a group comes to Spark's driver. Every round sums the weights by
    1,024 ranges of the keys still in question and goes on inside the range where the
    wanted sum is passed, until that range is one key. Groups without rows get no cut.
    """
    spark = rows.sparkSession
    kind = rows.schema["group"].dataType.simpleString()
    shape = f"g {kind}, low long, high long, below double, want double"
    every = [(g, 0, (1 << KEY_BITS) - 1, 0.0, float(want)) for g, want in wanted.items()]
    cuts: dict[Any, int] = {}
    while every:
        ranges = spark.createDataFrame(every, shape)
        inside = rows.join(F.broadcast(ranges), rows["group"].eqNullSafe(ranges["g"])).where("key between low and high")
        binned = inside.withColumn("bin", F.expr(f"(key - low) div ((high - low) div {BINS} + 1)"))
        sums = binned.groupBy("g", "bin").agg(
            F.sum(F.col("weight").cast("double")).alias("weight"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.first("below").alias("below"),
            F.first("want").alias("want"),
        )
        upto = Window.partitionBy("g").orderBy("bin")
        sums = sums.withColumn("through", F.col("below") + F.sum("weight").over(upto)).withColumn("more", F.lead("bin").over(upto))
        passed = sums.where("through >= want or more is null")
        every_next = []
        for row in passed.groupBy("g").agg(F.min_by(F.struct("first", "last", "weight", "through", "want"), "bin").alias("at")).collect():
            at = row["at"]
            before = at["through"] - at["weight"]
            if at["first"] < at["last"]:
                every_next.append((row["g"], at["first"], at["last"], before, at["want"]))
            else:
                cuts[row["g"]] = at["last"] if at["want"] - before >= at["weight"] / 2 and at["want"] > before else at["first"] - 1
        every = every_next
    return cuts
