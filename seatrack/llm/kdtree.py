"""Shards of equal size from a k-d tree over row metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seatrack.llm.common import documents, numbered, pin
from seatrack.llm.cuts import weighted_cuts
from seatrack.sources.dimensions import broadcast_if_small

#: Bits of a cut's key for the place along the dimension, and for the order of equal places.
PLACE_BITS, TIE_BITS = 31, 31


def with_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the place of a string among the different values of its column, in order; NULL for NULL.

    Spark sorts the values in ranges. Within a range their numbers have no gaps, and the sizes
    of the ranges before it make up for the rest.
    """
    values = df.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    placed = pin(values.orderBy("_value").withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)  # as that function numbers rows
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # one row a range
    shifts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    ranks = placed.withColumn("_part", part).join(F.broadcast(shifts), "_part")
    ranks = ranks.select("_value", (F.col("_shift") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).cast("double").alias(name))
    return df.join(broadcast_if_small(ranks), F.col(column) == F.col("_value"), "left").drop("_value")


def kd_partition(df: DataFrame, size: str, dimensions: list[str], ties: list[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard``, numbered from 0, so that shards are near equal in the sum of ``size``.

    Give the number of ``shards`` or their ``target_bytes``. Starting from all rows, a cell
    that stands for several shards is cut at the weighted median of its widest dimension,
    measured against the width of all rows; an odd number of shards moves the cut in
    proportion. So a shard holds rows alike in their metadata. Rows that share a place on
    the dimension are cut in the order of a hash of ``ties``, so one value that holds most
    rows can span several shards. Strings lie in the order of their different values, NULL lowest.
    A column called ``shard`` is replaced. No text should be among the
    columns: the rows are written and read again at each level of the tree.
    """
    spark = df.sparkSession
    values = df
    for i, d in enumerate(dimensions):
        text = isinstance(df.schema[d].dataType, StringType)
        values = with_rank(values, d, f"_d{i}") if text else values.withColumn(f"_d{i}", F.col(d).cast("double"))
    values = pin(values)
    edges = values.agg(F.sum(F.col(size).cast("double")).alias("all"), *[f(f"_d{i}").alias(f"{n}{i}") for i in range(len(dimensions)) for n, f in (("low", F.min), ("high", F.max))]).first()
    if not shards:
        shards = max(1, round((edges["all"] or 0) / target_bytes))
    places = []
    for i in range(len(dimensions)):
        low, high = edges[f"low{i}"] or 0.0, edges[f"high{i}"] or 0.0
        scaled = (F.col(f"_d{i}") - low) / (high - low) * ((1 << PLACE_BITS) - 1) if high > low else F.lit(0)
        places.append(F.coalesce(scaled.cast("long"), F.lit(0)))
    tie = F.shiftrightunsigned(F.xxhash64(*ties), 64 - TIE_BITS)
    cells = values.withColumns({"_places": F.array(*places), "_tie": tie, "shard": F.lit(0)}).drop(*[f"_d{i}" for i in range(len(dimensions))])

    spans = {0: shards}
    while any(n > 1 for n in spans.values()):
        widths = [(F.max(F.col("_places")[i]) - F.min(F.col("_places")[i])).alias(f"w{i}") for i in range(len(dimensions))]
        seen = cells.groupBy("shard").agg(F.sum(F.col(size).cast("double")).alias("sum"), *widths).collect()
        cut = {r["shard"]: (r["sum"], max(range(len(dimensions)), key=lambda i: r[f"w{i}"])) for r in seen if spans[r["shard"]] > 1}
        if not cut:
            break
        axes = spark.createDataFrame([(s, axis) for s, (_, axis) in cut.items()], "shard int, _axis int")
        place = F.element_at("_places", F.col("_axis") + 1)
        keyed = cells.join(F.broadcast(axes), "shard", "left").withColumn("_key", F.shiftleft(place, TIE_BITS).bitwiseOR(F.col("_tie")))
        rows = keyed.where("_axis is not null").select(F.col("shard").alias("group"), F.col("_key").alias("key"), F.col(size).alias("weight"))
        at = weighted_cuts(rows, {s: total * (spans[s] // 2) / spans[s] for s, (total, _) in cut.items()})
        moves = spark.createDataFrame([(s, key, s + spans[s] // 2) for s, key in at.items()], "shard int, _cut long, _upper int")
        moved = keyed.join(F.broadcast(moves), "shard", "left")
        cells = pin(moved.withColumn("shard", F.when(F.col("_key") > F.col("_cut"), F.col("_upper")).otherwise(F.col("shard"))).drop("_axis", "_key", "_cut", "_upper"))
        spans = {s: n for old, count in spans.items() for s, n in ((old, count // 2 or 1), (old + count // 2, count - count // 2))}
    return cells.drop("_places", "_tie")


def kd_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, near equal in bytes, cut by language, source and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = kd_partition(docs, "size", ["lang", "source", "size"], ["doc_id", "text_crc32"], shards=8)
    placed = numbered(rows, "shard", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
