"""What vessels declare about themselves: as of a time, changes of it, and misspelt ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.operators.tracks import last_known
from seatrack.sources.dimensions import broadcast_if_small

_ORDER = ["silver_processed_ts", "kafka_partition", "kafka_offset"]
VESSEL_IDS = (200_000_000, 799_999_999)


def identity_changes(static: DataFrame) -> DataFrame:
    """Every change of name, IMO number or ship type that a vessel declared.

    Each is compared with the last known value before it. Names count in upper case and
    without padding; empty names, NULL and 0 are unknown and change nothing.
    """
    name = F.regexp_replace(F.upper("ship_name"), r"^[\s@]+|[\s@]+$", "")
    known = {"name": F.nullif(name, F.lit("")), "imo": F.nullif("imo", F.lit(0)), "ship_type": F.nullif("ship_type", F.lit(0))}
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), v.cast("string").alias("new_value")) for a, v in known.items()])
    valid = static.where(F.col("event_time").isNotNull() & F.col("mmsi").between(*VESSEL_IDS))
    rows = valid.select("mmsi", "event_time", *_ORDER, F.inline(values)).where(F.col("new_value").isNotNull())
    changes = last_known(rows, ["mmsi", "attribute"], ["event_time", *_ORDER], "new_value", "old_value")
    return changes.where(F.col("old_value") != F.col("new_value")).select(
        "mmsi", "attribute", F.col("event_time").alias("changed_at"), "old_value", "new_value"
    )


def positions_with_static(positions: DataFrame, static: DataFrame) -> DataFrame:
    """Each position with the static record that was valid then: the vessel's latest one up
    to that time, as it was sent. Positions before a vessel's first record stay, with NULL.

    Both tables are lined up in one stream a vessel and day, in which each position takes the
    record last seen. Records are never joined to all positions of their vessel.
    """
    kept = ["kafka_partition", "kafka_offset", "latitude", "longitude", "sog"]
    declared = F.struct(F.col("event_time").alias("static_time"), "ship_type", "destination", "max_draught")
    records = static.where("mmsi is not null and event_time is not null")
    records = records.select("mmsi", "event_time", F.lit(0).alias("later"), *_ORDER, declared.alias("declared"))
    reports = positions.select("mmsi", "event_time", F.lit(1).alias("later"), F.struct(*kept).alias("report"))
    line = records.unionByName(reports, allowMissingColumns=True)
    found = last_known(line, ["mmsi"], ["event_time", "later", *_ORDER], "declared", "valid")
    return found.where("later = 1").select("mmsi", "event_time", "report.*", "valid.*")


def _thirds(text: Column, length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start and length of ``edits`` + 1 pieces that make up a text of some length."""
    starts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return [(a + 1, b - a) for a, b in zip(starts, starts[1:])]


def destination_matches(static: DataFrame, aliases: DataFrame, edits: int = 2, letters_per_edit: int = 3) -> DataFrame:
    """Destinations that are no known port or alias, with the port they most likely mean.

    A match may differ from an alias by up to ``edits`` single letters, and by one for every
    ``letters_per_edit`` letters of the destination. ``vessels`` counts who declared it.

    Cut an alias into ``edits`` + 1 pieces, and at least one stands unchanged in any text that
    close, shifted by at most ``edits``. Only texts that share such a piece are compared.
    """
    known = aliases.select(F.col("alias").alias("destination")).union(aliases.select("port"))
    declared = static.where("destination is not null").groupBy("destination").agg(F.count_distinct("mmsi").alias("vessels"))
    unknown = declared.join(broadcast_if_small(known.distinct()), "destination", "left_anti")

    size = F.length("alias")
    pieces = [F.struct(F.lit(i).alias("i"), F.substring("alias", a, n).alias("piece")) for i, (a, n) in enumerate(_thirds(F.col("alias"), size, edits))]
    index = aliases.select("alias", "port", size.alias("size"), F.inline(F.array(*pieces)))
    near = F.explode(F.sequence(F.greatest(F.length("destination") - edits, F.lit(0)), F.length("destination") + edits))
    sized = unknown.select("destination", near.alias("size"))
    asked = [
        F.struct(F.lit(i).alias("i"), F.substring("destination", a + shift, n).alias("piece"))
        for i, (a, n) in enumerate(_thirds(F.col("destination"), F.col("size"), edits))
        for shift in range(-edits, edits + 1)
    ]
    asked = sized.select("destination", "size", F.inline(F.array_distinct(F.array(*asked))))
    apart = F.levenshtein("destination", "alias")
    close = asked.join(broadcast_if_small(index), ["size", "i", "piece"]).withColumn("edits", apart)
    close = close.where((F.col("edits") <= edits) & (F.col("edits") * letters_per_edit <= F.length("destination")))
    best = close.groupBy("destination").agg(F.min(F.struct("edits", "alias", "port")).alias("best"))
    return unknown.join(best, "destination", "left").select("destination", "best.port", "best.edits", "vessels")
