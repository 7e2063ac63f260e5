"""Tracks: reporting gaps, each vessel's normal cadence, and dark periods.

A track is one vessel's reports in event-time order. Spark's ``lag`` over
``partitionBy(vessel)`` would sort a vessel's whole history in one task, and a
single id (a ferry, or a default MMSI shared by many cheap transponders) can hold a
third of all rows. So the operators here:

1. collapse reports to one row per (vessel, second) with a hash aggregate that
   combines map-side -- a flood of same-second reports costs one row per task;
2. find each second's previous second with ``lag`` inside (vessel, time bucket)
   windows (a day by default: at most 86,400 rows per window), then fill the first
   row of each bucket from the last row of the vessel's previous non-empty bucket,
   taken from a per-bucket summary that is tiny next to the data;
3. compute medians from a (vessel, gap) histogram: gaps at or below the threshold
   are whole seconds, so a vessel has at most threshold + 1 histogram rows.

Rows that share a vessel and second pair with each other and give gaps of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.clock import seconds_between, time_bucket
from seatrack.functions.numbers import confidence_score, ratio_half_up
from seatrack.schemas import DARK_EVENT_COLUMNS

DEFAULT_THRESHOLD_S = 1800
DEFAULT_MULTIPLIER = 4.0
DEFAULT_BUCKET_S = 86_400
# Same-second copies are re-expanded in chunks of this many rows, so no single
# array grows with the number of copies.
_TIE_CHUNK = 4096


def distinct_reports(
    positions: DataFrame,
    key: str = "mmsi",
    time: str = "event_time",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (key, time) with ``n`` reports and the ``carry`` columns of one
    of them (all from the same report). Rows with a NULL key or time are left out."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.first(c).alias(c) for c in carry]
    return (
        positions.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(*aggs)
    )


def with_previous(
    keyed: DataFrame,
    key: str = "mmsi",
    time: str = "event_time",
    carry: tuple[str, ...] = (),
    bucket_seconds: int = DEFAULT_BUCKET_S,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_time`` and ``prev_<c>`` (for each carry column) from the previous
    distinct time of the same key; NULL for each key's first time.

    ``keyed`` must hold one row per (key, time), as :func:`distinct_reports` gives.
    ``reports`` (the rows ``keyed`` came from) lets the per-bucket last report be
    taken straight from them with a map-side-combined aggregate, so ``keyed`` --
    a full shuffle of the reports -- is computed once, not once per branch.
    """
    b = "_bucket"
    k = keyed.withColumn(b, time_bucket(time, bucket_seconds))
    in_bucket = Window.partitionBy(key, b).orderBy(time)
    local = k.select(
        "*",
        F.lag(time).over(in_bucket).alias("_in_prev_time"),
        *[F.lag(c).over(in_bucket).alias(f"_in_prev_{c}") for c in carry],
    )
    # Last report of every (key, bucket), then the previous non-empty bucket's last.
    # The carried values come as one struct, so they belong to one report.
    source = k if reports is None else (
        reports.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn(b, time_bucket(time, bucket_seconds))
    )
    last_aggs = [F.max(time).alias("_last_time")]
    if carry:
        last_aggs.append(F.max_by(F.struct(*carry), time).alias("_last"))
    last = source.groupBy(key, b).agg(*last_aggs)
    by_bucket = Window.partitionBy(key).orderBy(b)
    edge = last.select(
        key,
        b,
        F.lag("_last_time").over(by_bucket).alias("_edge_time"),
        *[F.lag(F.col("_last")[c]).over(by_bucket).alias(f"_edge_{c}") for c in carry],
    )
    joined = local.join(edge, [key, b], "left")
    first_in_bucket = F.col("_in_prev_time").isNull()
    out = joined.select(
        *[F.col(c) for c in keyed.columns],
        F.when(first_in_bucket, F.col("_edge_time")).otherwise(F.col("_in_prev_time")).alias("prev_time"),
        *[
            F.when(first_in_bucket, F.col(f"_edge_{c}")).otherwise(F.col(f"_in_prev_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out


def last_known(
    rows: DataFrame,
    key: list[str],
    order: list[str],
    value: str,
    name: str,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` in the rows of the same ``key`` before each row.

    ``order`` starts with the time. Rows are looked through within (key, day) windows. What
    is known at the start of a day comes from a summary with one row a key and day, so no
    task sorts a key's whole history. Rows with a NULL key get NULL or what other such rows
    of the day tell.
    """
    dated = rows.withColumn("_day", time_bucket(order[0], bucket_seconds))
    known, before = F.col(value), (Window.unboundedPreceding, -1)
    days = dated.groupBy(*key, "_day").agg(F.max_by(known, F.when(known.isNotNull(), F.struct(*order))).alias("_known"))
    days = days.withColumn("_known", F.last("_known", True).over(Window.partitionBy(*key).orderBy("_day").rowsBetween(*before)))
    inside = Window.partitionBy(*key, "_day").orderBy(*order).rowsBetween(*before)
    found = dated.withColumn(name, F.last(known, True).over(inside)).join(days, [*key, "_day"], "left")
    return found.withColumn(name, F.coalesce(name, "_known")).drop("_day", "_known")


def report_steps(
    positions: DataFrame,
    key: str = "mmsi",
    time: str = "event_time",
    carry: tuple[str, ...] = (),
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """One row per (key, time): ``n`` reports at that second, the previous distinct
    time and carried values, and ``gap_seconds`` to it (NULL for the first)."""
    keyed = distinct_reports(positions, key, time, carry)
    steps = with_previous(keyed, key, time, carry, bucket_seconds, reports=positions)
    return steps.withColumn("gap_seconds", seconds_between(F.col("prev_time"), F.col(time)))


def report_gaps(
    positions: DataFrame,
    key: str = "mmsi",
    time: str = "event_time",
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Pair every report with the vessel's previous report: ``(key, prev_time,
    time, gap_seconds)``, one row per report except each vessel's first.

    Input order does not matter; a vessel's gaps sum to its last minus first time.
    """
    steps = report_steps(positions, key, time, (), bucket_seconds)
    # One item for the step from the second before, then one for each chunk of ties.
    chunks = F.sequence(F.lit(-1), F.floor((F.col("n") - 2) / _TIE_CHUNK).cast("int"))
    parts = steps.select("*", F.explode(F.when(F.col("n") > 1, chunks).otherwise(F.array(F.lit(-1)))).alias("_chunk"))
    size = F.least(F.lit(_TIE_CHUNK), F.col("n") - 1 - F.col("_chunk") * _TIE_CHUNK).cast("int")
    step = F.col("_chunk") < 0
    rows = parts.select("*", F.explode(F.sequence(F.lit(1), F.when(step, 1).otherwise(size))).alias("_i"))
    previous = F.when(step, F.col("prev_time")).otherwise(F.col(time))
    gap = F.when(step, F.col("gap_seconds")).otherwise(0).cast("long")
    return rows.select(key, previous.alias("prev_time"), time, gap.alias("gap_seconds")).where("prev_time is not null")


def gap_histogram(steps: DataFrame, key: str = "mmsi", threshold_s: int = DEFAULT_THRESHOLD_S) -> DataFrame:
    """``(key, gap_seconds, gaps)``: how many of a vessel's gaps took each value,
    counting only gaps at or below the threshold (same-second ties count as 0)."""
    return weighted_gaps(steps, [key]).where(F.col("gap_seconds") <= threshold_s).groupBy(key, "gap_seconds").agg(F.sum("w").alias("gaps"))


def weighted_gaps(steps: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` with each step's gap once and, for n tied reports, a gap of 0 that counts n - 1 times."""
    step = F.struct(F.col("gap_seconds").cast("long").alias("gap_seconds"), F.lit(1).cast("long").alias("w"))
    ties = F.struct(F.lit(0).cast("long").alias("gap_seconds"), (F.col("n") - 1).alias("w"))
    gaps = steps.select(*columns, F.inline(F.array(step, ties)))
    return gaps.where(F.col("gap_seconds").isNotNull() & (F.col("w") > 0))


def normal_cadence(
    steps: DataFrame,
    key: str = "mmsi",
    threshold_s: int = DEFAULT_THRESHOLD_S,
    exact: bool = True,
) -> DataFrame:
    """Each vessel's normal reporting interval: ``(key, gaps_counted, normal_gap_seconds)``.

    The median of its gaps at or below the threshold. ``exact=True`` interpolates
    (the mean of the two middle gaps for an even count); ``exact=False`` returns the
    lower middle gap, rank ceil(n / 2), which is always one of the vessel's own gaps
    -- the value an approximate percentile aims for. Vessels with no such gap are
    absent. Works from the histogram, so memory per vessel is bounded by the
    threshold, not by the length of the track.
    """
    hist = gap_histogram(steps, key, threshold_s)
    whole = Window.partitionBy(key)
    upto = Window.partitionBy(key).orderBy("gap_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        key,
        "gap_seconds",
        F.sum("gaps").over(whole).alias("_n"),
        F.sum("gaps").over(upto).alias("_cum"),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    per_vessel = ranked.groupBy(key).agg(
        F.max("_n").alias("gaps_counted"),
        F.min(F.when(F.col("_cum") >= lo_rank, F.col("gap_seconds"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col("gap_seconds"))).alias("_hi"),
    )
    if exact:
        median = (F.col("_lo") + F.col("_hi")) / 2.0
    else:
        median = F.col("_lo").cast("double")
    return per_vessel.select(key, F.col("gaps_counted").cast("long"), median.alias("normal_gap_seconds"))


def with_cadence(gaps: DataFrame, cadence: DataFrame, threshold_s: int = DEFAULT_THRESHOLD_S) -> DataFrame:
    """Attach each vessel's normal cadence to its gaps as ``normal_gap_seconds``;
    the threshold stands in when the vessel has none, or it is 0. Both sides are
    at most one row per gap or vessel, so the join is small."""
    normal = F.coalesce(F.nullif(F.col("normal_gap_seconds"), F.lit(0.0)), F.lit(float(threshold_s)))
    return gaps.join(cadence.select("mmsi", "normal_gap_seconds"), "mmsi", "left").withColumn(
        "normal_gap_seconds", normal
    )


def dark_events(
    positions: DataFrame,
    threshold_s: int = DEFAULT_THRESHOLD_S,
    multiplier: float = DEFAULT_MULTIPLIER,
    *,
    exact: bool = True,
    computed_at=None,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Dark periods: gaps strictly above ``threshold_s``, scored against the
    vessel's normal cadence.

    One row per gap with the last known position and speed before the silence,
    minutes (1 place), the cadence used (the threshold when the vessel has none, or
    it is 0) and a 0..1 confidence. A silence still open gives no row: the vessel
    must reappear.

    The steps of each track shrink at once to the long gaps and a count of each short
    one, at most ``threshold_s + 1`` counts a vessel. The median is taken over those,
    beside the long gaps, so the positions are not read again for it.
    """
    carry = ["latitude", "longitude", "sog"]
    steps = report_steps(positions, "mmsi", "event_time", (*carry, "flag_country"), bucket_seconds)
    short = F.col("gap_seconds") <= threshold_s
    kept = ["flag_country", "prev_time", "event_time", *[f"prev_{c}" for c in carry]]
    gaps = weighted_gaps(steps, ["mmsi", *kept])
    event = F.when(~short, F.struct(*kept, "gap_seconds"))
    counted = gaps.select("mmsi", F.when(short, F.col("gap_seconds")).alias("short"), event.alias("event"), "w")
    counted = counted.groupBy("mmsi", "short", "event").agg(F.sum("w").alias("w"))

    whole, n = Window.partitionBy("mmsi"), F.when(F.col("short").isNotNull(), F.col("w"))
    upto = whole.orderBy(F.asc_nulls_last("short")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"n": F.sum(n).over(whole), "through": F.sum(n).over(upto)})
    at = lambda rank: F.min(F.when(F.col("through") >= rank, F.col("short"))).over(whole)
    low, high = at(F.floor((F.col("n") + 1) / 2)), at(F.floor(F.col("n") / 2) + 1)
    median = (low + high) / 2.0 if exact else low.cast("double")
    normal = F.coalesce(F.nullif("normal", F.lit(0.0)), F.lit(float(threshold_s)))
    stamp = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    return (
        ranked.withColumn("normal", median)
        .where(F.col("event").isNotNull())
        .select("mmsi", "event.*", normal.alias("normal_gap_seconds"))
        .select(
            "mmsi",
            "flag_country",
            F.col("prev_time").alias("dark_start"),
            F.col("event_time").alias("dark_end"),
            "gap_seconds",
            ratio_half_up(F.col("gap_seconds"), F.lit(60), 1).alias("gap_minutes"),
            F.col("prev_latitude").alias("last_latitude"),
            F.col("prev_longitude").alias("last_longitude"),
            F.col("prev_sog").alias("last_sog"),
            "normal_gap_seconds",
            confidence_score(F.col("gap_seconds"), F.col("normal_gap_seconds"), multiplier).alias("confidence"),
            stamp.alias("gold_computed_ts"),
        )
        .select(*DARK_EVENT_COLUMNS)
    )


def vessel_cadence(
    positions: DataFrame,
    threshold_s: int = DEFAULT_THRESHOLD_S,
    *,
    exact: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """``(mmsi, gaps_counted, normal_gap_seconds)`` straight from positions."""
    steps = report_steps(positions, "mmsi", "event_time", (), bucket_seconds)
    return normal_cadence(steps, "mmsi", threshold_s, exact)
