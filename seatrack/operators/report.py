"""Report rollups: headline rows, top lists, triage cards, the brief and the
metrics document. Every list is bounded (top-k) before it is gathered into a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.clock import time_label, utc_date
from seatrack.functions.geo import DEFAULT_REGIONS, map_xy, region_of, short_region_name
from seatrack.functions.numbers import congestion_label, mean_half_up, ratio_half_up, speed_reading
from seatrack.functions.vessels import TANKER_CATEGORY
from seatrack.operators.fleet import top_k
from seatrack.schemas import BRONZE_COLUMNS


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """The columns of several one-row results in one row, without a join: the rows
    are stacked by name (absent columns NULL) and one global aggregate keeps each
    column's value. Column names must not repeat across the inputs."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row)
    names = [c for df in one_row for c in df.columns]
    return stacked.agg(*[F.first(F.col(f"`{c}`"), ignorenulls=True).alias(c) for c in names])


def _one_row_counts(**frames: DataFrame) -> DataFrame:
    """A one-row DataFrame with the row count of each frame as a column."""
    return side_by_side(*[df.agg(F.count(F.lit(1)).cast("long").alias(name)) for name, df in frames.items()])


def _stack(one_row: DataFrame, pairs: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Turn a one-row frame into rows of (label, value) in the given order."""
    args = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return one_row.select(F.expr(f"stack({len(pairs)}, {args}) as ({names[0]}, {names[1]})"))


# ---- dark periods -----------------------------------------------------------------


def dark_summary(events: DataFrame) -> DataFrame:
    """Count, distinct vessels, mean confidence (3 places) and longest gap in
    minutes; the last two are NULL when there are no events."""
    return events.agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("mmsi").cast("long").alias("vessels"),
        mean_half_up("confidence", 3).alias(
            "avg_confidence"
        ),
        F.max("gap_minutes").alias("max_gap_minutes"),
    )


def top_dark_events(events: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` most suspicious dark periods: confidence, then gap, both descending;
    times shown as 'yyyy-MM-dd HH:mm'."""
    order = [
        F.col("confidence").desc(),
        F.col("gap_minutes").desc(),
        F.col("mmsi").asc(),
        F.col("dark_start").asc(),
    ]
    return top_k(events, order, k).select(
        "rank",
        "mmsi",
        "flag_country",
        time_label("dark_start").alias("dark_start"),
        time_label("dark_end").alias("dark_end"),
        "gap_minutes",
        "confidence",
    )


def dark_events_by_region(events: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Dark periods and distinct vessels per region of the last known position."""
    placed = events.withColumn("region", region_of("last_latitude", "last_longitude", regions))
    return placed.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("mmsi").cast("long").alias("vessels"),
    )


def dark_events_daily(events: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Dark periods and distinct vessels per UTC day of the silence's start and per
    region of the last known position -- how reporting gaps develop over time."""
    placed = events.select(
        utc_date("dark_start").alias("day"),
        region_of("last_latitude", "last_longitude", regions).alias("region"),
        "mmsi",
        "gap_minutes",
    )
    return placed.groupBy("day", "region").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("mmsi").cast("long").alias("vessels"),
        F.max("gap_minutes").alias("longest_gap_minutes"),
    )


def flag_dark_rates(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Per flag: tracked vessels, vessels that went dark, dark periods, dark share."""
    tracked = positions.groupBy("flag_country").agg(F.count_distinct("mmsi").cast("long").alias("vessels"))
    dark = events.groupBy("flag_country").agg(
        F.count_distinct("mmsi").cast("long").alias("dark_vessels"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )
    joined = tracked.join(dark, "flag_country", "left").fillna(0, subset=["dark_vessels", "events"])
    return joined.select(
        "flag_country",
        "vessels",
        "dark_vessels",
        "events",
        ratio_half_up(F.col("dark_vessels"), F.col("vessels"), 3).alias("dark_share"),
    )


def storage_dark_overlap(storage: DataFrame, events: DataFrame) -> DataFrame:
    """Floating-storage candidates that also went dark."""
    dark = events.groupBy("mmsi").agg(
        F.count(F.lit(1)).cast("long").alias("dark_events"),
        F.max("gap_minutes").alias("longest_gap_minutes"),
    )
    candidates = storage.where(F.col("is_floating_storage")).select("mmsi", "flag_country", "spread_nm", "span_hours")
    return candidates.join(dark, "mmsi", "inner").select(
        "mmsi", "flag_country", "spread_nm", "span_hours", "dark_events", "longest_gap_minutes"
    )


# ---- fleet lists ------------------------------------------------------------------


def top_flags(positions: DataFrame, k: int = 10) -> DataFrame:
    """Flags with the most distinct vessels (not reports); 'Unknown' included."""
    counts = positions.groupBy("flag_country").agg(F.count_distinct("mmsi").cast("long").alias("vessels"))
    return top_k(counts, [F.col("vessels").desc(), F.col("flag_country").asc()], k).select(
        "rank", "flag_country", "vessels"
    )


def top_destinations(static: DataFrame, k: int = 10) -> DataFrame:
    """Destinations named by the most distinct vessels over all static history; a
    vessel counts once per destination it ever named."""
    named = static.where(F.col("destination").isNotNull())
    counts = named.groupBy("destination").agg(F.count_distinct("mmsi").cast("long").alias("vessels"))
    return top_k(counts, [F.col("vessels").desc(), F.col("destination").asc()], k).select(
        "rank", "destination", "vessels"
    )


def percent_of_max(ranked: DataFrame, col: str = "vessels") -> DataFrame:
    """Add ``pct_of_max``: each row's ``col`` as a percentage of the largest (1 place);
    a zero maximum counts as 1. Meant for bounded top-k lists."""
    m = F.max(col).over(Window.partitionBy())
    denom = F.when(m == 0, F.lit(1)).otherwise(m)
    return ranked.withColumn("pct_of_max", ratio_half_up(F.col(col) * 100, denom, 1))


def top_overspeed(overspeed: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` fastest over-speed vessels."""
    return top_k(overspeed, [F.col("sog").desc(), F.col("mmsi").asc()], k).select(
        "rank", "mmsi", "flag_country", "category", "sog", "name"
    )


def live_positions(snapshot: DataFrame, k: int = 320) -> DataFrame:
    """The ``k`` most recently seen vessels for the live map, with display defaults:
    missing speed and course are 0, missing name and destination ''."""
    return top_k(snapshot, [F.col("event_time").desc(), F.col("mmsi").asc()], k).select(
        "rank",
        "mmsi",
        "lat",
        "lon",
        F.coalesce(F.col("sog"), F.lit(0.0)).alias("sog"),
        F.coalesce(F.col("cog"), F.lit(0)).alias("cog"),
        "flag_country",
        "category",
        "product",
        F.coalesce(F.col("ship_name"), F.lit("")).alias("name"),
        F.coalesce(F.col("destination"), F.lit("")).alias("destination"),
    )


def live_map_points(live: DataFrame, width: float = 1000.0, height: float = 500.0) -> DataFrame:
    """Project live vessels onto a flat ``width`` x ``height`` world map."""
    x, y = map_xy("lon", "lat", width, height)
    return live.select("rank", "mmsi", x.alias("x"), y.alias("y"))


def region_congestion(activity: DataFrame) -> DataFrame:
    """Region cards: moving and idle shares (1 place), congestion band, short name."""
    vessels = F.greatest(F.col("vessels"), F.lit(1))
    return activity.select(
        "region",
        short_region_name("region").alias("short_name"),
        "vessels",
        "avg_sog",
        ratio_half_up(F.col("moving") * 100, vessels, 1).alias("moving_pct"),
        ratio_half_up(F.col("idle") * 100, vessels, 1).alias("idle_pct"),
        congestion_label("avg_sog").alias("congestion"),
    )


# ---- layers and quality -------------------------------------------------------------


def layer_counts(bronze: DataFrame, positions: DataFrame, quarantine: DataFrame, static: DataFrame, events: DataFrame) -> DataFrame:
    """Row counts of bronze, the three silver tables and gold dark events."""
    counts = _one_row_counts(b=bronze, p=positions, q=quarantine, s=static, d=events)
    pairs = [
        ("bronze", "b"),
        ("silver_positions", "p"),
        ("silver_quarantine", "q"),
        ("silver_ship_static", "s"),
        ("gold_dark_events", "d"),
    ]
    return _stack(counts, pairs, ("layer", "rows"))


def layer_counts_from_outcomes(log: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Layer counts when the silver counts come from the one-pass outcome
    aggregate (:func:`seatrack.operators.conform.frame_outcomes`) instead of
    separate scans of each silver table."""
    o = outcomes.agg(
        F.max(F.when(F.col("outcome") == "position", F.col("frames"))).alias("p"),
        F.max(F.when(F.col("outcome") == "quarantined", F.col("frames"))).alias("q"),
        F.max(F.when(F.col("outcome") == "static", F.col("frames"))).alias("s"),
    )
    counts = side_by_side(_one_row_counts(b=log, d=events), o)
    pairs = [
        ("bronze", "b"),
        ("silver_positions", "p"),
        ("silver_quarantine", "q"),
        ("silver_ship_static", "s"),
        ("gold_dark_events", "d"),
    ]
    return _stack(counts, pairs, ("layer", "rows")).select("layer", F.col("rows").cast("long"))


def quarantine_rate_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """:func:`quarantine_rate` from the one-pass outcome aggregate."""
    o = outcomes.agg(
        F.max(F.when(F.col("outcome") == "position", F.col("frames"))).cast("long").alias("positions"),
        F.max(F.when(F.col("outcome") == "quarantined", F.col("frames"))).cast("long").alias("quarantined"),
    )
    rate = ratio_half_up(F.col("quarantined"), F.col("positions") + F.col("quarantined"), 4)
    return o.select("positions", "quarantined", F.coalesce(rate, F.lit(0.0)).alias("quarantine_rate"))


def quarantine_rate(positions: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Share of position frames rejected: rejected / (kept positions + rejected),
    4 places; 0.0 when both are empty."""
    counts = _one_row_counts(positions=positions, quarantined=quarantine)
    rate = ratio_half_up(F.col("quarantined"), F.col("positions") + F.col("quarantined"), 4)
    return counts.select("positions", "quarantined", F.coalesce(rate, F.lit(0.0)).alias("quarantine_rate"))


def quarantine_reasons(quarantine: DataFrame, k: int = 10) -> DataFrame:
    """Rejected frames per reason code, largest first."""
    counts = quarantine.groupBy("reason_code").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return top_k(counts, [F.col("rows").desc(), F.col("reason_code").asc()], k).select("rank", "reason_code", "rows")


def newest_positions(positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently processed position rows."""
    order = [F.col("silver_processed_ts").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    return top_k(positions, order, k).select(
        "rank",
        "mmsi",
        "event_time",
        "latitude",
        "longitude",
        "sog",
        "flag_country",
        "kafka_partition",
        "kafka_offset",
        "silver_processed_ts",
    )


def newest_bronze(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` records that reached the log last; ties in order of log position."""
    order = [F.col("kafka_timestamp").desc(), "topic", "kafka_partition", "kafka_offset"]
    return top_k(bronze, order, k).select("rank", *BRONZE_COLUMNS)


def freshness(positions: DataFrame, gold_computed_at=None, gold: DataFrame | None = None) -> DataFrame:
    """Newest event, landing and processing times of positions (NULL when empty),
    and when gold was computed: the newest ``gold_computed_ts`` of a written gold
    table when ``gold`` is given, else ``gold_computed_at`` or the current time."""
    layers = positions.agg(
        F.max("event_time").alias("latest_event_time"),
        F.max("bronze_ingest_ts").alias("latest_bronze_ingest"),
        F.max("silver_processed_ts").alias("latest_silver_processed"),
    )
    if gold is not None:
        return side_by_side(layers, gold.agg(F.max("gold_computed_ts").alias("latest_gold_computed")))
    stamp = F.current_timestamp() if gold_computed_at is None else F.lit(gold_computed_at).cast("timestamp")
    return layers.withColumn("latest_gold_computed", stamp)


# ---- tankers ----------------------------------------------------------------------


def tanker_summary(tanker_ids: DataFrame, flow: DataFrame, storage: DataFrame) -> DataFrame:
    """Known tankers, tankers seen, tanker positions, storage candidates, flow hours
    and the unweighted mean hourly tanker share (3 places, NULL with no hours).

    The floating-storage rows are exactly the tankers with positions, each with its
    point count, so no further pass over the positions is needed.
    """
    known = tanker_ids.agg(F.count(F.lit(1)).cast("long").alias("tankers_known"))
    seen = storage.agg(
        F.count_distinct("mmsi").cast("long").alias("tankers_with_position"),
        F.coalesce(F.sum("n_points"), F.lit(0)).cast("long").alias("tanker_positions"),
        F.count_if(F.col("is_floating_storage")).cast("long").alias("storage_candidates"),
    )
    hours = flow.agg(
        F.count(F.lit(1)).cast("long").alias("flow_hours"),
        mean_half_up("tanker_share", 3).alias("mean_tanker_share"),
    )
    return side_by_side(known, seen, hours).select(
        "tankers_known",
        "tankers_with_position",
        "tanker_positions",
        "storage_candidates",
        "flow_hours",
        "mean_tanker_share",
    )


def recent_flow(flow: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` newest flow hours, ordered on the timestamp, labelled 'MM-dd HH:00'."""
    return top_k(flow, [F.col("hour").desc()], k).select(
        "rank",
        time_label("hour", "MM-dd HH:00").alias("hour_label"),
        "vessels",
        "tankers",
        "tanker_share",
    )


def top_floating_storage(storage: DataFrame, k: int = 10) -> DataFrame:
    """Candidates first, tightest spread first; non-candidates fill the rest."""
    order = [F.col("is_floating_storage").desc(), F.col("spread_nm").asc(), F.col("mmsi").asc()]
    return top_k(storage, order, k).select(
        "rank", "mmsi", "flag_country", "span_hours", "spread_nm", "avg_sog", "n_points", "is_floating_storage"
    )


def tanker_class_conflicts(tankers: DataFrame, latest: DataFrame) -> DataFrame:
    """Tanker-set vessels whose latest static record classes them otherwise."""
    lt = latest.where(F.col("mmsi").isNotNull()).select(
        "mmsi", F.col("ship_type").alias("latest_ship_type"), "category"
    )
    conflicts = (
        tankers.where(F.col("mmsi").isNotNull())
        .select("mmsi", F.col("ship_type").alias("tanker_type"))
        .join(lt, "mmsi", "inner")
        .where(~F.coalesce(F.col("latest_ship_type").between(80, 89), F.lit(False)))
    )
    return conflicts.select("mmsi", "tanker_type", "latest_ship_type", "category")


def tanker_destinations(static: DataFrame, tanker_ids: DataFrame) -> DataFrame:
    """Distinct tankers per destination they ever named (exact text). Static rows
    are reduced to distinct (vessel, destination) pairs before meeting the set."""
    pairs = static.where(F.col("destination").isNotNull() & F.col("mmsi").isNotNull()).select(
        "mmsi", "destination"
    ).distinct()
    return (
        pairs.join(tanker_ids, "mmsi", "left_semi")
        .groupBy("destination")
        .agg(F.count(F.lit(1)).cast("long").alias("tankers"))
    )


# ---- cards, brief, profile -------------------------------------------------------------


def anomaly_triage(events: DataFrame, storage: DataFrame, overspeed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Four triage cards (severity, signal, count); all present, 0 when empty."""
    counts = _one_row_counts(
        d=events,
        s=storage.where(F.col("is_floating_storage")),
        o=overspeed,
        q=quarantine,
    )
    cards = counts.select(
        F.expr(
            "stack(4, "
            "'HIGH', 'Dark-vessel events', d, "
            "'WATCH', 'Idle tankers (floating storage)', s, "
            "'WATCH', 'Over-speed outliers', o, "
            "'INFO', 'Quarantined bad records', q) as (severity, signal, count)"
        )
    )
    return cards.select("severity", "signal", F.col("count").cast("long"))


def operational_brief(
    snapshot: DataFrame,
    activity: DataFrame,
    categories: DataFrame,
    destinations: DataFrame,
    events: DataFrame,
    storage: DataFrame,
    overspeed: DataFrame,
) -> DataFrame:
    """One-row summary: fleet size, busiest region and its speed band, leading
    class, tankers, the top two destinations and three anomaly counts."""
    fleet = snapshot.agg(F.count(F.lit(1)).cast("long").alias("vessels_tracked"))
    busy_key = F.struct(F.col("vessels"), -F.col("region_order"))
    busiest = activity.agg(
        F.max_by("region", busy_key).alias("busiest_region"),
        F.max_by("vessels", busy_key).alias("busiest_vessels"),
        F.max_by("avg_sog", busy_key).alias("busiest_avg_sog"),
    ).withColumn("reading", speed_reading("busiest_avg_sog"))
    cats = categories.agg(
        F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("leading_category"),
        F.max(F.when(F.col("rank") == 1, F.col("vessels"))).alias("leading_category_vessels"),
        F.coalesce(F.max(F.when(F.col("category") == TANKER_CATEGORY, F.col("vessels"))), F.lit(0))
        .cast("long")
        .alias("tanker_vessels"),
    )
    dests = destinations.agg(
        F.max(F.when(F.col("rank") == 1, F.col("destination"))).alias("top_destination"),
        F.max(F.when(F.col("rank") == 1, F.col("vessels"))).alias("top_destination_vessels"),
        F.max(F.when(F.col("rank") == 2, F.col("destination"))).alias("second_destination"),
    )
    anomalies = _one_row_counts(
        dark_events=events,
        storage_candidates=storage.where(F.col("is_floating_storage")),
        overspeed=overspeed,
    )
    return (
        side_by_side(fleet, busiest, cats, dests, anomalies)
        .select(
            "vessels_tracked",
            "busiest_region",
            F.col("busiest_vessels").cast("long"),
            "busiest_avg_sog",
            "reading",
            "leading_category",
            F.col("leading_category_vessels").cast("long"),
            "tanker_vessels",
            "top_destination",
            F.col("top_destination_vessels").cast("long"),
            "second_destination",
            "dark_events",
            "storage_candidates",
            "overspeed",
        )
    )


def vessel_profile(
    snapshot: DataFrame,
    summary: DataFrame,
    events: DataFrame,
    tanker_ids: DataFrame,
    storage: DataFrame,
) -> DataFrame:
    """One row per tracked vessel: latest position and static data, track extent,
    dark periods, tanker status and floating-storage flag (NULL for non-tankers).

    ``summary`` is the per-vessel track summary (:func:`seatrack.operators.tankers.track_summary`).
    Every input is one row per vessel (or per vessel and flag), so all joins are
    one-to-one on ``mmsi``.
    """
    track = summary.groupBy("mmsi").agg(
        F.sum("n_points").cast("long").alias("n_points"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    dark = events.groupBy("mmsi").agg(
        F.count(F.lit(1)).cast("long").alias("_dark"),
        F.max("gap_minutes").alias("longest_gap_minutes"),
    )
    tankers = tanker_ids.select("mmsi", F.lit(True).alias("_tanker"))
    fs = storage.groupBy("mmsi").agg(F.max("is_floating_storage").alias("_fs"))
    joined = (
        snapshot.join(track, "mmsi", "left")
        .join(dark, "mmsi", "left")
        .join(tankers, "mmsi", "left")
        .join(fs, "mmsi", "left")
    )
    is_tanker = F.coalesce(F.col("_tanker"), F.lit(False))
    return joined.select(
        "mmsi",
        "flag_country",
        "event_time",
        "lat",
        "lon",
        "sog",
        "category",
        "product",
        "destination",
        "n_points",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("_dark"), F.lit(0)).cast("long").alias("dark_events"),
        "longest_gap_minutes",
        is_tanker.alias("is_tanker"),
        F.when(is_tanker, F.coalesce(F.col("_fs"), F.lit(False))).alias("is_floating_storage"),
    )


TRIAGE_SIGNALS = (
    "Dark-vessel events",
    "Idle tankers (floating storage)",
    "Over-speed outliers",
    "Quarantined bad records",
)


def _in_card_order(triage: DataFrame) -> DataFrame:
    order = None
    for i, signal in enumerate(TRIAGE_SIGNALS, start=1):
        cond = F.col("signal") == signal
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return triage.select(order.alias("rank"), "severity", "signal", "count")


def as_list(df: DataFrame, name: str, fields: list[str] | None = None) -> DataFrame:
    """Gather a small ranked result into one row: an array of structs in rank order."""
    cols = fields or df.columns
    return df.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def metrics_document(parts: dict[str, DataFrame], regions=DEFAULT_REGIONS, generated_at=None) -> DataFrame:
    """The nested metrics document as one row with 17 top-level fields.

    ``parts`` holds the already-built, bounded pieces: ``tanker_summary``,
    ``recent_flow``, ``top_floating_storage``, ``vessel_categories``,
    ``cargo_products``, ``product_locations``, ``live_positions``,
    ``region_activity``, ``anomaly_triage``, ``top_overspeed``, ``layer_counts``, ``quarantine_rate``,
    ``quarantine_reasons``, ``dark_summary``, ``top_dark_events``, ``top_flags``,
    ``top_destinations`` and ``freshness``. Each is one row or a top-k list, so the
    document never gathers more than a few hundred rows.
    """
    stamp = F.current_timestamp() if generated_at is None else F.lit(generated_at).cast("timestamp")
    ts = parts["tanker_summary"]
    commodity = side_by_side(
        ts.select(
            F.col("tankers_with_position").alias("distinct_tankers"),
            "tanker_positions",
            "storage_candidates",
            "flow_hours",
            F.coalesce(F.col("mean_tanker_share"), F.lit(0.0)).alias("mean_tanker_share"),
        ),
        as_list(parts["recent_flow"], "recent_flow"),
        as_list(parts["top_floating_storage"], "floating_storage"),
    ).select(F.struct("*").alias("commodity"))
    regions_activity = parts["region_activity"].orderBy("region_order")
    layers = parts["layer_counts"].agg(
        F.map_from_entries(F.collect_list(F.struct("layer", "rows"))).alias("layers")
    )
    anomalies = side_by_side(
        as_list(_in_card_order(parts["anomaly_triage"]), "triage"),
        as_list(parts["top_overspeed"], "overspeed"),
    ).select(F.struct("*").alias("anomalies"))
    doc = side_by_side(
        commodity,
        as_list(parts["vessel_categories"], "vessel_categories"),
        as_list(parts["cargo_products"], "cargo_products"),
        as_list(parts["product_locations"], "product_locations"),
        as_list(parts["live_positions"], "vessel_positions"),
        as_list(regions_activity, "regions"),
        anomalies,
        layers,
        parts["quarantine_rate"].select("quarantine_rate"),
        as_list(parts["quarantine_reasons"], "quarantine_reasons"),
        parts["dark_summary"].select(F.struct("*").alias("dark_events")),
        as_list(parts["top_dark_events"], "top_dark_events"),
        as_list(parts["top_flags"], "top_flags"),
        as_list(parts["top_destinations"], "top_destinations"),
        parts["freshness"].select(F.struct("*").alias("freshness")),
    )
    region_names = F.array(*[F.lit(r.name) for r in regions])
    return doc.select(
        stamp.alias("generated_at"),
        "commodity",
        "vessel_categories",
        "cargo_products",
        "product_locations",
        region_names.alias("region_order"),
        "vessel_positions",
        "regions",
        "anomalies",
        "layers",
        "quarantine_rate",
        "quarantine_reasons",
        "dark_events",
        "top_dark_events",
        "top_flags",
        "top_destinations",
        "freshness",
    )
