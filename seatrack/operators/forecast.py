"""Where departing vessels will go next, learned from earlier voyages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.geo import DEFAULT_REGIONS

#: How many visits of its own weigh as much as what all vessels do. NULL: the own never count.
WEIGHTS = (None, 8.0, 2.0)


def _forecasts(voyages: DataFrame, since: dt.datetime, until: dt.datetime | None, regions) -> DataFrame:
    """For voyages that arrived from ``since`` on: the forecast with each weight, and the simple rule's.

    Learns the common destinations from voyages that arrived before ``since``, and each
    vessel's habits from the regions that it had reached before it departed.
    """
    names = [r.name for r in regions]
    before = Window.partitionBy("mmsi").orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    own = [F.coalesce(F.sum((F.col("to_region") == n).cast("int")).over(before), F.lit(0)) for n in names]
    asked = voyages.withColumn("own", F.array(*own)).where(F.col("arrived") >= F.lit(since))
    if until is not None:
        asked = asked.where(F.col("arrived") < F.lit(until))
    common = voyages.where(F.col("arrived") < F.lit(since)).groupBy(F.col("from_region").alias("_from"))
    common = common.agg(F.array(*[F.count_if(F.col("to_region") == n) for n in names]).alias("common"))  # one row a region
    asked = asked.join(F.broadcast(common), F.col("from_region") == F.col("_from"), "left").drop("_from")

    def best(weight: float | None) -> Column:
        options = []
        for i, name in enumerate(names):
            others = lambda counts: sum((F.when(F.col("from_region") == n, 0).otherwise(counts[j]) for j, n in enumerate(names)), F.lit(0))
            times = F.coalesce(F.col("common")[i], F.lit(0))
            chance = (times + 1) / (F.coalesce(others(F.col("common")), F.lit(0)) + len(names) - 1)
            if weight is not None:
                chance = (chance * weight + F.col("own")[i]) / (weight + others(F.col("own")))
            options.append(F.when(F.col("from_region") != name, F.struct(chance.alias("probability"), F.lit(-i).alias("order"), F.lit(name).alias("region"))))
        return F.greatest(*options)

    return asked.withColumns({f"by_{i}": best(w) for i, w in enumerate(WEIGHTS)})


def next_region_forecast(voyages: DataFrame, since: dt.datetime, regions=DEFAULT_REGIONS) -> DataFrame:
    """Forecast the destination of each voyage that arrived from ``since`` on, without using it.

    The chance of a region is its share among earlier voyages of all vessels from the same
    region, moved towards the regions that the vessel itself used to visit. How far is chosen
    by trial on the week before ``since``; without a gain there, own visits don't count, and
    the forecast is the simple rule: the commonest destination. ``simple_region`` is that one.
    """
    tried = _forecasts(voyages, since - dt.timedelta(days=7), since, regions)
    right = tried.agg(*[F.count_if(F.col(f"by_{i}.region") == F.col("to_region")) for i in range(len(WEIGHTS))]).first()
    chosen = max(range(len(WEIGHTS)), key=lambda i: (right[i], -i))
    return _forecasts(voyages, since, None, regions).select(
        "mmsi",
        "departed",
        "from_region",
        "to_region",
        F.col(f"by_{chosen}.region").alias("predicted_region"),
        F.col(f"by_{chosen}.probability").alias("probability"),
        F.col("by_0.region").alias("simple_region"),
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Share of right forecasts, beside that of the simple rule."""
    share = lambda c: F.avg((F.col(c) == F.col("to_region")).cast("int"))
    return forecasts.agg(
        F.count("*").alias("voyages"), share("predicted_region").alias("right_share"), share("simple_region").alias("simple_share")
    )
