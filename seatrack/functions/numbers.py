"""Exact rounding, scores and display labels.

Shares, means and minutes are ratios of whole numbers that often land exactly on a
rounding tie (0.125, 1.05). They are computed in decimal arithmetic and rounded
half-up there, then returned as doubles, so results do not depend on binary
representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands of exact ratios: up to 18 integer digits and 6 decimals each. Their
# quotient keeps 14 decimals before the final rounding.
_DEC = "decimal(24,6)"
# A single value to be rounded keeps 17 decimals, so rounding happens once.
_WIDE = "decimal(38,17)"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def as_decimal(x) -> Column:
    """A number as an exact decimal (doubles by their shortest text form)."""
    return _c(x).try_cast(_DEC)


def round_half_up(x, places: int) -> Column:
    """Round half away from zero on the decimal value; NULL stays NULL."""
    return F.round(_c(x).try_cast(_WIDE), places).cast("double")


def ratio_half_up(numerator, denominator, places: int) -> Column:
    """numerator / denominator in decimal arithmetic, rounded half-up to ``places``;
    NULL when the denominator is 0 or NULL."""
    quotient = F.try_divide(as_decimal(numerator), as_decimal(denominator))
    return F.round(quotient, places).cast("double")


def decimal_sum(x) -> Column:
    """Exact sum of a numeric column (for means that must round exactly)."""
    return F.sum(as_decimal(x))


def mean_half_up(x, places: int) -> Column:
    """Exact mean of the non-NULL values, rounded half-up; NULL when there are none."""
    return ratio_half_up(decimal_sum(x), F.count(_c(x)), places)


def confidence_score(gap_seconds, normal_seconds, multiplier: float = 4.0) -> Column:
    """How unusual a silence is for a vessel: gap / (multiplier * max(normal, 1)),
    clamped to 0..1 and rounded half-up to 4 places. NULL gap gives NULL."""
    gap = _c(gap_seconds)
    normal = F.greatest(_c(normal_seconds), F.lit(1.0))
    raw = ratio_half_up(gap, normal * F.lit(float(multiplier)), 4)
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    return F.when(gap.isNotNull() & normal.isNotNull(), clamped)


def congestion_label(avg_sog) -> Column:
    """Region card band: below 3 kn congested, below 8 kn mixed, else free-flowing.
    A NULL speed counts as 0."""
    s = F.coalesce(_c(avg_sog), F.lit(0.0))
    return (
        F.when(s < 3, F.lit("Congested / anchorage"))
        .when(s < 8, F.lit("Mixed transit"))
        .otherwise(F.lit("Free-flowing"))
    )


def speed_reading(avg_sog) -> Column:
    """Brief wording of a region's speed band; NULL speed gives NULL."""
    s = _c(avg_sog)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 3, F.lit("heavy queuing / anchorage activity"))
        .when(s < 8, F.lit("a mix of transit and waiting"))
        .otherwise(F.lit("free-flowing transit"))
    )
