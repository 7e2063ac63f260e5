"""Ship type rules: tanker test, vessel class and inferred cargo class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TANKER_CATEGORY = "Tanker (oil · gas · chemical)"
UNKNOWN_CATEGORY = "Unknown / other"
UNSPECIFIED_PRODUCT = "Unspecified cargo"

# Vessel classes by AIS ship type code, first match wins; anything else is
# 'Unknown / other'. Each entry: label, list of inclusive (low, high) ranges.
VESSEL_CATEGORIES = (
    ("Tanker (oil · gas · chemical)", ((80, 89),)),
    ("Cargo (container · bulk)", ((70, 79),)),
    ("Passenger", ((60, 69),)),
    ("High-speed craft", ((40, 49),)),
    ("Fishing", ((30, 30),)),
    ("Tug & tow", ((31, 32), (52, 52))),
    ("Service / port craft", ((33, 35), (50, 51), (53, 58))),
    ("Pleasure / sailing", ((36, 37),)),
)

# Inferred cargo classes by AIS ship type code, first match wins; NULL and 0 are
# 'Unspecified cargo', anything else 'Non-cargo (service · fishing · other)'.
CARGO_PRODUCTS = (
    ("Crude oil & petroleum products", ((80, 80), (85, 89))),
    ("Chemicals & hazardous liquids", ((81, 84),)),
    ("Containers & general cargo", ((70, 70), (75, 79))),
    ("Hazardous dry cargo", ((71, 74),)),
    ("Passengers (no freight)", ((60, 69),)),
)
NON_CARGO_PRODUCT = "Non-cargo (service · fishing · other)"


def _t(ship_type: Column | str) -> Column:
    return F.col(ship_type) if isinstance(ship_type, str) else ship_type


def _in_ranges(c: Column, ranges) -> Column:
    cond = None
    for low, high in ranges:
        part = c.between(low, high)
        cond = part if cond is None else (cond | part)
    return cond


def _case(c: Column, table, otherwise: Column) -> Column:
    expr = None
    for label, ranges in table:
        cond = _in_ranges(c, ranges)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(otherwise)


def is_tanker(ship_type: Column | str) -> Column:
    """AIS types 80 to 89 are tankers; NULL is not (never NULL)."""
    return F.coalesce(_t(ship_type).between(80, 89), F.lit(False))


def vessel_category(ship_type: Column | str) -> Column:
    """One of nine vessel classes for an AIS ship type code."""
    return _case(_t(ship_type), VESSEL_CATEGORIES, F.lit(UNKNOWN_CATEGORY))


def product_class(ship_type: Column | str) -> Column:
    """One of seven inferred cargo classes for an AIS ship type code."""
    c = _t(ship_type)
    return F.when(c.isNull() | (c == 0), F.lit(UNSPECIFIED_PRODUCT)).otherwise(
        _case(c, CARGO_PRODUCTS, F.lit(NON_CARGO_PRODUCT))
    )
