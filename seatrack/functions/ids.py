"""Vessel id rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ship station's MMSI: nine ASCII digits, the first of them 2 to 7.
_SHIP_MMSI = r"^[2-7][0-9]{8}$"
# White space around an id typed as text.
_EDGE_SPACE = r"^\s+|\s+$"


def mmsi_text(mmsi: Column | str) -> Column:
    """An id (number or text) as text, trimmed of surrounding white space."""
    c = F.col(mmsi) if isinstance(mmsi, str) else mmsi
    return F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")


def mmsi_mid(mmsi: Column | str) -> Column:
    """Maritime identification digits (first three) of a valid ship MMSI, else NULL.

    Accepts a numeric or a text id. Anything that is not nine digits starting with
    2 to 7 -- NULL, short, long, non-numeric, coast stations, handhelds -- gives NULL.
    """
    text = mmsi_text(mmsi)
    return F.when(text.rlike(_SHIP_MMSI), F.substring(text, 1, 3))


def is_valid_mmsi(mmsi: Column | str) -> Column:
    """True for a ship-station MMSI, False otherwise (never NULL)."""
    return mmsi_mid(mmsi).isNotNull()
