"""Destination text rules: crews type destinations freely, reports need one spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaned destinations that mean "no destination given".
PLACEHOLDERS = ("", "UNKNOWN", "NA", "N A", "NIL", "NONE", "ORDER", "ORDERS", "FOR ORDER")


def clean_destination(raw: Column | str) -> Column:
    """Upper-case (full Unicode mapping, so 'ß' becomes 'SS'), turn every run of
    characters outside A-Z and 0-9 into one space, and trim. NULL gives ''."""
    c = F.col(raw) if isinstance(raw, str) else raw
    upper = F.upper(F.coalesce(c, F.lit("")))
    return F.trim(F.regexp_replace(upper, "[^A-Z0-9]+", " "))


def null_if_placeholder(cleaned: Column | str) -> Column:
    """NULL for a cleaned placeholder ('', 'UNKNOWN', 'N A', 'FOR ORDER', ...), else the text."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.when(~c.isin(*PLACEHOLDERS), c)
