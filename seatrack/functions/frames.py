"""Column functions over raw frames and log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatrack.schemas import FRAME_KEY_SCHEMA

# Leading 'yyyy-MM-dd HH:mm:ss' of a frame's time text; the fraction and zone suffix
# that follow it ('.849488598 +0000 UTC') are ignored.
_LEADING_SECONDS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The text is checked as the only item of one list, beside a second list with its own hash.
# It can't close the lists around it unnoticed, as it would have to hold that hash itself.
# Reading only the hash leaves the text's own fields unread, so it is just tokenized.
_SYNTAX_ONLY = "map<string,array<struct<_hash:bigint>>>"


def is_json_object(raw: Column | str) -> Column:
    """True when the text is one well-formed JSON object (``NaN`` literals allowed).

    Spark's JSON reader keeps fields parsed before a syntax error (a truncated
    frame would still show its ``MessageType``), and which fields those are
    depends on the columns a query reads. Testing well-formedness first makes
    every field of a broken frame NULL, whatever the query.
    """
    text, mark = _col(raw), F.xxhash64(_col(raw))
    wrapped = F.concat(F.lit('{"text":['), text, F.lit('],"end":[{"_hash":'), mark.cast("string"), F.lit("}]}"))
    lists = F.from_json(wrapped, _SYNTAX_ONLY)
    alone = (F.size(lists) == 2) & (F.size(lists["text"]) == 1) & lists["text"][0].isNotNull()
    return F.coalesce(alone & (lists["end"][0]["_hash"] == mark), F.lit(False))


def parse_frame(raw: Column | str, schema: str) -> Column:
    """Parse a frame with ``schema``; NULL unless the text is a well-formed JSON
    object. A field of the wrong JSON type is NULL on its own.

    Both parses sit in the condition of the ``CASE``, which is always evaluated, so
    subexpression elimination computes each once per row and operator even when
    a query reads many fields of the result.
    """
    parsed = F.from_json(_col(raw), schema)
    return F.when(is_json_object(raw) & parsed.isNotNull(), parsed)


def frame_key(raw: Column | str) -> Column:
    """Text of ``MetaData.MMSI`` in a JSON frame, not validated.

    A number gives its digits and a string its content. NULL when the frame is not a
    JSON object, lacks ``MetaData`` or ``MMSI``, or ``MMSI`` is JSON null. The parser
    accepts the ``NaN`` literal some receivers write for missing speeds, so such
    frames still yield their key.
    """
    key = parse_frame(raw, FRAME_KEY_SCHEMA)["MetaData"]["MMSI"]
    fraction = key.rlike(r"^\d+\.\d+(E\d+)?$")  # a number with a fraction, or such text
    number = F.from_json(_col(raw), "MetaData struct<MMSI:double>")["MetaData"]["MMSI"]  # NULL for text
    return F.when(fraction, F.coalesce(number.try_cast("decimal(38,0)").cast("string"), key)).otherwise(key)


def header_value(headers: Column | str, key: str) -> Column:
    """Text of the first header whose key is exactly ``key``; NULL when there is none."""
    matching = F.filter(_col(headers), lambda h: h["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(1))["value"].cast("string")


def event_time(time_utc: Column | str) -> Column:
    """Event time from a frame's ``time_utc`` text, read as UTC whatever the session zone.

    Only the leading whole-second stamp counts. Missing, malformed or impossible
    times (month 13, day 45, 'n/a', '') give NULL rather than an error.
    """
    stamp = F.regexp_extract(_col(time_utc), _LEADING_SECONDS, 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
