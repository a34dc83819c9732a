"""Tolerant text-to-value conversions used by the staging projections.

Every function returns a Column and stays inside whole-stage code generation.
A value that does not convert becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction, an
# optional exponent; surrounding white space allowed.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Accepted flag texts (after trimming and lower-casing) and their values.
FLAG_VALUES = {"true": True, "t": True, "1": True, "false": False, "f": False, "0": False}


def _flag_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in FLAG_VALUES.items() for x in pair])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing_digits_id(c) -> Column:
    """The run of digits that ends the text, as a BIGINT ('URN:XA:OBS17' -> 17).

    NULL when the text does not end in a digit or the number overflows.
    ``\\z`` anchors at the very end (Java's ``$`` would also match before a
    final line break).
    """
    return F.regexp_extract(_col(c), r"(\d+)\z", 1).try_cast("bigint")


def decimal_text_to_double(c) -> Column:
    """Decimal number text as DOUBLE, NULL for anything else ('NaN', 'X', '')."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def decimal_text_to_int(c) -> Column:
    """Integer or decimal text as INT, decimals rounded half away from zero.

    'X' and other text give NULL, as do values outside the INT range.
    """
    return F.round(decimal_text_to_double(c)).try_cast("int")


def flag_to_boolean(c) -> Column:
    """'true'/'t'/'1' -> true, 'false'/'f'/'0' -> false (any case, trimmed), else NULL."""
    return F.try_element_at(_flag_map(), F.lower(F.trim(_col(c))))


def strict_date(c) -> Column:
    """'YYYY-MM-DD' text as DATE; NULL for impossible dates such as Feb 30."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def hms_to_seconds(c) -> Column:
    """'HH:MM:SS' text as seconds after midnight; NULL when malformed."""
    ts = F.try_to_timestamp(_col(c), F.lit("H:mm:ss"))
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def twelve_hour_to_seconds(c) -> Column:
    """'h:mm AM/PM' text as seconds after midnight (12 AM is hour 0); NULL when malformed."""
    ts = F.try_to_timestamp(_col(c), F.lit("h:mm a"))
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def before_first(c, delimiter: str) -> Column:
    """The text before the first ``delimiter``; all of it when absent."""
    return F.split_part(_col(c), F.lit(delimiter), F.lit(1))
