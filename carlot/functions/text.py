"""Parsers of Danish display text, written as native Spark column expressions.

Every function here takes and returns a :class:`~pyspark.sql.Column`, so a
cleaning job is one narrow projection that stays inside whole-stage codegen;
no Python runs per row.  ANSI mode is assumed: casts are guarded by a regex or
go through ``try_cast`` so bad input gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carlot import vocab

# Any Unicode white space: ASCII blanks, vertical tab, next line and the
# separator categories (no-break space, thin spaces, line separators, ...).
WS_CLASS = r"[\s\x{0B}\x{85}\p{Z}]"
_TRIM_RE = rf"^{WS_CLASS}+|{WS_CLASS}+$"
# The same, or a whole text that only says 'nan'.
_MISSING_OR_ENDS_RE = rf"^{WS_CLASS}*[nN][aA][nN]{WS_CLASS}*$|{_TRIM_RE}"
# A plain decimal number as Python's float() reads it, without exponents,
# infinities or NaN.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim leading and trailing Unicode white space (incl. no-break space)."""
    return F.regexp_replace(col_(c), _TRIM_RE, "")


def clean_text(c) -> Column:
    """Trimmed text; '' and 'nan' in any case become NULL, '-' is kept."""
    return F.nullif(F.regexp_replace(col_(c), _MISSING_OR_ENDS_RE, ""), F.lit(""))


def trimmed_or_null(c) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return F.nullif(utrim(c), F.lit(""))


def is_blank_or_dash(c) -> Column:
    """NULL, '' or '-' exactly: the fallback test of the importer."""
    c = col_(c)
    return c.isNull() | (c == "") | (c == "-")


def _replace_all(c: Column, parts: Iterable[str]) -> Column:
    for p in parts:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def _to_decimal(text: Column) -> Column:
    """Double value of a plain decimal text, else NULL."""
    return F.regexp_extract(text, DECIMAL_RE, 0).try_cast("double")


def parse_price(c) -> Column:
    """'38.900 kr.' -> 38900.0; '1.234,50 kr.' -> 1234.5; other text -> NULL."""
    c = col_(c)
    t = F.replace(c, F.lit(" kr."), F.lit(""))
    t = F.replace(t, F.lit("."), F.lit(""))
    t = F.replace(t, F.lit(","), F.lit("."))
    t = utrim(t)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("double")).otherwise(_to_decimal(t))


# Units removed from every whole-number measure after its own suffix.
MEASURE_UNITS = ("km/t", "km/h", "kmh", "kg", "cm")
# Extra texts removed first from range and tank measures.
RANGE_UNITS = ("(NEDC)", "(WLTP)", "km")
TANK_UNITS = ("l", "L")


def parse_int_measure(c, suffix: str = "", pre_remove: Iterable[str] = ()) -> Column:
    """Whole number of a measure text, truncated toward zero.

    ``'150.000 km'`` with suffix ``' km'`` gives 150000, ``'1.713 kg'`` 1713,
    ``'12,9'`` 12.  ``''``/``'-'`` and any text that is not a number after
    removing the units give NULL.
    """
    c = col_(c)
    t = _replace_all(c, pre_remove)
    if suffix:
        t = F.replace(t, F.lit(suffix), F.lit(""))
    t = _replace_all(t, MEASURE_UNITS)
    t = utrim(t)
    t = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    value = _to_decimal(t).try_cast("int")
    return F.when(is_blank_or_dash(c), F.lit(None).cast("int")).otherwise(value)


def parse_plain_int(c) -> Column:
    """Whole part of a number with a decimal point: '29229.0' -> 29229; other text -> NULL."""
    return _to_decimal(utrim(c)).try_cast("int")


# Units removed, in this order, from decimal measures.
DECIMAL_UNITS = ("kWh", "kwh", "sek.", "sek", "sec")


def parse_decimal_measure(c) -> Column:
    """'14,0 kWh' -> 14.0, '14,7 sek.' -> 14.7, '10.7 sec' -> 10.7."""
    c = col_(c)
    t = _replace_all(c, DECIMAL_UNITS)
    t = utrim(F.replace(t, F.lit(","), F.lit(".")))
    return F.when(is_blank_or_dash(c), F.lit(None).cast("double")).otherwise(_to_decimal(t))


def parse_bool(c, true_words=vocab.TRUE_WORDS, false_words=vocab.FALSE_WORDS) -> Column:
    """Yes/no text (any case, any outer white space) to boolean, else NULL."""
    t = F.lower(utrim(col_(c)))
    return (F.when(t.isin(*true_words), F.lit(True))
            .when(t.isin(*false_words), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


_ISO_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_FIRST_RE = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def parse_timestamp(c) -> Column:
    """Listing-date text to a UTC instant, independent of the session zone.

    Accepts ISO date-times with a 'Z' or +HH:MM offset, ISO dates (midnight
    UTC) and day-first 'dd-MM-yyyy HH:mm' (UTC).  Anything else is NULL.
    """
    t = utrim(col_(c))
    day_first = F.concat(
        F.regexp_extract(t, _DAY_FIRST_RE, 3), F.lit("-"),
        F.regexp_extract(t, _DAY_FIRST_RE, 2), F.lit("-"), F.regexp_extract(t, _DAY_FIRST_RE, 1), F.lit("T"),
        F.regexp_extract(t, _DAY_FIRST_RE, 4), F.lit(":"),
        F.regexp_extract(t, _DAY_FIRST_RE, 5), F.lit(":00Z"))
    return (F.when(t.rlike(_ISO_TS_RE), t.try_cast("timestamp"))
            .when(t.rlike(_ISO_DATE_RE), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
            .when(t.rlike(_DAY_FIRST_RE), day_first.try_cast("timestamp"))
            .otherwise(F.lit(None).cast("timestamp")))


def first_year(c) -> Column:
    """First run of exactly four digits as an int ('9/2024' -> 2024)."""
    y = F.regexp_extract(col_(c), r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(y != "", y.cast("int"))


def horsepower(c) -> Column:
    """Digits before 'hk' (any case): '178 hk/230 nm' -> 178."""
    v = F.regexp_extract(col_(c), r"(?i)([0-9]+)\s*hk", 1)
    return F.when(v != "", v.try_cast("int"))


def torque(c) -> Column:
    """Digits before 'nm' (any case): '178 hk/230 nm' -> 230."""
    v = F.regexp_extract(col_(c), r"(?i)([0-9]+)\s*nm", 1)
    return F.when(v != "", v.try_cast("int"))


def engine_size_from_power(c) -> Column:
    """'1.6 L' or '2,0l' in the power text -> litres."""
    v = F.regexp_extract(col_(c), r"([0-9]+[.,][0-9]+)\s*[lL]", 1)
    return F.when(v != "", F.replace(v, F.lit(","), F.lit(".")).try_cast("double"))


def engine_size_from_variant(c) -> Column:
    """First 'digit[.,]digit' of the variant text: '1,5 TSi' -> 1.5."""
    v = F.regexp_extract(col_(c), r"([0-9])[.,]([0-9])", 0)
    return F.when(v != "", F.replace(v, F.lit(","), F.lit(".")).try_cast("double"))


def co2_text(c) -> Column:
    """First digit run plus ' g/km'; text without digits is unchanged."""
    c = col_(c)
    v = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.when(v != "", F.concat(v, F.lit(" g/km"))).otherwise(c)


def last_path_segment(c) -> Column:
    """Last '/'-separated segment after trailing slashes are removed."""
    return F.substring_index(F.regexp_replace(col_(c), "/+$", ""), "/", -1)


def md5_unit(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def plain_number(c) -> Column:
    """Number of a value that is numeric or a plain decimal text, else NULL."""
    return _to_decimal(utrim(col_(c).cast("string")))
