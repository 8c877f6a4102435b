"""Text-to-type parsing for raw feed fields, as built-in Column expressions.

Raw feeds carry every payload field as text.  These expressions never raise: text
that does not parse gives null and the row stays.  They are independent of the
session time zone, so results are the same on any cluster.

* integers: decimal text truncated toward zero ('20.0' -> 20, '-2.7' -> -2)
* doubles: decimal text
* timestamps: ISO 8601 with 'Z' or an offset (converted to UTC); zone-less text is UTC
* dates: 'YYYY-MM-DD', or the UTC date of an ISO 8601 timestamp
* booleans: true/yes/1 and false/no/0, ignoring case and surrounding spaces
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.contracts import BOOLEAN, DATE, DOUBLE, INT, TIMESTAMP

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date and time, optional seconds and fraction, optional zone.
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces only (tabs and newlines stay)."""
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """Null, or text made only of spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def parse_double(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_int(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("decimal(38,9)").try_cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """ISO 8601 text to a UTC instant; a date alone means midnight UTC."""
    c = _col(c)
    with_zone = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return (
        F.when(c.rlike(_TS_TEXT), with_zone.try_cast("timestamp"))
        .when(c.rlike(_DATE_TEXT), F.concat(c, F.lit("T00:00:00Z")).try_cast("timestamp"))
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def on_days(ts: str | Column, after: date | None = None, until: date | None = None) -> Column:
    """Whether a timestamp lies on a UTC day after ``after`` and not after ``until`` (None: no bound).

    The timestamp itself is compared, so the bounds reach a Parquet scan.
    """
    ts = _col(ts)

    def following(day: date) -> Column:
        return F.lit(datetime.combine(day + timedelta(days=1), time(), timezone.utc))

    low = F.lit(True) if after is None else ts >= following(after)
    return low if until is None else low & (ts < following(until))


def parse_date(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date")).when(
        c.rlike(_TS_TEXT), utc_date(parse_timestamp(c))
    )


def parse_bool(c: str | Column) -> Column:
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin("true", "yes", "1"), F.lit(True)).when(v.isin("false", "no", "0"), F.lit(False))


_PARSERS = {INT: parse_int, DOUBLE: parse_double, TIMESTAMP: parse_timestamp, DATE: parse_date,
            BOOLEAN: parse_bool}


def parse_as(c: str | Column, type_name: str) -> Column:
    """Parse text as one of the contract type names."""
    return _PARSERS[type_name](c)


def fails_to_parse(c: str | Column, type_name: str) -> Column:
    """True when the field holds non-blank text that does not parse as its type."""
    return ~is_blank(c) & parse_as(c, type_name).isNull()


def date_key(d: str | Column) -> Column:
    """yyyymmdd of a date as an integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
