"""Column-level building blocks: text parsing, dates and money."""

from shelfwise.functions.money import exact, ratio, round_money, sum_cents
from shelfwise.functions.parsing import (
    date_key,
    fails_to_parse,
    hours_between,
    is_blank,
    month_start,
    parse_as,
    parse_bool,
    parse_date,
    parse_double,
    parse_int,
    parse_timestamp,
    trim_spaces,
    utc_date,
)

__all__ = [
    "date_key", "exact", "fails_to_parse", "hours_between", "is_blank", "month_start", "parse_as",
    "parse_bool", "parse_date", "parse_double", "parse_int", "parse_timestamp", "ratio", "round_money",
    "sum_cents", "trim_spaces", "utc_date",
]
