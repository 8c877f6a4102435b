"""Money arithmetic that is exact to the cent.

Amounts are stored as doubles, but sums and differences are computed in decimal so
that results do not depend on summation order or binary rounding, then rounded
half away from zero and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
EXACT = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """A double amount as an exact decimal (its shortest decimal form)."""
    return _col(c).cast(EXACT)


def round_money(c: Column) -> Column:
    """Round an exact amount to 2 places, halves away from zero, as a double."""
    return F.round(c, 2).cast("double")


def sum_cents(c: str | Column) -> Column:
    """Sum amounts exact to the cent; null when every value is null."""
    return F.sum(_col(c).cast(CENTS)).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
