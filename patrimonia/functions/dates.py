"""Date parts of the position snapshots and maturities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATURITY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _two_digit_part(c: Column) -> Column:
    # The part up to its first '.', padded with '0' to two characters or cut
    # to its first two.
    return F.lpad(F.split_part(c, F.lit("."), F.lit(1)), 2, "0")


def snapshot_date(year: Column, month: Column, day: Column) -> Column:
    """Snapshot date from text parts, ignoring a float suffix on month and day.

    NULL when a part is NULL, the year is not four digits or the parts form
    no calendar date.
    """
    text = F.concat(year, F.lit("-"), _two_digit_part(month), F.lit("-"), _two_digit_part(day))
    return F.when(year.rlike("^[0-9]{4}$"), F.try_to_date(text, "yyyy-MM-dd"))


def maturity_date(c: Column) -> Column:
    """Month/day/year with 1- or 2-digit month and day; NULL otherwise."""
    return F.when(c.rlike(MATURITY_PATTERN), F.try_to_date(c, "M/d/yyyy"))
