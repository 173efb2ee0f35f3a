"""Strict number parsing and exact decimal ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# An optionally signed decimal with optional fraction and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column, dtype: DecimalType) -> Column:
    """Text to decimal: trimmed of spaces, NULL unless it is a plain number.

    Values round half away from zero to the type's scale; a value too wide for
    the type is NULL. ``'NaN'`` and other words are NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def rounded_share(part: Column, whole: Column, scale: int = 2, factor: int = 100) -> Column:
    """``round(part / whole * factor, scale)``, half away from zero, exactly.

    Spark divides decimals at a fixed scale of six, and rounding that quotient
    again can move a value that lies just below a half. The rounding here is
    done on integers: with ``P``, ``W`` the unscaled values, the rounded result
    in units of ``10**-scale`` is ``floor((2*P*f*10**scale + W) / (2*W))`` for
    positive operands, where ``floor`` is corrected by one step when the
    six-decimal quotient rounded up across an integer. NULL when ``whole`` is 0
    or NULL, or ``part`` is NULL.
    """
    unit = 10**4  # amounts carry four decimals
    p = F.abs(part * F.lit(unit)).cast("decimal(38,0)")
    w = F.abs(whole * F.lit(unit)).cast("decimal(38,0)")
    num = p * F.lit(2 * factor * 10**scale) + w
    den = w * F.lit(2)
    q = F.floor(F.try_divide(num, den)).cast("decimal(38,0)")
    q = F.when(q * den > num, q - F.lit(1)).otherwise(q)
    sign = F.signum(part) * F.signum(whole)
    value = (q * sign.cast("decimal(1,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when((whole != 0) & part.isNotNull(), value)


def share(part: Column, whole: Column, factor: float = 100.0) -> Column:
    """Unrounded ``part / whole * factor`` in double; NULL when whole is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(factor))
