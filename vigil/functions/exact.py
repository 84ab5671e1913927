"""Exact integer arithmetic on Spark columns.

Scores are rounded half away from zero at fixed points. Doing that on doubles
gets exact ties wrong (0.375 is not representable), so quantities are carried as
integer hundredths or tenths and divided with SQL's integral ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG = "decimal(38,0)"


def lit_int(v: int) -> Column:
    return F.lit(int(v)).cast("bigint")


def idiv(a: Column, b: Column) -> Column:
    """Integral division, truncating toward zero (``a div b``)."""
    return F.call_function("div", a, b)


def half_up(a: Column, b: Column) -> Column:
    """round(a / b) half away from zero, for a >= 0 and b > 0: (2a + b) div 2b."""
    return idiv(a * 2 + b, b * 2)


def half_up_signed(a: Column, b: Column) -> Column:
    """round(a / b) half away from zero for any sign of a, with b > 0."""
    mag = half_up(F.abs(a), b)
    return F.when(a < 0, -mag).otherwise(mag)


def big(c: Column) -> Column:
    return c.cast(BIG)


def isqrt_small(m: Column) -> Column:
    """floor(sqrt(m)) for 0 <= m < 2**52, where the double square root is exact enough."""
    return F.floor(F.sqrt(m.cast("double"))).cast("bigint")


def hundredths_to_decimal(c: Column, precision: int = 3) -> Column:
    """An integer count of hundredths as decimal(precision, 2), exactly."""
    return (c.cast("decimal(20,0)") / F.lit(100).cast("decimal(20,0)")).cast(f"decimal({precision},2)")


def tenths_to_decimal(c: Column, precision: int = 4) -> Column:
    """An integer count of tenths as decimal(precision, 1), exactly."""
    return (c.cast("decimal(20,0)") / F.lit(10).cast("decimal(20,0)")).cast(f"decimal({precision},1)")


def decimal_to_tenths(c: Column) -> Column:
    """A decimal(4,1) score back to integer tenths."""
    return (c * 10).cast("bigint")


def mean_tenths(sum_tenths: Column, count: Column, precision: int = 4) -> Column:
    """Exact mean of tenths, rounded half away from zero to one place; null for no rows."""
    return F.when(count > 0, tenths_to_decimal(half_up_signed(sum_tenths, count), precision))
