"""The six threat signals and the composite, in exact integer arithmetic.

Signals are integer hundredths (0.01 units), the composite is integer tenths.
Inputs are the frame statistics of :mod:`vigil.operators.baseline`: for a value
``x`` with ``n`` non-null earlier values of sum ``S`` and sum of squares ``Q``,
the mean is ``S / n`` and the sample variance ``D / (n (n - 1))`` with
``D = n Q - S**2``. Every comparison and rounding is done on these integers, so
an exact tie such as 0.375 always rounds away from zero.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import ScoringConfig
from vigil.functions.exact import big, half_up, idiv, isqrt_small, lit_int


def with_zscore_hundredths(df: DataFrame, out: str, x: Column, n: Column, s: Column, q: Column,
                           cap: int, two_sided: bool) -> DataFrame:
    """Add column ``out``: round(min(z, cap), 2) in hundredths, z = (x - mean) / sample stddev.

    One-sided: z <= 0 gives 0. The signal is 0 when the deviation is null or 0;
    otherwise a null ``x`` gives the cap. With d = n x - S, z**2 = d**2 (n-1) / (n D),
    so 100 z rounded is floor((sqrt(40000 d**2 (n-1) / (n D)) + 1) / 2). The quotient
    is capped before dividing; decimal(38,0) keeps the products exact. The parts are
    separate columns so that each is evaluated once.
    """
    d_col, dev_col, num_col, den_col = (f"{out}__d", f"{out}__dev", f"{out}__num", f"{out}__den")
    nb, sb, qb = big(n), big(s), big(q)
    df = df.withColumns({d_col: nb * big(x) - sb, dev_col: nb * qb - sb * sb})
    d, dev = F.col(d_col), F.col(dev_col)
    mag = F.abs(d) if two_sided else d
    df = df.withColumns({num_col: F.lit(40000).cast("decimal(38,0)") * mag * mag * (nb - 1), den_col: nb * dev})
    num, den = F.col(num_col), F.col(den_col)
    cap_m = (200 * cap) ** 2
    safe_den = F.when(den > 0, den).otherwise(F.lit(1).cast("decimal(38,0)"))
    m = F.when(num >= den * cap_m, lit_int(cap_m)).otherwise(idiv(num, safe_den))
    z = idiv(isqrt_small(m) + 1, lit_int(2))
    open_gate = (n >= 2) & (dev > 0)
    expr = F.when(~open_gate | open_gate.isNull(), lit_int(0)).when(x.isNull(), lit_int(100 * cap))
    if not two_sided:
        expr = expr.when(d <= 0, lit_int(0))
    return df.withColumn(out, expr.otherwise(z)).drop(d_col, dev_col, num_col, den_col)


def _scaled(x: Column, factor: Fraction) -> Column:
    """round(factor * x * 100) as hundredths, for x >= 0."""
    return half_up(x * (factor.numerator * 100), lit_int(factor.denominator))


def ratio_hundredths(x: Column, n: Column, s: Column, gate: Fraction, slope: Fraction, cap: int) -> Column:
    """Ratio to the baseline mean when the mean is above ``gate``, else ``slope * x``.

    Both branches are capped; a null ``x`` gives the cap, as a minimum that skips
    nulls does. Gate: S / n > p / g  <=>  g S > p n.
    """
    cap_h = lit_int(100 * cap)
    gate_open = (n > 0) & (s * gate.denominator > n * gate.numerator)
    safe_s = F.when(s > 0, big(s)).otherwise(F.lit(1).cast("decimal(38,0)"))
    ratio = F.least(half_up(big(x) * big(n) * 100, safe_s).cast("bigint"), cap_h)
    fallback = F.least(_scaled(x, slope), cap_h)
    return (
        F.when(x.isNull(), cap_h)
        .when(gate_open.isNotNull() & gate_open, ratio)
        .otherwise(fallback)
    )


def multi_location_hundredths(unique_locations: Column, points: Fraction) -> Column:
    return F.when(unique_locations > 1, lit_int(int(points * 100))).otherwise(lit_int(0))


def failed_login_hundredths(failed_logins: Column, bands) -> Column:
    expr = None
    for minimum, value in bands:
        cond = failed_logins >= minimum
        v = lit_int(int(value * 100))
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr.otherwise(lit_int(0))


def composite_tenths(signals: list[Column], config: ScoringConfig) -> Column:
    """min(sum of weight / maximum * signal, cap), rounded to tenths half away from zero."""
    coeffs, denom = config.composite_coefficients()
    total = None
    for c, s in zip(coeffs, signals):
        term = s * c
        total = term if total is None else total + term
    return F.least(half_up(total, lit_int(denom)), lit_int(config.score_cap * 10))


def tier(score_tenths: Column, config: ScoringConfig) -> Column:
    expr = None
    for name, cut in config.tiers:
        cond = score_tenths >= cut * 10
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.low_tier))


def tier_rank(tier_col: Column, config: ScoringConfig) -> Column:
    """Severity rank of a tier text: LOW 0, then upward."""
    names = [config.low_tier] + [name for name, _ in reversed(config.tiers)]
    expr = None
    for i, name in enumerate(names):
        expr = F.when(tier_col == name, F.lit(i)) if expr is None else expr.when(tier_col == name, F.lit(i))
    return expr
