"""Scoring parameters.

All constants of the scoring model live in one frozen object so that alternative
settings (a longer lookback, a minimum history, other weights) are a value, not a
code change. Fractions keep every constant exact: the score is computed in
integer hundredths and tenths, never in binary floating point.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from math import lcm


SIGNALS = (
    "access_spike_score",
    "off_hours_score",
    "exfil_score",
    "time_shift_score",
    "multi_location_score",
    "failed_login_score",
)

# Short signal names used by the explanation reports, in the order of SIGNALS.
SIGNAL_NAMES = ("access_spike", "off_hours", "exfil", "time_shift", "multi_location", "failed_login")


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of the baseline, the six signals, the composite and the tiers.

    The defaults are the standard model: a 14-row trailing baseline, ratio gates
    of 0.2 and 0.3 with fallback slopes 0.8 and 0.6, signals capped at 5, weights
    20/25/30/15/5/5 over signal maxima 5/5/5/5/1.5/2 and tier cut-offs 70/40/20.
    """

    lookback: int = 14
    min_history: int = 1
    off_hours_gate: Fraction = Fraction(1, 5)
    exfil_gate: Fraction = Fraction(3, 10)
    off_hours_slope: Fraction = Fraction(4, 5)
    exfil_slope: Fraction = Fraction(3, 5)
    signal_cap: int = 5
    multi_location_points: Fraction = Fraction(3, 2)
    # failed-login bands: (minimum failed logins, signal value), highest first
    failed_login_bands: tuple = ((5, Fraction(2)), (3, Fraction(3, 2)), (1, Fraction(4, 5)))
    weights: tuple = (20, 25, 30, 15, 5, 5)
    maxima: tuple = (Fraction(5), Fraction(5), Fraction(5), Fraction(5), Fraction(3, 2), Fraction(2))
    score_cap: int = 100
    # tier cut-offs on the rounded score, highest first
    tiers: tuple = (("CRITICAL", 70), ("HIGH", 40), ("MEDIUM", 20))
    low_tier: str = "LOW"

    def __post_init__(self):
        if self.lookback < 1:
            raise ValueError("lookback must be at least 1")
        if self.min_history < 1:
            raise ValueError("min_history must be at least 1: a first day has no baseline")
        if len(self.weights) != 6 or len(self.maxima) != 6:
            raise ValueError("six weights and six maxima are required")

    def composite_coefficients(self) -> tuple[tuple[int, ...], int]:
        """Integer coefficients c and divisor L with tenths = half_up(sum(c_i * s_i), L).

        ``s_i`` are the signals in hundredths. The composite in points is
        ``sum(w_i / m_i * s_i / 100)``, so in tenths it is ``sum(w_i / (10 m_i) * s_i)``.
        """
        fracs = [Fraction(w) / (10 * Fraction(m)) for w, m in zip(self.weights, self.maxima)]
        denom = lcm(*[f.denominator for f in fracs])
        return tuple(int(f * denom) for f in fracs), denom

    def points_per_unit(self) -> tuple[float, ...]:
        """Points a signal adds per unit of signal value: weight / maximum."""
        return tuple(float(Fraction(w) / Fraction(m)) for w, m in zip(self.weights, self.maxima))


DEFAULT_CONFIG = ScoringConfig()
