"""Scores, rates, labels and exact rounding.

Means and ratios that feed a label are rounded in exact integer arithmetic,
half away from zero, so no binary floating point error can move a score over
a band edge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator: Column | str, denominator: Column | str, scale: int, precision: int = 38) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves away from zero.

    Both inputs are integers. The result is ``decimal(precision, scale)`` and
    null when the denominator is 0 or null. The rounding is done on integers,
    ``sign(n) * floor((2 * |n| * 10^scale + d) / (2 * d))`` for ``d > 0``, which
    is exact while ``|n| * 10^scale`` stays below 4.6e18.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    flip = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    n, d = n * flip, d * flip
    top = F.abs(n) * F.lit(2 * 10**scale).cast("long") + d
    bottom = d * F.lit(2).cast("long")
    # top - pmod(top, bottom) is a multiple of bottom, so this decimal quotient is exact.
    units = (top - F.pmod(top, bottom)).cast("decimal(38,0)") / bottom.cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed / F.lit(Decimal(10) ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


# Health bands on the rounded score, highest first: (lowest score, label).
SERVICE_BANDS = [(80, "Good"), (50, "Minor Issues"), (20, "Severe Disruption")]
SERVICE_FLOOR = "Suspended"

# Reliability grades on a station's total disruptions: (highest total, label).
RELIABILITY_GRADES = [(0, "Excellent"), (5, "Good"), (15, "Fair")]
RELIABILITY_CEILING = "Poor"

DISRUPTION_THRESHOLD = 6


def raw_health_score(severity_sum: Column | str, readings: Column | str, slope: int = 5) -> Column:
    """``100 - slope * mean severity`` to one decimal, before clamping."""
    n = _col(readings).cast("long")
    return round_ratio(n * 100 - _col(severity_sum).cast("long") * slope, n, 1, precision=20)


def health_score(severity_sum: Column | str, readings: Column | str, slope: int = 5) -> Column:
    """The rounded score clamped to ``0..100`` as ``decimal(4,1)``."""
    raw = raw_health_score(severity_sum, readings, slope)
    return F.greatest(F.lit(Decimal("0.0")), F.least(F.lit(Decimal("100.0")), raw)).cast("decimal(4,1)")


def service_status(rounded_score: Column | str) -> Column:
    """Label an unclamped rounded score with its service band."""
    score = _col(rounded_score)
    expr = None
    for low, label in SERVICE_BANDS:
        cond = score >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SERVICE_FLOOR))


def disruption_rate(disrupted: Column | str, readings: Column | str) -> Column:
    """``100 * disrupted / readings`` to one decimal; null for no readings."""
    return round_ratio(_col(disrupted).cast("long") * 100, readings, 1, precision=4)


def reliability_grade(total: Column | str) -> Column:
    """Grade a station by its total disruption snapshots."""
    t = _col(total)
    expr = None
    for high, label in RELIABILITY_GRADES:
        cond = (t == F.lit(high)) if high == 0 else (t <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RELIABILITY_CEILING))


def wait_minutes(seconds: Column | str) -> Column:
    """A wait in seconds as minutes to one decimal, halves away from zero."""
    return round_ratio(seconds, F.lit(60), 1, precision=10)
