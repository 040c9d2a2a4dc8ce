"""Numeric column expressions.

Weights are compared for equality after rounding (a summary weight that is
already stored is skipped), so rounding must match the decimal value of the
double exactly: 78.125 is exactly representable and rounds half to even to
78.12, while 78.165 is really 78.16500000000000625... and rounds to 78.17.
Spark's ``round`` and ``bround`` work on the shortest decimal string of the
double and disagree with that on thousands of gram values; SQL
``format_number`` with a pattern formats the exact binary value, half to
even, so it is used here and cast back to double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmark.challenge import Challenge


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it, as they skip NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_decimal(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals by the exact decimal value of the double.

    Non-finite values pass through unchanged.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.call_function("format_number", c, F.lit(pattern))
    return F.when(is_finite(c), text.try_cast("double")).otherwise(c)


def one_decimal_label(c: Column) -> Column:
    """Print a number with one decimal, after rounding away float noise at 6 places."""
    return F.call_function("format_number", F.round(c, 6), F.lit("0.0"))


def goal_value(start_weight: Column, x: Column, ch: Challenge) -> Column:
    """Goal weight ``x`` days after the challenge start, for a starting weight."""
    return start_weight * (
        F.lit(1.0) - F.lit(ch.monthly_rate) * (x.cast("double") / F.lit(ch.month_days))
    )


def normal_cdf(z: Column) -> Column:
    """Probability that a standard normal value is below ``z``, off by less than 1e-7.

    The tail is the density times a polynomial in 1 / (1 + 0.2316419 |z|) (Abramowitz and Stegun, 26.2.17).
    """
    # Coefficients of the polynomial, from its first power on.
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    t = 1 / (1 + 0.2316419 * F.abs(z))
    terms = F.lit(0.0)
    for c in reversed(coefficients):
        terms = (terms + c) * t
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * terms
    return F.when(z < 0, tail).otherwise(1 - tail)
