"""Deterministic sums, means and rates that treat each double as the decimal number it was written as.

A floating-point sum depends on row order, so a total near a rounding tie can differ between two builds
of the same data. Decimal aggregation avoids that at about twice the cost. These helpers use fixed-point
arithmetic in millionths instead: doubles hold such integers exactly up to a total of nine billion, and a
single division of two of them yields an exact tie whenever the true quotient is one. Larger totals lose
only their least significant bits and never overflow. Ties are rounded away from zero.
"""

from __future__ import annotations


def as_decimal(value: str) -> str:
    """Cast a double to a decimal with 18 places. Magnitudes of ten billion or more become null."""
    return f"try_cast({value} AS decimal(28, 18))"


def _nearest_millionths(value: str) -> str:
    return f"rint(({value}) * 1e6)"


def _has_sub_millionths(value: str) -> str:
    return f"{_nearest_millionths(value)} / 1e6 <> ({value})"


def _sub_millionths_sum(value: str) -> str:
    """Sum the residuals beyond six decimal places, in millionths. Only values with a residual incur decimal casts."""
    residual = (
        f"{as_decimal(value)} - {as_decimal(f'{_nearest_millionths(value)} / 1e6')}"
    )
    return f"coalesce(sum(if({_has_sub_millionths(value)}, rint(double({residual}) * 1e18), NULL)) / 1e12, 0D)"


def _millionths_sum_for_rounding(value: str) -> str:
    """Sum in millionths, replacing any fractional part with 0.5 so precision loss cannot create a rounding tie."""
    residual_sum = _sub_millionths_sum(value)
    return f"(sum({_nearest_millionths(value)}) + (floor({residual_sum}) + ceil({residual_sum})) / 2)"


def to_millionths(value: str) -> str:
    """Scale `value` by a million, giving an exact integer when it has at most six decimal places.

    Any other value is offset from that integer by a few bits, so 48.00000000000001 never divides like 48.
    """
    residual = f"(({value}) - {_nearest_millionths(value)} / 1e6)"
    return f"({_nearest_millionths(value)} + ({residual} * 1e6 + signum({residual}) * abs({value}) * 1e-9))"


def exact_sum(value: str) -> str:
    """Return an aggregate for the unrounded sum, independent of row order. Null if there are no values."""
    return f"((sum({_nearest_millionths(value)}) + {_sub_millionths_sum(value)}) / 1e6)"


def sum_or_zero(value: str) -> str:
    """Return an aggregate for the unrounded sum, defaulting to 0 if there are no values."""
    return f"coalesce({exact_sum(value)}, 0D)"


def rounded_sum(value: str, scale: int) -> str:
    """Return an aggregate for the sum rounded to `scale` places (at most five). Null if there are no values."""
    return f"round({_millionths_sum_for_rounding(value)} / 1e6, {scale})"


def rounded_mean(value: str, scale: int) -> str:
    """Return an aggregate for the mean of non-null values rounded to `scale` places (at most five).

    Null if there are no values.
    """
    return f"round(try_divide({_millionths_sum_for_rounding(value)}, count({value}) * 1e6), {scale})"


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Compute `factor * numerator / denominator` so equal fractions give equal doubles. Null on division by zero."""
    return f"try_divide({factor} * {to_millionths(numerator)}, {to_millionths(denominator)})"


def per_30(count: str, minutes: str) -> str:
    """Compute a rate per 30 minutes in or out of possession, to 2 decimal places. Null unless `minutes` is positive.

    Thirty minutes is roughly a team's time in possession in one match.
    """
    return f"if({minutes} > 0, round(({count}) * 30e6 / {to_millionths(minutes)}, 2), NULL)"
