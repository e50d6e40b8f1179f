"""Exact decimal rounding for the reports.

Spark types ``decimal / decimal`` with six fraction digits, so rounding that
quotient to five places rounds twice and can be off in the last digit. These
helpers work in integer units instead: for ``a >= 0`` and ``b > 0`` the value
``a / b`` rounded half away from zero to whole units is ``(2a + b) div 2b``.
Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(c: Column) -> Column:
    return c.cast(_WIDE)


def _pow10(k: int) -> Column:
    return F.lit(10**k).cast(_WIDE)


def round_div(num: Column, den: Column, scale: int = 5, num_scale: int = 0) -> Column:
    """``num * 10**-num_scale / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must hold integral values (counts, or amounts in units of
    ``10**-num_scale``). Returns ``decimal(18, scale)``; NULL when either side is
    NULL or ``den`` is zero.
    """
    n = _wide(num) * _pow10(scale)
    d = _wide(den) * _pow10(num_scale)
    an, ad = F.abs(n), F.abs(d)
    units = F.call_function("div", an * F.lit(2).cast(_WIDE) + ad, ad * F.lit(2).cast(_WIDE))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = _wide(signed) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value).cast(f"decimal(18,{scale})")


def units_of(value: Column, scale: int = 5) -> Column:
    """A ``decimal(p, scale)`` value as an integer count of ``10**-scale`` units."""
    return _wide(value.cast(f"decimal(38,{scale})") * _pow10(scale))


def weighted_share(avg_d5: Column, n: Column, total: Column) -> Column:
    """``r5(avg * n / total)`` with ``avg`` the already rounded five-place mean."""
    return round_div(units_of(avg_d5, 5) * _wide(n), total, scale=5, num_scale=5)


def percent_of(part: Column, whole: Column) -> Column:
    """``r5(100 * part / whole)``: a share on the 0 to 100 scale, rounded once."""
    return round_div(_wide(part) * F.lit(100).cast(_WIDE), whole)


def mean_of_cents(total: Column, n: Column) -> Column:
    """``r5(total / n)`` for a ``decimal(p,2)`` sum such as a rating total."""
    return round_div(units_of(total, 2), n, scale=5, num_scale=2)
