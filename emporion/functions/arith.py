"""Exact arithmetic helpers for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, out_type: str = "decimal(10,2)") -> Column:
    """``num / den`` rounded half up to 2 places, computed on integers.

    Avoids binary floating point: ``floor((200|n| + d) / 2d)`` hundredths with
    the sign of ``n``. NULL when ``den`` is 0 or NULL,
    or when the value does not fit ``out_type``.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # Decimal division rounds its quotient, so only the exact multiple is divided.
    doubled = F.abs(n) * 200 + d
    hundredths = ((doubled - doubled % (d * 2)) / (d * 2)).cast("decimal(38,0)")
    value = (F.signum(n).cast("decimal(38,0)") * hundredths / F.lit(100).cast("decimal(38,0)"))
    return F.when(d > 0, value.try_cast(out_type))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("HOUR", s, e)


def pearson(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from exact integer sums; NULL when n is 0 or a variance is 0."""
    dec = "decimal(38,0)"
    n, sx, sy, sxy, sxx, syy = (c.cast(dec) for c in (n, sx, sy, sxy, sxx, syy))
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((n > 0) & (vx > 0) & (vy > 0),
                  cov.cast("double") / F.sqrt(vx.cast("double")) / F.sqrt(vy.cast("double")))
