"""Demand measures that stay defined where plain arithmetic would fail.

ANSI mode makes ``x / 0`` raise, so every ratio goes through ``try_divide``
(null for a zero denominator).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def log1p_positive(x: str | Column) -> Column:
    """``ln(1 + x)``; null where ``1 + x <= 0`` or ``x`` is null."""
    x = _col(x)
    return F.when(x > -1.0, F.log1p(x))


def finite_log_rate(num: str | Column, den: str | Column) -> Column:
    """``ln(1 + num/den)``, with undefined or infinite results replaced by 0; never null."""
    return F.coalesce(log1p_positive(safe_ratio(num, den)), F.lit(0.0))


def zero_aware_log_rate(num: str | Column, den: str | Column) -> Column:
    """``ln(1 + num/den)`` where 0/0 counts as 0 and x/0 (x != 0) stays null."""
    num, den = _col(num), _col(den)
    return F.when((num == 0) & (den == 0), F.lit(0.0)).otherwise(log1p_positive(safe_ratio(num, den)))
