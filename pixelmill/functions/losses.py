"""Binary cross-entropy on logits, as plain Column expressions that stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite(x) -> Column:
    """True for a value that is not null, NaN or infinite."""
    v = _c(x)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))


def bce_from_logits(x, y) -> Column:
    """max(x, 0) - x*y + ln(1 + e^-|x|): finite for large |x|, equal to -[y ln s + (1-y) ln(1-s)]
    with s the logistic of x."""
    x, y = _c(x), _c(y)
    return F.greatest(x, F.lit(0.0)) - x * y + F.log1p(F.exp(-F.abs(x)))
