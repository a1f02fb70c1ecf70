"""Value-level expressions: cleaning, encoding, scaling and dose levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c) -> Column:
    """Cast to double and turn NaN into NULL, so that NaN never sorts above real numbers."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def log_offset(c, offset: float) -> Column:
    """ln(x + offset); NULL when x is NULL or x + offset <= 0."""
    x = _col(c) + F.lit(offset)
    return F.when(x > 0, F.log(x))


def min_max(c, lo, hi) -> Column:
    """(x - lo) / (hi - lo); NULL when x is NULL or the range is empty."""
    x, lo, hi = _col(c), _col(lo), _col(hi)
    return F.when(hi > lo, (x - lo) / (hi - lo))


def present_flag(c) -> Column:
    """1 when the value is present, else 0."""
    return _col(c).isNotNull().cast("int")


def equals_flag(c, value) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (NULL gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def discretize(c, edges: Sequence[float]) -> Column:
    """Level 1 .. len(edges)+1 for right-closed bins: level i holds values <= edges[i-1].

    A NULL value has no level.
    """
    x = _col(c)
    expr = None
    for i, e in enumerate(edges, start=1):
        expr = F.when(x <= F.lit(float(e)), F.lit(i)) if expr is None else expr.when(
            x <= F.lit(float(e)), F.lit(i))
    return expr.when(x.isNotNull(), F.lit(len(edges) + 1)).cast("int")
