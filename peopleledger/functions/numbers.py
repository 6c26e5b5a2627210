"""Numeric expressions: safe ratios and fixed-scale rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column, default=None) -> Column:
    """num / den; ``default`` (NULL if None) when den is 0 or NULL."""
    ratio = F.try_divide(num, F.when(den != 0, den))
    if default is None:
        return ratio
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(ratio)


def pct(num: Column, den: Column, places: int, decimal_type: str, default=None) -> Column:
    """num / den x 100 rounded half up to ``places``, as ``decimal_type``."""
    num_d = num.cast("decimal(30,6)")
    den_d = den.cast("decimal(30,6)")
    value = F.round(F.try_divide(num_d * F.lit(100), F.when(den_d != 0, den_d)), places).cast(decimal_type)
    if default is None:
        return value
    return F.when(den.isNull() | (den == 0), F.lit(default).cast(decimal_type)).otherwise(value)


def nz(col: Column) -> Column:
    """NULL as 0."""
    return F.coalesce(col, F.lit(0))


def zero_sum(col: Column, decimal_type: str) -> Column:
    """sum that is 0, not NULL, when no value is present."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(decimal_type)
