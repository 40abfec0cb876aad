"""Null-safe column expressions.

All of these stay inside the JVM (no Python evaluation), so they take part in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; NULL stays NULL."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def norm_symbol(c="symbol") -> Column:
    """Symbols as instruments list them: trimmed and upper-cased."""
    return F.upper(F.trim(col_(c)))


def symbol_root(c="symbol") -> Column:
    """The root of a ``ROOT-Cnnnnnn`` symbol."""
    return F.substring_index(col_(c), "-", 1)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never raises)."""
    return F.try_divide(col_(a), col_(b))


def clip01(c, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def logistic(c) -> Column:
    return 1.0 / (1.0 + F.exp(-col_(c)))


def logistic_prime(c) -> Column:
    s = logistic(c)
    return s * (1.0 - s)


def sech2(c) -> Column:
    t = F.tanh(col_(c))
    return 1.0 - t * t


def week_end(c) -> Column:
    """The Monday on or after a date (a week that ends on Monday)."""
    return F.next_day(F.date_sub(col_(c), 1), "Mon")


def month_day(c) -> Column:
    """month * 100 + day, for comparing calendar ranges across years."""
    return F.month(col_(c)) * 100 + F.dayofmonth(col_(c))


def in_md_range(md: Column, start_md: Column, end_md: Column) -> Column:
    """Whether a month-day lies in [start, end], wrapping the year end."""
    return F.when(start_md <= end_md, (md >= start_md) & (md <= end_md)).otherwise(
        (md >= start_md) | (md <= end_md))


def check_new_names(df: DataFrame, names) -> None:
    """Spark names are case-insensitive: refuse a generated name that would
    silently replace an existing column of different case."""
    existing = {c.lower(): c for c in df.columns}
    for n in names:
        hit = existing.get(n.lower())
        if hit is not None and hit != n:
            raise ValueError(f"column {n!r} collides with existing column {hit!r}")
