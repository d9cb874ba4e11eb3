"""Scalar and aggregate Column helpers shared by the pipelines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key, so that (NULL, 'x') and
# ('', 'x') hash differently.
SURROGATE_NULL_TOKEN = "_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str, null_token: str = SURROGATE_NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; a NULL part becomes ``null_token``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def line_revenue(price: Column | str, qty: Column | str) -> Column:
    """``price * qty`` as double; NULL when either side is NULL."""
    return (_col(price).cast("double") * _col(qty).cast("double")).cast("double")


def status_flag(col: Column | str, value: str) -> Column:
    """True when the lower-cased text equals ``value`` exactly (no trimming); NULL gives false."""
    return F.lower(_col(col)).eqNullSafe(F.lit(value))


def non_blank_flag(col: Column | str) -> Column:
    """True when the text is not NULL and not empty after trimming spaces (U+0020 only)."""
    c = _col(col)
    return F.coalesce(c.isNotNull() & (F.trim(c) != F.lit("")), F.lit(False))


def not_in_flag(col: Column | str, values: Iterable[str]) -> Column:
    """False when the lower-cased text is one of ``values``; true otherwise, NULL included."""
    return F.when(F.lower(_col(col)).isin(list(values)), F.lit(False)).otherwise(F.lit(True))


def open_flag(col: Column | str, closed_values: Iterable[str]) -> Column:
    """Open unless the lower-cased status is one of ``closed_values`` (untrimmed);
    NULL and unknown statuses count as open."""
    return not_in_flag(col, closed_values)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def date_bucket(col: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return _col(col).cast("date")


def time_grain(col: Column | str, grain: str) -> Column:
    """Date bucket of a timestamp: ``day``, ``week`` (starting Monday) or ``month``."""
    day = date_bucket(col)
    if grain == "day":
        return day
    if grain in ("week", "month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown time grain {grain!r}")


def conditional_sum(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; other rows add 0."""
    return F.sum(F.when(cond, _col(value)).otherwise(F.lit(0)))


def conditional_count_distinct(cond: Column, key: Column | str) -> Column:
    """Distinct non-NULL ``key`` values among rows meeting ``cond``."""
    return F.count_distinct(F.when(cond, _col(key)))
