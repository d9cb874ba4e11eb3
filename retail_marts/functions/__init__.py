"""Column-level building blocks. Each function returns a ``Column`` built from
Spark's own expressions, so it stays inside whole-stage code generation."""

from retail_marts.functions.columns import (
    conditional_count_distinct,
    conditional_sum,
    date_bucket,
    line_revenue,
    non_blank_flag,
    not_in_flag,
    open_flag,
    safe_ratio,
    status_flag,
    surrogate_key,
    time_grain,
)
from retail_marts.functions.timestamps import classify_time_text, normalize_timestamp

__all__ = [
    "classify_time_text",
    "conditional_count_distinct",
    "conditional_sum",
    "date_bucket",
    "line_revenue",
    "non_blank_flag",
    "normalize_timestamp",
    "not_in_flag",
    "open_flag",
    "safe_ratio",
    "status_flag",
    "surrogate_key",
    "time_grain",
]
