"""Column expressions shared by the operators: category keys, dates, measures."""

from weekcast.functions.categories import (
    DEFAULT_RELABEL_RULES,
    category_key,
    relabel_category,
    relabel_rule,
)
from weekcast.functions.dates import is_monday, monday_of
from weekcast.functions.measures import finite_log_rate, log1p_positive, safe_ratio

__all__ = [
    "DEFAULT_RELABEL_RULES",
    "category_key",
    "relabel_category",
    "relabel_rule",
    "is_monday",
    "monday_of",
    "finite_log_rate",
    "log1p_positive",
    "safe_ratio",
]
