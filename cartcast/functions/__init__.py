"""Column expressions shared by all operators."""

from cartcast.functions.columns import (
    BEHAVIORS,
    BUY,
    CART,
    CLICK,
    COLLECT,
    DEFAULT_CUTOFF,
    NEVER_AGE,
    TRAIN_CUTOFF,
    age_from,
    behavior_name,
    calendar_week_day,
    count_when,
    cutoff_hour,
    hour_index,
    hour_of,
    prefix,
    safe_div,
    ts_from,
)

__all__ = [
    "BEHAVIORS",
    "BUY",
    "CART",
    "CLICK",
    "COLLECT",
    "DEFAULT_CUTOFF",
    "NEVER_AGE",
    "TRAIN_CUTOFF",
    "age_from",
    "behavior_name",
    "calendar_week_day",
    "count_when",
    "cutoff_hour",
    "hour_index",
    "hour_of",
    "prefix",
    "safe_div",
    "ts_from",
]
