"""Column helpers: hour arithmetic, safe division, location prefixes.

Event hours arrive as zone-less ``yyyy-MM-dd HH`` strings. Ages are computed from an
integer hour number derived from the string itself, so they do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour codes of the log and the names used in feature columns.
CLICK, COLLECT, CART, BUY = 1, 2, 3, 4
BEHAVIORS = {CLICK: "click", COLLECT: "collect", CART: "cart", BUY: "buy"}

# Cutoffs of the month-long log: features are computed strictly before the cutoff,
# labels are the buys of the following hours.
DEFAULT_CUTOFF = "2014-12-18 00"
TRAIN_CUTOFF = "2014-12-17 00"

# Age reported when a behaviour never occurred (30 days in hours).
NEVER_AGE = 720

_EPOCH = _dt.datetime(1970, 1, 1)


def behavior_name(code: int) -> str:
    return BEHAVIORS[code]


def cutoff_hour(cutoff: str) -> int:
    """Hour number (hours since 1970-01-01 00) of a ``yyyy-MM-dd HH`` cutoff."""
    moment = _dt.datetime.strptime(cutoff, "%Y-%m-%d %H")
    return int((moment - _EPOCH).total_seconds()) // 3600


def hour_index(time_col: str | Column = "time") -> Column:
    """Hour number of a ``yyyy-MM-dd HH`` string, independent of the session zone."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    day = F.unix_date(F.to_date(F.substring(c, 1, 10)))
    return (day.cast("long") * F.lit(24) + F.substring(c, 12, 2).cast("long")).cast("long")


def age_from(cutoff: str, time_col: str | Column = "time") -> Column:
    """Whole hours from the event hour to the cutoff; positive for history rows."""
    return (F.lit(cutoff_hour(cutoff)).cast("long") - hour_index(time_col)).alias("age_h")


def ts_from(time_col: str | Column = "time") -> Column:
    """The event hour as a timestamp (read in the session zone, UTC by convention)."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.to_timestamp(c, "yyyy-MM-dd HH")


def hour_of(time_col: str | Column = "time") -> Column:
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.substring(c, 12, 2).cast("int")


def calendar_week_day(time_col: str | Column = "time") -> Column:
    """Weekday with Sunday = 0 to Saturday = 6."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return (F.dayofweek(F.to_date(F.substring(c, 1, 10))) - 1).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, or 0 when den is 0 (ANSI-safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def count_when(cond: Column) -> Column:
    """Number of rows satisfying ``cond`` as a long (0 when none)."""
    return F.count(F.when(cond, F.lit(1))).cast("long")


def prefix(code: str | Column, k: int) -> Column:
    """First k characters of an opaque location code (the whole code if shorter)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 1, k)
