"""The three time-window rules: half-open, closed, and closed on any of several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.literals import ts_lit

MODES = ("half_open", "closed", "any_closed")


def window_condition(cols: Sequence[str], start, end, mode: str):
    """Predicate for a window rule, or None when a bound is missing (no filter).

    ``half_open``: ``start <= c < end`` on the first column; ``closed``:
    ``start <= c <= end`` on the first column; ``any_closed``: closed on any
    of the columns.  NULL never matches.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if start is None or end is None:
        return None
    s, e = ts_lit(start), ts_lit(end)
    if mode == "half_open":
        return (F.col(cols[0]) >= s) & (F.col(cols[0]) < e)
    if mode == "closed":
        return F.col(cols[0]).between(s, e)
    cond = None
    for c in cols:
        one = F.col(c).between(s, e)
        cond = one if cond is None else cond | one
    return F.coalesce(cond, F.lit(False))


def filter_window(df: DataFrame, cols: Sequence[str] | str, start, end,
                  mode: str = "half_open") -> DataFrame:
    """Rows inside the window by the chosen rule; all rows if a bound is missing."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cond = window_condition(cols, start, end, mode)
    return df if cond is None else df.filter(cond)


def _month_number(value) -> int | None:
    import datetime as dt
    if value is None:
        return None
    if isinstance(value, dt.date):
        return value.year * 100 + value.month
    text = str(value).strip()
    return int(text[:4]) * 100 + int(text[5:7])


def prune_months(df: DataFrame, start, end) -> DataFrame:
    """Add a ``year, month`` predicate covering ``[start, end]`` when the frame
    carries those columns.

    On a table partitioned by ``year, month`` this becomes a partition filter,
    which Catalyst does not derive from a predicate on the event time itself;
    on other frames it is a cheap row filter that never drops a row of the
    window.
    """
    if start is None or end is None or not {"year", "month"} <= set(df.columns):
        return df
    lo, hi = _month_number(start), _month_number(end)
    if lo is None or hi is None:
        return df
    ym = F.col("year") * 100 + F.col("month")
    return df.filter((ym >= lo) & (ym <= hi))
