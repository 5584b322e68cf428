"""Text rendering of report fields and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_ts(c, clock: str = "24h") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a local timestamp, '' for NULL.

    The text comes from the timestamp's own fields, never through a time zone.
    With ``clock='12h'`` the hour is written 01 to 12 without an AM/PM marker,
    the way older report files show it.
    """
    if clock not in ("24h", "12h"):
        raise ValueError(f"clock must be '24h' or '12h', not {clock!r}")
    text = F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)
    if clock == "12h":
        hour = F.substring(text, 12, 2).cast("int")
        hour12 = F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0")
        text = F.concat(F.substring(text, 1, 11), hour12, F.substring(text, 14, 6))
    return F.coalesce(text, F.lit(""))


def text_or_empty(c) -> Column:
    """The value as text, '' for NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def quote_if_needed(c) -> Column:
    """Wrap a field holding '|' or '"' in double quotes, doubling inner quotes."""
    c = _col(c)
    needs = c.contains("|") | c.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(c)


def pipe_line(cols) -> Column:
    """Join fields with '|' after quoting the ones that would shift columns."""
    return F.concat_ws("|", *[quote_if_needed(F.coalesce(_col(c), F.lit(""))) for c in cols])
