"""Time arithmetic on local timestamps that never goes through the session time zone.

Subtracting two ``timestamp_ntz`` values gives a day-time interval computed on
the wall clock; the helpers below build on that, so daylight-saving gaps of
whatever zone the session uses cannot shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (local timestamps), as a bigint."""
    iv = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    secs = (F.extract(F.lit("DAY"), iv) * 86400 + F.extract(F.lit("HOUR"), iv) * 3600
            + F.extract(F.lit("MINUTE"), iv) * 60 + F.extract(F.lit("SECOND"), iv))
    return F.floor(secs).cast("bigint")


def wall_clock_instant(c) -> Column:
    """A ``timestamp`` whose UTC reading equals the local wall time ``c``.

    Watermarks and event-time windows need ``timestamp``; deriving it this way
    keeps day windows aligned with local days whatever the session zone.
    """
    return F.timestamp_seconds(seconds_between(F.lit(_EPOCH), c))
