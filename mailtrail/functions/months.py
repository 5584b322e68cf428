"""Cutting date ranges at month boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.timestamps import parse_month_or_day


def resolve_range(from_text, to_text) -> tuple[Column, Column]:
    """Parse export bounds: ``YYYY-MM`` or ``YYYY-MM-DD``; a missing end is the
    first day of the month after the start's month.  Malformed bounds are NULL."""
    start = parse_month_or_day(from_text)
    to_text = F.col(to_text) if isinstance(to_text, str) else to_text
    end = F.when(to_text.isNull(), F.add_months(F.trunc(start, "MM"), 1)).otherwise(
        parse_month_or_day(to_text))
    return start, end


def explode_month_slices(df: DataFrame, start: str, end: str,
                         slice_start: str = "slice_start",
                         slice_end: str = "slice_end") -> DataFrame:
    """One row per non-empty month slice of ``[start, end)``; rows whose range
    is empty, backward or NULL yield nothing.  Slices tile the range exactly."""
    s, e = F.col(start), F.col(end)
    months = F.sequence(F.trunc(s, "MM"), F.trunc(F.date_sub(e, 1), "MM"),
                        F.expr("INTERVAL 1 MONTH"))
    return (df.filter(s.isNotNull() & e.isNotNull() & (s < e))
            .withColumn("_month", F.explode(months))
            .withColumn(slice_start, F.greatest(F.col("_month"), s))
            .withColumn(slice_end, F.least(F.add_months(F.col("_month"), 1), e))
            .drop("_month"))
