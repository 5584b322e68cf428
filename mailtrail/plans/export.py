"""Export of the response report as month-sliced, headed text files.

A requested range is cut at month boundaries; every response is placed in the
slice holding its action time in one pass (no loop over slices), written as
one folder per slice, and the run ledger is stamped as exported.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail import schemas
from mailtrail.functions.formatting import pipe_line
from mailtrail.functions.literals import date_lit
from mailtrail.operators.ledger import mark_exported, next_export_window
from mailtrail.operators.report import REPORT_HEADER, report_actions, responses_for
from mailtrail.session import computed_once
from mailtrail.sources.sinks import write_response_files, write_snapshot

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")
_DAY = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def parse_bound(text: str | None) -> dt.date | None:
    """``YYYY-MM`` (first day) or ``YYYY-MM-DD``; anything else is an error."""
    if text is None:
        return None
    m = _MONTH.match(text)
    try:
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), 1)
        m = _DAY.match(text)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        pass
    raise ValueError(f"malformed date bound: {text!r}")


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def resolve_export_range(from_text: str, to_text: str | None) -> tuple[dt.date, dt.date]:
    """The half-open export range; a missing end is the first day of the next month."""
    start = parse_bound(from_text)
    end = parse_bound(to_text) if to_text is not None else _next_month(start)
    if end < start:
        raise ValueError(f"range ends before it starts: {from_text} .. {to_text}")
    return start, end


def month_slices(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Non-empty month slices tiling ``[start, end)``."""
    out, cur = [], start
    while cur < end:
        nxt = min(_next_month(cur), end)
        out.append((cur, nxt))
        cur = nxt
    return out


def sliced_report(facts: DataFrame, deliveries: DataFrame, contacts: DataFrame,
                  start: dt.date, end: dt.date, clock: str = "24h") -> DataFrame:
    """Response rows of ``[start, end)`` with ``slice_start``, the first day of
    the month slice holding each action."""
    actions = report_actions(facts, deliveries, start, end)
    slice_start = F.greatest(F.trunc(F.to_date("action_at"), "MM"), date_lit(start))
    return responses_for(actions.withColumn("slice_start", slice_start), contacts, clock)


def export_response_report(facts: DataFrame, deliveries: DataFrame, contacts: DataFrame,
                           runs: DataFrame | None, from_text: str | None, to_text: str | None,
                           files_path: str, ledger_path: str | None = None, as_of=None,
                           clock: str = "24h", single_file: bool = False) -> DataFrame:
    """Write one headed ``|``-separated file per month slice of the range and
    return the exported rows with their ``slice_start``.

    Without dates the oldest window the ledger has ready is exported.  A
    malformed bound, a backward range or nothing ready raises before anything
    is written.  When a ledger is given, its rows whose window lies inside the
    range are stamped export-started in a new ledger snapshot before the files
    are written, and export-finished in another one after.
    """
    if from_text is None:
        window = next_export_window(runs) if runs is not None else None
        if window is None:
            raise ValueError("no window is ready for export")
        start, end = window
    else:
        start, end = resolve_export_range(from_text, to_text)
    slices = month_slices(start, end)
    spark = facts.sparkSession
    stamp = runs is not None and ledger_path is not None
    if stamp:
        inside = (runs.filter((F.col("window_from") >= date_lit(start))
                              & (F.col("window_to") <= date_lit(end)))
                  .select("window_from", "window_to").distinct())
        write_snapshot(mark_exported(runs, inside, "started", as_of), ledger_path + "/started")
    rows = computed_once(sliced_report(facts, deliveries, contacts, start, end, clock))
    if slices:
        slice_df = spark.createDataFrame([(s,) for s, _ in slices], "slice_start date")
        lines = rows.select("slice_start", pipe_line(schemas.REPORT_COLUMNS).alias("line"))
        write_response_files(lines, slice_df, files_path, REPORT_HEADER, single_file)
    if stamp:
        started = spark.read.schema(runs.schema).parquet(ledger_path + "/started")
        finished = mark_exported(started, inside, "finished", as_of)
        write_snapshot(finished, ledger_path + "/finished")
    return rows

