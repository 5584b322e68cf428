"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def labelled_sample(rows: DataFrame, label_col: str, key_cols: Sequence[str], per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hash of their keys; rows with equal keys and label count once.

    Counts the labels first, so a rare label keeps all its rows and a common
    one can't crowd the sample.  The same keys are chosen on every run.
    """
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    draw = F.pmod(F.xxhash64(*key_cols), F.lit(1_000_003)) / 1_000_003.0
    chosen = [(F.col(label_col) == r[0]) & (draw < per_label / r[1]) for r in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False))).dropDuplicates([*key_cols, label_col])


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``rows``."""
    while name.lower() in map(str.lower, rows.columns):
        name = f"_{name}"
    return name
