"""Searches over shards of a table, each shard in one task and in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (array<double>) of rows whose vector has components, all of them finite."""
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), x.alias("vector")).where("id is not null and size(vector) > 0").where(~bad_or_false(bad))


def bad_or_false(condition):
    """Null counts as no."""
    return F.coalesce(condition, F.lit(False))


def distinct_rows(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their ids; those equal in id and vector count once."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if (ids[1:] == ids[:-1]).any():
        same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        first = np.unique(np.stack([ids, same]), axis=1, return_index=True)[1]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def _lookup(values: dict[int, int], key: Column) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[key]


def top_matches(rows: DataFrame, every: int, k: int, shard_rows: int, score_type: str,
                build: Callable[[np.ndarray, np.ndarray], Any],
                search: Callable[[Any, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The ``k`` best matches of each row whose id is divisible by ``every``, among all rows with other ids.

    Rows are dealt evenly to shards of about ``shard_rows`` by a hash of their
    id, and every shard gets all queries.  A task first reads its shard's rows
    and builds an index, then answers the queries as they stream in.  Only the
    best ``k`` of each shard and query are shuffled again.

    Vectors meet those of their own length, which have shards of their own.  Rows
    equal in id and vector count once.  Rows with equal ids but different vectors
    all take part, as queries too; the matches of such queries are told apart by
    ``version``, numbers from 1 in the order of the vectors.  ``search`` returns
    arrays of query ids, row ids and scores.
    """
    sizes = dict(sorted(map(tuple, rows.groupBy(F.size("vector")).count().collect()))) or {0: 0}  # one row per length
    shards = {dims: max(1, round(n / shard_rows)) for dims, n in sizes.items()}
    first = dict(zip(shards, np.cumsum([0, *shards.values()]).tolist()))
    start, count = _lookup(first, F.size("vector")), _lookup(shards, F.size("vector"))
    version = F.row_number().over(Window.partitionBy("id").orderBy("vector")).alias("version")
    data = rows.select((start + F.pmod(F.xxhash64("id"), count)).cast("int").alias("shard"), F.lit(0).alias("version"), "id", "vector")
    queries = rows.where(F.col("id") % every == 0).distinct().select("id", "vector", version).select(
        F.explode(F.sequence(start, start + count - 1)).alias("shard"), "version", "id", "vector")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, index, shard = [], None, None
        for batch in batches:
            for (at, asks), part in batch.groupby(["shard", "version"], sort=True):
                if at != shard:
                    parts, index, shard = [], None, at
                if not asks:
                    parts.append((part["id"].to_numpy(), np.stack(part["vector"].to_numpy())))
                    continue
                if index is None and parts:
                    parts, index = [], build(*distinct_rows(*map(np.concatenate, zip(*parts))))
                if index is not None:
                    found = search(index, part["id"].to_numpy(), np.stack(part["vector"].to_numpy()))
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))).assign(version=asks)

    found = data.union(queries).repartitionById(sum(shards.values()), F.col("shard")).sortWithinPartitions("shard", "version", "id").mapInPandas(
        run, f"query_id long, vec_id long, score {score_type}, version int")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "version")
