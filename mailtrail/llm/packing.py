"""Packing of documents into training sequences by the sum-of-squares rule.

Each document, closed by an end token, goes where the sum of squared counts of
open sequences per free length becomes smallest.  That keeps free lengths
varied, so later documents find sequences that they fill exactly.  Documents
longer than a sequence are cut; only their first piece may be shorter than a
sequence.

Tokens are counted where the text is.  Only one short row per piece is
shuffled: the pieces are dealt evenly into groups of about ``group_rows``, and
each group is packed alone, longest pieces first.  The few sequences that stay
open at a group's end are the only cost of working in groups.

Null texts count as empty: the document is its end token.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.bpe import token_ids, vocabulary_text
from mailtrail.llm.samples import free_name
from mailtrail.session import new_work_dir

GROUP_ROWS = 60_000


#: The usual split pattern, written so that it never goes back over a long run.
FAST_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@dataclass(eq=False)
class Vocabulary:
    """Token ids, read once by the driver, so that workers don't parse the vocabulary file."""

    ranks: dict[bytes, int]
    special: dict[str, int]


@lru_cache(maxsize=1)
def _encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=FAST_SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                 end_id: int = 0, keep_ids: bool = False, vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece of a document: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(*token_ids(vocabulary_text(vocabulary_path))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for doc, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for k, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    part = ids[start if k else 0 : end]
                    for column, value in zip(rows, (doc, k, start, len(part), zlib.crc32(part), part if keep_ids else None)):
                        column.append(value)
            yield pa.record_batch([batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()),
                                   *(pa.array(c, pa.int64()) for c in rows[2:5]), *([pa.array(rows[5], pa.list_(pa.int32()))] * keep_ids)],
                                  ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, in the order given."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free length; full ones don't count
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        left = counts[: capacity + 1 - size]  # after the placement
        change = np.where(counts[size:] > 0, left - counts[size:] + 1, capacity * len(lengths))
        change[0] -= counts[0] if counts[size] else 0
        gap = size + int(change.argmin())
        if not counts[gap] or (gap < capacity and size < capacity and change[gap - size] > counts[capacity - size]):
            gap, number = capacity, used
            used += 1
        else:
            number = open_bins[gap].pop()
            counts[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if rest := gap - size:
            open_bins[rest].append(number)
            counts[rest] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read twice, so pass a written table.
    """
    groups = max(1, round(pieces.count() / group_rows))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else None
        if rows is None or rows.empty:
            return
        order = np.argsort(-rows["length"].to_numpy(), kind="stable")
        bins, offsets = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        bins[order], offsets[order] = place(rows["length"].to_numpy()[order], capacity)
        yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 40) + bins, offset=offsets)

    return pieces.repartition(groups).mapInPandas(run, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, keep_ids: bool = False, **options) -> DataFrame:
    """Pieces of all documents with their place, and their token ``ids`` if asked for; ``options`` go to :func:`token_pieces`.

    The pieces are written to the shared folder first, so texts are encoded once.
    Only their short rows are packed.  The places are written too and meet the
    ids by a key of the piece's own, as documents' ids may be null or repeated.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    pieces = token_pieces(docs, capacity=capacity, keep_ids=keep_ids, **options)
    if not keep_ids:
        pieces.write.parquet(folder)
        return pack(spark.read.parquet(folder), capacity)
    key = free_name(pieces, "key")
    pieces.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    written = spark.read.parquet(f"{folder}/pieces")
    pack(written.drop("ids"), capacity).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places").join(written.select(key, "ids"), key).drop(key)
