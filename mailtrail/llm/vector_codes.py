"""Compression of vectors into short codes by equal-average search.

A vector is cut into equal parts.  Each part position has a codebook, and a part
is stored as the number of its nearest entry, one byte.

The search sorts a codebook's entries by the sum of their components.  Two
parts whose sums differ by ``g`` are at least ``g * g / components`` apart,
squared.  So the search starts at a part's own sum, expands outward to both
sides, and stops where that least distance strictly exceeds the best one
found.  Parts are handled in groups with similar sums, which share the entries.

Codebooks start from vectors of the table and improve in rounds: every part
goes to its nearest entry, and every entry that has parts becomes their mean,
rounded down.  Components are quantised to whole numbers and distances are
exact; ties go to the lower number.  Each round reads the table once and
shuffles at most one row of sums per task and entry.

Vectors that are null, hold null or non-finite components, or have another
length than the codebooks get no code.  Rows may share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from mailtrail.llm.whole_vectors import finite, matrix, quantised, squared_distances

GROUP = 256  # parts that are searched together
STEP = 16  # entries by which a search expands

CODE = "struct<code:binary,error:bigint>"


class Codebook:
    """The entries of one part position, sorted by the sum of their components."""

    def __init__(self, entries: np.ndarray) -> None:
        sums = entries.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.number], sums[self.number]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, and the squared distance."""
        sums, size = parts.sum(axis=1), len(self.number)
        best = np.empty((2, len(parts)), np.int64)
        order = np.argsort(sums, kind="stable")
        for at in range(0, len(order), GROUP):
            rows = order[at : at + GROUP]
            best[:, rows] = self._search(parts[rows], sums[rows], size)
        return best[0], best[1]

    def _search(self, parts: np.ndarray, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        middle = int(np.searchsorted(self.sums, sums[len(sums) // 2]))
        low = max(0, min(middle, size) - STEP // 2)
        high = min(size, low + STEP)
        number, distance = self._compare(parts, low, high)
        while True:
            reach = parts.shape[1] * distance
            below = low > 0 and (np.maximum(0, sums - self.sums[low - 1]) ** 2 <= reach).any()
            above = high < size and (np.maximum(0, self.sums[high] - sums) ** 2 <= reach).any()
            if not below and not above:
                return number, distance
            for wanted, a, b in ((below, max(0, low - STEP), low), (above, high, min(size, high + STEP))):
                if wanted:
                    other, far = self._compare(parts, a, b)
                    better = (far < distance) | (far == distance) & (other < number)
                    number, distance = np.where(better, other, number), np.where(better, far, distance)
                    low, high = min(low, a), max(high, b)

    def _compare(self, parts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of some entries, ties to the lower number."""
        far = squared_distances(parts, self.entries[low:high])
        distance = far.min(axis=1)
        return np.where(far == distance[:, None], self.number[low:high], len(self.number)).min(axis=1), distance


def _cut(vectors: np.ndarray, books: np.ndarray) -> Iterator[np.ndarray]:
    return iter(np.split(vectors, len(books), axis=1))


def fit_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as [part, entry, component], learned from all vectors of the most common length.

    They start as the parts of the ``entries`` vectors with the smallest ids, or of all vectors if there are fewer.
    """
    if entries > 256:
        raise ValueError("a code holds one byte for each part, so at most 256 entries")
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(finite(F.col("vector")))
    dims = usable.agg(F.mode(F.size("vector"), True)).first()[0] or parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == dims)
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = quantised(np.array([r.vector for r in first], float).reshape(len(first), dims), scale)
    books = np.stack(np.split(start, parts, axis=1))
    width = dims // parts
    for _ in range(rounds if len(first) else 0):

        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            searches = list(map(Codebook, books))
            total = np.zeros((*books.shape[:2], width + 1), np.int64)  # components, then the number of parts
            for batch in batches:
                vectors = quantised(matrix(batch.column(0), dims), scale)
                for part, x in enumerate(_cut(vectors, books)):
                    np.add.at(total[part], searches[part].nearest(x)[0], np.hstack([x, np.ones((len(x), 1), np.int64)]))
            part, entry = np.nonzero(total[:, :, -1])
            found = total[part, entry]
            yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *map(pa.array, found.T)],
                                  ["part", "entry", *(f"s{i}" for i in range(width)), "n"])

        columns = [*(f"s{i}" for i in range(width)), "n"]
        found = usable.select("vector").mapInArrow(sums, "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
        books = books.copy()
        for part, entry, *total, n in found.groupBy("part", "entry").agg(*map(F.sum, columns)).collect():
            books[part, entry] = np.array(total, np.int64) // n
    return books


def encoded(vector: Column, books: np.ndarray, scale: int = 1024) -> Column:
    """The code of each vector, one byte a part, and its ``error``: the squared distance to what the code stands for."""
    dims = books.shape[0] * books.shape[2]
    searches: list[Codebook] = []

    @F.arrow_udf(CODE)
    def encode(vectors: pa.Array) -> pa.Array:
        if not searches:
            searches.extend(map(Codebook, books))
        usable = vectors.is_valid().to_numpy(zero_copy_only=False)
        x = quantised(matrix(vectors.drop_null(), dims), scale)
        codes, error = np.zeros((len(x), len(books)), np.uint8), np.zeros(len(x), np.int64)
        for part, piece in enumerate(_cut(x, books)):
            codes[:, part], far = searches[part].nearest(piece)
            error += far
        place = pa.array(np.cumsum(usable) - 1, mask=~usable)
        found = pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["code", "error"])
        return found.take(place)

    vector = vector.cast("array<double>")
    return encode(F.when(finite(vector) & (F.size(vector) == dims) & F.lit(books.shape[1] > 0), vector))


def decoded(code: Column, books: np.ndarray, scale: int = 1024) -> Column:
    """The vector that a code stands for: of each component's range, the middle."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        out = [None if c is None else ((np.concatenate([book[i] for book, i in zip(books, c)]) + 0.5) / scale) for c in codes.to_pylist()]
        return pa.array(out, pa.list_(pa.float64()))

    return decode(code)
