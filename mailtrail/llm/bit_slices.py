"""Exact top-k search with a bit-sliced index.

Vector components are quantised to whole numbers.  Bit ``b`` of component ``d``
of all rows of a shard forms one bitmap, a slice.  A query adds the slices,
weighted by the bits of its own components, with bitmap adders; that gives the
slices of all rows' scores at once.  Going from the most significant slice
downward, rows that have the bit stay ahead as long as they are fewer than
``k``; rows still level at the end share the boundary score, and the smallest
ids among them fill the places left.

Scores are exact integers, and one that doesn't fit 64 bits is an error; null vectors and those with null or non-finite
components take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mailtrail.llm.shards import top_matches, usable_vectors


@dataclass
class BitSlices:
    """The slices of a shard, rows in the order of their ids."""

    ids: np.ndarray
    values: np.ndarray  # whole numbers, a row each
    slices: np.ndarray  # [component, bit, 64 rows a word]
    rows: np.ndarray  # bitmap of the rows that exist

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> BitSlices:
        words = -(-len(ids) // 64)

        def bitmap(flags: np.ndarray) -> np.ndarray:
            full = np.zeros((*flags.shape[:-1], 64 * words), bool)
            full[..., : len(ids)] = flags
            return np.packbits(full, axis=-1, bitorder="little").view(np.uint64)

        above = (values - values.min(axis=0)).T
        bits = max(1, int(above.max()).bit_length())
        return cls(ids, values, np.stack([bitmap((above >> b & 1).astype(bool)) for b in range(bits)], axis=1), bitmap(np.ones(len(ids), bool)))

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the weighted sums, least significant first, up to a constant that is the same for all rows.

        For a negative weight the complement is added, which turns the order round.
        """
        size, bits = np.abs(weights), self.slices.shape[1]
        waiting: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max(initial=0)).bit_length()):
            here = (size >> shift & 1).astype(bool)
            for part, flip in ((here & (weights > 0), False), (here & (weights < 0), True)):
                if part.any():
                    for b in range(bits):
                        found = self.slices[part, b]
                        waiting.setdefault(shift + b, []).append(~found & self.rows if flip else found)
        out, level = [], 0
        while waiting:
            addends = waiting.pop(level, [])
            rows = np.concatenate(addends) if addends else np.zeros((1, len(self.rows)), np.uint64)
            while len(rows) > 1:
                third = max(1, len(rows) // 3)
                a, b = rows[:third], rows[third : 2 * third]
                c = rows[2 * third : 3 * third] if len(rows) > 2 else np.zeros_like(a)
                either = a ^ b
                waiting.setdefault(level + 1, []).append(a & b | either & c)
                rows = np.concatenate([either ^ c, rows[3 * third :]])
            out.append(rows[0])
            level += 1
        return out

    def top(self, weights: np.ndarray, k: int, without: int) -> np.ndarray:
        """Places of the ``k`` rows with the highest scores, ties to the first; rows with id ``without`` are left out."""
        level = self.rows.copy()
        for own in range(*np.searchsorted(self.ids, [without, without + 1]).tolist()):
            level[own // 64] &= ~np.uint64(1 << own % 64)
        ahead = np.zeros_like(level)
        for one in reversed(self.scores(weights)):
            with_bit = level & one
            n = int(np.bitwise_count(ahead | with_bit).sum())
            if n > k:
                level = with_bit
            else:
                ahead |= with_bit
                level &= ~one
                if n == k:
                    return _places(ahead)
        ahead_rows = _places(ahead)
        return np.concatenate([ahead_rows, _places(level)[: k - len(ahead_rows)]])


def _places(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x); an error if a component leaves 62 bits, as differences of two must fit 64."""
    whole = np.floor(scale * vectors)
    if (np.abs(whole) >= 1 << 62).any():
        raise OverflowError(f"a vector component times {scale} is beyond 2**62")
    return whole.astype(np.int64)


def exact_products(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; an error if one doesn't fit 64 bits."""
    if (np.abs(values.astype(float)) @ np.abs(weights.astype(float)) < 1 << 62).all():
        return values @ weights
    return np.array((values.astype(object) @ weights.astype(object)).tolist(), np.int64)


def highest_products(rows: DataFrame, every: int = 50, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                     vector_col: str = "embedding", shard_rows: int = 16384) -> DataFrame:
    """The ``k`` highest inner products of quantised vectors for each row whose id is divisible by ``every``: query_id, rank, vec_id, score."""

    def search(index: BitSlices, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        out: list[tuple] = [(np.zeros(0, np.int64),) * 3]
        for query, weights in zip(ids.tolist(), quantised(vectors, scale)):
            best = index.top(weights, k, query)
            out.append((np.full(len(best), query), index.ids[best], exact_products(index.values[best], weights)))
        return tuple(map(np.concatenate, zip(*out)))

    return top_matches(usable_vectors(rows, id_col, vector_col), every, k, shard_rows, "long",
                       lambda ids, vectors: BitSlices.build(ids, quantised(vectors, scale)), search)
