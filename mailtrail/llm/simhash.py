"""Near-duplicate documents by SimHash and anchor points.

A document's fingerprint holds, for each of 64 bits, whether most of its word
shingles have that bit set in their hash.  Two fingerprints link when at most
``distance`` bits differ.

Links are found at anchor points.  Of the bits that differ between two linked
fingerprints, at most half lie in one of the two 32-bit halves, so the search
looks at each half with half the distance.  The anchors of a half are the words
of a covering code: 23 bits by the binary Golay code (every word lies within
3 bits of exactly one code word), 7 by the Hamming code (within 1 bit), 2 as
they are.  A fingerprint goes to each anchor that is nearest to itself or to a
word within the half's distance of it, so two linked fingerprints always meet.

Copies are merged before the search: only distinct fingerprints take part, and
an anchor returns a chain of links that joins what belongs together rather than
all pairs.  Anchors with very many fingerprints are compared through parts of
the other half, of which one must be equal.

A document without words has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from mailtrail.operators.components import components
from mailtrail.session import new_work_dir

#: Anchors with more fingerprints than this are divided further.
CROWDED = 1024


def fingerprint(text: str, words: int) -> int:
    """SimHash of a text: lower-cased A-Z, split at ASCII white space, XXH64 with seed 42 of each shingle."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    ends = ends[-n:]
    counts, total = np.zeros(64, np.int64), 0
    for at in range(0, n, 1 << 14):  # bounded memory for long texts
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at : min(n, at + (1 << 14))].tolist(), ends[at : at + (1 << 14)].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", words: int = 3, name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint (long) of each whole text; null texts count as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_col)))


def _syndromes(bits: int, generator: int) -> np.ndarray:
    """For each bit of a cyclic code's word, its remainder by the generator polynomial."""
    top, out, value = generator.bit_length() - 1, [], 1
    for _ in range(bits):
        out.append(value)
        value <<= 1
        if value >> top:
            value ^= generator
    return np.array(out, np.int64)


class PerfectCode:
    """A perfect cyclic code: each word lies within ``radius`` bits of exactly one code word."""

    def __init__(self, bits: int, generator: int, radius: int) -> None:
        self.bits, self.of_bit = bits, _syndromes(bits, generator)
        self.error = np.zeros(1 << generator.bit_length() - 1, np.int64)
        for n in range(1, radius + 1):
            for places in combinations(range(bits), n):
                self.error[np.bitwise_xor.reduce(self.of_bit[list(places)])] = sum(1 << p for p in places)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        syndrome = np.zeros_like(words)
        for i, s in enumerate(self.of_bit):
            syndrome ^= (words >> i & 1) * s
        return words ^ self.error[syndrome]


GOLAY = PerfectCode(23, 0b101011100011, 3)
HAMMING = PerfectCode(7, 0b1011, 1)


def anchors(half: np.ndarray, distance: int) -> np.ndarray:
    """For each 32-bit word, the anchors of all words within ``distance`` bits of it, a row each, with repeats."""
    flips = [0] + [sum(1 << i for i in c) for n in range(1, distance + 1) for c in combinations(range(32), n)]
    near = half[:, None] ^ np.array(flips, np.int64)[None, :]
    return GOLAY.nearest(near & 0x7FFFFF) | HAMMING.nearest(near >> 23 & 0x7F) << 23 | near >> 30 << 30


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the 64 bits differ; counted on unsigned numbers, as numpy counts the bits of a signed one's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links(prints: np.ndarray, other: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one crowded anchor, through equal parts of the other half."""
    edges = np.linspace(0, 32, distance + 2).astype(int)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = prints >> (other * 32 + a) & (1 << b - a) - 1
        order = np.argsort(part, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            for i in range(0, len(group) - 1):
                near = group[i + 1 :][differing_bits(group[i + 1 :], group[i]) <= distance]
                yield np.full(len(near), group[i]), near


def _forest(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as join the same fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up] if up in parent else up
            x = up
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist()):
        if (ra := root(a)) != (rb := root(b)):
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b))
    return kept


def fingerprint_links(prints: DataFrame, distance: int = 2, crowded_from: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``fingerprint``, long) within ``distance`` bits.

    Anchors with more than ``crowded_from`` fingerprints are divided further, which finds the same links.
    """

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                x = batch["fingerprint"].to_numpy()[at : at + 4096]
                for side in (0, 1):
                    found = np.sort(anchors(x >> 32 * side & 0xFFFFFFFF, distance // 2), axis=1)
                    new = np.concatenate([np.ones((len(x), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
                    yield pd.DataFrame({"anchor": found[new] << 1 | side, "fingerprint": np.repeat(x, new.sum(axis=1))})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"anchor": np.array([], np.int64), "fingerprint": np.array([], np.int64)})
        for batch in batches:  # sorted by anchor; the last anchor may go on in the next batch
            rows = pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1])) if len(rows) else 0
            yield of_anchors(rows.iloc[:cut])
            rest = rows.iloc[cut:]
        yield of_anchors(rest)

    def of_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, x = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy()
        ends = np.searchsorted(anchor, anchor, side="right")
        starts = np.searchsorted(anchor, anchor, side="left")
        found = [(np.array([], np.int64), np.array([], np.int64))]
        crowded = ends - starts > crowded_from
        for start in np.unique(starts[crowded]).tolist():
            found += _links(x[start : ends[start]], 1 - int(anchor[start] & 1), distance)
        at, step = np.flatnonzero(~crowded), 1
        while len(at := at[at + step < ends[at]]):  # all anchors side by side: each row with the one 1, 2, ... places on
            near = differing_bits(x[at], x[at + step]) <= distance
            found.append((x[at[near]], x[at[near] + step]))
            step += 1
        return pd.DataFrame(_forest(*map(np.concatenate, zip(*found))), columns=["a", "b"], dtype="int64")

    spread = prints.select("fingerprint").mapInPandas(to_anchors, "anchor long, fingerprint long")
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """The group of each document: columns ``id_col``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  One row for each input row.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    with_fingerprint(docs.select(id_col, text_col), text_col, words).drop(text_col).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    groups = components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    joined.write.parquet(f"{folder}/groups")
    joined = spark.read.parquet(f"{folder}/groups")
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")
