"""Approximate nearest neighbours by a robust-pruned directed graph.

Each shard of the vectors gets a graph.  It starts with random edges; then a
greedy search for every vector proposes neighbours, and pruning keeps a
neighbour only if no kept one is much closer to it than the vector itself is
(relaxed by ``alpha``), which leaves edges in all directions.  A query runs a
beam search in every shard, and the best finds are scored exactly.

Equal vectors share one node that knows their smallest ids, so a vector that
occurs very often neither crowds the graph nor hides its ties.

Nearness is the cosine in double precision.  Vectors that are null, zero or
hold null or non-finite components take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.shards import bad_or_false, top_matches, usable_vectors

DEGREE, WIDTH = 24, 48  # edges after pruning, and at most
BEAM = 64
BATCH = 512


@dataclass
class Graph:
    points: np.ndarray  # unit vectors, float32
    edges: np.ndarray  # WIDTH per node, -1 where free
    entry: int

    def beam(self, wanted: np.ndarray, width: int = BEAM, at_once: int = 4) -> np.ndarray:
        """For each wanted unit vector, the nodes of its final beam, nearest first; -1 pads."""
        q, n = len(wanted), len(self.points)
        width = min(width, n)
        rows = np.arange(q)[:, None]
        nodes = np.full((q, width), -1, np.int64)
        far = np.full((q, width), np.inf, np.float32)
        nodes[:, 0], far[:, 0] = self.entry, 1 - wanted @ self.points[self.entry]
        opened = np.zeros((q, width), bool)
        seen = np.zeros((q, n), np.int32)
        seen[:, self.entry] = 1
        stamp = 2
        while True:
            waiting = np.where(opened, np.inf, far)
            next_ = np.argsort(waiting, axis=1)[:, :at_once] if width > at_once else np.arange(width)[None, :].repeat(q, 0)
            live = np.isfinite(np.take_along_axis(waiting, next_, 1))
            if not live.any():
                return nodes
            np.put_along_axis(opened, next_, True, 1)
            new = np.where(live[:, :, None], self.edges[np.take_along_axis(nodes, next_, 1)], -1).reshape(q, -1)
            marks = stamp + np.arange(new.shape[1], dtype=np.int32)[None, :]
            stamp += new.shape[1]
            fresh = (new >= 0) & (seen[rows, new] == 0)
            r, c = np.nonzero(fresh)
            seen[r, new[r, c]] = marks[0, c]
            kept = seen[r, new[r, c]] == marks[0, c]  # a node reached from two sides counts once
            r, c = r[kept], c[kept]
            distance = np.full(new.shape, np.inf, np.float32)
            distance[r, c] = 1 - np.einsum("ij,ij->i", self.points[new[r, c]], wanted[r])
            far, nodes = np.hstack([far, distance]), np.hstack([nodes, new])
            opened = np.hstack([opened, np.zeros(new.shape, bool)])
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            far, nodes, opened = (np.take_along_axis(x, order, 1) for x in (far, nodes, opened))
            nodes[~np.isfinite(far)] = -1


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
    """Robust pruning of each row's candidates (-1 pads) to at most ``DEGREE`` neighbours."""
    out = np.full((len(of), WIDTH), -1, np.int64)
    near = 1 - np.einsum("ijk,ik->ij", points[candidates], points[of])
    near[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(near, axis=1)
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    places, rows = points[candidates], np.arange(len(of))
    for k in range(DEGREE):
        best = near.argmin(axis=1)
        live = np.isfinite(near[rows, best])
        if not live.any():
            break
        out[live, k] = candidates[rows, best][live]
        between = 1 - np.einsum("ijk,ik->ij", places, places[rows, best])
        near[(alpha * between <= near) | (candidates == candidates[rows, best][:, None])] = np.inf
    return out


def build_graph(points: np.ndarray, alpha: float = 1.3, passes: int = 2, seed: int = 7) -> Graph:
    """``alpha`` relaxes squared distances."""
    n, rng = len(points), np.random.default_rng(seed)
    if n <= WIDTH:
        return Graph(points, np.tile(np.pad(np.arange(n), (0, WIDTH - n), constant_values=-1), (n, 1)), 0)
    graph = Graph(points, np.full((n, WIDTH), -1, np.int64), int((points @ points.mean(axis=0)).argmax()))
    graph.edges[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    for turn in range(passes):
        for of in np.array_split(rng.permutation(n), -(-n // BATCH)):
            found = np.hstack([graph.beam(points[of], BEAM // 2), graph.edges[of]])
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            graph.edges[of] = pruned(points, of, found, alpha if turn == passes - 1 else 1.0)
            _link_back(graph, of, alpha)
    return graph


def _link_back(graph: Graph, of: np.ndarray, alpha: float) -> None:
    """Adds the edges' reverse; nodes without room are pruned again."""
    to, source = graph.edges[of].ravel(), np.repeat(of, WIDTH)
    to, source = to[to >= 0], source[to >= 0]
    known = (graph.edges[to] == source[:, None]).any(axis=1)
    order = np.argsort(to[~known], kind="stable")
    to, source = to[~known][order], source[~known][order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    used = (graph.edges[to] >= 0).sum(axis=1)
    fits = used + place < WIDTH
    packed = np.sort(graph.edges[to], axis=1)[:, ::-1]  # free places last
    graph.edges[to] = packed
    graph.edges[to[fits], (used + place)[fits]] = source[fits]
    full, first = np.unique(to[~fits], return_index=True)
    for at in range(0, len(full), BATCH):
        nodes = full[at : at + BATCH]
        more = np.full((len(nodes), WIDTH), -1, np.int64)
        rest, who = source[~fits], to[~fits]
        k = np.arange(len(who)) - np.searchsorted(who, who)
        row = np.searchsorted(nodes, who)
        mine = (row < len(nodes)) & (k < WIDTH)
        mine[mine] &= nodes[row[mine]] == who[mine]
        more[row[mine], k[mine]] = rest[mine]
        graph.edges[nodes] = pruned(graph.points, nodes, np.hstack([graph.edges[nodes], more]), alpha)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def nearest(rows: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose id is divisible by ``every``: query_id, rank, vec_id, score."""

    def build(ids: np.ndarray, vectors: np.ndarray) -> tuple:
        distinct, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(node.ravel(), kind="stable")  # ids are sorted, so each node's smallest come first
        node = node.ravel()[order]
        place = np.arange(len(node)) - np.searchsorted(node, node)
        least = np.full((len(distinct), k + 1), -1, np.int64)
        least[node[place <= k], place[place <= k]] = ids[order][place <= k]
        return build_graph(_unit(distinct)), distinct, np.sqrt((distinct * distinct).sum(axis=1)), least

    def search(index: tuple, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        graph, distinct, norms, least = index
        out: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(ids), BATCH):
            some = vectors[at : at + BATCH]
            nodes = graph.beam(_unit(some))[:, : 2 * k + 2]
            for query, vector, found in zip(ids[at : at + BATCH], some, nodes):
                found = found[found >= 0]
                scores = (distinct[found] * vector).sum(axis=1) / (norms[found] * np.sqrt((vector * vector).sum()))
                who, score = least[found].ravel(), np.repeat(scores, k + 1)
                kept = (who >= 0) & (who != query)
                who, score = who[kept], score[kept]
                best = np.lexsort((who, -score))[:k]
                out.append((np.full(len(best), query), who[best], score[best]))
        return tuple(map(np.concatenate, zip(*out)))

    usable = usable_vectors(rows, id_col, vector_col).where(bad_or_false(F.exists("vector", lambda v: v != 0)))
    return top_matches(usable, every, k, shard_rows, "double", build, search)
