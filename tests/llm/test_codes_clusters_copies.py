"""Vector codes, clusters and exact copies against plain versions of the same rules, on made-up rows."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from mailtrail.llm import clustering, exact_copies, jobs, vector_codes
from mailtrail.llm.whole_vectors import quantised, squared_distances

ODD_VECTORS = [(900, None, 1), (901, [], 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, None), (904, [1.0] * 15 + [float("inf")], 2), (905, [1.0] * 3, 2)]


def vectors(n: int = 700, dims: int = 16) -> np.ndarray:
    """Loose groups, with many repeated vectors and ties."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(12, dims))[rng.integers(0, 12, n)] + 0.2 * rng.normal(size=(n, dims))
    x[:200] = np.round(x[:200])
    x[200:300] = x[200]
    return x


def frame(spark, x: np.ndarray):
    rows = [(i, v, i % 3 or None) for i, v in enumerate(x.tolist())]
    return spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>, label int").repartition(5).withColumn("id", F.lit("x"))


def test_distances_are_exact():
    x = np.array([[1 << 28, 0], [3, -(1 << 28)]])
    assert squared_distances(x, x).tolist() == [[0, ((1 << 28) - 3) ** 2 + (1 << 56)], [((1 << 28) - 3) ** 2 + (1 << 56), 0]]
    assert quantised(np.array([[-0.5, 0.3]]), 1).tolist() == [[-1, 0]]
    with pytest.raises(OverflowError):
        quantised(np.array([[1e9]]), 1024)


def plain_codebooks(x: np.ndarray, parts: int, entries: int, rounds: int) -> np.ndarray:
    books = np.stack(np.split(x[:entries], parts, axis=1))
    for _ in range(rounds):
        for p, piece in enumerate(np.split(x, parts, axis=1)):
            nearest = ((piece[:, None] - books[p][None]) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(nearest.tolist()):
                books[p, e] = piece[nearest == e].sum(axis=0) // (nearest == e).sum()
    return books


@pytest.mark.parametrize("n", [700, 20])
def test_codes_equal_a_full_search(spark, n):
    x = vectors(n) if n > 300 else vectors()[:n]
    rows, whole = frame(spark, x), np.floor(64 * x).astype(int)
    books = vector_codes.fit_codebooks(rows, entries=64, rounds=3, scale=64)
    assert np.array_equal(books, plain_codebooks(whole, 4, 64, 3))
    coded = rows.withColumn("found", vector_codes.encoded(F.col("embedding"), books, 64))
    got = {r.vec_id: r for r in coded.withColumn("back", vector_codes.decoded(F.col("found.code"), books, 64)).collect()}
    for i, v in enumerate(whole):
        far = np.stack([((b - p) ** 2).sum(axis=1) for b, p in zip(books, np.split(v, 4))])
        assert (list(got[i].found.code), got[i].found.error) == (far.argmin(axis=1).tolist(), far.min(axis=1).sum())
        assert np.floor(64 * np.array(got[i].back)).astype(int).tolist() == np.concatenate([b[c] for b, c in zip(books, got[i].found.code)]).tolist()
    assert all(got[i].found is None and got[i].back is None for i, *_ in ODD_VECTORS)


def test_codes_of_an_empty_table(spark):
    rows = frame(spark, vectors()).limit(0)
    books = vector_codes.fit_codebooks(rows)
    assert books.shape[1] == 0 and rows.select(vector_codes.encoded(F.col("embedding"), books)).count() == 0


@pytest.mark.parametrize("n, k", [(700, 9), (700, 1), (4, 9), (0, 3)])
def test_clusters_equal_the_plain_method(spark, n, k):
    x = vectors()[:n]
    whole = np.floor(64 * x).astype(int)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = whole[order[:k]].copy()
    for turn in range(7):
        if n:
            far = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
        for c in set(nearest.tolist()) if n and turn < 6 else ():
            centres[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    found, centroids = clustering.cluster_vectors(frame(spark, x), k, rounds=6, scale=64, dims=16)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}
    assert np.array_equal(centroids, centres.reshape(-1, 16))
    assert got == {i: (nearest[i], far[i].min()) for i in range(n)}


def test_loosened_bounds_hold_and_are_below_the_full_drift():
    rng = np.random.default_rng(1)
    old = rng.integers(-100, 100, (6, 3)) * 10
    new, radius = old + rng.integers(-40, 40, (6, 3)), rng.uniform(1, 200, 6)
    looser = clustering.loosening(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    assert (looser <= drift.max() + 1e-5).all() and looser.sum() < 0.95 * 6 * drift.max()
    for i in range(6):
        x = rng.normal(size=(20_000, 3))
        x = old[i] + x / np.linalg.norm(x, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, (len(x), 1)) ** 0.1
        for j in set(range(6)) - {i}:
            assert (np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)).max() <= looser[i]


def test_few_vectors_are_compared_with_all_centroids():
    """Once centroids hardly move."""
    x = np.floor(1000 * vectors()).astype(int)
    centroids = x[::60].copy()
    cluster, distance, lower = clustering.reassigned(x, np.zeros(700, int), np.full(700, -np.inf), centroids)
    radius = np.sqrt([distance[cluster == c].max(initial=0) for c in range(len(centroids))])
    moved = centroids + 20 * (np.arange(len(centroids)) == 3)[:, None]
    bound = lower - clustering.loosening(centroids, moved, radius)[cluster]
    own = np.sqrt(((x - moved[cluster]) ** 2).sum(axis=1))
    assert (own < bound).sum() > (own < lower - 80).sum()
    again = clustering.reassigned(x, cluster.copy(), bound.copy(), moved)
    assert np.array_equal(again[0], squared_distances(x, moved).argmin(axis=1))


TEXTS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "c"), (6, "c"), (None, "d"), (None, "d"), (7, "e" * 100_000), (8, "e" * 100_000), (9, "f"), (9, "f"), (10, "A")]


@pytest.mark.parametrize("hashed", [exact_copies.content_hash, lambda text: F.lit(b"same"), lambda text: F.substring(text, 1, 1)])
def test_equal_texts(spark, hashed):
    """Also with hashes under which different texts collide."""
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(TEXTS)], "doc_id long, text string, id long")
    found = exact_copies.equal_texts(docs, carried=["id"], hashed=hashed).collect()
    keep = {"a": 1, "b": 3, "": 4, "c": 6, "d": None, "e" * 100_000: 7, "f": 9, "A": 10}
    texts = [t or "" for _, t in TEXTS]
    assert {r.id: (r.doc_id, r.keep_id, r.group_size) for r in found} == {n: (i, keep[t or ""], texts.count(t or "")) for n, (i, t) in enumerate(TEXTS)}
    assert sorted(TEXTS[r.id][1] or "" for r in found if r.kept) == sorted(keep)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_the_largest_id_can_stay_instead(spark):
    docs = spark.createDataFrame([*TEXTS, *[(20 + i, "hot") for i in range(400)]], "doc_id long, text string")
    found = exact_copies.equal_texts(docs, largest=True)
    assert {r.keep_id for r in found.where("kept").collect()} == {2, 3, 5, 6, None, 8, 9, 10, 419}
    assert exact_copies.equal_texts(docs.limit(0)).count() == 0


def test_identical_documents_match_sql(spark, sf0001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf0001, 'documents.parquet')}'")
    want = con.sql(jobs.IDENTICAL_DOCUMENTS_SQL)
    got = jobs.identical_documents(spark, sf0001)
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(want.fetchall())
