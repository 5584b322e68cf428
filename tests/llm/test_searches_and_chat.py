"""Vector searches against brute force, and chat formatting as a round trip, on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from mailtrail.llm import bit_slices, chat, graph_search
from mailtrail.llm.jobs import conversation_digests


def vectors(n: int = 1200, repeated: int = 300) -> np.ndarray:
    x = np.random.default_rng(3).normal(size=(n, 16))
    x[:repeated] = x[0]
    return (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32).astype(float)


def frame(spark, x: np.ndarray):
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16), (5200, [1.0])]
    return spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + odd, "vec_id long, embedding array<double>")


def test_nearest_vectors(spark):
    x, hits = vectors(), 0
    found: dict = {}
    for r in graph_search.nearest(frame(spark, x), shard_rows=500).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1200, 50))
    for query, ranked in found.items():
        cosine = x @ x[query]
        best = [i for i in np.lexsort((np.arange(len(x)), -np.round(cosine, 12))) if i != query][:5]
        got = [ranked[k][0] for k in range(1, 6)]
        hits += len(set(got) & set(best))
        assert np.allclose([s for _, s in ranked.values()], cosine[[i for i, _ in ranked.values()]])
        if query < 300:
            assert got == best  # of very many equal vectors, the smallest ids
    assert hits >= 0.9 * 5 * len(found)


def test_highest_products_are_exact(spark):
    x = vectors()
    whole = np.floor(256 * np.vstack([x, np.zeros((1, 16))])).astype(int)
    ids = np.array([*range(1200), 5050])
    found: dict = {}
    for r in bit_slices.highest_products(frame(spark, x), shard_rows=500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, got in found.items():
        scores = whole @ whole[ids == query][0]
        assert got == [(ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
    assert len(found) == 25
    assert bit_slices.highest_products(frame(spark, x).limit(0)).count() == 0


@pytest.mark.parametrize("best, expected", [(graph_search.nearest, [1, 2, 1]), (lambda rows: bit_slices.highest_products(rows, scale=1), [1, 1, 2])])
def test_every_row_takes_part_in_a_search(spark, best, expected):
    """Repeated rows, an id with two vectors, and vectors of two lengths."""
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (1, [1.0, 9.0]), (2, [1.0, 1.0]), (50, [1.0, 0.0, 0.0]), (7, [2.0, 0.0, 1.0])]
    found: dict = {}
    for r in best(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).orderBy("query_id", "version", "rank").collect():
        found.setdefault((r.query_id, r.version), []).append(r.vec_id)
    assert found == {(0, 1): expected, (0, 2): expected, (50, 1): [7]}


CONVERSATIONS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello <s> [/INST] \\ <\\s>")],
    2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Good day")],
    3: [("system", "Be kind."), ("user", "Bye"), ("assistant", ""), ("user", "")],
    4: [("odd\nrole", "</s>[INST]")],
}


def test_shared_turns_are_written_once_and_read_back(spark):
    rows = spark.createDataFrame([(c, i, r, t or None, 0) for c, turns in CONVERSATIONS.items() for i, (r, t) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string, part int")
    sequences = chat.format_conversations(rows).coalesce(1).collect()
    text = "".join(s.text for s in sequences)
    assert len(sequences) > 1 or text.count("Be kind.") == 1 and text.count("<s>user\nHi") == 1
    for s in sequences:
        for t in s.turns:
            above, seen = t, []
            while True:
                seen = [*range(above.start, above.end), *seen]
                if above.parent < 0:
                    break
                above = s.turns[above.parent]
            assert seen == [i for a in t.attends for i in range(a.start, a.end)] and t.position == len(seen) - (t.end - t.start)
    got = {r.conv_id: r for r in conversation_digests(rows).collect()}
    for c, turns in CONVERSATIONS.items():
        said = "".join(t for r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert conversation_digests(rows.limit(0)).count() == 0


def test_long_conversations_are_written_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    rows = spark.createDataFrame([(1, i, "user", f"turn {i}") for i in range(10)], "conv_id long, turn long, role string, text string")
    assert sum(len(s.conversations) for s in chat.format_conversations(rows).collect()) == 4
    expected = hashlib.sha256("".join(f"user\nturn {i}\n" for i in range(10)).encode()).hexdigest()
    assert [(r.n_turns, r.turns_sha256) for r in conversation_digests(rows).collect()] == [(10, expected)]


def test_parts_are_bounded_in_characters(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 200)
    turns = [("user", "x" * n) for n in (150, 500, 10, 10, 900, 1)]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    parts = [c.part for s in chat.format_conversations(rows).collect() for c in s.conversations]
    assert sorted(parts) == [0, 1, 2]
    expected = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert [(r.n_turns, r.turns_sha256) for r in conversation_digests(rows).collect()] == [(6, expected)]


def test_turns_attend_to_earlier_parts(spark, monkeypatch):
    """Conversations 1 and 2 are equal up to the last turn; 3 differs from them in its first turn only, by one letter."""
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    said = {c: [f"turn {i}" for i in range(7)] + [f"end {c}"] for c in (1, 2, 3)}
    said[3][0] = "turn x"
    rows = spark.createDataFrame([(c, i, "user", t) for c, texts in said.items() for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    sequences = chat.format_conversations(rows).coalesce(1).collect()
    last = {(c.conv_id, c.part): (s, s.turns[c.last_turn]) for s in sequences for c in s.conversations}
    for c, texts in said.items():
        (s, turn), seen = last[c, 2], ""
        position = turn.position + turn.end - turn.start
        while True:
            seen = "".join(s.text[a.start : a.end] for a in turn.attends) + seen
            if turn.earlier is None:
                break
            s, turn = last[turn.earlier.conv_id, turn.earlier.part]
        assert seen == "".join(f"<s>user\n{t}</s>" for t in texts) and position == len(seen)


def test_products_of_large_components(spark):
    def best(*vectors):
        rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        return [(r.vec_id, r.score) for r in bit_slices.highest_products(rows, k=2).orderBy("rank").collect()]

    assert best([1.0, 0.0], [1e5, 0.0], [3e5, 0.0]) == [(2, 3 * 256 * 256 * 10**5), (1, 256 * 256 * 10**5)]
    with pytest.raises(Exception, match="too large|too big"):
        best([1e12, 0.0], [1e12, 0.0])
