"""Language, quality, near duplicates, personal data, packing, toxicity and the pipeline on made-up rows."""

from __future__ import annotations

import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from mailtrail.llm import language, packing, pii, quality, simhash, toxicity
from mailtrail.llm.bpe import Codec, vocabulary_text
from mailtrail.operators.components import components
from mailtrail.llm.samples import labelled_sample

WORDS = {"en": "the and that with from this have ring thing other".split(), "de": "der und nicht eine auch werden schön über ich zeit".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def test_language_on_held_out_texts():
    rng = random.Random(1)
    texts = [(prose(rng, lang, rng.randint(5, 60)), lang) for lang in WORDS for _ in range(60)]
    rng.shuffle(texts)
    model = language.train(np.stack([language.presence(t) for t, _ in texts[:80]]), [lang for _, lang in texts[:80]], landmarks=40)
    names, scores = model.predict([t for t, _ in texts[80:]] + [None, "", "12 !"])
    assert names == [lang for _, lang in texts[80:]] + ["und"] * 3
    assert scores.min() == 0 and scores.max() <= 1


def test_language_model_and_threshold_follow_all_texts(spark):
    """700 made-up texts of one language and 500 of another; n-gram shares and least familiarity by their definitions."""
    rng = random.Random(4)
    texts = [(i, prose(rng, lang, rng.randint(3, 9)), lang) for i, lang in enumerate(["en"] * 700 + ["de"] * 500)]
    docs = spark.createDataFrame([*texts, (1200, None, "en"), (1201, "the thing", None)], "doc_id long, text string, lang string").repartition(5)
    model = language.fit_known_language(docs)
    reached = []
    for lang in WORDS:
        own = [t for _, t, known in texts if known == lang]
        rows = np.stack([language.presence(t) for t in own]).astype(float)
        assert np.allclose(model.shares[lang], rows.mean(axis=0), atol=1e-6)
        columns = [np.concatenate(list(language.ngram_columns(t))) for t in own]
        others = [((rows[:, c].sum(axis=0) - 1) / (len(own) - 1)).mean() for c in columns]
        reached.append(np.percentile(others, 1))
    assert abs(model.least - 0.8 * min(reached)) < 1e-3
    assert model.predict([t for _, t, _ in texts])[0] == [lang for *_, lang in texts]


def test_quality_on_held_out_texts():
    rng = random.Random(2)
    good = [prose(rng, "en", 40) for _ in range(200)]
    texts = good[:100] + [re.sub(r"\w+", lambda m: m[0] + "%%", t) for t in good[100:]]
    y = np.repeat([1, 0], 100)
    order = np.random.default_rng(0).permutation(200)
    views = np.stack([quality.text_view(t) for t in texts]), np.stack([quality.metadata_view(None, "en", None)] * 200)
    model = quality.co_train(tuple(v[order[:120]] for v in views), y[order[:120]], tuple(v[order[120:160]] for v in views))
    assert ((model.scores(*(v[order[160:]] for v in views)) > 0.5) == y[order[160:]]).all()


def test_toxicity_of_unseen_misspellings():
    """The insults are invented: two stems with changing ends."""
    rng = random.Random(3)
    texts = [prose(rng, "en", 60) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    insult = lambda ends: rng.choice(["grumblo", "fizzark"]) + "".join(rng.choice(ends) for _ in range(3))
    texts = [f"{t} {insult('abcdeg')} {t}" if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.train(texts, toxic.astype(int), steps=60)
    scores = model.scores([prose(rng, "en", 80), f"{prose(rng, 'en', 300)} {insult('uvwxyz')} {prose(rng, 'en', 300)}", "", "12"], {})
    assert scores[1] > 0.7 > 0.5 > max(scores[[0, 2, 3]])


def test_long_runs_of_digits_are_read_quickly():
    start = time.monotonic()
    assert toxicity.words_of("Ab 12 a1_ __ " + "7" * 1_000_000 + " " + "_9" * 500_000 + "x") == ["ab", "a1_", "_9" * 500_000 + "x"]
    assert time.monotonic() - start < 5


def test_samples_stay_bounded_without_ids(spark):
    """20,000 texts without an id, half of them equal, and an id that 5,000 rows share."""
    rows = spark.range(25_000).select(F.when(F.col("id") >= 20_000, 7).alias("doc_id"), F.lit("en").alias("lang"),
                                      F.when(F.col("id") % 2 == 0, F.concat(F.lit("t"), "id")).otherwise("same").alias("text"))
    assert 0 < labelled_sample(rows, "lang", ["doc_id", "text"], 100).count() < 200
    assert labelled_sample(rows, "lang", ["doc_id"], 100).count() <= 2


def test_anchors_of_linked_words_meet():
    words = np.random.default_rng(1).integers(0, 1 << 32, 500)
    near = simhash.anchors(words, 1)
    home = simhash.anchors(words ^ (1 << np.arange(500) % 32), 0)[:, 0]
    assert all(h in set(row) for h, row in zip(home.tolist(), near.tolist()))


def bits_apart(a: int, b: int) -> int:
    return ((a ^ b) & (1 << 64) - 1).bit_count()


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_links_equal_brute_force(spark, crowded):
    """Random groups, and one fingerprint with its top bit flipped together with each other bit; anchors crowded or not."""
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)]
    near = {c ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for c in centres for _ in range(12)} | set(centres)
    near |= {centres[0] ^ 1 << 63 ^ 1 << i for i in range(63)}
    prints = [p - (p >> 63 << 64) for p in near]
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in group:
            least = min(group[q] for q in prints if bits_apart(p, q) <= 2)
            changed |= least < group[p]
            group[p] = min(group[p], least)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), crowded_from=crowded)
    found = {r.node: r.component for r in components(links).collect()}
    assert {p: found.get(p, p) for p in group} == group


def test_crowded_anchors_lose_no_link():
    """Fingerprints that share one half, as those of an anchor nearly do."""
    rng = random.Random(5)
    prints = sorted({rng.getrandbits(12) << 52 | rng.getrandbits(3) << 32 | 12345 for _ in range(600)})
    signed = np.array([p - (p >> 63 << 64) for p in prints])
    found = {frozenset(pair) for a, b in simhash._links(signed, 1, 2) for pair in zip(a.tolist(), b.tolist())}
    assert found == {frozenset((p, q)) for i, p in enumerate(signed.tolist()) for q in signed[:i].tolist() if bits_apart(p, q) <= 2}


@pytest.mark.parametrize("text, words", [("One TWO three  four\tfive É", 3), ("a a a a a a", 3), ("b", 3), ("x y z", 1)])
def test_fingerprint_by_its_definition(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, words) % (1 << 64) == expected


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = spark.createDataFrame([(5, text), (3, text.upper()), (7, None), (8, " \t"), (9, "something else entirely here")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()} == {5: 3, 3: 3, 7: 7, 8: 7, 9: 9}
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("text, spans", [
    ("mail a.b@c.de, +49 (30) 123456", [("email", "a.b@c.de"), ("phone", "+49 (30) 123456")]),
    ("john (at) example (dot) com", [("email", "john (at) example (dot) com")]),
    ("10 dot 0 dot 0 dot 1 or 300.1.1.1", [("ip", "10 dot 0 dot 0 dot 1")]),
    ("4111-1111-1111-1111 not 4111-1111-1111-1112", [("card", "4111-1111-1111-1111")]),
    ("call +four nine three zero one two three four five six", [("phone", "+four nine three zero one two three four five six")]),
    ("write ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ or ４１１１１１１１１１１１１１１１ now", [("email", "ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ"), ("card", "４１１１１１１１１１１１１１１１")]),
    ("host one nine two dot one six eight dot zero dot one is up", [("ip", "one nine two dot one six eight dot zero dot one")]),
    ("call +49 30 1234567 one day", [("phone", "+49 30 1234567")]),
    ("look at the dot, one two three", []), ("", []), ("9" * 50_000, []),
])
def test_personal_data(text, spans):
    """All identifiers are invented."""
    assert [(kind, text[a:b]) for kind, a, b in pii.all_spans(text)[1]] == spans


def test_disguised_addresses_in_a_long_list():
    """The addresses are invented."""
    listed = [f"user{i} [at] example [dot] com" for i in range(100)]
    text = "\n".join(listed)
    assert [text[a:b] for _, a, b in pii.all_spans(text)[1]] == listed


def test_sequences_hold_every_piece_once(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, "en", rng.randint(0, 120)) or None) for i in range(60)]
    frame = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    pieces = packing.pack_documents(frame, capacity=64, keep_ids=True).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and (p.piece == 0 or p.length == 64)
    for placed in by_sequence.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0] + [n for _, n in placed[:-1]]).tolist() and sum(n for _, n in placed) <= 64
    assert len(by_sequence) <= 1.1 * sum(p.length for p in pieces) / 64 + 1
    assert len({(p.doc_id, p.piece) for p in pieces}) == len([p for p in pieces if p.doc_id]) + len({p.piece for p in pieces if p.doc_id == 0})
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_texts_unlike_every_known_language_go(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, "Все люди рождаются свободными и равными в своем достоинстве", None), (201, "qG7xZk9QwL2vJp0TbX8fYh3RcN5mUe1D", None), (202, "12 !", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 1, "x") for i, t, lang in rows], SCHEMA)
    kept = lambda table: {r.doc_id for r in corpus_pipeline.keep_known_language(spark, table, "").collect()}
    assert kept(docs) == set(range(120))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(120), 200, 201}


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, rows without an id, and an id that two different texts share."""
    rng = random.Random(8)
    a, b, c, d = (prose(rng, "en", 40) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (9, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, None), (d, 9)])


def test_pipeline_stages_on_odd_tables(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, prose(rng, "en", 50), "en", "s", 1, "kept") for i in range(20)] + [
        (20, None, None, None, None, None), (21, "", "en", None, 0, "x"), (22, "call me: a@b.org " + "the other thing " * 20, "en", "s", 9, "kept")]
    docs = spark.createDataFrame([*rows, (30, *rows[3][1:])], SCHEMA)
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.schema.names == table.schema.names
        found = {r.doc_id: r for r in kept.collect()}
        if table is docs:
            assert set(found) == {*range(20), 22} and found[22].text.startswith("call me: <email> ") and found[22].quality == "kept"
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(20), 22}
    codec = Codec(vocabulary_text(None))
    texts = {p.doc_id: codec.decode(p.ids[:-1]) for p in pieces}  # each is shorter than a sequence
    assert texts[0] == rows[0][1] and texts[22].startswith("call me: <email> the other thing ")
