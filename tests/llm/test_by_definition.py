"""Corpus operators against slow versions of their own definitions, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailtrail.llm import language, packing, pii, quality, toxicity

WORDS = {"en": "the and that with from this have ring thing other".split(), "de": "der und nicht eine auch werden schön über ich zeit".split(),
         "fr": "les des est une dans pour pas sur être qui".split()}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def grams(text: str) -> set[str]:
    return {text[i : i + n] for n in language.LENGTHS for i in range(len(text) - n + 1)}


def test_language_scores_equal_exact_kernel_regression():
    """With every sample text a landmark, the approximation is exact but for n-grams that share a column."""
    rng = random.Random(3)
    texts = [(prose(rng, lang, 12), lang) for lang in WORDS for _ in range(15)]
    asked = [prose(rng, lang, 9) for lang in WORDS for _ in range(5)]
    kernel = lambda a, b: len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b)))
    among = np.array([[kernel(a, b) + 1 for b, _ in texts] for a, _ in texts])
    targets = np.array([[1.0 if lang == known else -1.0 for lang in sorted(WORDS)] for _, known in texts])
    weights = np.linalg.solve(among + 1e-3 * len(texts) * np.eye(len(texts)), targets)
    values = np.array([[kernel(a, b) + 1 for b, _ in texts] for a in asked]) @ weights
    model = language.train(np.stack([language.presence(t) for t, _ in texts]), [lang for _, lang in texts], landmarks=len(texts))
    names, scores = model.predict(asked)
    assert names == [sorted(WORDS)[i] for i in values.argmax(axis=1)]
    assert np.allclose(scores, np.clip((values.max(axis=1) + 1) / 2, 0, 1), atol=0.02)


@pytest.mark.parametrize("text", ["Hello, World 42!\n", "", "é|<a>\t_x", "aaa" * 999])
def test_text_view_by_its_definition(text):
    data = b" " + text.encode() + b" "
    kinds = [quality.KIND_OF[b] for b in data]
    expected = np.zeros(256)
    for a, b in zip(kinds, kinds[1:]):
        expected[16 * a + b] += 1 / (len(kinds) - 1)
    assert np.allclose(quality.text_view(text), np.sqrt(expected), atol=1e-6)


def test_logistic_regression_ends_at_the_minimum():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = (x @ [1, -2, 0, 0.5] + rng.normal(size=300) > 0.3).astype(float)
    w = quality.Logistic.fit(x, y, ridge=0.01).weights
    full = np.hstack([x, np.ones((300, 1))])

    def loss(w):
        z = full @ w
        return np.logaddexp(0, z).sum() - y @ z + 0.5 * (0.01 * 300 * (w[:-1] @ w[:-1]) + 1e-6 * w[-1] ** 2)

    assert all(loss(w) <= loss(w + step) for step in 1e-3 * rng.normal(size=(200, 5)))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n // 10 + n % 10
    return total % 10 == 0


def plain_spans(text: str) -> set[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return {(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])}


def test_plain_personal_data_equals_its_patterns():
    """Random strings of parts that occur in identifiers; none belongs to anyone."""
    rng = random.Random(2)
    parts = ["a", "x.y", "@", ".", "b-c", "com", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "4111-1111", "1111", "10.0.0.1", "255", "256", "0", "+49 30 ", "é", "\n", "%"]
    seen = set()
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        found, all_found = pii.all_spans(text)
        assert set(map(tuple, found)) == plain_spans(text), text
        assert set(map(tuple, found)) <= set(map(tuple, all_found))
        seen |= {kind for kind, *_ in found}
    assert seen == {"email", "ip", "card", "phone"}


def test_packed_ids_equal_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    pieces = ["the", " ", "  ", "\n", "'s", "é", "22", "!", "<|endoftext|>", "中", "😀", "word", " word", "\t"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    found: dict = {}
    for r in packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=50, keep_ids=True).collect():
        found.setdefault(r.doc_id, {})[r.piece] = (r.start, r.ids)
    for i, text in enumerate(texts):
        ids = [x for k in sorted(found[i]) for x in found[i][k][1]]
        assert ids == library.encode(text, add_special_tokens=False).ids + [0]
        assert [s for s, _ in (found[i][k] for k in sorted(found[i]))] == np.cumsum([0] + [len(found[i][k][1]) for k in sorted(found[i])])[:-1].tolist()


def test_toxicity_log_odds_by_their_definition():
    """A word's value is the mean over its n-grams, a place's that of a word and the next, a text's the soft maximum of its places."""
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel(rng.normal(size=1 << toxicity.BUCKET_BITS), 0.25)
    word = lambda w: model.buckets[toxicity.subwords([w])[0]].mean()
    for text in ("Alpha beta 12 gamma-delta", "a", "one two"):
        values = [word(w) for w in re.findall(r"[a-z]+", text.lower())]
        places = [(a + b) / 2 for a, b in zip(values, values[1:])] + [values[-1]]
        expected = 0.25 + math.log(sum(map(math.exp, places)) / len(places))
        assert model.log_odds([text, "other words"], {})[0] == pytest.approx(expected, abs=1e-6)


def test_ngrams_of_words():
    """As many as a word in brackets has, equal ones in equal places, none across words."""
    buckets, owner = toxicity.subwords(["banana", "anan"])
    marked = ["<banana>", "<anan>"]
    expected = [w[i : i + n] for n in toxicity.LENGTHS for w in marked for i in range(len(w) - n + 1)]
    assert len(buckets) == len(expected)
    assert len(set(buckets.tolist())) == len(set(expected)) and owner.tolist().count(1) == sum(len("<anan>") - n + 1 for n in toxicity.LENGTHS)
