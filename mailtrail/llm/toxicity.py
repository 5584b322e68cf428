"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, each with an embedding; the mean of
the embeddings over a few neighbouring words goes into a linear softmax with
the classes clean and toxic.  A misspelled word shares most n-grams with words
seen in training, so it is scored like them.  A document's log odds pool those
of all its places by a soft maximum: one toxic remark counts in a long text.
Embeddings and softmax are trained jointly, by gradient steps over the pooled
log odds of whole documents, on a bounded sample; scores cover whole texts.

Texts without words, and null texts, get score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.samples import labelled_sample

WORD, LETTER = re.compile(r"\w+"), re.compile(r"[^\W\d_]")
LENGTHS = (3, 4, 5)
BUCKET_BITS = 16
SPAN = 2
CACHED_WORDS = 500_000
#: Training goes over the vocabulary in parts of this many words, which bounds its memory.
WORDS_AT_ONCE = 20_000


def words_of(text: str) -> list[str]:
    """Lower-cased words with at least one letter; bare numbers say nothing about toxicity."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or LETTER.search(w)]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, and the word each belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) + 2 for w in words])
    buckets, owners, rolling = [], [], codes
    for n in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        if n in LENGTHS:
            whole = word[: len(rolling)] == word[n - 1 :]
            buckets.append((rolling[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            owners.append(word[: len(rolling)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of some words in little memory, and one over each word's number of them."""
    buckets, owner = subwords(words)
    return buckets.astype(np.uint16), owner, 1 / np.bincount(owner, minlength=len(words))


def _word_means(values: np.ndarray, words: list[str]) -> np.ndarray:
    """Mean of a value per bucket over each word's n-grams."""
    if not words:
        return np.zeros(0)
    buckets, owner = subwords(words)
    return np.bincount(owner, values[buckets], len(words)) / np.bincount(owner, minlength=len(words))


def _places(per_word: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean over each word and its followers in the same document."""
    total, count = per_word.copy(), np.ones(len(per_word), per_word.dtype)
    for k in range(1, SPAN):
        inside = np.arange(k, len(per_word) + k, dtype=np.int32) < ends
        total[inside] += per_word[k:][inside[: len(per_word) - k]] if len(per_word) > k else 0
        count[inside] += 1
    return total / count


def _pooled(places: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Soft maximum of each document's places, and each place's share in it."""
    top = np.repeat(np.maximum.reduceat(places, starts), sizes)
    e = np.exp(places - top)
    total = np.add.reduceat(e, starts)
    return top[starts] + np.log(total / sizes), e / np.repeat(total, sizes)


@dataclass
class ToxicityModel:
    """Log odds per n-gram bucket, the bias, and the calibration of the pooled log odds."""

    buckets: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def log_odds(self, texts: list[str], cache: dict[str, float]) -> np.ndarray:
        split = list(map(words_of, texts))
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = list(set().union(*split).difference(cache))
        cache.update(zip(new, _word_means(self.buckets, new).tolist()))
        out = np.full(len(texts), -np.inf)
        for i, words in enumerate(split):
            if words:
                places = _places(np.fromiter(map(cache.__getitem__, words), float, len(words)), np.full(len(words), len(words)))
                out[i] = self.bias + _pooled(places, np.array([0]), np.array([len(words)]))[0][0]
        return out

    def scores(self, texts: list[str], cache: dict[str, float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.log_odds(texts, cache) + self.shift, -500, 500)))


def train(texts: list[str], toxic: np.ndarray, dims: int = 16, steps: int = 120, rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fits embeddings and softmax on four fifths of the texts, and the calibration on the rest."""
    fit = [i for i in range(len(texts)) if i % 5 and LETTER.search(texts[i])]
    if not fit or len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 8.0 if len(toxic) and toxic.min() else -8.0)
    number: dict[str, int] = {}
    split = [np.array([number.setdefault(w, len(number)) for w in words_of(texts[i])], np.int32) for i in fit]
    sizes = np.array(list(map(len, split)))
    at, y = np.concatenate(split), toxic[fit].astype(float)
    starts, ends = np.cumsum(sizes) - sizes, np.repeat(np.cumsum(sizes).astype(np.int32), sizes)
    words = list(number)
    parts = [(i, *_grams(words[i : i + WORDS_AT_ONCE])) for i in range(0, len(words), WORDS_AT_ONCE)]
    del split, number
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (1 << BUCKET_BITS, dims)), np.stack([-(v := rng.normal(0, 1, dims)), v]), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        embeddings, softmax, bias = params
        direction = softmax[1] - softmax[0]
        odds = embeddings @ direction
        per_word = np.concatenate([np.bincount(owner, odds[buckets], len(share)) * share for _, buckets, owner, share in parts]).astype(np.float32)
        pooled, part = _pooled(_places(per_word[at], ends), starts, sizes)
        error = (1 / (1 + np.exp(-np.clip(pooled + bias[1] - bias[0], -500, 500))) - y) * weight
        place = part * np.repeat(error.astype(np.float32), sizes) / np.minimum(SPAN, ends - np.arange(len(at), dtype=np.int32))
        of_place = place.copy()
        for k in range(1, SPAN):
            of_place[k:] += np.where(np.arange(k, len(at), dtype=np.int32) < ends[:-k], place[:-k], 0)
        of_word, of_bucket = np.bincount(at, of_place, len(words)), np.zeros(1 << BUCKET_BITS)
        for i, buckets, owner, share in parts:
            of_bucket += np.bincount(buckets, (of_word[i : i + len(share)] * share)[owner], 1 << BUCKET_BITS)
        of_class = of_bucket @ embeddings
        grads = [of_bucket[:, None] * direction, np.stack([-of_class, of_class]), np.array([-error.sum(), error.sum()])]
        for p, g, (m, v) in zip(params, grads, moments):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model = ToxicityModel(params[0] @ (params[1][1] - params[1][0]), float(params[2][1] - params[2][0]))
    return calibrated(model, [texts[i] for i in range(0, len(texts), 5)], toxic[::5])


def calibrated(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Logistic regression of the labels on the log odds."""
    z, a, b = model.log_odds(texts, {}), 1.0, 0.0
    toxic, z = toxic[np.isfinite(z)], z[np.isfinite(z)]
    if not len(z):
        return model
    spread = z.std() or 1.0
    z = z / spread
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(a * z + b, -500, 500))) - toxic
        a, b = a - 2 * ((error * z).mean() + 1e-3 * a), b - 2 * error.mean()
    return ToxicityModel(model.buckets, model.bias, float(a / spread), float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_label: int = 3000, longest: int = 200_000) -> ToxicityModel:
    """Trains on about ``per_label`` labelled texts of each class, none of more than ``longest`` characters.

    Of repeated labels of an id, the highest counts, and of its texts, the first in order.
    """
    known = labels.groupBy(id_col).agg(F.max(label_col).alias("_label"))
    usable = docs.where(F.coalesce(F.length(text_col), F.lit(0)) <= longest)
    chosen = labelled_sample(known.join(usable.select(id_col).distinct(), id_col), "_label", [id_col], per_label)
    texts = usable.select(id_col, text_col).join(F.broadcast(chosen), id_col).groupBy(id_col, "_label").agg(F.min(text_col).alias("text"))
    rows = texts.select(id_col, "text", "_label").orderBy(F.xxhash64(id_col)).collect()
    return train([r[1] or "" for r in rows], np.array([r[2] for r in rows], int))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Adds the probability that each whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    cache: dict[str, float] = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = [shared.value.scores([t or "" for t in texts.iloc[i : i + 256]], cache) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(name, score(F.col(text_col)))
