"""Text quality by co-training.

Two classifiers look at a document from different sides: one at its text (how
often each kind of character follows each other kind), one at its page's
metadata (source, declared language, length).  Both start from the labelled
documents.  In each round, either one labels the unlabelled documents that it
is most sure of, and the other learns from them.  At the end both are
calibrated on labelled documents that neither has seen, and a logistic
regression of their log odds gives the final score, so a view that tells
nothing about quality gets no say.

Models are fitted on bounded samples; every whole text is scored.  Null texts
count as empty, null metadata as a value of its own.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.samples import labelled_sample

#: Kinds of bytes; all others are kind 0 and letters beyond ASCII kind 1.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",;:", "!?", "'\"()-",
         "|", "#$%&*", "<>{}[]/\\=", "@_+~^`", "\t\r\v\f")
KIND_OF = np.array([1 if b > 127 else next((2 + i for i, k in enumerate(KINDS) if chr(b) in k), 0) for b in range(256)], np.uint8).tobytes()
META_COLUMNS = 64


def text_view(text: str) -> np.ndarray:
    """Square roots of the shares of pairs of byte kinds."""
    kinds = np.frombuffer((" " + text + " ").encode("utf-8", "surrogatepass").translate(KIND_OF), np.uint8)
    counts = np.zeros(256)
    for at in range(0, len(kinds) - 1, 1 << 20):
        part = kinds[at : at + (1 << 20) + 1]
        counts += np.bincount(part[:-1] * 16 + part[1:], minlength=256)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def metadata_view(source: str | None, lang: str | None, length: float | None) -> np.ndarray:
    """One column each for the hashed source, the hashed language and the length's magnitude."""
    row = np.zeros(META_COLUMNS, np.float32)
    row[zlib.crc32(repr(source).encode()) % 32] = 1
    row[32 + zlib.crc32(repr(lang).encode()) % 16] = 1
    row[48 + (15 if length is None or length != length else min(14, int(np.log2(1 + max(0, length)))))] = 1
    return row


@dataclass
class Logistic:
    """Logistic regression with ridge penalty, fitted by Newton steps."""

    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> Logistic:
        x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
        w, penalty = np.zeros(x.shape[1]), ridge * len(x) * np.eye(x.shape[1])
        penalty[-1, -1] = 1e-6
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        return cls(w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.stack([self.text.log_odds(text), self.metadata.log_odds(metadata)], axis=1)
        return 1 / (1 + np.exp(-self.combined.log_odds(both)))


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray],
             rounds: int = 4, per_round: int = 200, sure: float = 0.95) -> QualityModel:
    """``views`` and ``y``: labelled rows, of which every fourth is kept for calibration; ``pool``: unlabelled rows."""
    kept = np.arange(len(y)) % 4 == 0
    learn = [[v[~kept]] for v in views]
    labels = [[y[~kept].astype(float)], [y[~kept].astype(float)]]
    free = [np.ones(len(pool[0]), bool), np.ones(len(pool[0]), bool)]
    fit = lambda: [Logistic.fit(np.concatenate(x), np.concatenate(t)) for x, t in zip(learn, labels)]
    models = fit()
    for _ in range(rounds):
        for teacher, pupil in ((0, 1), (1, 0)):
            p = 1 / (1 + np.exp(-models[teacher].log_odds(pool[teacher])))
            for label, trust in ((1.0, p), (0.0, 1 - p)):
                best = np.argsort(-trust, kind="stable")
                best = best[(trust[best] >= sure) & free[pupil][best]][:per_round]
                free[pupil][best] = False
                learn[pupil].append(pool[pupil][best])
                labels[pupil].append(np.full(len(best), label))
        models = fit()
    odds = np.stack([m.log_odds(v[kept]) for m, v in zip(models, views)], axis=1)
    return QualityModel(*models, Logistic.fit(odds, y[kept].astype(float)))


VIEWS = "text array<float>, metadata array<float>"


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                lang_col: str = "lang", length_col: str = "n_chars", label_col: str = "quality", per_label: int = 3000,
                unlabelled: int = 6000) -> QualityModel | None:
    """Fits on about ``per_label`` labelled rows of each class and ``unlabelled`` other rows; None without both classes."""

    @F.pandas_udf(VIEWS)
    def views(text: pd.Series, source: pd.Series, lang: pd.Series, length: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [text_view(t or "") for t in text], "metadata": list(map(metadata_view, source, lang, length))})

    known = labels.select(F.col(id_col), F.col(label_col).alias("_label")).where("_label is not null").dropDuplicates([id_col])
    rows = docs.select(id_col, text_col, source_col, lang_col, F.col(length_col).cast("double").alias(length_col))
    ids = rows.select(id_col).join(known, id_col, "left").select(id_col, F.coalesce("_label", F.lit(-1)).alias("_label"))
    chosen = labelled_sample(ids.where("_label >= 0"), "_label", [id_col], per_label).union(
        labelled_sample(ids.where("_label < 0"), "_label", [id_col], unlabelled))
    found = rows.join(F.broadcast(chosen), id_col).dropDuplicates([id_col]).select(F.xxhash64(id_col).alias("k"), "_label", views(text_col, source_col, lang_col, length_col).alias("v")).collect()
    found.sort(key=lambda r: (r[0], r[1]))
    y = np.array([r[1] for r in found])
    if len(set(y[y >= 0].tolist())) < 2:
        return None
    sides = [np.array([r[2][i] for r in found], np.float32) for i in (0, 1)]
    return co_train(tuple(s[y >= 0] for s in sides), y[y >= 0], tuple(s[y < 0] for s in sides))


def with_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", source_col: str = "source",
                 lang_col: str = "lang", length_col: str = "n_chars", name: str = "quality_score") -> DataFrame:
    """Adds the probability that each document is of good quality; 1 if there was nothing to learn from."""
    if model is None:
        return docs.withColumn(name, F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, length: pd.Series) -> pd.Series:
        if text.empty:
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.scores(np.stack([text_view(t or "") for t in text]), np.stack(list(map(metadata_view, source, lang, length)))))

    return docs.withColumn(name, score(F.col(text_col), F.col(source_col), F.col(lang_col), F.col(length_col).cast("double")))
