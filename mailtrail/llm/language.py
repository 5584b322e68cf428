"""Language identification with a string kernel.

Two texts are alike by the share of character n-grams that occur in both: the
blended-spectrum presence kernel over n-grams of several lengths, divided by
the texts' own norms.  Some labelled texts serve as landmarks (Nyström): a
text is described by its kernel values to them.  Kernel ridge regression on all
labelled texts fits one function per language against all others, and the
largest one wins.

N-grams are hashed to a fixed number of columns.  A batch of texts is a 0/1
matrix over them, scored by one product with the landmark matrix times the
regression weights, which is multiplied out once after fitting.

The largest function says which language fits best, not whether it fits.  That
is told by familiarity: the share of the language's labelled texts that have an
n-gram, averaged over all n-grams of the text.  It depends neither on the number
of languages nor on the text's length.

Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.samples import labelled_sample

LENGTHS = (2, 3, 4)
COLUMN_BITS = 15
UNDETERMINED = "und"
BLOCK = 1024  # numbers that are added up together


def ngram_columns(text: str) -> Iterator[np.ndarray]:
    """The columns of all n-grams of the lower-cased text, one array for each length."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    rolling = codes
    for n in range(2, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        if n in LENGTHS:
            yield (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - COLUMN_BITS)


def presence(text: str) -> np.ndarray:
    """0/1 per column: whether any of its n-grams occurs in the lower-cased text."""
    row = np.zeros(1 << COLUMN_BITS, np.uint8)
    for columns in ngram_columns(text):
        row[columns] = 1
    return row


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(rows.sum(axis=1, dtype=np.float32))
    return rows.astype(np.float32) / np.maximum(norms, 1)[:, None]


@dataclass
class LanguageModel:
    """Languages, a weight for each column and language, and the share of each language's labelled texts that have a column."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    shares: dict[str, np.ndarray]
    least: float = 0.0  # familiarity of a known language

    def familiarity(self, text: str, lang: str) -> float:
        found = [self.shares[lang][columns] for columns in ngram_columns(text)]
        return float(sum(x.sum(dtype=float) for x in found) / max(1, sum(map(len, found))))

    def known(self, texts: list[str | None]) -> list[bool]:
        """Whether each text has a letter and is like the language that fits it best; with no language learned, letters suffice."""
        if not self.languages:
            return [has_letter(t) for t in texts]
        return [lang != UNDETERMINED and (len(t) < min(LENGTHS) or self.familiarity(t, lang) >= self.least)
                for t, lang in zip(texts, self.predict(texts)[0])]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score from 0 to 1."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for at in range(0, len(known), 64):
            batch = known[at : at + 64]
            values = _unit(np.stack([presence(texts[i]) for i in batch])) @ self.weights + self.bias
            best = values.argmax(axis=1)
            scores[batch] = np.clip((values[np.arange(len(batch)), best] + 1) / 2, 0, 1)
            for i, k in zip(batch, best.tolist()):
                names[i] = self.languages[k]
        return names, scores


def _basis(marks: np.ndarray) -> np.ndarray:
    """Maps unit presence rows to coordinates whose products are the kernel values, as far as the landmarks span them."""
    marks = _unit(marks)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-5 * values.max()
    return marks.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)


class Sums:
    """What the regression needs to know of texts: sums, which add up over any parts of a table.

    They are views of ``flat``: products of the coordinates, and per language the
    coordinates' sum and the number of texts that have each column.
    """

    def __init__(self, languages: list[str], size: int, flat: np.ndarray | None = None):
        n, columns = len(languages), 1 << COLUMN_BITS
        self.languages = languages
        self.flat = np.zeros(size * size + n * (size + columns)) if flat is None else flat
        self.products = self.flat[: size * size].reshape(size, size)
        self.totals = self.flat[size * size : size * (size + n)].reshape(n, size)
        self.found = self.flat[size * (size + n) :].reshape(n, columns)

    def add(self, rows: np.ndarray, labels: list[str], basis: np.ndarray, weights: dict[str, float]) -> None:
        """``weights``: how much a text of each language counts in the regression."""
        x = np.hstack([_unit(rows) @ basis, np.ones((len(rows), 1), np.float32)]).astype(float)
        weighted = x * np.array([weights[lang] for lang in labels])[:, None]
        self.products += weighted.T @ x
        for i, lang in enumerate(self.languages):
            own = np.array(labels) == lang
            self.totals[i] += weighted[own].sum(axis=0)
            self.found[i] += rows[own].sum(axis=0)

    def solved(self, basis: np.ndarray, texts: dict[str, int], ridge: float) -> LanguageModel:
        """One-versus-rest ridge regression; ``texts`` has the number of texts of each language."""
        targets = 2 * self.totals - self.totals.sum(axis=0)
        solved = np.linalg.solve(self.products + ridge * sum(texts.values()) * np.eye(len(self.products)), targets.T)
        shares = {lang: (found / texts[lang]).astype(np.float32) for lang, found in zip(self.languages, self.found)}
        return LanguageModel(self.languages, basis @ solved[:-1].astype(np.float32), solved[-1], shares)


def _nothing_learned() -> LanguageModel:
    return LanguageModel([], np.zeros((1 << COLUMN_BITS, 0), np.float32), np.zeros(0), {})


def train(rows: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on presence rows, of which the first ``landmarks`` are landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return _nothing_learned()
    basis = _basis(rows[:landmarks])
    sums = Sums(languages, basis.shape[1] + 1)
    for at in range(0, len(rows), 256):
        sums.add(rows[at : at + 256], labels[at : at + 256], basis, dict.fromkeys(languages, 1.0))
    return sums.solved(basis, {lang: labels.count(lang) for lang in languages}, ridge)


def _labelled(docs: DataFrame, text_col: str, lang_col: str) -> tuple[DataFrame, dict[str, int]]:
    """The texts that have a language, and their number per language."""
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    return usable, {r[0]: r[1] for r in sorted(usable.groupBy(lang_col).count().collect())}


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fits on all labelled texts; every language has the same weight, however many texts it has.

    A few texts of each language are the landmarks, which only say in what
    coordinates texts are compared.  Tasks add up their texts' sums, which Spark
    adds up in blocks, so the driver gets the same few MB for any number of texts.
    """
    usable, texts = _labelled(docs, text_col, lang_col)
    if not texts:
        return _nothing_learned()

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence(t)).tobytes() for t in texts], dtype=object)

    chosen = labelled_sample(usable.select(id_col, text_col, lang_col), lang_col, [id_col, text_col], max(8, 2 * landmarks // len(texts)))
    marks = sorted(chosen.select(F.xxhash64(id_col, text_col), packed(text_col)).collect())[:landmarks]
    if not marks:
        marks = [(0, r[0]) for r in usable.select(packed(text_col)).limit(landmarks).collect()]
    basis = _basis(np.unpackbits(np.array([np.frombuffer(r[1], np.uint8) for r in marks]), axis=1))
    languages, size = list(texts), basis.shape[1] + 1
    weights = {lang: sum(texts.values()) / len(texts) / n for lang, n in texts.items()}
    shared = docs.sparkSession.sparkContext.broadcast(basis)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = Sums(languages, size)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at : at + 64]
                sums.add(np.stack([presence(t) for t in part["text"]]), part["lang"].tolist(), shared.value, weights)
        blocks = range(0, len(sums.flat), BLOCK)
        yield pd.DataFrame({"block": list(blocks), "task": TaskContext.get().partitionId(),
                            "sums": [sums.flat[at : at + BLOCK].tobytes() for at in blocks]})

    def together(block: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in block.sort_values("task")["sums"])  # always in the same order, as they are rounded
        return pd.DataFrame({"block": block["block"][:1], "sums": [total.tobytes()]})

    parts = usable.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).mapInPandas(summed, "block long, task long, sums binary")
    found = sorted(parts.groupBy("block").applyInPandas(together, "block long, sums binary").collect())
    return Sums(languages, size, np.concatenate([np.frombuffer(r[1]) for r in found])).solved(shared.value, texts, ridge)


def fit_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fits on all labelled texts, and sets the least familiarity by all of them.

    It lies a fifth below what 99% of the texts of every language reach.  A text
    is compared with the other texts of its language: as it has all its own
    n-grams itself, its part in their shares is known and taken off.
    """
    model = fit_language(docs, id_col, text_col, lang_col)
    usable, texts = _labelled(docs, text_col, lang_col)
    several = {lang: n for lang, n in texts.items() if n > 1}
    if not several:
        return model
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def familiarity(found: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([(several[lang] * shared.value.familiarity(t, lang) - 1) / (several[lang] - 1) if has_letter(t) and len(t) >= min(LENGTHS) else None
                          for t, lang in zip(found, langs)], dtype=float)

    # With four decimals, the exact percentile keeps few different values however many texts there are.
    values = usable.where(F.col(lang_col).isin(list(several))).select(lang_col, F.round(familiarity(text_col, lang_col), 4).alias("value"))
    reached = values.where("value is not null and not isnan(value)").groupBy(lang_col).agg(F.percentile("value", F.lit(0.01)).alias("value"))
    return replace(model, least=0.8 * max(0, reached.agg(F.min("value")).first()[0] or 0))


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "known") -> DataFrame:
    """Adds whether each whole text is in a language the model knows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.known(texts.tolist()), dtype=bool)

    return docs.withColumn(name, known(F.col(text_col)))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """Adds a struct of ``lang`` and ``score`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return docs.withColumn(name, predict(F.col(text_col)))
