"""Language identification with a sparse multinomial logistic regression.

Texts become TF-IDF vectors of character n-grams.  Follow-the-regularised-leader
with an elastic-net penalty fits the weights (the L1 part keeps most of them at
zero), and one temperature, fitted on rows the weights never saw, calibrates the
probabilities.

The document frequencies cover every labelled text.  The weights are fitted on a
bounded sample: about ``rows_per_language`` texts of each language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.llm.draws import uniform

BUCKETS = 1 << 16
#: Odd multipliers, one for each place in an n-gram of up to three letters.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def char_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three letters in the whole text, and their counts.

    Case is ignored and every run of other characters counts as one blank.  A
    text without a letter has no n-grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    after_letter = np.concatenate(([True], letter[:-1]))
    codes = np.where(letter, codes, np.uint32(32))[letter | after_letter]
    codes = np.concatenate((codes, [32])).astype(np.uint32)
    parts, gram = [], np.uint32(0)
    for n, multiplier in enumerate(MULTIPLIERS):
        # The n-gram that starts at i adds the code at i + n to the shorter one.
        gram = (gram[: len(codes) - n] if n else gram) + codes[n:] * multiplier
        parts.append((gram ^ (gram >> np.uint32(15))) * MULTIPLIERS[n] >> np.uint32(16))
    counts = np.bincount(np.concatenate(parts))
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Weights by bucket and language; the last row of weights is the bias."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF values of unit length, with a constant 1 for the bias."""
        values = np.log1p(counts) * self.idf[buckets]
        values = values / max(float(np.sqrt(values @ values)), 1e-12)
        return np.append(buckets, BUCKETS), np.append(values, 1.0)

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        places, values = self.vector(buckets, counts)
        return values @ self.weights[places]

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets, counts = char_ngrams(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(buckets, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_ftrl(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 3,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> None:
    """Fit the weights to rows of (language number, buckets, counts), one row at a time."""
    shape = model.weights.shape
    z, squares = np.zeros(shape), np.zeros(shape)

    def weights(z, squares):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares)) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, buckets, counts = rows[i]
            places, values = model.vector(buckets, counts)
            old_z, old_squares = z[places], squares[places]
            now = weights(old_z, old_squares)
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            new_squares = old_squares + slope**2
            z[places] = old_z + slope - (np.sqrt(new_squares) - np.sqrt(old_squares)) / alpha * now
            squares[places] = new_squares
    model.weights = weights(z, squares).astype(np.float32)


def fit_temperature(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """The temperature under which held-back rows are most likely."""
    if not rows:
        return
    labels = np.array([label for label, _, _ in rows])
    logits = np.array([model.logits(buckets, counts) for _, buckets, counts in rows])
    tried = np.geomspace(0.02, 20, 200)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(losses))])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 1500) -> LanguageModel:
    """Learn from the rows whose language is known; rows without one are left out.

    Copies of a text count once.  Without any labelled text that has a letter
    the model knows no language and calls every text ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                seen[char_ngrams(value)[0]] += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": found, "n": seen[found]})

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [char_ngrams(value) for value in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "buckets": [b for b, _ in grams], "counts": [c for _, c in grams]})

    idf = np.full(BUCKETS, np.log(1.0 + sum(sizes.values())) + 1)
    counted = (rows.select("text").mapInPandas(document_frequencies, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    idf[counted["bucket"]] = np.log((1.0 + sum(sizes.values())) / (1.0 + counted["n"])) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS + 1, len(languages)), dtype=np.float32))
    if not languages:
        return model

    # The same texts are drawn on every run: those whose hash falls below the language's share.
    # Copies of a text are drawn together, so they count once; else they would crowd out the others.
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in
                                        (name, min(1.0, rows_per_language / sizes[name]))]), F.col("lang"))
    sample = (rows.where(uniform("text", salt="language sample") < share).distinct().limit(2 * rows_per_language * len(languages))
              .mapInPandas(features, "lang string, buckets array<int>, counts array<int>").toPandas())
    drawn = [(languages.index(lang), buckets, counts) for lang, buckets, counts in
             zip(sample["lang"], sample["buckets"], sample["counts"]) if len(buckets)]
    if not drawn:
        return LanguageModel([], idf, model.weights[:, :0])
    drawn = [drawn[i] for i in np.random.default_rng(1).permutation(len(drawn))]
    held_back = len(drawn) // 5
    fit_ftrl(model, drawn[held_back:])
    fit_temperature(model, drawn[:held_back])
    return model


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``lang`` and ``score`` (the calibrated probability, 0 to 1).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(value) for value in texts], columns=["lang", "score"])

    return predict(text)
