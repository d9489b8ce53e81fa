"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. The
weights are learned by follow-the-regularised-leader with per-coordinate
learning rates and an elastic net, which leaves most of them at zero, and the
probabilities are calibrated by a temperature on rows set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from stationlake.llm.batches import with_computed
from stationlake.llm.training import bounded_sample, held_out, softmax, temperature

# Texts that the model is fitted on, at most.
TRAINING_ROWS = 4_000
# Texts of each language in that sample, if it has as many, so that rare ones are learned too.
LEAST_OF_A_LANGUAGE = 40
UNKNOWN = "und"
BINS = 1 << 15
_SIZES = (1, 2, 3)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """How often the text's character n-grams fall into each bin; letters in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BINS, np.float32)
    grams = np.zeros(len(codes), np.uint32)
    for size in _SIZES:
        grams = grams[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        bins = ((grams ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
        counts += np.bincount(bins, minlength=BINS)
    return counts


@dataclass
class LanguageModel:
    """Weights by bin and language, with the inverse document frequencies of the bins."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        scaled = np.log1p(counts) * self.idf
        return scaled / max(float(np.linalg.norm(scaled)), 1e-9)

    def logits(self, text: str) -> np.ndarray:
        return self.vector(ngram_counts(text)) @ self.weights + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        chances = softmax(self.logits(text)[None] / self.temperature)[0]
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def fit(
    texts: list[str],
    languages: list[str],
    rate: float = 0.5,
    smoothing: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.001,
    passes: int = 4,
) -> LanguageModel:
    """Learns from the texts; every tenth is set aside for the temperature."""
    names = sorted(set(languages))
    classes = np.array([names.index(name) for name in languages], np.int64)
    # Sparse rows: the bins that a text has and its counts there.
    found, rows = np.zeros(BINS), []
    for text in texts:
        counts = ngram_counts(text)
        bins = np.flatnonzero(counts)
        found[bins] += 1
        rows.append((bins, counts[bins]))
    idf = np.log((1 + len(texts)) / (1 + found)).astype(np.float32) + 1
    # The last row of the weights belongs to the bias.
    total, squares, weights = (np.zeros((BINS + 1, len(names))) for _ in range(3))
    order = np.random.default_rng(0)
    learned = [i for i in range(len(texts)) if i % 10 or len(texts) < 50]
    for _ in range(passes):
        for i in order.permutation(learned):
            bins, counts = rows[i]
            values = np.log1p(counts) * idf[bins]
            values = np.append(values / max(float(np.linalg.norm(values)), 1e-9), 1.0)
            bins = np.append(bins, BINS)
            z, n = total[bins], squares[bins]
            kept = -(z - np.sign(z) * l1) / ((smoothing + np.sqrt(n)) / rate + l2)
            kept[np.abs(z) <= l1] = 0
            error = softmax((values @ kept)[None])[0]
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            total[bins] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * kept
            squares[bins] = grown
    weights = -(total - np.sign(total) * l1) / ((smoothing + np.sqrt(squares)) / rate + l2)
    weights[np.abs(total) <= l1] = 0
    model = LanguageModel(names, idf, weights[:-1].astype(np.float32), weights[-1].astype(np.float32))
    aside = [i for i in range(len(texts)) if not i % 10]
    if texts and aside:
        model.temperature = temperature(np.stack([model.logits(texts[i]) for i in aside]), classes[aside])
    return model


def train(documents: DataFrame, bound: int = TRAINING_ROWS) -> LanguageModel:
    """Fits a model on about ``bound`` labelled texts that are not held out, and a few more of rare languages.

    Rows without language, or whose text has no letter, teach nothing.
    """
    labelled = documents.select("doc_id", "text", "lang").where(
        ~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    rows = bounded_sample(labelled, "doc_id", bound, "lang", LEAST_OF_A_LANGUAGE).select("text", "lang", "doc_id").collect()
    rows = sorted((row for row in rows if has_letter(row.text)), key=lambda row: (row.doc_id, row.text, row.lang))
    return fit([row.text for row in rows], [row.lang for row in rows])


def identify(frame: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its calibrated probability) from each whole text.

    NULL texts and those without a letter are ``und`` with score 0, as is
    every text if the model knows no language. Columns of these names are
    replaced.
    """

    def compute(texts):
        found = [model.predict(value) for value in texts]
        return [[name for name, _ in found], [score for _, score in found]]

    results = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return with_computed(frame, [text], results, lambda: compute)
