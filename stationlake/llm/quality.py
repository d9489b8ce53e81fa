"""Quality classification of documents: random-indexing word vectors and a small neural network.

Every word has a sparse random index vector; the vector of a word sums the
index vectors of its neighbours over the training texts, so words used alike
point alike, without any decomposition. A document pools the vectors of all
its words, together with how much they agree, which repetition drives up. A
network of two layers turns that into a probability, calibrated by a
temperature on rows set aside.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from stationlake.llm.batches import in_slices, with_computed
from stationlake.llm.training import bounded_sample, held_out, softmax, temperature

# Texts that the model is fitted on, and words that it has vectors of, at most.
TRAINING_ROWS = 8_000
VOCABULARY = 30_000
# Score from which on a document counts as good.
GOOD = 0.3
SIZE = 24
_ENTRIES = 4  # of an index vector that are not zero
_REACH = 2  # neighbours on each side
_PARTS = re.compile(r"\w+|[^\w\s]+")


def index_vectors(words: list[str]) -> np.ndarray:
    """Each word's own sparse random vector, from its hash, so it is the same on every machine."""
    hashes = np.array([zlib.crc32(word.encode("utf-8", "surrogatepass")) for word in words], np.uint64)
    vectors = np.zeros((len(words), SIZE), np.float32)
    for entry in range(1, _ENTRIES + 1):
        mixed = (hashes + np.uint64(entry)) * np.uint64(0x9E3779B97F4A7C15)
        places = (mixed >> np.uint64(33)) % np.uint64(SIZE)
        vectors[np.arange(len(words)), places.astype(np.int64)] += 1 - 2 * (mixed >> np.uint64(63)).astype(np.float32)
    return vectors


def neighbour_sums(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The texts' words; for each, how often it occurs and the sum of its neighbours' index vectors."""
    ids: dict[str, int] = {}
    found = []
    for text in texts:
        found += [ids.setdefault(word, len(ids)) for word in _PARTS.findall(text)]
        found += [-1] * _REACH  # neighbours end with the text
    places = np.array(found, np.int64)
    inside = places >= 0
    words = places[inside]
    sums = [np.bincount(words, minlength=len(ids))]
    # One entry of the vectors at a time: a whole vector for every word of the texts takes SIZE times the memory.
    for entries in np.vstack([index_vectors(list(ids)), np.zeros((1, SIZE), np.float32)]).T:
        entries = entries[places]
        around = np.zeros_like(entries)
        for step in range(1, _REACH + 1):
            around[step:] += entries[:-step]
            around[:-step] += entries[step:]
        sums.append(np.bincount(words, around[inside], len(ids)))
    return list(ids), np.column_stack(sums)


@dataclass
class WordVectors:
    """Unit vectors of known words; all others share the last row, which is zero."""

    words: list[str]
    vectors: np.ndarray
    rows: dict[str, int] = field(init=False, repr=False)

    def __post_init__(self):
        self.rows = {word: i for i, word in enumerate(self.words)}

    def pooled(self, text: str) -> np.ndarray:
        """Mean and spread of the vectors of all words, and how far the words repeat."""
        parts = _PARTS.findall(text)
        if not parts:
            return np.zeros(2 * SIZE + 5, np.float32)
        rows = np.fromiter(map(self.rows.get, parts, repeat(len(self.words))), np.int64, len(parts))
        vectors = self.vectors[rows]
        mean = vectors.mean(axis=0)
        spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", vectors, vectors) / len(parts) - mean**2, 0))
        repeated = [sum(map(str.__eq__, parts, parts[step:])) / len(parts) for step in (1, 2)]
        unknown = np.mean(rows == len(self.words))
        rest = [np.log(len(parts)) / 5, len(set(parts)) / len(parts), *repeated, unknown]
        return np.concatenate([mean, spread, rest]).astype(np.float32)


@dataclass
class QualityModel:
    words: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ first + first_bias, 0) @ second + second_bias

    def score(self, text: str | None) -> float:
        return float(softmax(self.logits(self.words.pooled(text or "")[None]) / self.temperature)[0, 1])


def fit(words: WordVectors, pooled: np.ndarray, classes: np.ndarray, hidden: int = 32, passes: int = 60) -> QualityModel:
    """Trains the network with Adam on nine tenths of the rows; the rest set the temperature."""
    random = np.random.default_rng(0)
    aside = np.arange(len(classes)) % 10 == 0 if len(classes) >= 50 else np.zeros(len(classes), bool)
    width = pooled.shape[1]
    layers = [
        random.normal(0, np.sqrt(2 / width), (width, hidden)),
        np.zeros(hidden),
        random.normal(0, np.sqrt(2 / hidden), (hidden, 2)),
        np.zeros(2),
    ]
    model = QualityModel(words, pooled[~aside].mean(axis=0), pooled[~aside].std(axis=0) + 1e-3, layers)
    inputs, wanted = (pooled[~aside] - model.centre) / model.scale, np.eye(2)[classes[~aside]]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    step = 0
    for epoch in range(passes):
        order = random.permutation(len(inputs))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            x = inputs[batch]
            active = np.maximum(x @ layers[0] + layers[1], 0)
            error = (softmax(active @ layers[2] + layers[3]) - wanted[batch]) / len(batch)
            back = (error @ layers[2].T) * (active > 0)
            slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), active.T @ error + 1e-4 * layers[2], error.sum(0)]
            for layer, slope, (mean, square) in zip(layers, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                rate = 0.003 * (1 - epoch / passes)
                layer -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        model.temperature = temperature(model.logits(pooled[aside]), classes[aside])
    return model


def _word_vectors(texts: DataFrame) -> WordVectors:
    """Vectors of the commonest words of the column ``text``, summed by Spark over its partitions."""
    names = [f"sum{i}" for i in range(SIZE + 1)]

    def summed(batches):
        for batch in in_slices(batches):
            words, sums = neighbour_sums(batch.column(0).to_pylist())
            columns = [pa.array(words, pa.string()), *(pa.array(column) for column in sums.T)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", *names])

    schema = "word string, " + ", ".join(f"{name} double" for name in names)
    totals = texts.mapInArrow(summed, schema).groupBy("word").agg(*(F.sum(name).alias(name) for name in names))
    # As an Arrow table: for collect(), the driver would merge the commonest words of every partition itself.
    rows = totals.orderBy(F.desc(names[0]), "word").limit(VOCABULARY).toArrow()
    vectors = np.column_stack([rows[name].to_numpy().astype(np.float32) for name in names[1:]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    return WordVectors(rows["word"].to_pylist(), np.vstack([vectors, np.zeros((1, SIZE), np.float32)]))


def train(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> QualityModel | None:
    """Fits word vectors and network on about ``bound`` labelled texts that are not held out.

    A document labelled twice counts by its higher label; NULL labels and
    texts teach nothing. None if both labels don't occur.
    """
    spark = documents.sparkSession
    known = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    # Ids and labels only. As an Arrow table, which needs no further Python workers to become a frame again.
    chosen = spark.createDataFrame(bounded_sample(known, "doc_id", bound).toArrow(), known.schema)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "doc_id", "quality").persist()
    words = _word_vectors(sample.select("text"))

    def pooled(batches):
        for batch in in_slices(batches):
            vectors = [words.pooled(text).tolist() for text in batch.column(0).to_pylist()]
            arrays = [pa.array(vectors, pa.list_(pa.float32())), batch.column(1), batch.column(2)]
            yield pa.RecordBatch.from_arrays(arrays, names=["pooled", "doc_id", "quality"])

    found = sample.mapInArrow(pooled, "pooled array<float>, doc_id long, quality int").toArrow()
    sample.unpersist()
    classes = found["quality"].to_numpy().astype(np.int64)
    if len(set(classes.tolist())) < 2:
        return None
    inputs = found["pooled"].combine_chunks().flatten().to_numpy().reshape(len(classes), -1)
    order = np.lexsort([*inputs.T[::-1], found["doc_id"].to_numpy()])
    return fit(words, inputs[order], classes[order])


def score_quality(frame: DataFrame, model: QualityModel | None, text: str = "text", good: float = GOOD) -> DataFrame:
    """Adds ``score`` (how likely the text is good, 0 to 1) and ``predicted`` (1 from ``good`` on).

    Whole texts are read; NULL and empty ones are scored as texts without
    words. Without a model every score is 0.5. Columns of these names are
    replaced.
    """

    def compute(texts):
        return [[0.5 if model is None else model.score(value) for value in texts]]

    scored = with_computed(frame, [text], [StructField("score", DoubleType())], lambda: compute)
    return scored.withColumn("predicted", (F.col("score") >= good).cast("int"))
