"""Hard negatives for training an embedding model: rows of another label that are nearly as near as a positive.

Vectors are indexed by an inverted multi-index: each half of a vector belongs
to the nearest of a few codewords, and the pair of codewords names its cell.
For an anchor, a half can't score more than its codeword does plus the anchor's
length times the codeword's radius. A heap over both halves, each sorted by that
bound, hands out the cells by the sum. A search ends when no cell that is left
can change what it found, so its results are exact.

The index is cut into blocks and the anchors into chunks; a task holds one of
each. Positives are searched first; their scores give the windows in which the
negatives have to lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least so many hundredths of the positive, and at most as much.
HARDNESS = 80
BLOCK = 8192
CHUNK = 4096
# Codewords of each half; a block has their square of cells.
CODEWORDS = 16
_TRAINED_ROWS, _ROUNDS = 2048, 4
# Cells that are scored together.
_CELLS = 16
# Up to here floating-point numbers hold every integer.
_EXACT = 2**53


def _codebook(half: np.ndarray) -> np.ndarray:
    """Codewords of one half by k-means over a bounded share of a block's rows."""
    rows = half[:: ceil(len(half) / _TRAINED_ROWS)]
    words = rows[:: ceil(len(rows) / CODEWORDS)].copy()
    for _ in range(_ROUNDS):
        own = _nearest(rows, words)
        for word in np.unique(own):
            words[word] = rows[own == word].mean(axis=0)
    return words


def _nearest(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * half @ words.T, axis=1)


class MultiIndex:
    """The rows of an integer matrix by cell, visited in the order of the most that a cell can score."""

    def __init__(self, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        halves = [half.astype(np.float64) for half in (vectors[:, : self.middle], vectors[:, self.middle :])]
        self.words = [_codebook(half) for half in halves]
        codes = [_nearest(half, words) for half, words in zip(halves, self.words)]
        self.radii = []
        for half, words, own in zip(halves, self.words, codes):
            radii = np.full(len(words), -np.inf)  # a codeword without rows is never visited
            np.maximum.at(radii, own, np.sqrt(((half - words[own]) ** 2).sum(axis=1)))
            self.radii.append(radii)
        cells = codes[0] * len(self.words[1]) + codes[1]
        self.rows = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.rows], np.arange(len(self.words[0]) * len(self.words[1]) + 1))
        largest = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if vectors.shape[1] * largest**2 < _EXACT else vectors

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of the rows with an anchor, as exact integers."""
        if self.vectors.dtype == np.float64 and float(np.abs(anchor).max()) * float(np.abs(self.vectors[rows]).sum(axis=1).max()) < _EXACT:
            return (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows, cell by cell, and the most that any row after them can score."""
        bounds = []
        for half, words, radii in zip((anchor[: self.middle], anchor[self.middle :]), self.words, self.radii):
            half = half.astype(np.float64)
            bounds.append(words @ half + sqrt(half @ half) * radii)
        order = [np.argsort(-bound, kind="stable") for bound in bounds]
        # Rounding must not make a bound too small.
        room = 1 + 1e-9 * float(np.abs(anchor).sum() + 1) * (1 + max(float(np.abs(words).max(initial=0)) for words in self.words))
        left, right = ([float(b) for b in bound[o] if b > -np.inf] for bound, o in zip(bounds, order))
        heap, rows = [(-left[0] - right[0], 0, 0)], []
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = order[0][i] * len(self.words[1]) + order[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                rows.append(self.rows[self.starts[cell] : self.starts[cell + 1]])
            if rows and (len(rows) == _CELLS or not heap):
                yield np.concatenate(rows), -heap[0][0] + room if heap else -np.inf
                rows = []


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _positives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
    """The anchor's best rows of its own label in this block."""
    found, scored = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, most in index.visit(anchor["vector"]):
        rows = rows[(labels[rows] == anchor["label"]) & (ids[rows] != anchor["id"])]
        if len(rows):
            found, scored = np.append(found, ids[rows]), np.append(scored, index.scores(rows, anchor["vector"]))
            best = _best(found, scored, POSITIVES)
            found, scored = found[best], scored[best]
        if len(found) == POSITIVES and scored[-1] > most:
            break
    for key, score in zip(found.tolist(), scored.tolist()):
        yield anchor["id"], key, score


def _negatives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
    """For each of the anchor's positives, the best rows of other labels in its window in this block."""
    windows = [(key, score, -(-HARDNESS * score // 100)) for key, score in anchor["positives"] if score >= 0]
    found = {key: np.zeros((2, 0), np.int64) for key, _, _ in windows}
    for rows, most in index.visit(anchor["vector"]) if windows else ():
        rows = rows[labels[rows] != anchor["label"]]
        scores = index.scores(rows, anchor["vector"]) if len(rows) else np.zeros(0, np.int64)
        certain = True
        for key, highest, lowest in windows:
            inside = (scores >= lowest) & (scores <= highest)
            if inside.any():
                pool = np.hstack([found[key], [ids[rows[inside]], scores[inside]]])
                found[key] = pool[:, _best(*pool, NEGATIVES)]
            full = found[key].shape[1] == NEGATIVES and found[key][1, -1] > most
            certain &= bool(full or lowest > most)
        if certain:
            break
    for key, highest, _ in windows:
        for negative, score in found[key].T.tolist():
            yield anchor["id"], key, highest, negative, score


def _searched(
    rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, search: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Every block of rows searched for every chunk of anchors."""

    def part(key: str, parts: int):
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def copies(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    columns = ["block", "chunk", F.size("vector").alias("length"), "id", "label", "vector", "positives", "is_anchor"]
    indexed = rows.withColumns({"block": part("id", blocks), "positives": none, "is_anchor": F.lit(False)})
    asked = anchors.withColumns({"chunk": part("id", chunks), "is_anchor": F.lit(True)})
    cells = indexed.withColumn("chunk", copies(chunks)).select(*columns)
    cells = cells.union(asked.withColumn("block", copies(blocks)).select(*columns))

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        of = cell.column("is_anchor").to_numpy()
        ids, labels = cell.column("id").to_numpy(), cell.column("label").to_numpy()
        vectors = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = []
        if of.any() and not of.all():
            index = MultiIndex(vectors[~of])
            positives = cell.column("positives").filter(pa.array(of)).to_pylist()
            for key, label, vector, own in zip(ids[of].tolist(), labels[of].tolist(), vectors[of], positives):
                anchor = {"id": key, "label": label, "vector": vector, "positives": [tuple(p.values()) for p in own or ()]}
                found += search(index, ids[~of], labels[~of], anchor)
        names = [column.split()[0] for column in schema.split(", ")]
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return cells.groupBy("block", "chunk", "length").applyInArrow(run, schema)


def _ranked(found: DataFrame, groups: list[str], key: str, score: str, count: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the negatives of highest score in the positive's window.

    Both frames have an integer ``key``, a ``label`` and an integer ``vector``;
    a score is the inner product with the anchor. An anchor's positives are the
    ``POSITIVES`` best other rows of its label, its negatives rows of other
    labels that score at most as much as the positive and at least ``HARDNESS``
    hundredths of it, ``NEGATIVES`` for each positive. Ties go to the smaller
    key; where there are fewer rows, all are taken. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. Rows take
    no part if their key, label, vector or a component is NULL, or if no anchor
    has a vector of that length. Of rows that repeat a key, the one with the
    smallest label and vector counts.
    """

    def usable(frame: DataFrame) -> DataFrame:
        columns = {"id": F.col(key).cast("long"), "label": F.col(label).cast("long"), "vector": F.col(vector).cast("array<bigint>")}
        frame = frame.select(*(column.alias(name) for name, column in columns.items()))
        whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        frame = frame.where(whole & (F.size("vector") > 0)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        return frame.select("id", "row.label", "row.vector")

    rows, anchors = usable(rows), usable(anchors)
    blocks, chunks = max(1, ceil(rows.count() / BLOCK)), max(1, ceil(anchors.count() / CHUNK))
    alone = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>"))
    positives = _searched(rows, alone, blocks, chunks, _positives, "anchor_id long, positive_id long, positive_score long")
    positives = _ranked(positives, ["anchor_id"], "positive_id", "positive_score", POSITIVES)
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    negatives = _searched(rows, anchors.join(positives, "id"), blocks, chunks, _negatives, schema)
    ranked = _ranked(negatives, ["anchor_id", "positive_id"], "negative_id", "negative_score", NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
