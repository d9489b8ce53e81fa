"""Nearest neighbours by collision counting on single projections.

Every vector is projected on a set of random directions, and each direction
keeps its projections in a sorted array. A query opens a window around its own
projection in every array; a vector that lies in enough windows at once is a
candidate and is compared exactly. Windows widen until vectors as near as the
best ones found would have been candidates already, so a query in a dense
region stops early. Widening only adds the new ends of each window.

Vectors are indexed in blocks, one in a task: each is moved and indexed once.
The queries go to every block and pass through it batch by batch, so neither the
index nor the queries have to fit one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.batches import limit_batches

NEIGHBOURS = 20
BLOCK = 16_384
PROJECTIONS = 32
# Half a window's width for a radius of one, and how often a vector at that radius then collides.
WIDTH = 1.4
COLLIDES = 0.8385
# Collisions below the expected number that a candidate may have, in standard deviations.
SLACK = 1.3
# A search ends when its last result is at most so many times as far as vectors that can't have been missed.
APPROXIMATION = 1.05
_FIRST_RADIUS, _WIDEN = 0.2, 2.0


class ProjectionIndex:
    """Sorted projections of the rows of a matrix, searched for the largest inner products."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.norm = sqrt(squares.max())
        # One more dimension gives all rows the same length; the nearest then have the largest product.
        rest = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        self.directions = self._directions(vectors.shape[1] + 1)
        projected = (np.column_stack([self.vectors, rest]) / self.norm) @ self.directions
        order = np.argsort(projected, axis=0, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=0).T.copy()
        self.order = order.T.copy()
        self.needed = int(PROJECTIONS * COLLIDES - SLACK * sqrt(PROJECTIONS * COLLIDES * (1 - COLLIDES)))

    @staticmethod
    def _directions(size: int) -> np.ndarray:
        """Random directions as columns, at right angles to each other as far as there is room."""
        random, blocks = np.random.default_rng(7), []
        for _ in range(ceil(PROJECTIONS / size)):
            square, _ = np.linalg.qr(random.normal(size=(size, size)))
            blocks.append(square * sqrt(size))
        return np.hstack(blocks)[:, :PROJECTIONS]

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and products of the ``count`` best rows found whose id isn't ``own``; ties go to smaller ids."""
        query = query.astype(np.float64)
        length = sqrt(float(query @ query))
        centre = np.append(query / length, 0.0) @ self.directions
        rows = len(self.vectors)
        collisions, seen = np.zeros(rows, np.int64), np.zeros(rows, bool)
        low = high = np.array([np.searchsorted(a, c) for a, c in zip(self.sorted, centre)])
        places, products = np.zeros(0, np.int64), np.zeros(0)
        radius = _FIRST_RADIUS
        while True:
            reach = WIDTH * radius
            ends = [np.searchsorted(a, (c - reach, c + reach)) for a, c in zip(self.sorted, centre)]
            new_low, new_high = np.minimum(low, [e[0] for e in ends]), np.maximum(high, [e[1] for e in ends])
            added = []
            for order, a, b, c, d in zip(self.order, new_low.tolist(), low.tolist(), high.tolist(), new_high.tolist()):
                added += (order[a:b], order[c:d])
            collisions += np.bincount(np.concatenate(added), minlength=rows)
            low, high = new_low, new_high
            found = np.flatnonzero((collisions >= self.needed) & ~seen)
            seen[found] = True
            found = found[ids[found] != own]
            places = np.concatenate([places, found])
            products = np.concatenate([products, np.einsum("ij,j->i", self.vectors[found], query)])
            best = np.lexsort((ids[places], -products))[:count]
            places, products = places[best], products[best]
            whole = bool((high - low == rows).all())
            farthest = 2.0
            if len(places) == count:
                farthest = sqrt(max(2 - 2 * products[-1] / (self.norm * length), 0)) / APPROXIMATION
            if whole or len(places) == count and farthest <= radius:
                return places, products
            # Going straight to the distance of the last one found is enough: it can only shrink.
            radius = min(radius * _WIDEN, farthest) if len(places) == count else radius * _WIDEN


def _by_length(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows' ids and vectors as a matrix, for each length of vector. Of rows that repeat an id, the first counts."""
    ids = rows.column("id").to_numpy()
    first = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    lengths = rows.column("length").to_numpy()
    for length in np.unique(lengths[first]).tolist():
        places = np.flatnonzero(first & (lengths == length))
        vectors = rows.column("vector").take(pa.array(places)).combine_chunks().flatten()
        yield length, ids[places], vectors.to_numpy(zero_copy_only=False).reshape(len(places), length)


def _search_block(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Indexes the vectors of a block, which come first, and searches it for each query after them."""
    waiting, indexes, last = [], None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        indexed = int(np.count_nonzero(~rows.column("is_query").to_numpy()))
        waiting.append(rows.slice(0, indexed))
        queries = rows.slice(indexed)
        if last is not None:  # a query that the batch before has had already
            queries = queries.filter(pa.array(queries.column("id").to_numpy() != last))
        if not len(queries):
            continue
        last = queries.column("id")[-1].as_py()
        if indexes is None:
            block = pa.concat_tables(waiting)
            indexes = {length: (ProjectionIndex(vectors), ids) for length, ids, vectors in _by_length(block)}
        waiting = []
        for length, asking, vectors in _by_length(queries):
            if length in indexes:
                index, ids = indexes[length]
                found = [index.search(query, ids, own, count) for own, query in zip(asking.tolist(), vectors)]
                owners = np.repeat(asking, [len(places) for places, _ in found])
                places, products = (np.concatenate(column) for column in zip(*found))
                columns = [pa.array(column) for column in (owners, ids[places], products)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = NEIGHBOURS
) -> DataFrame:
    """Each query's rows of largest inner product: query_id, rank, vec_id, score.

    Both frames have the columns ``key`` and ``vector``. A query doesn't find
    rows of its own key; equal scores go to the smaller key. Rows without key
    and vectors that are NULL, zero, or hold NULL or a number that isn't finite
    take no part, nor do vectors of another length than the query's. A query
    with fewer than ``count`` candidates gets all of them. Of rows that repeat a
    key, the one with the smallest vector counts, among queries too.
    """

    def usable(frame: DataFrame) -> DataFrame:
        frame = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    limit_batches(vectors)
    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, ceil(vectors.count() / BLOCK))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["block", "id", "vector", F.size("vector").alias("length"), "is_query"]
    rows = vectors.withColumns({"block": own, "is_query": F.lit(False)}).select(*columns)
    rows = rows.union(queries.withColumn("is_query", F.lit(True)).withColumn("block", every).select(*columns))
    rows = rows.repartitionById(blocks, "block").sortWithinPartitions("is_query", "id", "vector")
    found = rows.mapInArrow(lambda batches: _search_block(batches, count), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
