"""Near-duplicate embeddings by search in one flat graph of near vectors.

Vectors of one label are clustered around drawn pivots. Each goes to its two
nearest clusters, so the shards overlap. A task builds a graph over a shard: it
searches the graph for each vector, keeps of what it finds those that no nearer
one already leads to (robust pruning), and draws the links back. The adjacency
lists that a vector has in its shards are joined, which makes one graph of all.

Each vector is then searched for in that graph, region by region, from the
region's medoid and from its own node. The search is greedy, and expands every
vector within range until no more turn up. A part of each batch is compared
with all vectors of the region; where too many were missed, the batch is
searched again more widely. Links are confirmed in double precision.

Equal vectors are one node, so copies never meet.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import stored
from stationlake.llm.links import components

SIMILAR = 0.98
# Vectors of a shard in the mean, and in a task at most twice as many; queries of a task at most eight times.
SHARD = 8192
# Pivots over all labels: what every executor is sent.
PIVOTS = 16_384
DEGREE = 20
# Nearest nodes that a search keeps, when the graph is built and when it is asked.
BUILD_BEAM, BEAM = 32, 64
# A link is dropped if a kept one leads so many times nearer to its end.
ALPHA = 1.2
# Share of the links of the audited vectors that a search has to find.
RECALL = 0.97
# The most that a search is widened for it.
WIDEST = 8
_AUDITED = 8
_BATCH = 256
_SLICE = 65_536


def _products(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows ``a`` and ``b``, pair by pair, in slices."""
    starts = range(0, len(a), _SLICE)
    parts = [np.einsum("ij,ij->i", left[a[i : i + _SLICE]], right[b[i : i + _SLICE]]) for i in starts]
    return np.concatenate(parts) if parts else np.zeros(0)


class FlatGraph:
    """Unit vectors with links to others, ``-1`` where a node has fewer than the most."""

    def __init__(self, units: np.ndarray, links: np.ndarray | None = None):
        self.units, self.links = units.astype(np.float32), links
        self.medoid = int(np.argmax(self.units @ self.units.mean(axis=0)))
        if links is None:
            self._build()
        origins, ends = np.nonzero(self.links >= 0)[0], self.links[self.links >= 0]
        owners, ends = np.append(origins, ends), np.append(ends, origins)
        order = np.argsort(owners, kind="stable")
        # The links of all nodes in both directions, one node after the other, and where each one's begin.
        self.both, self.first = ends[order], np.searchsorted(owners[order], np.arange(len(units) + 1))

    def _build(self) -> None:
        """Starts from random links and replaces each node's in two passes by what a search for it finds."""
        count = len(self.units)
        draw = np.random.default_rng(count)
        self.links = draw.integers(0, count, (count, DEGREE), dtype=np.int64)
        self.links = self._pruned(np.arange(count), self.links)
        for _ in range(2):
            order = draw.permutation(count)
            for start in range(0, count, _BATCH):
                nodes = order[start : start + _BATCH]
                found, _ = self._nearest(self.units[nodes], self._starts(nodes), BUILD_BEAM)
                self.links[nodes] = self._pruned(nodes, np.hstack([found, self.links[nodes]]))
                self._link_back(nodes)

    def _starts(self, nodes: np.ndarray) -> np.ndarray:
        """The medoid, and the node itself where it has one."""
        return np.column_stack([np.full(len(nodes), self.medoid), np.where(nodes == self.medoid, -1, nodes)])

    def _link_back(self, nodes: np.ndarray) -> None:
        """Adds the nodes to the links of those that they link to."""
        ends, origins = self.links[nodes].ravel(), np.repeat(nodes, DEGREE)
        order = np.argsort(ends, kind="stable")
        order = order[ends[order] >= 0]
        targets, first, counts = np.unique(ends[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(first, counts)
        new = np.full((len(targets), DEGREE), -1)
        fits = place < DEGREE
        new[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = origins[order][fits]
        self.links[targets] = self._pruned(targets, np.hstack([self.links[targets], new]))

    def _pruned(self, nodes: np.ndarray, pool: np.ndarray) -> np.ndarray:
        """Of each node's pool, the nearest that no nearer one kept leads to."""
        parts = [self._pruned_part(nodes[i : i + _BATCH], pool[i : i + _BATCH]) for i in range(0, len(nodes), _BATCH)]
        return np.vstack(parts)

    def _pruned_part(self, nodes: np.ndarray, pool: np.ndarray) -> np.ndarray:
        pool, rows = np.sort(pool, axis=1), np.arange(len(nodes))
        pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
        pool[pool == nodes[:, None]] = -1
        near = np.einsum("id,ijd->ij", self.units[nodes], self.units[pool])
        near[pool < 0] = -np.inf
        order = np.argsort(-near, axis=1)
        pool, near = np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.units[pool]
        among = vectors @ vectors.transpose(0, 2, 1)
        kept, alive = np.full((len(nodes), DEGREE), -1), pool >= 0
        for place in range(DEGREE):
            pick = alive.argmax(axis=1)
            left = alive[rows, pick]
            if not left.any():
                break
            kept[left, place] = pool[rows, pick][left]
            alive &= ALPHA**2 * (1 - among[rows, pick]) > 1 - near  # squares of distances
            alive[rows, pick] = False
        return kept

    def _nearest(self, asked: np.ndarray, starts: np.ndarray, beam: int, least: float = np.inf):
        """The ``beam`` nodes nearest to each vector that a greedy search finds, and all pairs met that score ``least``."""
        seen = np.zeros((len(asked), len(self.units) + 1), bool)
        seen[:, -1] = True  # for links that are -1
        ids, scores = np.full((len(asked), beam), -1), np.full((len(asked), beam), -np.inf, np.float32)
        done, active, new, hits = np.ones(ids.shape, bool), np.arange(len(asked)), starts, []
        while len(active):
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            got = np.where(fresh, np.einsum("id,ijd->ij", asked[active], self.units[new]), -np.inf)
            hit = np.nonzero(got >= least)
            hits.append(np.stack([active[hit[0]], new[hit]]))
            pools = [np.hstack(pair) for pair in ((ids[active], new), (scores[active], got), (done[active], ~fresh))]
            best = np.argpartition(-pools[1], beam - 1, axis=1)[:, :beam]
            ids[active], scores[active], done[active] = (np.take_along_axis(pool, best, 1) for pool in pools)
            waiting = np.where(done[active], -np.inf, scores[active])
            pick = waiting.argmax(axis=1)
            left = waiting[np.arange(len(active)), pick] > -np.inf
            active, pick = active[left], pick[left]
            done[active, pick] = True
            new = self.links[ids[active, pick]]
        ids[scores == -np.inf] = -1
        return ids, self._spread(asked, seen, np.hstack(hits), least) if least < np.inf else None

    def _spread(self, asked: np.ndarray, seen: np.ndarray, hits: np.ndarray, least: float) -> np.ndarray:
        """The pairs in range, with all that links between nodes in range add to them.

        Links count in both directions here: the centre of a dense group can't link to all that link to it.
        """
        found, waiting = [hits], [hits]
        while waiting:
            edge = waiting.pop()
            counts = self.first[edge[1] + 1] - self.first[edge[1]]
            total = np.cumsum(counts)
            if edge.shape[1] > 1 and total[-1] > _SLICE * 8:
                waiting += np.array_split(edge, 2, axis=1)
                continue
            ends = np.arange(counts.sum()) + np.repeat(self.first[edge[1]] - total + counts, counts)
            queries, nodes = np.repeat(edge[0], counts), self.both[ends]
            fresh = ~seen[queries, nodes]
            pairs = np.unique(queries[fresh] * len(self.units) + nodes[fresh])
            queries, nodes = pairs // len(self.units), pairs % len(self.units)
            seen[queries, nodes] = True
            near = _products(asked, queries, self.units, nodes) >= least
            if near.any():
                found.append(np.stack([queries[near], nodes[near]]))
                waiting.append(found[-1])
        return np.hstack(found)

    def within(self, asked: np.ndarray, nodes: np.ndarray, similar: float) -> np.ndarray:
        """Pairs of a vector and a node whose cosine is ``similar`` or more; ``nodes`` are the vectors' own, or -1."""
        exact, least, beam = asked.astype(np.float64), similar - 1e-5, BEAM
        asked = asked.astype(np.float32)
        audited = np.arange(0, len(asked), max(1, len(asked) // _AUDITED))
        every = np.argwhere(asked[audited] @ self.units.T >= similar)
        links = np.count_nonzero(nodes[audited[every[:, 0]]] != every[:, 1])
        while True:
            _, pairs = self._nearest(asked, self._starts(nodes), beam, least)
            found = np.count_nonzero(np.isin(pairs[0], audited) & (nodes[pairs[0]] != pairs[1]))
            if beam >= min(WIDEST * BEAM, len(self.units)) or found >= RECALL * links:
                return pairs
            beam = min(2 * beam, len(self.units))


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all members of linked groups the smallest number among them."""
    while True:
        low = np.minimum(group[a], group[b])
        if (group[a] == low).all() and (group[b] == low).all():
            return
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group[:] = group[group]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _built(shard: pa.Table) -> pa.Table:
    """Each vector's links within a shard."""
    ids = shard.column("id").to_numpy()
    graph = FlatGraph(_matrix(shard.column("unit"), len(ids)))
    links = [ids[own[own >= 0]] for own in graph.links]
    return pa.table({"id": ids, "links": pa.array(links, pa.list_(pa.int64()))})


def _searched(region: pa.Table, similar: float) -> pa.Table:
    """How many vectors each one in a region is linked with, and the least of its group there."""
    region = region.sort_by("id")
    ids, weights = region.column("id").to_numpy(), region.column("weight").to_numpy()
    units, asks = _matrix(region.column("unit"), len(ids)), region.column("asks").to_numpy()
    places = np.flatnonzero(region.column("indexed").to_numpy())
    nodes = np.full(len(ids), -1)
    nodes[places] = np.arange(len(places))
    linked, group = np.where(asks & (nodes >= 0), weights - 1, 0), np.arange(len(ids))
    if len(places):
        graph = FlatGraph(units[places], _adjacency(ids[places], region.column("links").take(pa.array(places))))
        for start in range(0, int(asks.sum()), _BATCH):
            rows = np.flatnonzero(asks)[start : start + _BATCH]
            a, b = graph.within(units[rows], nodes[rows], similar)
            a, b = rows[a], places[b]
            near = (a != b) & (_products(units, a, units, b) >= similar)
            a, b = a[near], b[near]
            np.add.at(linked, a, weights[b])
            _join(group, a, b)
    told = asks | (group != np.arange(len(ids)))
    return pa.table({"id": ids[told], "n_links": linked[told], "least": ids[group][told]})


def _adjacency(ids: np.ndarray, links: pa.ChunkedArray) -> np.ndarray:
    """Links by id as places among the sorted ids; links that leave the region are left out."""
    links = links.combine_chunks()
    ends, owners = links.flatten().to_numpy(), np.repeat(np.arange(len(ids)), links.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
    owners, at = owners[ids[at] == ends], at[ids[at] == ends]
    counts = np.bincount(owners, minlength=len(ids))
    matrix = np.full((len(ids), max(1, counts.max(initial=0))), -1)
    matrix[owners, np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)] = at
    return matrix


def _sharded(classes: DataFrame, shard_rows: int) -> DataFrame:
    """Each vector in the clusters of its two nearest pivots of its label and length; ``home`` marks the nearest."""
    every = max(shard_rows, ceil(classes.count() / PIVOTS))
    drawn = classes.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("label", "id", "unit").collect()
    pivots = {}
    for row in sorted(drawn):
        pivots.setdefault((row.label, len(row.unit)), []).append(row.unit)
    pivots = classes.sparkSession.sparkContext.broadcast({key: np.array(units) for key, units in pivots.items()})

    def run(batches):
        for batch in batches:
            clusters = []
            for label, unit in zip(batch.column("label").to_pylist(), batch.column("unit")):
                known = pivots.value.get((label, len(unit)))
                clusters.append([0] if known is None else np.argsort(-(known @ unit.values.to_numpy()), kind="stable")[:2])
            owner = np.repeat(np.arange(len(clusters)), [len(c) for c in clusters])
            home = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
            shard = np.concatenate(clusters).astype(np.int32) if clusters else np.zeros(0, np.int32)
            out = batch.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(shard), pa.array(home)], names=[*batch.schema.names, "shard", "home"])

    columns = "label long, id long, weight long, length int, unit array<double>"
    return classes.select("label", "id", "weight", "length", "unit").mapInArrow(run, f"{columns}, shard int, home boolean")


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    similar: float = SIMILAR,
    shard_rows: int = SHARD,
) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked if their cosine is ``similar`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest key that links lead to, and ``kept`` marks the row with that key.
    Vectors that are NULL, zero, or hold NULL or a number that isn't finite,
    and those without label, are linked with nothing, nor are vectors of
    different length. Rows that repeat a key and vector are linked with each
    other; a row without key has no component and is kept.

    Links are found by search, so a few may be missed; none is wrong.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("unit"))
    finite = F.forall("unit", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("unit", lambda x: x != 0)
    rows = rows.withColumn("digest", F.when(usable, F.sha2(F.col("unit").cast("string").cast("binary"), 256)))
    classes = rows.where("digest is not null").groupBy("label", "digest").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit")
    )
    # Scaled by the largest component first, so that no square is too large or small.
    largest = F.array_max(F.transform("unit", F.abs))
    classes = classes.withColumn("unit", F.transform("unit", lambda x: x / largest))
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    classes = classes.withColumn("norm", length).withColumn("unit", F.transform("unit", lambda x: x / F.col("norm")))
    classes = stored(classes.withColumn("length", F.size("unit")).drop("norm"), "vector-classes")

    shard = ["label", "length", "shard"]
    members = _sharded(classes, shard_rows)
    sizes = members.groupBy(*shard).count().select(*shard, F.ceil(F.col("count") / (2 * shard_rows)).alias("parts"))
    members = members.join(sizes, shard).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    members = stored(members.withColumn("chunk", F.floor(F.col("part") / 4)), "vector-shards")
    graph = members.groupBy(*shard, "part").applyInArrow(_built, "id long, links array<long>")
    graph = stored(graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links")), "vector-links")

    # A large cluster has several parts, and its vectors are searched for in each, some parts' at a time.
    parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("parts") - 1) / 4))
    place = lambda part, chunk, indexed, asks: F.struct(part.alias("part"), chunk.alias("chunk"), indexed.alias("indexed"), asks.alias("asks"))
    indexed = F.transform(chunks, lambda c: place(F.col("part"), c, F.lit(True), F.col("home") & (c == F.col("chunk"))))
    asking = F.transform(F.filter(parts, lambda p: F.col("home") & (p != F.col("part"))), lambda p: place(p, F.col("chunk"), F.lit(False), F.lit(True)))
    regions = members.join(graph, "id").withColumn("to", F.explode(F.concat(indexed, asking)))
    regions = regions.select(*shard, "to.*", "id", "weight", "unit", "links")
    found = regions.groupBy(*shard, "part", "chunk").applyInArrow(lambda region: _searched(region, similar), "id long, n_links long, least long")
    found = stored(found, "vector-groups")

    groups = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = components(found.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    groups = classes.select("label", "digest", "id").join(groups, "id").join(linked, "id", "left")
    groups = groups.select("label", "digest", "n_links", F.coalesce("component_id", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select("id", "label", "digest").join(groups, ["label", "digest"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
