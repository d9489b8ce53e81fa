"""Near-duplicate documents by an inverted join over MinHash signatures.

Every document is posted under each of its signature's coordinate-value pairs.
A posting list is kept in the order of the coordinates that follow, so alike
documents lie side by side, and only stretches that agree in a prefix of those
coordinates are merged; the rest of a list is skipped. Within a stretch,
neighbours are paired, and all members with the one that has most neighbours
like itself and with one drawn by hash: pairs grow with the documents, not with the square
of a group. Pairs whose signatures agree in enough coordinates are then
confirmed on their full shingle sets.

That joins most groups, but can miss links, mainly among texts of one template.
An exact join on the rarest shingles then finds every similar pair that is not
in one group yet.

Documents with equal sets are one class from the start, so copies never meet.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import in_slices, stored
from stationlake.llm.links import components
from stationlake.llm.shingles import mixed, shingle_set, signature, similarity
from stationlake.sinks.scratch import materialize, remove

# Hundredths of the union that the intersection of two sets has to reach.
SIMILAR = 85
COORDINATES = 40
# Coordinates in which neighbours of a posting list have to agree, and those that order it.
PREFIX = 4
ORDER = 4
# How many pairs just at the limit may be lost for their signatures.
MISSED = 0.001
_REMEMBERED_SETS = 1000
# Counters of shingle frequencies; texts that share one only make the order of shingles less apt.
BUCKETS = 1 << 22
_BUCKET_SHIFT = np.uint64(42)
_PART = 1024


def match_threshold(similar: int, coordinates: int = COORDINATES) -> int:
    """The most equal coordinates to ask for while MISSED of the pairs at the limit have fewer."""
    chance, missed = similar / 100, 0.0
    for count in range(coordinates + 1):
        missed += comb(coordinates, count) * chance**count * (1 - chance) ** (coordinates - count)
        if missed > MISSED:
            return count
    return coordinates


def _sketches(documents: DataFrame) -> DataFrame:
    """Size, digest and signature of each document's shingle set; no digest for an empty one."""

    def run(batches):
        for batch in in_slices(batches):
            sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
            digests = [blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None for found in sets]
            signatures = [signature(found, COORDINATES).tobytes() if len(found) else None for found in sets]
            columns = [batch.column(0), [len(found) for found in sets], digests, signatures]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_shingles", "digest", "signature"])

    return documents.mapInArrow(run, "id long, n_shingles long, digest binary, signature binary")


def _posts(classes: DataFrame) -> DataFrame:
    """Each class under every coordinate: the list with its agreeing prefix, and the place in it."""

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, COORDINATES)
            for coordinate in range(COORDINATES):
                turned = np.roll(values, -coordinate, axis=1).astype(np.uint64)
                stretch = np.full(len(values), coordinate, np.uint64)
                for place in range(PREFIX):
                    stretch = mixed(stretch ^ turned[:, place])
                order = np.zeros(len(values), np.uint64)
                for place in range(PREFIX, PREFIX + ORDER):
                    order = order << np.uint64(16) | turned[:, place] >> np.uint64(16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretch.view(np.int64)), pa.array(order.view(np.int64)), batch.column(0)],
                    names=["stretch", "place", "id"],
                )

    return classes.select("id", "signature").mapInArrow(run, "stretch long, place long, id long")


def _neighbours(posts: DataFrame) -> DataFrame:
    """Pairs of classes side by side in a stretch; sorted by range, so that no list has to fit a task."""

    def run(batches):
        last = None
        for batch in batches:
            stretch, ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            if last is not None:
                stretch, ids = np.append(last[0], stretch), np.append(last[1], ids)
            if len(ids):
                last = stretch[-1:], ids[-1:]
                same = np.flatnonzero(stretch[1:] == stretch[:-1])
                columns = [stretch[same], ids[same], ids[same + 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["stretch", "a", "b"])

    order = ["stretch", "place", "id"]
    return posts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "stretch long, a long, b long")


def _compared(neighbours: DataFrame, classes: DataFrame, similar: int) -> DataFrame:
    """Distinct pairs a < b and in how many coordinates their signatures are equal.

    They are the neighbours, and each member of a stretch with two chosen
    ones; a pair that is both is compared once.
    """
    beside = stored(_agreement(_ordered(neighbours), classes), "neighbours-compared")
    alike = beside.where(F.col("equal") >= COORDINATES * similar // 100 - 2)
    alike = alike.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("alike"))
    members = neighbours.select("stretch", F.explode(F.array("a", "b")).alias("id")).distinct()
    members = members.join(alike, "id", "left").fillna(0, ["alike"])
    chosen = members.groupBy("stretch").agg(
        F.max(F.struct("alike", F.xxhash64("id").alias("draw"), "id"))["id"].alias("central"),
        F.max(F.struct(F.xxhash64("stretch", "id").alias("draw"), "id"))["id"].alias("drawn"),
    )
    stars = members.join(chosen, "stretch").select(F.col("id").alias("a"), F.explode(F.array("central", "drawn")).alias("b"))
    others = _ordered(stars).join(beside, ["a", "b"], "left_anti")
    return beside.union(_agreement(others, classes))


def _ordered(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of different ids, the smaller one first."""
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _agreement(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``equal``, the number of coordinates in which the signatures of a pair are equal."""

    def run(batches):
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, COORDINATES) for i in (2, 3)
            )
            equal = pa.array((left == right).sum(axis=1), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), equal], names=["a", "b", "equal"])

    for name in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}")), name)
    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long, equal int")


def _links(pairs: DataFrame, documents: DataFrame, similar: int, purpose: str) -> DataFrame:
    """The pairs whose full sets are similar enough, stored; the copy of their texts goes afterwards."""

    def run(batches):
        shingle = lru_cache(_REMEMBERED_SETS)(shingle_set)
        for batch in in_slices(batches):
            kept = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both, either = similarity(shingle(left), shingle(right))
                kept.append(100 * both >= similar * either)
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Merged at every size: a large part of a corpus is paired, so its ids are no table to broadcast.
    # Of rows that repeat an id, one text is compared.
    texts, path = materialize(documents.join(paired.hint("merge"), "id").dropDuplicates(["id"]), "paired-texts")
    for name in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
    links = stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), purpose)
    remove(documents.sparkSession, path)
    return links


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often each bucket of shingles occurs in the texts, as a level: one array of fixed size for any corpus.

    Each task counts in an array, whose parts are then added up, one part in one task. The driver
    gets a byte for each bucket: eight levels for each doubling, which is all that an order needs.
    """
    kind = "part int, counts binary"

    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                counts[(shingle_set(text) >> _BUCKET_SHIFT).astype(np.int64)] += 1
        yield from _counter_parts(dict(enumerate(counts.reshape(-1, _PART))))

    def add(batches):
        sums = {}
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, f"u{len(counts) // _PART}").astype(np.int64)
        yield from _counter_parts({part: _levels(counts) for part, counts in sums.items()})

    summed = texts.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).toArrow()
    frequencies = np.zeros((BUCKETS // _PART, _PART), np.uint8)
    for batch in summed.to_batches():
        for part, levels in zip(*batch.columns):
            frequencies[part.as_py()] = np.frombuffer(levels.as_buffer(), np.uint8)
    return frequencies.ravel()


def _levels(counts: np.ndarray) -> np.ndarray:
    """Eight times the binary logarithm of each count, in a byte; 0 for none or one."""
    return np.minimum(8 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)


def _counter_parts(counts: dict[int, np.ndarray]):
    """The parts of an array of counters that aren't all zero, as Arrow batches; each in as few bytes as its counts need."""
    used = [(part, n.astype(np.min_scalar_type(n.max())).tobytes()) for part, n in counts.items() if n.any()]
    for start in range(0, len(used), 256):
        parts, values = zip(*used[start : start + 256])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(values, pa.binary())], names=["part", "counts"])


def _rare_shingles(texts: DataFrame, similar: int) -> DataFrame:
    """Each text under its rarest shingles, as many as it can lack and still be similar to another.

    ``rest`` is how many of its ``size`` shingles are as common as this one or more so.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(_frequencies(texts))

    def run(batches):
        for batch in in_slices(batches):
            found = []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                often = frequencies.value[(shingles >> _BUCKET_SHIFT).astype(np.int64)]
                lacking = len(shingles) - -(-similar * len(shingles) // 100) + 1
                found.append((shingles[np.lexsort((shingles, often))][:lacking], len(shingles)))
            lengths = [len(rare) for rare, _ in found]
            if not sum(lengths):
                continue
            sizes = np.repeat([size for _, size in found], lengths)
            rest = np.concatenate([size - np.arange(len(rare)) for rare, size in found])
            owner = pa.array(np.repeat(np.arange(len(found)), lengths))
            shingles = np.concatenate([rare for rare, _ in found]).view(np.int64)
            columns = [pa.array(shingles), batch.column(0).take(owner), pa.array(sizes), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "id", "size", "rest"])

    return texts.select("id", "text").mapInArrow(run, "shingle long, id long, size long, rest long")


def _across(texts: DataFrame, grouped: DataFrame, similar: int) -> DataFrame:
    """All pairs of ``grouped`` texts in different components that can be similar enough, by the shingles they share.

    In one order of all shingles, the first that two similar sets share has
    enough of both sets after it. In the order of their frequency, that holds
    for few pairs: what a template gives to many texts comes last.
    """
    posts = stored(_rare_shingles(texts, similar).join(grouped, "id"), "rare-shingles")
    # The smaller set of a pair needs more of itself after the shared shingle than the larger one.
    enough = F.col("rest") * (100 + similar) >= 2 * similar * F.col("size")
    lists = posts.groupBy("shingle", "component_id").agg(F.count("*").alias("n"), F.max(enough).alias("enough"))
    lists = lists.groupBy("shingle").agg(
        F.max(F.struct("n", "component_id"))["component_id"].alias("largest"), F.count("*").alias("n"), F.max("enough").alias("enough")
    )
    posts = stored(posts.join(lists.where("n > 1 and enough").select("shingle", "largest"), "shingle"), "mixed-lists")
    # One text of each pair is outside the list's largest component.
    outside = posts.where("component_id != largest").alias("x")
    pairs = outside.join(posts.alias("y"), "shingle").where("x.component_id != y.component_id")
    pairs = pairs.where((100 + similar) * F.least("x.rest", "y.rest") >= similar * (F.col("x.size") + F.col("y.size")))
    return _ordered(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", similar: int = SIMILAR) -> DataFrame:
    """One row per document: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * intersection >= similar * union`` of
    their sets of five-word shingles. ``component_id`` is the smallest key that
    links lead to, ``kept`` marks the document with that key. Texts without
    words are linked with nothing; a row without key has no component and is
    kept. Rows that repeat a key with an equal text are all kept or all not.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(rows), "sketches")
    classes = sketches.where("digest is not null and id is not null").groupBy("digest", "signature")
    classes = stored(classes.agg(F.min("id").alias("id")), "classes")
    neighbours = stored(_neighbours(_posts(classes)), "neighbours")
    compared = _compared(neighbours, classes, similar)
    pairs = stored(compared.where(F.col("equal") >= match_threshold(similar)).select("a", "b"), "pairs")
    links = _links(pairs, rows, similar, "links-of-signatures")
    grouped = classes.select("id").distinct().join(components(links), "id", "left")
    grouped = stored(grouped.select("id", F.coalesce("component_id", "id").alias("component_id")), "grouped")
    missed = _links(stored(_across(rows, grouped, similar), "pairs-across"), rows, similar, "links-across")
    if not missed.isEmpty():
        grouped = components(links.union(missed))
    groups = classes.select("digest", "id").join(grouped, "id", "left")
    groups = groups.select("digest", F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.drop("signature").join(groups, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
