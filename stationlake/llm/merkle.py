"""Merkle manifest of a dataset: a digest per row, a tree over each group of rows, and a root over the trees.

Rows are numbered in their tree and cut into aligned blocks, each a subtree
that one task hashes. Then the blocks swap what they know, like the lines of a
butterfly network: in each round the blocks at the same place of up to
``FANOUT`` neighbouring subtrees send each other the digest of their own
subtree, and each hashes the common parent for itself. After the last round
every block holds the root and all siblings on the way to it, so nothing has
to be handed down again. The trees' roots are joined to one root in the same way.

A proof is the siblings on the way from a row's leaf to the root. It is kept as
bytes: for each level the row's place in its run, the number of siblings, and
their digests of 32 bytes.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.batches import stored, with_computed

FANOUT = 8
# Levels of a block's subtree, which one task hashes: blocks of 4096 rows.
BLOCK_LEVELS = 4
_DIGEST = 32


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and the value, or ``-`` if NULL."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parent(run: list[str]) -> str:
    """The digest over a run of siblings, which count as hexadecimal text."""
    return sha256("".join(run).encode()).hexdigest()


def _level(place: int, run: list[str]) -> bytes:
    """One level of a proof: where the row stands in the run, and the others in it."""
    return bytes((place, len(run) - 1)) + bytes.fromhex("".join(run[:place] + run[place + 1 :]))


def _levels(proof: bytes):
    """The levels of a proof as place and siblings."""
    at = 0
    while at < len(proof):
        place, end = proof[at], at + 2 + _DIGEST * proof[at + 1]
        yield place, [proof[i : i + _DIGEST].hex() for i in range(at + 2, end, _DIGEST)]
        at = end


def fold(leaf: str, proof: bytes) -> str:
    """The root that a leaf leads to with the siblings of a proof."""
    for place, siblings in _levels(proof):
        leaf = parent(siblings[:place] + [leaf] + siblings[place:])
    return leaf


def siblings_digest(proof: bytes) -> str:
    """SHA-256 of a proof's siblings from the leaf to the root, as hexadecimal text."""
    return sha256("".join(digest for _, run in _levels(proof) for digest in run).encode()).hexdigest()


def _subtree(leaves: list[str], levels: int) -> tuple[str, list[bytes]]:
    """The root over the leaves and each leaf's proof, with at least so many levels."""
    proofs, nodes, width = [b""] * len(leaves), leaves, 1
    while len(nodes) > 1 or width < FANOUT**levels:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        ways = [_level(place, run) for run in runs for place in range(len(run))]
        proofs = [proof + ways[i // width] for i, proof in enumerate(proofs)]
        nodes, width = [parent(run) for run in runs], width * FANOUT
    return nodes[0], proofs


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``position``, the row's number in its group from 0, and ``members``, the group's size.

    Rows are sorted by range over all groups, so a large group is spread over
    many tasks; only the number of rows of each group and task is summed up.
    """
    sort = [group, *order]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = stored(ranged.withColumns({"task": F.spark_partition_id(), "in_task": in_task}), "numbered")
    counts = ranged.groupBy(group, "task").agg(F.count("*").alias("n"), F.min("in_task").alias("first"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group,
        "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"),
        F.sum("n").over(Window.partitionBy(group)).alias("members"),
    )
    placed = ranged.join(starts, [group, "task"]).withColumn("position", F.col("in_task") + F.col("start"))
    return placed.drop("task", "in_task", "start")


def butterfly(nodes: DataFrame) -> DataFrame:
    """Joins the nodes of each tree: all get ``root`` and ``proof``, their own way to it.

    Takes tree, place (from 0 without gaps), members (nodes of the tree) and
    digest. Each round is one exchange of as many digests as there are nodes
    times the fanout. A last subtree with fewer nodes than the others sends each
    digest to several receivers.
    """
    largest = nodes.agg(F.max("members")).first()[0] or 0
    known = nodes.withColumn("proof", F.lit(b"")).select("tree", "place", "members", "digest", "proof")
    width = 1
    while width < largest:
        known, width = _swapped(known, width), width * FANOUT
    return known.withColumnRenamed("digest", "root")


def _swapped(known: DataFrame, width: int) -> DataFrame:
    """One round: each node sends its subtree's digest to the neighbouring subtrees, and hashes what it got."""
    span = width * FANOUT
    subtree, family = F.floor(F.col("place") / width), F.floor(F.col("place") / span)
    # Nodes of the sender's own subtree; as many nodes on, the next receiver of the same digest follows.
    step = F.least(F.lit(width), F.col("members") - subtree * width)
    neighbours = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: (family * FANOUT + i) * width)

    def receivers(start: Column) -> Column:
        first = start + F.col("place") % width
        last = F.least(start + width, F.col("members")) - 1
        return F.when(first <= last, F.sequence(first, last, step)).otherwise(F.array().cast("array<bigint>"))

    sent = known.where(F.col("members") > width).select(
        "tree",
        "members",
        F.explode(F.flatten(F.transform(neighbours, receivers))).alias("receiver"),
        F.struct(subtree.alias("subtree"), "digest").alias("node"),
        F.col("place").alias("sender"),
        "proof",
    )
    got = sent.groupBy("tree", F.col("receiver").alias("place")).agg(
        F.first("members").alias("members"),
        F.sort_array(F.collect_list("node"))["digest"].alias("run"),
        F.max(F.when(F.col("sender") == F.col("receiver"), F.col("proof"))).alias("proof"),
    )
    own = (F.floor(F.col("place") / width) % FANOUT).cast("int")
    others = F.filter("run", lambda _, i: i != own)
    byte = lambda number: F.unhex(F.lpad(F.hex(number), 2, "0"))
    joined = got.select(
        "tree",
        "place",
        "members",
        F.sha2(F.array_join("run", "").cast("binary"), 256).alias("digest"),
        F.concat("proof", byte(own), byte(F.size(others)), F.unhex(F.array_join(others, ""))).alias("proof"),
    )
    return known.where(F.col("members") <= width).union(joined)


def manifest(leaves: DataFrame, tree: str, key: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds ``subroot``, the root of the row's tree, ``root``, that over all trees, and ``proof``.

    ``leaves`` has the hexadecimal digest ``leaf`` of each row, the text column
    ``tree`` and the integer column ``key``; other columns stay. Trees are
    ordered by their name's bytes, rows by their key, NULL first in both; rows
    that repeat a key are ordered by their digest. Every ``FANOUT`` nodes in a
    row have one parent, and the last run of a level may be shorter. ``levels``
    sets the size of a task's block and does not change the result. Without rows
    the result is empty.
    """
    size = FANOUT**levels
    # A name for every tree, also that of NULL, in the same order.
    name = F.coalesce(F.concat(F.lit("="), tree), F.lit(""))
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), name.alias("tree"), F.col(key).alias("key"), "leaf")
    rows = numbered(rows, "tree", ["key", "leaf"]).withColumn("block", F.floor(F.col("position") / size)).drop("key")
    keys = ["tree", "block"]

    def subtree(block: pa.Table) -> tuple[str, list[bytes]]:
        # A block of a larger tree has as many levels as a full one.
        alone = block.column("members")[0].as_py() <= size
        return _subtree(block.column("leaf").to_pylist(), 0 if alone else levels)

    def hashed(block: pa.Table) -> pa.Table:
        root, _ = subtree(block.sort_by("position"))
        return block.slice(0, 1).select([*keys, "members"]).append_column("digest", pa.array([root]))

    blocks = rows.select(*keys, "members", "position", "leaf").groupBy(*keys)
    blocks = blocks.applyInArrow(hashed, "tree string, block long, members long, digest string")
    count = F.ceil(F.col("members") / size).alias("members")
    blocks = stored(blocks.select("tree", F.col("block").alias("place"), count, "digest"), "blocks")
    joined = stored(butterfly(blocks), "ways")

    trees = joined.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    trees = numbered(trees, "tree", ["name"]).withColumnRenamed("position", "place")
    tops = butterfly(trees).select("place", F.col("root").alias("top"), F.col("proof").alias("last"))
    tops = tops.join(trees.select("place", F.col("name").alias("tree")), "place").drop("place")
    ways = joined.join(tops, "tree").select(
        "tree", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "last").alias("way")
    )

    def proven(block: pa.Table, way: pa.Table) -> pa.Table:
        block, way = block.sort_by("position"), way.to_pylist()[0]
        roots = [pa.array([way[name]] * len(block), pa.string()) for name in ("subroot", "root")]
        proofs = pa.array([proof + way["way"] for proof in subtree(block)[1]], pa.binary())
        return pa.table([block.column("row"), *roots, proofs], names=["row", "subroot", "root", "proof"])

    schema = T.StructType([rows.schema["row"], *(T.StructField(n, T.StringType()) for n in ("subroot", "root")), T.StructField("proof", T.BinaryType())])
    found = rows.groupBy(*keys).cogroup(ways.groupBy(*keys)).applyInArrow(proven, schema)
    kept = [F.col("row")[name].alias(name) for name in leaves.columns if name.lower() not in ("subroot", "root", "proof")]
    return found.select(*kept, "subroot", "root", "proof")


def verify(proven: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Adds ``folded_root``, where the digests in the column ``leaf`` lead with each row's proof, and ``proof_sha256``.

    A row is as it was when the manifest was made if ``folded_root`` is the
    manifest's root. Without a proof or a digest both are NULL.
    """
    results = [T.StructField(name, T.StringType()) for name in ("folded_root", "proof_sha256")]

    def compute(leaves, proofs):
        known = [None not in pair for pair in zip(leaves, proofs)]
        folded = [fold(leaf, proof) if ok else None for leaf, proof, ok in zip(leaves, proofs, known)]
        return [folded, [siblings_digest(proof) if ok else None for proof, ok in zip(proofs, known)]]

    return with_computed(proven, [leaf, "proof"], results, lambda: compute)
