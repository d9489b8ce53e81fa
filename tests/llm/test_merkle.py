from hashlib import sha256
from zlib import crc32

from stationlake.llm import merkle
from stationlake.llm.jobs import document_proofs


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root over the nodes, and for each the siblings on its way there."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    ways[leaf].append((own - run[0], [nodes[i] for i in run if i != own]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [joined(nodes[i] for i in run) for run in runs]
    return nodes[0], ways


def folded(leaf, way):
    for place, siblings in way:
        leaf = joined(siblings[:place] + [leaf] + siblings[place:])
    return leaf


def leaf_of(*values):
    texts = [None if v is None else str(v) for v in values]
    return joined("-" if t is None else f"{len(t.encode())}:{t}" for t in texts)


def test_documents_against_a_tree_in_memory(spark, tmp_path):
    sizes = {None: 3, "": 1, "de": 1, "en": 1300, "fr": 65, "ä": 9, "z": 8}
    rows, key = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            key += 7
            rows.append((key, None if i % 11 == 3 else f"Text {i} Ünd " * (i % 4), lang, None if i % 5 == 0 else "Web", i))
    rows.append((-4, "x" * 300_000, "en", "Web", 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")

    subroots, ways = {}, {}
    names = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in names:
        own = sorted(row for row in rows if row[2] == lang) if lang is not None else sorted((r for r in rows if r[2] is None), key=lambda r: r[0])
        leaves = [leaf_of(r[0], r[3], r[2], r[4], r[1]) for r in own]
        subroots[lang], found = tree(leaves)
        ways |= {row[0]: (leaf, way) for row, leaf, way in zip(own, leaves, found)}
    root, tops = tree([subroots[lang] for lang in names])
    top = dict(zip(names, tops))

    got = {row.doc_id: row for row in document_proofs(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for key, text, lang, source, n_chars in rows:
        leaf, way = ways[key]
        way = way + top[lang]
        lowered = crc32(str(key).encode()) % 3 == 0 and text is not None
        seen = leaf_of(key, source, lang, n_chars, "".join(c.lower() if c.isascii() else c for c in text) if lowered else text)
        row = got[key]
        assert (row.leaf, row.subroot, row.root) == (leaf, subroots[lang], root)
        assert row.proof_sha256 == joined(digest for _, siblings in way for digest in siblings)
        assert row.folded_root == folded(seen, way) and row.verified == (seen == leaf)

    # Smaller blocks take more rounds to the same proofs.
    leaves = spark.createDataFrame([(row.doc_id, row.leaf) for row in got.values()], "doc_id long, leaf string")
    leaves = leaves.join(frame.select("doc_id", "lang"), "doc_id")
    for levels in (0, 1, 2):
        proven = merkle.verify(merkle.manifest(leaves, "lang", "doc_id", levels)).collect()
        assert {(r.doc_id, r.subroot, r.folded_root, r.proof_sha256) for r in proven} == {
            (r.doc_id, r.subroot, r.root, r.proof_sha256) for r in got.values()
        }


def test_repeated_keys_null_keys_and_clashing_names(spark):
    schema = "id long, part string, leaf string, position long, block long, tree string, root string"
    rows = [(i // 2 if i % 9 else None, "a" if i % 3 else None, sha256(bytes([i % 40])).hexdigest(), 5, 6, "t", "old") for i in range(90)]
    frame = spark.createDataFrame(rows, schema)
    found = merkle.verify(merkle.manifest(frame, "part", "id"))
    assert found.count() == 90 and found.where("folded_root = root and position = 5 and tree = 't'").count() == 90
    assert found.select("root").distinct().count() == 1 and "root" in found.columns
    assert merkle.manifest(frame.limit(0), "part", "id").count() == 0
    lone = merkle.verify(merkle.manifest(frame.limit(1), "part", "id")).first()
    assert lone.root == lone.subroot == lone.leaf == lone.folded_root and lone.proof_sha256 == sha256(b"").hexdigest()
