import numpy as np

from stationlake.llm.jobs import embedding_groups
from stationlake.llm.links import components
from stationlake.llm.near_vectors import near_vectors


def expected(ids, labels, vectors, similar=0.98):
    """Number of links and smallest reachable id of each row, from all pairs."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= similar) & (labels[:, None] == labels[None, :])
    group = ids.copy()
    while True:
        least = np.where(near, group[None, :], ids.max() + 1).min(axis=1)
        if (least == group).all():
            return near.sum(axis=1) - 1, group
        group = least


def groups(draw, count, size, spread):
    """Made-up vectors: random directions, some with near copies of different number."""
    vectors = draw.normal(size=(count, size))
    start = 0
    for copies in (2, 2, 3, 5, 9, 40, 300):
        vectors[start + 1 : start + copies] = vectors[start] + draw.normal(size=(copies - 1, size)) * spread
        start += copies
    vectors[start : start + 30] = vectors[start]
    return vectors * draw.uniform(0.1, 9, (count, 1))


def test_groups_against_all_pairs(spark):
    draw = np.random.default_rng(8)
    vectors, labels = groups(draw, 1800, 24, 0.09), draw.integers(0, 3, 1800)
    labels[:700] = 1
    vectors[700:740] = vectors[700]
    ids = draw.permutation(1800) * 5 - 4000
    rows = [(int(i), vector.tolist(), int(label), "x") for i, vector, label in zip(ids, vectors, labels)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, []]
    others = [(20_000 + i, vector, 1, "x") for i, vector in enumerate(odd)]
    others += [(20_010, vectors[0].tolist(), None, "x"), (20_011, [1.0, 2.0], 1, "x"), (20_012, [1e-300, 2e-300], 1, "x"), (20_013, [1e300, 2e300], 1, "x")]
    frame = spark.createDataFrame(rows + others + [(None, vectors[0].tolist(), 1, "x")], "vec_id long, embedding array<double>, label int, part string")
    links, group = expected(ids, labels, vectors)
    for shard_rows in (200, 8192):  # many overlapping shards, some of them in parts; one shard a label
        found = near_vectors(frame, shard_rows=shard_rows).collect()
        assert len(found) == len(rows) + len(others) + 1
        of = {row.vec_id: row for row in found}
        assert of[None].component_id is None and of[None].kept
        for key, *_ in others[:-3]:
            assert (of[key].n_links, of[key].component_id, of[key].kept) == (0, key, True)
        assert {(of[key].n_links, of[key].component_id) for key, *_ in others[-3:]} == {(2, 20_011)}  # one direction
        got = np.array([of[int(i)].n_links for i in ids])
        assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
        same = np.array([of[int(i)].component_id for i in ids]) == group
        assert same.mean() >= 0.99 and all(row.kept == (row.vec_id == row.component_id) for row in found if row.vec_id is not None)
    assert near_vectors(frame.limit(0)).count() == 0


def test_embeddings_of_a_folder(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    links, group = expected(table["vec_id"].to_numpy(), table["label"].to_numpy(), np.stack(table["embedding"]).astype(float))
    found = {row.vec_id: (row.n_links, row.component_id) for row in embedding_groups(spark, folder).collect()}
    assert found == {i: (n, g) for i, n, g in zip(table["vec_id"], links, group)}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from stationlake.llm import links

    rounds, state = [], links._state
    monkeypatch.setattr(links, "_state", lambda frame: rounds.append(1) or state(frame))
    chain = [(i, i + 1) for i in range(10_000)]
    frame = spark.createDataFrame(chain + [(20_001, 20_000), (20_002, 20_001), (30_000, 30_000)], "a long, b long")
    found = {row.id: row.component_id for row in components(frame).collect()}
    assert found == {i: 0 for i in range(10_001)} | {20_000 + i: 20_000 for i in range(3)} | {30_000: 30_000}
    assert len(rounds) <= 20
    assert components(frame.limit(0)).count() == 0
