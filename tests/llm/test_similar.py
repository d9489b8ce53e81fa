import random

import numpy as np

from stationlake.llm import neighbours
from stationlake.llm.near_duplicates import BUCKETS, _frequencies, near_duplicates
from stationlake.llm.neighbours import nearest
from stationlake.llm.shingles import shingle_set


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "two words", "Two  WORDS", "other words"]
    for _ in range(25):  # made-up documents, each with edited copies
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(5, 150))]
        for copy in range(draw.randint(1, 8)):
            edited = [w if draw.random() > 0.01 * copy else f"n{draw.randint(0, 99)}" for w in words]
            texts.append(" ".join(edited))
    rows = [(i * 3, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:4] + [(None, "two words", "x")], "doc_id long, text string, component_id string")
    sets = {key: shingles(text) for key, text, _ in rows}
    group = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = near_duplicates(frame).collect()
    assert len(found) == len(rows) + 5
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == group[row.doc_id])
    assert near_duplicates(frame.limit(0)).count() == 0


def test_partners_among_texts_of_one_template(spark):
    # Made-up texts: all share a template and are not similar enough for it, but each has one partner that is.
    template = " ".join(f"t{i}" for i in range(400))
    texts = []
    for pair in range(1000):
        common = " ".join(f"p{pair}-{i}" for i in range(17))
        texts += [" ".join([template, common, *(f"o{pair}-{side}-{i}" for i in range(33))]) for side in range(2)]
    sets = [shingles(text) for text in texts]
    # All pairs are built alike, so those of the first text stand for the others.
    similar = [b for b in range(1, len(sets)) if 100 * len(sets[0] & sets[b]) >= 85 * len(sets[0] | sets[b])]
    assert similar == [1]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(frame).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_neighbours_against_all_products(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16), (2080, [1.0] * 3)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(frame, frame.where("vec_id % 20 = 0")).collect()
    got = {}
    for row in sorted(found, key=lambda row: (row.query_id, row.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
        assert abs(row.score - vectors[row.query_id] @ vectors[row.vec_id]) < 1e-9
    assert set(got) == set(range(0, 1500, 20)) and all(len(ids) == 20 for ids in got.values())
    recall = []
    for query, ids in got.items():
        products = np.einsum("ij,j->i", vectors, vectors[query])
        best = [i for i in np.lexsort((np.arange(1500), -products)) if i != query][:20]
        recall.append(len(set(ids) & set(best)) / 20)
    assert np.mean(recall) >= 0.9
    assert got[100] == [i for i in range(101, 121)] or vectors[100] @ vectors[100] < max(vectors @ vectors[100])
    few = nearest(frame.where("vec_id < 3"), frame.where("vec_id = 0")).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest(frame.limit(0), frame).count() == 0


def test_neighbours_over_several_blocks_and_repeated_rows(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 8))
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    other = [(i, draw.normal(size=3).tolist()) for i in range(300, 330)]  # another model's vectors
    frame = spark.createDataFrame((rows + other) * 2, "vec_id long, embedding array<double>").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    try:
        found = nearest(frame, frame.where("vec_id % 20 = 0"), count=400).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    got = {}
    for row in sorted(found, key=lambda row: (row.query_id, row.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert set(got) == set(range(0, 330, 20))
    for query, ids in got.items():
        if query >= 300:
            assert sorted(ids) == [i for i in range(300, 330) if i != query]
        else:  # all candidates, since there are fewer than asked for
            products = vectors @ vectors[query]
            assert ids == [i for i in np.lexsort((np.arange(300), -products)) if i != query]


def test_shingle_frequencies_reach_the_driver_as_a_byte_each(spark):
    rows = [("one two three four five",)] * 300 + [("six seven eight nine ten",)] * 3 + [("",), (None,)]
    found = _frequencies(spark.createDataFrame(rows, "text string").repartition(3))
    assert found.nbytes == BUCKETS
    often, seldom = (
        found[int(shingle_set(text)[0] >> np.uint64(42))] for text in ("one two three four five", "six seven eight nine ten")
    )
    assert (often, seldom, np.count_nonzero(found)) == (65, 12, 2)
