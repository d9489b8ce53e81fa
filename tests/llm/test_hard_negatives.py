import numpy as np
import pytest

from stationlake.llm import hard_negatives
from stationlake.llm.hard_negatives import MultiIndex, mine
from stationlake.llm.jobs import embedding_negatives


def expected(ids, labels, vectors, anchors):
    """All triples by scoring every row: (anchor, positive, rank, negative, both scores)."""
    out = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(fit[:5])}
    return {tuple(int(x) for x in row) for row in out}


@pytest.mark.parametrize("scale", [40, 30_000_000])
def test_negatives_against_all_scores(spark, monkeypatch, scale):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 10))
    vectors = np.floor((centres[draw.integers(0, 12, 700)] + draw.normal(size=(700, 10)) * 0.4) * scale).astype(np.int64)
    vectors[50:90] = vectors[50]  # ties
    vectors[90:95] = 0
    labels, ids = draw.integers(0, 4, 700), np.arange(700) * 3 - 300
    rows = [(int(i), int(label), vector.tolist(), "x") for i, label, vector in zip(ids, labels, vectors)]
    odd = [(5000, None, [1] * 10, "x"), (5001, 1, None, "x"), (5002, 1, [None] * 10, "x"), (5003, 1, [1, 2], "x"), (5004, 1, [], "x"), (None, 1, [1] * 10, "x")]
    frame = spark.createDataFrame(rows + odd + rows[48:60], "vec_id long, label int, vector array<long>, block string")
    monkeypatch.setattr(hard_negatives, "BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "CHUNK", 30)
    found = [tuple(row) for row in mine(frame, frame.where("vec_id % 10 = 0")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(ids, labels, vectors, [i for i in range(700) if ids[i] % 10 == 0])
    assert mine(frame.limit(0), frame.limit(0)).count() == 0


def test_a_search_skips_cells_that_cannot_matter():
    draw = np.random.default_rng(4)
    vectors = np.floor((draw.normal(size=(40, 16))[draw.integers(0, 40, 4000)] * 10 + draw.normal(size=(4000, 16))) * 20).astype(np.int64)
    index, anchor = MultiIndex(vectors), vectors[7]
    seen, best = 0, []
    for rows, most in index.visit(anchor):
        seen, best = seen + len(rows), sorted([*best, *index.scores(rows, anchor)])[-5:]
        assert index.scores(np.arange(4000), anchor).max() <= max(best[-1], most)
        if best[0] > most:
            break
    assert best == sorted(vectors @ anchor)[-5:] and seen < 2000


def test_embeddings_of_a_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas().sort_values("vec_id")
    ids = table["vec_id"].to_numpy()
    labels = np.where(ids % 7 == 0, (table["label"] + 1) % 10, table["label"])
    vectors = np.floor(256 * np.stack(table["embedding"]).astype(float)).astype(np.int64)
    found = {tuple(row) for row in embedding_negatives(spark, folder).collect()}
    assert found == expected(ids, labels, vectors, np.flatnonzero(ids % 100 == 0))
