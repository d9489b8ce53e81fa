import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from stationlake.llm import language, quality
from stationlake.llm.training import bounded_sample, held_out

# Made-up syllables of two languages.
SYLLABLES = {"xa": ["the", "ing", "er", "on", "st"], "xb": ["ñar", "ció", "los", "que", "ez"]}


def documents(spark, size=400):
    draw, rows = random.Random(6), []
    for i in range(size):
        lang = draw.choice(sorted(SYLLABLES))
        word = lambda: "".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3)))
        good = draw.random() < 0.7
        words = [word() for _ in range(60)] if good else [word()] * 30 + [word()] * 30
        rows.append((i, " ".join(words), lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_of_held_out_texts(spark):
    frame = documents(spark)
    model = language.train(frame)
    tested = language.identify(frame.where(held_out("doc_id")), model)
    assert tested.count() > 40 and tested.where("lang_pred = lang and score between 0.5 and 1").count() >= 0.95 * tested.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("½ ²",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    nothing = language.identify(frame, language.train(frame.limit(0)))
    assert nothing.select("lang_pred").distinct().collect()[0][0] == "und"


def test_quality_of_held_out_texts(spark):
    frame = documents(spark)
    labels = frame.select("doc_id", "quality").union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    model = quality.train(frame.select("doc_id", "text"), labels)
    tested = quality.score_quality(frame.where(held_out("doc_id")), model)
    assert tested.where("predicted = quality").count() >= 0.95 * tested.count()
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model)
    assert odd.where(F.col("score").between(0, 1)).count() == 2
    assert quality.train(frame, labels.limit(0)) is None
    assert quality.score_quality(frame, None).where("score = 0.5 and predicted = 1").count() == frame.count()


def test_neighbours_are_summed_in_little_memory():
    vectors = dict(zip("abc", quality.index_vectors(list("abc"))))
    words, sums = quality.neighbour_sums(["a b a c", "", "c"])
    assert words == ["a", "b", "c"] and sums[:, 0].tolist() == [2, 1, 2]
    # Neighbours of both a, of b, and of the first c; the other text has none.
    wanted = [2 * vectors["a"] + 2 * vectors["b"] + vectors["c"], 2 * vectors["a"] + vectors["c"], vectors["a"] + vectors["b"]]
    assert np.array_equal(sums[:, 1:], wanted)
    texts = [" ".join(f"w{(i * j) % 97}" for j in range(1000)) for i in range(200)]
    tracemalloc.start()
    try:
        quality.neighbour_sums(texts)
        assert tracemalloc.get_traced_memory()[1] < 100 * 200_000  # bytes a word
    finally:
        tracemalloc.stop()


def test_samples_of_large_tables_and_rare_kinds(spark, monkeypatch):
    from stationlake.llm import training

    rows = spark.range(200_000).withColumn("kind", F.when(F.col("id") % 20_000 == 0, "rare").otherwise("common"))
    sizes = {row.kind: row["count"] for row in bounded_sample(rows, "id", 1000, "kind", 50).groupBy("kind").count().collect()}
    assert sizes["rare"] == 10 and 800 < sizes["common"] < 1200
    # A share as small as for fifty billion rows still draws some.
    share = training._share(4000, 50_000_000_000)
    assert 0 < rows.where(training._drawn("id", F.lit(share * 1e5))).count() < 4000 and share > 0
