import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_others(spark, tmp_path, capsys):
    draw = random.Random(8)
    # Made-up documents: clean ones, junk, a near copy, a test passage, an address.
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "ter", "su") for b in ("na", "ri", "ton", "de", "ko", "x")]
    text = lambda size=80: " ".join(draw.choice(words) for _ in range(size))
    rows = [(i, text(), "en", "s", 1) for i in range(150)] + [(i, " ".join([draw.choice(words)] * 80), "en", "s", 0) for i in range(150, 250)]
    passage, original = text(15), text(200)
    rows += [(300, original, "en", "s", 1), (301, original + " extra", "en", "s", 1), (302, f"{text()} {passage} {text()}", None, None, 1)]
    rows += [(303, f"{text()} ann@mail.example.com {text()}", "en", "s", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    folder = str(tmp_path)
    frame.selectExpr("doc_id", "text", "lang", "source", "length(text)::bigint AS n_chars").write.parquet(f"{folder}/documents.parquet")
    frame.selectExpr("doc_id", "quality", "0 AS toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    documents, texts = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.stored(stage(spark, documents, folder), name)
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        texts[name] = {row.doc_id: row.text for row in documents.collect()}
    good = {row[0] for row in rows if row[4]}
    assert len(good - set(texts["quality"])) <= 3 and len(set(texts["quality"]) - good) <= 5
    assert 301 not in texts["near_duplicates"] and 300 in texts["near_duplicates"]
    assert passage not in texts["decontamination"][302]
    assert "<EMAIL>" in texts["personal_data"][303] and "ann@" not in texts["personal_data"][303]
    encoded = corpus_pipeline.STAGES[-1][1](spark, documents, folder)
    assert encoded.where("n_tokens > 0").count() == len(texts["personal_data"])
    encoded.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # Python workers that a task holds at once
