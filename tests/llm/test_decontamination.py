import random

from stationlake.llm import decontamination
from stationlake.llm.decontamination import ItemAutomaton, decontaminate, find_passages, words_of


def brute(items, words, window):
    places, names = set(), set()
    for name, text in items:
        item = text.split()
        runs = [item] if len(item) < window else [item[i : i + window] for i in range(len(item) - window + 1)]
        for run in runs:
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    places |= set(range(at, at + len(run)))
                    names.add(name)
    return places, names


def test_hits_equal_a_plain_search():
    draw = random.Random(1)
    line = lambda size, letters: " ".join(draw.choice("abcdef"[:letters]) for _ in range(size))
    for _ in range(500):
        window, letters = draw.choice((3, 4)), draw.choice((2, 3, 4))
        items = tuple((str(i), line(draw.randint(1, 7), letters)) for i in range(draw.randint(1, 4)))
        document = line(draw.randint(0, 25), letters + 1)
        assert ItemAutomaton(items, window).hits(words_of(document)) == brute(items, document.split(), window)


def test_passages_are_found_and_cut(spark):
    passage = "One two, three four five six seven eight nine TEN eleven"
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, ""), (10, "short é item")], "item_id long, text string")
    before = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"{before} {passage.lower()}! After.", 5), (2, before, 5), (3, None, 5), (4, passage, 5), (5, f"{before} Short É item", 5)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, n_hit int")
    found = {r.doc_id: r for r in find_passages(documents, items).collect()}
    assert (found[1].n_hit, found[1].item_ids, found[1].n_words) == (11, ["7"], 32)
    assert [found[i].n_hit for i in (2, 3, 4, 5)] == [0, 0, 11, 0]  # É and é are different words
    left = {r.doc_id: r.text for r in decontaminate(documents, items).collect()}
    assert left == {1: f"{before} ! After.", 2: before, 3: None, 5: rows[4][1]}
    assert find_passages(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_many_items_are_searched_for_in_blocks(spark, monkeypatch):
    draw = random.Random(3)
    line = lambda size: " ".join(draw.choice("abcdefgh") for _ in range(size))
    items = spark.createDataFrame([(i, line(draw.randint(1, 9))) for i in range(40)] + [(None, line(6))], "item_id long, text string")
    texts = [line(draw.randint(0, 40)) for _ in range(60)] + ["x y z", "", None]
    documents = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts + texts[:20])], "doc_id int, text string, digest string")
    found = lambda: sorted(map(str, find_passages(documents, items, window=4, cut=True).collect()))
    whole = found()
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 30)
    assert found() == whole and any("n_hit=0" not in row for row in whole)
