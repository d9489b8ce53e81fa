import random
import re
from time import monotonic

from stationlake.llm.personal_data import KINDS, find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_spans_equal_a_plain_search(spark):
    draw = random.Random(7)
    # Made-up texts and identifiers, none of them real.
    texts = [None, "", "1.2.3.4.5.6.7.8", "a@b.c_d@e.f", "4111 1111-1111 1111", "é +1 (555) 010-9999.", "300.1.2.3.4", "7" * 3000, "é 1.2.3.4 a@b.c " * 450]
    for letters, size in (("ab1234..@@_-+ ()é😀9", 60), ("0123456789  --", 40)):
        texts += ["".join(draw.choice(letters) for _ in range(size)) for _ in range(500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(frame).collect():
        wanted = sorted(
            (m.start(), rank, m.end())
            for rank, kind in enumerate(KINDS)
            for m in re.finditer(PLAIN[kind], row.text or "")
            if valid(kind, m[0])
        )
        assert [tuple(span) for span in row.fixed] == wanted, row.text


def test_contexts_lead_to_unseen_identifiers(spark):
    # Made-up numbers. "Phone:" is learned from those with a country code.
    rows = [(i, f"Some words. Phone: +1 (555) 010-{1000 + i} and more") for i in range(12)]
    rows += [(50, "Call now. Phone: (555) 010-7777 or write"), (51, "Room (555) 010-7777 is free"), (52, "Phone: unknown")]
    frame = spark.createDataFrame(rows + rows[-3:], "doc_id long, text string")
    learned = {r.doc_id: [tuple(s) for s in r.learned] for r in find_personal_data(frame).collect()}
    assert learned[50] == [(17, 3, 31)] and not learned[51] and not learned[52] and not learned[0]
    masked = mask_personal_data(frame)
    assert masked.count() == len(rows) + 3
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[50] == "Call now. Phone: <PHONE> or write" and texts[0] == "Some words. Phone: <PHONE> and more"
    assert texts[51] == rows[-2][1]
    assert mask_personal_data(frame.limit(0)).count() == 0


def test_secrets_by_the_name_they_are_assigned_to(spark):
    # Made-up keys, none of them real.
    key = "0f3a" * 10
    rows = [(1, f'é token = "{key}" end'), (2, f"API_KEY={key}; x"), (3, f"commit {key} and = {key}"), (4, 'token = "none"'), (5, f'TOKEN: {key.upper()}')]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    learned = {r.doc_id: [tuple(s) for s in r.learned] for r in find_personal_data(frame).collect()}
    assert learned == {1: [(11, 4, 51)], 2: [(8, 4, 48)], 3: [], 4: [], 5: [(7, 4, 47)]}
    assert mask_personal_data(frame).where("doc_id = 1").first().text == 'é token = "<SECRET>" end'


def test_long_texts_take_time_in_proportion(spark):
    frame = spark.createDataFrame([(1, "12 words " * 100_000)], "doc_id long, text string")
    start = monotonic()
    assert find_personal_data(frame).first().fixed == []
    assert monotonic() - start < 60
