import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationlake.functions import lines as parse
from stationlake.operators.lines import hourly_rows, malformed

# All lines in this module are made up for the test, including the deliberately broken ones.
GOOD = "2024 02 28 06     0   -40 10110    10    30     3    -1 -9999"


def reasons(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "version_id bigint, line string")
    got = {r.version_id: r.reason for r in malformed(df).collect()}
    return [got.get(i) for i in range(len(texts))]


def test_reasons_in_order(spark):
    texts = [
        GOOD,
        "",
        "   \t ",
        "2024 02 28 06 0 -40 10110 10 30 3 -1",
        "2024 02 28 06 0 -40 10110 10 30 3 -1 -9999 7",
        "2024 02 28 06 0 1.5 10110 10 30 3 -1 -9999",
        "2024 02 28 06 0 abc 10110 10 30 3 -1 -9999",
        "2024 02 28 06 0 +5 10110 10 30 3 -1 -9999",
        "2024 02 28 06 0 2147483648 10110 10 30 3 -1 -9999",
        "2024 02 28 06 0 -2147483649 10110 10 30 3 -1 -9999",
        "2023 02 29 06 0 -40 10110 10 30 3 -1 -9999",
        "2024 13 01 06 0 -40 10110 10 30 3 -1 -9999",
        "-9999 02 30 06 0 -40 10110 10 30 3 -1 -9999",
        "2024 02 29 06 2147483647 -2147483648 0000000000012 10 30 3 -1 -09999",
        "\t2024\t02 28 06 0 -40 10110 10 30 3 -1 -9999 \r",
    ]
    assert reasons(spark, texts) == [
        None,
        "field_count",
        "field_count",
        "field_count",
        "field_count",
        "not_integer",
        "not_integer",
        "not_integer",
        "out_of_range",
        "out_of_range",
        "bad_date",
        "bad_date",
        None,
        None,
        None,
    ]


def test_values_missing_token_and_padding(spark):
    texts = [
        ("s1", "2024 02 28 06 2147483647 -2147483648 0012 10 30 3 -1 -09999"),
        ("s1", "\t2024\t02   28 -9999 0 -40 10110 10 30 3 -1 -9999\r"),
    ]
    df = spark.createDataFrame(
        [(i, s, t) for i, (s, t) in enumerate(texts)], "version_id bigint, station_id string, line string"
    )
    got = [tuple(r) for r in hourly_rows(df).orderBy("hour").collect()]
    assert got == [
        ("s1", 2024, 2, 28, None, 0, -40, 10110, 10, 30, 3, -1, None),
        ("s1", 2024, 2, 28, 6, 2147483647, -2147483648, 12, 10, 30, 3, -1, -9999),
    ]


@pytest.mark.parametrize("bad", ["", "2024 02 28 06 0 1.5 10110 10 30 3 -1 -9999", "2024 02 28"])
def test_strict_parse_fails_on_bad_line(spark, bad):
    df = spark.createDataFrame([(1, "s", GOOD), (2, "s", bad)], "version_id bigint, station_id string, line string")
    with pytest.raises(PySparkException, match="malformed line"):
        hourly_rows(df).collect()


def test_strict_check_is_not_pruned(spark):
    df = spark.createDataFrame([(2, "s", "x y")], "version_id bigint, station_id string, line string")
    with pytest.raises(PySparkException, match="malformed line"):
        hourly_rows(df).select("air_temperature").collect()


def test_tokenize_blank_line_has_no_tokens(spark):
    df = parse.tokenize(spark.createDataFrame([(" \t\r",)], "line string"))
    assert df.select(parse.token_count().alias("n")).first().n == 0
    assert df.select(F.col(parse.TRIMMED)).first()[0] == ""


YEARS = ["2024", "2023", "0001", "1", "9999", "10000", "0", "-9999", "02024", "-09999"]
MONTHS = ["01", "1", "02", "12", "13", "00", "-9999", "012"]
DAYS = ["01", "28", "29", "30", "31", "32", "0", "-9999", "028"]
VALUES = ["0", "7", "-1", "-9999", "-09999", "123456789", "1234567890", "2147483647",
          "2147483648", "-2147483648", "0000000000012", "1.5", "abc", "+5"]


def test_plainly_good_lines_always_load(spark):
    import random

    rng = random.Random(7)
    texts = []
    for _ in range(5000):
        sep = rng.choice([" ", "  ", "\t", " \t ", "\r"])
        edge = rng.choice(["", " ", "\r", "\t"])
        values = [rng.choice(VALUES if rng.random() < 0.05 else VALUES[:6])
                  for _ in range(rng.choice([8, 9, 9, 9, 10]))]
        date = [rng.choice(YEARS[:5] if rng.random() < 0.7 else YEARS),
                rng.choice(MONTHS[:4] if rng.random() < 0.7 else MONTHS),
                rng.choice(DAYS[:2] if rng.random() < 0.5 else DAYS)]
        parts = [*date, *values]
        texts.append(edge + sep.join(parts) + edge)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "version_id bigint, line string")
    flagged = parse.tokenize(df.withColumn("plain", parse.plainly_good("line")))
    flagged = parse.with_parse_failure(flagged, "_parse").withColumn("reason", parse.load_failure("_parse"))
    wrong = flagged.where("plain AND reason IS NOT NULL").select("line", "reason").collect()
    assert wrong == []
    assert flagged.where("plain").count() > 100


def test_line_ending_in_next_line_character_is_malformed(spark):
    from stationlake.functions import lines as parse

    # Made-up line: U+0085 after the last number is no white space of the format.
    good = "2024 02 28 00 1 1 1 1 1 1 1 -9999"
    frame = spark.createDataFrame([(good,), (good + "\u0085",)], "line string")
    assert [r[0] for r in frame.select(parse.plainly_good()).collect()] == [True, False]
