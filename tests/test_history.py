"""The history of the daily summary, from made-up station files that land one after another."""

import datetime as dt
import gzip
import os

import pytest

from stationlake.schema import LISTING_SCHEMA
from stationlake.streaming import summary_history as sh

STATION, SHORT = "100001-99999", "12345-99999"


def at(hour):
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def day(value, date="2024 02 28", records=4):
    return [f"{date} {hour:02d} {value} 1 1 1 1 1 1 1" for hour in range(records)]


# version_id: station, time written, lines
UPLOADS = {
    1: (STATION, at(1), day(10)),
    2: (STATION, at(2), day(10) + day(5, "2024 02 29")),
    3: (STATION, at(3), day(20)),
    4: (STATION, at(3), day(30)),  # as old as version 3, and the later one
    5: (STATION, at(4), day(99) + ["2024 02 30 00 1 1 1 1 1 1 1 1"]),  # an impossible date
    6: (STATION, at(5), day(10) + day(5, "2024 02 29", records=3)),  # a day that is too thin now keeps its row
    7: (SHORT, at(5), day(7)),  # an ID that the table refuses
    -8: (STATION, at(6), day(10, "2023 12 31") + day(10)),
}
PERIODS = [
    (dt.date(2023, 12, 31), at(6), None, 10),
    (dt.date(2024, 2, 28), at(1), at(3), 10),
    (dt.date(2024, 2, 28), at(3), at(5), 30),
    (dt.date(2024, 2, 28), at(5), None, 10),
    (dt.date(2024, 2, 29), at(2), None, 5),
]


@pytest.fixture()
def bucket(spark, tmp_path):
    """A listing of all uploads, an empty landing folder, and a function that lets uploads land."""
    keys = {v: f"isd-lite/data/2024/{station}-2024.gz" for v, (station, _, _) in UPLOADS.items()}
    listing = spark.createDataFrame([(v, keys[v], UPLOADS[v][1], 1) for v in UPLOADS] * 2, LISTING_SCHEMA)
    landing = tmp_path / "landing"
    landing.mkdir()
    clock = iter(range(1_700_000_000, 1_800_000_000))

    def land(*versions):
        for version in versions:
            (landing / f"version_id={version}").mkdir(exist_ok=True)
            path = landing / f"version_id={version}" / f"{UPLOADS[version][0]}-2024.gz"
            path.write_bytes(gzip.compress("\n".join(UPLOADS[version][2]).encode()))
            os.utime(path, (moment := next(clock), moment))

    return listing, str(landing), land


def run(spark, tmp_path, listing, landing, name="history", per_batch=None):
    store = sh.history_store(spark, str(tmp_path / name))
    lines = sh.landed_lines(spark, landing, per_batch)
    sh.start_history_stream(lines, listing, store, str(tmp_path / f"{name}-bad"), str(tmp_path / f"{name}-ck")).awaitTermination()
    return store


def periods(store):
    rows = sh.summary_periods(store.read()).collect()
    utc = lambda moment: moment and moment.astimezone(dt.timezone.utc)
    assert {row.station_id for row in rows} == {STATION}
    return sorted((r.date, utc(r.valid_from), utc(r.valid_to), int(r.air_temperature_max)) for r in rows)


def test_periods_and_quarantine(spark, tmp_path, bucket):
    listing, landing, land = bucket
    land(*UPLOADS)
    store = run(spark, tmp_path, listing, landing)
    assert periods(store) == PERIODS
    bad = spark.read.parquet(str(tmp_path / "history-bad")).select("version_id", "reason", "line").collect()
    assert sorted(map(tuple, bad)) == [(5, "bad_date", "2024 02 30 00 1 1 1 1 1 1 1 1"), (7, "station_id_length", None)]
    past = {r.date: int(r.air_temperature_max) for r in sh.summary_at(store.read(), at(3)).collect()}
    assert past == {dt.date(2024, 2, 28): 30, dt.date(2024, 2, 29): 5}


def test_damaged_lines_are_kept_without_reading_files_again(spark, tmp_path, bucket):
    listing, _, _ = bucket
    # Made-up damage: the same broken line twice, an empty one and an impossible date.
    bad = ["2024 02 28", "2024 02 28", "", "2024 02 30 00 1 1 1 1 1 1 1 1"]
    lines = spark.createDataFrame([(5, line) for line in day(1) + bad] + [(1, line) for line in day(10)], "version_id bigint, line string")
    reads = spark.sparkContext.accumulator(0)

    def read(rows):
        for row in rows:
            reads.add(1)
            yield row

    batch = spark.createDataFrame(lines.rdd.mapPartitions(read), lines.schema)
    reads.value = 0
    sh.append_versions(batch, listing, store := sh.history_store(spark, str(tmp_path / "kept")), str(tmp_path / "kept-bad"), 0)
    assert reads.value == lines.count() and {row.version_id for row in store.read().collect()} == {1}
    found = spark.read.parquet(str(tmp_path / "kept-bad")).select("line", "reason").collect()
    assert sorted(map(tuple, found)) == sorted(zip(bad, ["field_count"] * 3 + ["bad_date"]))


def test_order_micro_batches_and_restarts_do_not_matter(spark, tmp_path, bucket, monkeypatch):
    monkeypatch.setattr(sh, "CROWDED", 2)  # files are put together on the way
    opened, append = [], sh.append_versions

    def noted(batch, *rest):
        opened.append({row.version_id for row in batch.select("version_id").distinct().collect()})
        append(batch, *rest)
        if len(opened) == 3:
            raise OSError("stopped after its writes")  # the micro-batch is repeated by the next run

    monkeypatch.setattr(sh, "append_versions", noted)
    listing, landing, land = bucket
    land(-8, 3, 6)
    run(spark, tmp_path, listing, landing, per_batch=2)
    assert opened == [{-8, 3}, {6}]
    land(1, 5, 7)
    with pytest.raises(Exception, match="stopped after its writes"):
        run(spark, tmp_path, listing, landing)
    land(4, 2)
    store = run(spark, tmp_path, listing, landing)
    # Each micro-batch opens its own new files only, also the repeated one and those after a restart.
    assert opened[2:] == [{1, 5, 7}, {1, 5, 7}, {4, 2}]
    assert periods(store) == PERIODS
    assert all(len(folders) <= 3 for folders in store.version().years.values())


def test_a_file_that_the_listing_lacks_fails_the_micro_batch(spark, tmp_path, bucket):
    listing, landing, land = bucket
    land(1, 2)
    with pytest.raises(Exception, match="the listing lacks"):
        run(spark, tmp_path, listing.where("version_id != 2"), landing)
    assert periods(run(spark, tmp_path, listing, landing)) == [PERIODS[1][:2] + (None, 10), PERIODS[4]]
