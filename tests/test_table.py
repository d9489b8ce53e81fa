import datetime as dt
import uuid
from pathlib import Path

import pytest

from stationlake.operators.lines import hourly_rows
from stationlake.operators.summary import daily_summary
from stationlake.sinks.summary_table import KeyConflictError, SummaryTable, with_partition
from stationlake.sinks.year_store import ConcurrentWriteError, YearStore
from tests.test_summary import F1_FILES, lines_frame

# Both invented files rewritten: station 1 loses its pressure on 28 February and
# gains a fourth record on 29 February; station 2 shrinks below four records.
F2_FILES = {
    "100001-99999": [
        "2024 02 28 00   -10   -50 -9999   350    20     2     0 -9999",
        "2024 02 28 06     0   -40 -9999    10    30     3    -1 -9999",
        "2024 02 28 12    25 -9999 -9999   350    45 -9999     4 -9999",
        "2024 02 28 18     6   -31 -9999    10     0 -9999 -9999 -9999",
        "2024 02 29 00    11     1 10000    90    10     1     0     0",
        "2024 02 29 08    12     2 10001    90    10     1     0     0",
        "2024 02 29 16    13     3 10002    90    10     1     0     0",
        "2024 02 29 23    15     4 10003    90    10     2     0     0",
    ],
    "100002-99999": [
        "2024 02 28 00   100    50 10200   180    10     8     0    12",
        "2024 02 28 01   110    51 10201   190    20     7     0 -9999",
        "2024 02 28 02   120    52 10202   200    30     7     0 -9999",
    ],
}

F2_EXPECTED = [
    "100001-99999,2024-02-28,4,5.25,-10,25,-40.33333,-50,-31,,,,180,23.75,0,45,3,1,-1,4,,,",
    "100001-99999,2024-02-29,4,12.75,11,15,2.5,1,4,10001.5,10000,10003,90,10,10,10,1,0,0,0,0,0,0",
    "100002-99999,2024-02-28,4,120,100,170,51.2,50,53,10201.2,10200,10203,192,22,10,40,7,1,0,5,12,12,12",
]


@pytest.fixture()
def table(spark, tmp_path):
    return SummaryTable(spark, str(tmp_path / f"weather-{uuid.uuid4().hex}"))


def summary(spark, files):
    return daily_summary(hourly_rows(lines_frame(spark, files)))


def test_upsert_replaces_whole_rows_and_never_deletes(spark, table):
    from tests.test_summary import expected_rows

    table.create(summary(spark, F1_FILES))
    table.upsert(summary(spark, F2_FILES))
    assert sorted(tuple(r) for r in table.read().collect()) == expected_rows(F2_EXPECTED)
    table.upsert(summary(spark, F2_FILES))
    assert sorted(tuple(r) for r in table.read().collect()) == expected_rows(F2_EXPECTED)


def test_strict_insert_writes_nothing_on_conflict(spark, table):
    table.create(summary(spark, F1_FILES))
    before = sorted(tuple(r) for r in table.read().collect())
    with pytest.raises(KeyConflictError, match="100001-99999"):
        table.insert(summary(spark, F2_FILES))
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_upsert_leaves_other_years_alone(spark, table):
    other = {"100003-99999": [f"2023 12 31 {h:02d} 1 1 1 1 1 1 1 1" for h in range(5)]}
    table.create(summary(spark, {**F1_FILES, **other}))
    table.upsert(summary(spark, F2_FILES))
    years = sorted({r.date.year for r in table.read().collect()})
    assert years == [2023, 2024]
    assert table.read([2023]).count() == 1


def test_rule_violation_fails_before_writing(spark, table):
    short = {"12345-99999": [f"2024 01 01 {h:02d} 1 1 1 1 1 1 1 1" for h in range(4)]}
    with pytest.raises(ValueError, match="station_id_length"):
        table.create(summary(spark, short))
    assert not table.exists() or table.read().count() == 0


def content(table, **which):
    return sorted(tuple(r) for r in table.read(**which).collect())


def files_below(table):
    return sorted(str(path) for path in Path(table.path).rglob("*") if path.is_file())


def test_a_read_during_an_upsert_returns_the_old_table_and_writes_nothing(spark, table, monkeypatch):
    table.create(summary(spark, F1_FILES))
    before, seen = content(table), []

    def reads_first(self, *args):  # another session reads when all files are written but not yet named
        files = files_below(self)
        seen.append((content(SummaryTable(spark, self.path)), files_below(self) == files))
        return commit(self, *args)

    commit = YearStore._commit
    monkeypatch.setattr(YearStore, "_commit", reads_first)
    table.upsert(summary(spark, F2_FILES))
    assert seen == [(before, True)]
    assert content(table) != before and content(table, version=table.store.version(1)) == before


@pytest.mark.parametrize("write", ["insert", "upsert"])
def test_a_write_that_stopped_halfway_is_repeated(spark, table, monkeypatch, write):
    other = {"100003-99999": [f"{year} 12 31 {h:02d} 1 1 1 1 1 1 1 1" for year in (2022, 2023) for h in range(5)]}
    table.create(summary(spark, F1_FILES))
    before = content(table)

    def stops(*args):
        raise OSError("machine lost")

    with monkeypatch.context() as broken:
        broken.setattr(YearStore, "_commit", stops)
        broken.setattr("stationlake.sinks.year_store.remove", lambda *args: None)  # a lost machine cleans up nothing
        with pytest.raises(OSError):
            getattr(table, write)(summary(spark, other))
    assert content(table) == before and len(table.store.unused_folders()) == 2
    (Path(table.path) / "_versions" / f"{2:012d}.json").write_text('{"years": {"20')  # a version file cut short
    assert content(table) == before
    assert getattr(table, write)(summary(spark, other)) == 2
    assert len(content(table)) == len(before) + 2


def test_the_second_of_two_writers_fails(spark, table):
    table.create(summary(spark, F1_FILES))
    old = table.store.version()
    table.upsert(summary(spark, F2_FILES))
    after = content(table)
    with pytest.raises(ConcurrentWriteError):
        table.store.write(with_partition(summary(spark, F1_FILES)), old, [2024])
    assert content(table) == after


def test_a_shared_summary_is_neither_copied_nor_changed(spark, table, data_dir):
    source = f"{data_dir}/sf0.001/daily_weather.parquet"
    table.share(source)
    stored = spark.read.parquet(source)
    assert content(table) == sorted(tuple(r) for r in stored.select(*table.read().columns).collect())
    table.upsert(summary(spark, F2_FILES))
    written = {Path(name).parent.name for name in files_below(table) if name.endswith(".parquet")}
    assert written == {"year=2024"}
    keys = stored.select("station_id", "date").union(summary(spark, F2_FILES).select("station_id", "date"))
    assert table.read().count() == keys.distinct().count()
    opened = table.read_station("990441-99999", dt.date(2023, 1, 1), dt.date(2023, 12, 31)).inputFiles()
    assert [Path(name).name for name in opened] == ["daily_weather.parquet"]


def test_one_station_is_read_without_the_row_groups_that_lack_it(spark, table):
    days = {f"1000{i:02d}-99999": [f"2024 01 {d:02d} {h:02d} 1 1 1 1 1 1 1 1" for d in (1, 2) for h in range(4)] for i in (1, 3, 5)}
    table.create(summary(spark, days))
    for station, rows in (("100003-99999", 2), ("100002-99999", 0)):  # the second one lies between stored ones
        found = table.read_station(station, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
        assert len(found.collect()) == rows
        read = found.select("date").where("n_records >= 0")
        read.collect()
        plan = read._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        assert (scan.metrics().apply("numOutputRows").value() > 0) == (rows > 0)


def test_a_written_batch_is_read_once_more_only(spark, table):
    tracker, group = spark.sparkContext.statusTracker(), uuid.uuid4().hex
    batch = spark.createDataFrame(summary(spark, F1_FILES).collect(), table.read().schema)
    spark.sparkContext.setJobGroup(group, "checks")
    _, path, n_rows, years = table._staged(batch, "checked")
    staged = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup(uuid.uuid4().hex, "other")
    assert (n_rows, years) == (batch.count(), [2024]) and staged <= 3  # the write, and the search for repeated keys
    repeated = batch.union(batch.limit(1))
    with pytest.raises(ValueError, match="duplicate_key"):
        table.insert(repeated)
    assert not table.exists()
