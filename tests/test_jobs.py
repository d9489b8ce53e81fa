import uuid

import pytest

from stationlake.plans import folder, jobs
from stationlake.sinks.run_log import RunLog
from stationlake.sinks.summary_table import KeyConflictError, SummaryTable, with_partition
from stationlake.sources import tables


@pytest.fixture()
def inputs(spark, data_dir):
    path = str(data_dir / "sf0.001")
    return path, tables.read_listing(spark, path), tables.read_lines(spark, path)


def snapshot(table):
    return sorted(tuple(r) for r in table.read().collect())


def new_table(spark, base):
    return SummaryTable(spark, str(base / f"t-{uuid.uuid4().hex}"))


def seeded(spark, base, path):
    table = new_table(spark, base)
    table.replace_years(with_partition(tables.read_summary(spark, path)))
    return table


def test_backfill_rerun_fails_and_changes_nothing(spark, tmp_path, inputs):
    path, listing, lines = inputs
    table = new_table(spark, tmp_path)
    jobs.backfill(listing, lines, table, [2023, 2024])
    before = snapshot(table)
    with pytest.raises(KeyConflictError):
        jobs.backfill(listing, lines, table, [2024])
    assert snapshot(table) == before
    jobs.backfill(listing, lines, table, [2020, 2021, 2022])
    whole = new_table(spark, tmp_path)
    jobs.backfill(listing, lines, whole, folder.ALL_YEARS)
    assert len(snapshot(table)) == len(snapshot(whole))


def test_refresh_twice_equals_once(spark, tmp_path, inputs):
    path, listing, lines = inputs
    table = seeded(spark, tmp_path, path)
    jobs.refresh(listing, lines, table, folder.AS_OF, folder.LOOKBACK, folder.RUN_YEARS)
    once = snapshot(table)
    jobs.refresh(listing, lines, table, folder.AS_OF, folder.LOOKBACK, folder.RUN_YEARS)
    assert snapshot(table) == once


def test_catch_up_resumes_without_repeating_runs(spark, tmp_path, inputs):
    path, listing, lines = inputs
    whole = seeded(spark, tmp_path, path)
    jobs.refresh_catch_up(listing, lines, whole, folder.CATCH_UP_RUNS, folder.LOOKBACK, folder.RUN_YEARS)
    resumed = seeded(spark, tmp_path, path)
    log = RunLog(spark, f"{resumed.path}/_runs", "refresh_catch_up")
    jobs.refresh_catch_up(listing, lines, resumed, folder.CATCH_UP_RUNS[:2], folder.LOOKBACK, folder.RUN_YEARS, log=log)
    statuses = jobs.refresh_catch_up(listing, lines, resumed, folder.CATCH_UP_RUNS, folder.LOOKBACK, folder.RUN_YEARS, log=log)
    assert set(statuses.values()) == {"done"}
    assert log.read().count() == len(folder.CATCH_UP_RUNS)
    assert snapshot(resumed) == snapshot(whole)


def test_backfill_by_year_records_outcomes_and_resumes(spark, tmp_path, inputs):
    path, listing, lines = inputs
    table = new_table(spark, tmp_path)
    first = jobs.backfill_by_year(listing, lines, table, folder.ALL_YEARS[:2])
    after_first = snapshot(table)
    statuses = jobs.backfill_by_year(listing, lines, table, folder.ALL_YEARS)
    assert {y: statuses[y] for y in first} == first
    assert set(statuses) == set(folder.ALL_YEARS)
    assert set(after_first) <= set(snapshot(table))
    again = jobs.backfill_by_year(listing, lines, table, folder.ALL_YEARS)
    assert again == statuses


def test_staged_load_equals_backfill_and_drops_staging(spark, tmp_path, inputs):
    from stationlake.sinks.scratch import path_exists

    path, listing, lines = inputs
    staged = new_table(spark, tmp_path)
    n, staging = jobs.load_through_staging(listing, lines, staged, folder.ALL_YEARS)
    assert not path_exists(spark, staging)
    direct = new_table(spark, tmp_path)
    assert jobs.backfill(listing, lines, direct, folder.ALL_YEARS) == n
    assert snapshot(staged) == snapshot(direct)
