import os
import uuid

import pandas as pd
import pytest

from stationlake.plans.folder import STREAM_AFTER
from stationlake.sinks.summary_table import SummaryTable, with_partition
from stationlake.sources import tables
from stationlake.streaming import refresh_stream as rs
from stationlake.streaming import version_feed as vf


def split_listing(data_dir, folder, parts):
    """Writes the sf0.001 listing as ``parts`` files in time order, oldest file first."""
    pdf = pd.read_parquet(data_dir / "sf0.001" / "file_versions.parquet")
    pdf = pdf.sort_values(["last_modified", "version_id"]).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    chunks = [pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def run_stream(spark, data_dir, listing_dir, checkpoint, table, max_files=None):
    lines = tables.read_lines(spark, str(data_dir / "sf0.001"))
    stream = vf.listing_stream(spark, listing_dir, max_files_per_trigger=max_files)
    q = rs.start_refresh_stream(stream, lines, table, checkpoint + "-q", checkpoint, STREAM_AFTER)
    q.awaitTermination()


def seeded_table(spark, data_dir, base):
    table = SummaryTable(spark, str(base / f"t-{uuid.uuid4().hex}"))
    table.replace_years(with_partition(tables.read_summary(spark, str(data_dir / "sf0.001"))))
    return table


def snapshot(table):
    return sorted(tuple(r) for r in table.read().collect())


@pytest.fixture(scope="module")
def one_batch(spark, data_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream-one")
    split_listing(data_dir, str(base / "listing"), 1)
    table = seeded_table(spark, data_dir, base)
    run_stream(spark, data_dir, str(base / "listing"), str(base / "ck"), table)
    return snapshot(table)


def test_grouping_into_micro_batches_does_not_matter(spark, data_dir, tmp_path, one_batch):
    split_listing(data_dir, str(tmp_path / "listing"), 4)
    table = seeded_table(spark, data_dir, tmp_path)
    run_stream(spark, data_dir, str(tmp_path / "listing"), str(tmp_path / "ck"), table, max_files=1)
    assert snapshot(table) == one_batch


def test_restart_from_checkpoint(spark, data_dir, tmp_path, one_batch):
    staged = str(tmp_path / "staged")
    paths = split_listing(data_dir, staged, 4)
    listing_dir = tmp_path / "listing"
    listing_dir.mkdir()
    table = seeded_table(spark, data_dir, tmp_path)
    for p in paths[:2]:
        os.link(p, listing_dir / os.path.basename(p))
    run_stream(spark, data_dir, str(listing_dir), str(tmp_path / "ck"), table)
    for p in paths[2:]:
        os.link(p, listing_dir / os.path.basename(p))
    run_stream(spark, data_dir, str(listing_dir), str(tmp_path / "ck"), table)
    run_stream(spark, data_dir, str(listing_dir), str(tmp_path / "ck"), table)
    assert snapshot(table) == one_batch


def test_version_feed_matches_batch_after_restart(spark, data_dir, tmp_path):
    staged = str(tmp_path / "staged")
    paths = split_listing(data_dir, staged, 3)
    listing_dir = tmp_path / "listing"
    listing_dir.mkdir()
    feed, ck = str(tmp_path / "feed"), str(tmp_path / "feed-ck")
    for i, p in enumerate(paths):
        os.link(p, listing_dir / os.path.basename(p))
        vf.start_version_feed(vf.listing_stream(spark, str(listing_dir)), feed, ck).awaitTermination()
    got = sorted(tuple(r) for r in vf.read_feed(spark, feed).collect())
    batch = vf.version_feed(tables.read_listing(spark, str(data_dir / "sf0.001")))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_old_and_repeated_versions_never_replace_newer_ones(spark, data_dir, tmp_path, one_batch):
    paths = split_listing(data_dir, str(tmp_path / "staged"), 3)
    listing_dir = tmp_path / "listing"
    listing_dir.mkdir()
    table = seeded_table(spark, data_dir, tmp_path)
    for i, part in enumerate((2, 0, 1, 0)):
        os.makedirs(listing_dir, exist_ok=True)
        (listing_dir / f"again-{i}.parquet").write_bytes(open(paths[part], "rb").read())
        run_stream(spark, data_dir, str(listing_dir), str(tmp_path / "ck"), table)
    assert snapshot(table) == one_batch


def test_feed_goes_on_after_a_batch_without_station_files(spark, tmp_path):
    # Made-up listing: a folder marker first, then a station file.
    when = pd.Timestamp("2024-01-02", tz="UTC")
    rows = [(1, "isd-lite/data/2024/", when, 0), (2, "isd-lite/data/2024/100001-99999-2024.gz", when, 9)]
    listing, feed, checkpoint = tmp_path / "listing", str(tmp_path / "feed"), str(tmp_path / "ck")
    listing.mkdir()
    for row in rows:
        frame = pd.DataFrame([row], columns=["version_id", "object_key", "last_modified", "size_bytes"])
        frame["last_modified"] = frame["last_modified"].astype("datetime64[us, UTC]")
        frame.to_parquet(listing / f"{row[0]}.parquet", index=False)
        vf.start_version_feed(vf.listing_stream(spark, str(listing)), feed, checkpoint).awaitTermination()
    assert [r.version_id for r in vf.read_feed(spark, feed).collect()] == [2]
