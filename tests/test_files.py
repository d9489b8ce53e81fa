import gzip
import os

from stationlake.operators.lines import hourly_rows
from stationlake.operators.manifest import current_station_files
from stationlake.operators.lines import lines_of
from stationlake.sources.files import list_files, read_lines


def test_gzip_files_round_trip(spark, tmp_path):
    # A made-up bucket with two station files and a notes file.
    root = tmp_path / "bucket"
    (root / "2024").mkdir(parents=True)
    content = {
        "2024/100001-99999-2024.gz": ["2024 02 28 00 -10 -50 10100 350 20 2 0 -9999"] * 3,
        "2024/123456-20241-2024.gz": ["2024 02 28 06 0 -40 10110 10 30 3 -1 -9999", ""],
        "2024/notes.txt": ["not a station file"],
    }
    for rel, lines in content.items():
        path = root / rel
        data = ("\n".join(lines) + "\n").encode()
        path.write_bytes(gzip.compress(data) if rel.endswith(".gz") else data)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    listing = list_files(spark, str(root))
    keys = sorted(r.object_key for r in listing.collect())
    assert keys == sorted(f"isd-lite/data/{k}" for k in content)
    files = current_station_files(listing)
    assert sorted(r.station_id for r in files.collect()) == ["100001-99999", "123456-20241"]
    lines = read_lines(spark, [str(root / "2024")])
    tagged = lines_of(files, lines, ("station_id",))
    got = sorted((r.station_id, r.line) for r in tagged.collect())
    assert got == sorted(
        ("100001-99999" if "100001" in k else "123456-20241", line)
        for k, ls in content.items() if k.endswith(".gz") for line in ls
    )
    good = tagged.where("line <> ''")
    assert hourly_rows(good).count() == 4


def test_missing_folder_lists_nothing_but_reading_it_fails(spark, tmp_path):
    import pytest

    missing = str(tmp_path / "no-such-year")
    assert list_files(spark, missing).count() == 0
    with pytest.raises(Exception):
        read_lines(spark, [missing]).count()


def test_refresh_opens_only_changed_files(spark, tmp_path):
    import pytest

    from stationlake.plans.jobs import refresh_files
    from stationlake.sinks.summary_table import SummaryTable

    # Made-up bucket with a space in its path: a changed file, and an old one that is no gzip file.
    folder = tmp_path / "my bucket" / "2024"
    folder.mkdir(parents=True)
    hours = "".join(f"2024 02 28 {h:02d} 1 1 1 1 1 1 1 1\n" for h in range(5))
    changed, old = folder / "100001-99999-2024.gz", folder / "100002-99999-2024.gz"
    changed.write_bytes(gzip.compress(hours.encode()))
    old.write_bytes(b"corrupt")
    os.utime(changed, (1_709_200_000, 1_709_200_000))  # 29 February 2024, 09:46 UTC
    os.utime(old, (1_700_000_000, 1_700_000_000))
    table = SummaryTable(spark, str(tmp_path / "weather"))
    as_of = "2024-03-01T00:01:00+00:00"
    assert refresh_files(str(folder.parent), table, as_of) == 1
    assert [(r.station_id, r.n_records) for r in table.read().collect()] == [("100001-99999", 5)]
    os.utime(old, (1_709_200_000, 1_709_200_000))
    with pytest.raises(Exception):
        refresh_files(str(folder.parent), table, as_of)
    assert table.read().count() == 1
