import datetime as dt

from stationlake.operators import manifest as mf

UTC = dt.timezone.utc


def listing(spark, rows):
    return spark.createDataFrame(
        rows, "version_id bigint, object_key string, last_modified timestamp, size_bytes bigint"
    )


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_key_rules(spark):
    # Made-up object keys covering every key rule.
    keys = [
        "isd-lite/data/2024/123456-99999-2024.gz",
        "isd-lite/data/2024/123456-20241-2024.gz",
        "isd-lite/data/2024/123456-99999-2024.GZ",
        "isd-lite/data/2024/123456-99999-2024.gz.tmp",
        "isd-lite/data/2024/notes.txt",
        "isd-lite/data/2024/",
        "isd-lite/data/2024/-2024.gz",
        "isd-lite/data/2024/123456-99999-2023.gz",
        "isd-lite/data/abcd/123456-99999-abcd.gz",
        "isd-lite/data/2024/sub/123456-99999-2024.gz",
    ]
    df = listing(spark, [(i, k, t("2024-01-01T00:00:00"), 1) for i, k in enumerate(keys)])
    got = {r.object_key: (r.folder_year, r.file_name, r.is_station_file, r.station_id)
           for r in mf.file_manifest(df).collect()}
    assert got == {
        keys[0]: (2024, "123456-99999-2024.gz", True, "123456-99999"),
        keys[1]: (2024, "123456-20241-2024.gz", True, "123456-20241"),
        keys[2]: (2024, "123456-99999-2024.GZ", False, None),
        keys[3]: (2024, "123456-99999-2024.gz.tmp", False, None),
        keys[4]: (2024, "notes.txt", False, None),
        keys[5]: (2024, "", False, None),
        keys[6]: (2024, "-2024.gz", False, None),
        keys[7]: (2024, "123456-99999-2023.gz", False, None),
        keys[8]: (None, "123456-99999-abcd.gz", False, None),
    }
    reasons = {r.object_key: r.reason for r in mf.skipped_objects(df).collect()}
    assert reasons[keys[2]] == "extension" and reasons[keys[3]] == "extension"
    assert reasons[keys[5]] == "folder" and reasons[keys[7]] == "name" and reasons[keys[6]] == "name"


def test_current_version_ties_and_repeats(spark):
    key = "isd-lite/data/2024/123456-99999-2024.gz"
    df = listing(spark, [
        (1, key, t("2024-10-01T00:00:00"), 10),
        (3, key, t("2024-10-02T00:00:00"), 30),
        (2, key, t("2024-10-02T00:00:00"), 20),
        (2, key, t("2024-10-02T00:00:00"), 20),
    ])
    r = mf.file_manifest(df).collect()
    assert [(x.version_id, x.size_bytes) for x in r] == [(3, 30)]
    snap = mf.snapshot_as_of(df, "2024-10-01T12:00:00+00:00").collect()
    assert [x.version_id for x in snap] == [1]


def test_freshness_boundary_is_strict_without_upper_bound(spark):
    as_of = "2024-03-02T00:01:00+00:00"
    stamps = ["2024-03-01T00:00:59", "2024-03-01T00:01:00", "2024-03-01T00:01:01", "2024-03-02T00:05:00"]
    df = listing(spark, [
        (i, f"isd-lite/data/2024/10000{i}-99999-2024.gz", t(s), 1) for i, s in enumerate(stamps)
    ])
    got = sorted(r.version_id for r in mf.changed_files(df, as_of, dt.timedelta(hours=24), [2024]).collect())
    assert got == [2, 3]
    stats = mf.manifest_stats(df, as_of).collect()
    assert [(s.year, s.n_files, s.n_changed) for s in stats] == [(2024, 4, 2)]


def test_size_rounds_half_up_to_hundredths(spark):
    # 0.005 MB exactly is 5242.88 bytes; 5243 bytes rounds up, 5242 down.
    rows = [(1, "isd-lite/data/2024/100001-99999-2024.gz", t("2024-01-01T00:00:00"), 5243),
            (2, "isd-lite/data/2023/100001-99999-2023.gz", t("2024-01-01T00:00:00"), 5242)]
    got = {r.year: str(r.size_mb) for r in mf.manifest_stats(listing(spark, rows), "2024-01-02T00:00:00+00:00").collect()}
    assert got == {2024: "0.01", 2023: "0.00"}
