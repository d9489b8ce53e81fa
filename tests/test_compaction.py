import re

from stationlake.operators.compaction import compact, file_batches


def brute_natural_key(name):
    """Reference ordering: runs of digits by value, other runs by code point."""
    out = []
    for run in re.findall(r"[0-9]+|[^0-9]+", name):
        if run[0].isdigit():
            stripped = run.lstrip("0") or "0"
            out.append((48, len(stripped), stripped))
        else:
            out.append((ord(run[0]), 0, run))
    return out


def test_natural_order_matches_python_ordering(spark):
    # Made-up file names covering digit runs, leading zeros, case and prefixes.
    names = [
        "10017-99999-2024.gz", "9999-99999-2024.gz", "100000-99999-2024.gz", "0100-1-2024.gz",
        "100-1-2024.gz", "abc-2024.gz", "ABC-2024.gz", "a10-2024.gz", "a9-2024.gz", "a-2024.gz",
        "a", "a0", "a00", "1a", "1", "01", "-5-2024.gz", "_x-2024.gz", "123456-20241-2024.gz",
    ]
    files = spark.createDataFrame([(2024, n, i) for i, n in enumerate(names)], "year int, file_name string, version_id bigint")
    got = [r.file_name for r in file_batches(files).orderBy("batch").collect()]
    ordered = [r.file_name for r in sorted(
        file_batches(files, files_per_batch=1).collect(), key=lambda r: r.batch)]
    assert ordered == sorted(names, key=lambda n: (brute_natural_key(n), n))
    assert len(got) == len(names)


def test_leading_zeros_only_break_ties(spark):
    names = ["01-b", "1-a", "2-a", "01-a", "10-a", "002-a"]
    files = spark.createDataFrame([(2024, n, 1) for n in names], "year int, file_name string, version_id bigint")
    ordered = [r.file_name for r in sorted(file_batches(files, 1).collect(), key=lambda r: r.batch)]
    assert ordered == ["01-a", "1-a", "01-b", "002-a", "2-a", "10-a"]


def test_batches_of_500_keep_every_line(spark, tmp_path):
    n = 1001
    files = spark.createDataFrame(
        [(2024, f"{100000 + i}-99999-2024.gz", i) for i in range(n)],
        "year int, file_name string, version_id bigint",
    )
    # Two lines per file, one of them blank and repeated twice in the last file.
    lines = [(i, f"2024 01 01 00 {i} 0 0 0 0 0 0 0") for i in range(n)] + [(i, "") for i in range(n)]
    lines.append((n - 1, ""))
    lines_df = spark.createDataFrame(lines, "version_id bigint, line string")
    plan = compact(files, lines_df, str(tmp_path / "compacted"))
    sizes = {r.batch: r.c for r in plan.groupBy("batch").count().withColumnRenamed("count", "c").collect()}
    assert sizes == {0: 500, 1: 500, 2: 1}
    assert plan.agg({"n_lines": "sum"}).first()[0] == len(lines)
    written = spark.read.parquet(str(tmp_path / "compacted"))
    assert sorted(r.line for r in written.collect()) == sorted(line for _, line in lines)
