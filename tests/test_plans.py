"""The physical plans the jobs rely on for scale."""

import contextlib
import io

from stationlake.operators import manifest as mf
from stationlake.operators.lines import lines_of
from stationlake.operators.summary import daily_summary
from stationlake.plans import jobs
from stationlake.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_daily_summary_is_one_exchange_and_no_python(spark, data_dir):
    df = daily_summary(tables.read_hourly(spark, str(data_dir / "sf0.001")))
    plan = plan_text(df)
    assert plan.count("Exchange") == 1
    assert "HashAggregate" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_version_range_reaches_the_scan_and_join_is_broadcast(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    listing, lines = tables.read_listing(spark, folder), tables.read_lines(spark, folder)
    changed = mf.changed_files(listing, "2024-10-15T00:01:00+00:00", years=[2024])
    tagged = lines_of(changed, lines)
    plan = plan_text(tagged)
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(version_id" in plan and "LessThanOrEqual(version_id" in plan


def test_refresh_batch_reads_only_changed_files(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    listing, lines = tables.read_listing(spark, folder), tables.read_lines(spark, folder)
    changed = mf.changed_files(listing, "2024-10-15T00:01:00+00:00", years=[2024])
    n_changed_lines = lines.join(changed.select("version_id"), "version_id").count()
    assert n_changed_lines < lines.count()
    batch = jobs.refresh_batch(listing, lines, "2024-10-15T00:01:00+00:00", years=[2024])
    assert "Python" not in plan_text(batch)
