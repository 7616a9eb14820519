"""Kept-state laws: merges are idempotent and order-free, the day-by-day history equals the one-pass build,
the replay equals refreshes run one after another, and a restarted backfill gives the same counts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from encore.operators import music, music_reports
from encore.plans import backfill, identity as identity_jobs, music as music_jobs
from encore.plans.common import all_days
from encore.sources import landed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_state_merge_is_idempotent_and_order_free(spark):
    p = landed.payloads(spark, str(data_dir() / "odd"))
    days = sorted(r[0] for r in p.select("date_save").distinct().collect())[:6]
    daily = music.artist_daily(p.filter(F.col("date_save").isin(days))).cache()
    forward = music_reports.empty_artist_state(spark)
    for d in days:
        forward = music_reports.merge_artist_state(forward, daily.filter(F.col("date_save") == d)).checkpoint()
    backward = music_reports.empty_artist_state(spark)
    for d in reversed(days):
        backward = music_reports.merge_artist_state(backward, daily.filter(F.col("date_save") == d)).checkpoint()
    twice = music_reports.merge_artist_state(forward, daily.filter(F.col("date_save") == days[3]))
    a = rows(music_reports.artist_state_view(forward))
    assert a == rows(music_reports.artist_state_view(backward)) == rows(music_reports.artist_state_view(twice))


def test_history_merge_equals_one_pass_build(spark):
    p = landed.payloads(spark, str(data_dir() / "odd"))
    days = sorted(r[0] for r in p.select("date_save").distinct().collect())[:6]
    p = p.filter(F.col("date_save").isin(days))
    daily = music.artist_daily(p).cache()
    h = music_reports.empty_history(spark)
    for d in days:
        h = music_reports.merge_history(h, daily.filter(F.col("date_save") == d)).checkpoint()
    h2 = music_reports.merge_history(h, daily.filter(F.col("date_save") == days[-1]))
    batch = music_reports.artist_history_batch(p)
    assert rows(h) == rows(batch) == rows(h2)


def test_registry_replay_equals_successive_refreshes(spark, tmp_root):
    root = str(data_dir() / "sf0.01")
    replay = identity_jobs.registry_replay(spark, root, f"{tmp_root}/replay")
    p = landed.payloads(spark, root)
    days = sorted(r[0] for r in p.select("date_save").distinct().collect())
    final = rows(replay.drop("added"))
    step = landed.registry(spark, root).distinct()
    roster = landed.roster(spark, root)
    from encore.operators import identity
    for d in days:
        step = spark.createDataFrame(
            identity.refresh_registry(roster, step, p, d).collect(), "name string, name_common string, id string"
        )
    assert final == rows(step)
    assert all(r["added"] is None or r["added"] in days for r in replay.collect())


def test_backfill_keeps_the_days_before_a_failure(spark, tmp_root, monkeypatch):
    root, out = str(data_dir() / "sf0.001"), f"{tmp_root}/bf"
    days = all_days(landed.payloads(spark, root))[:3]
    commit = backfill.replace_days

    def failing(df, path, todo):
        if todo == [days[1]] and path.endswith("video"):
            raise RuntimeError("stopped")
        commit(df, path, todo)

    monkeypatch.setattr(backfill, "replace_days", failing)
    with pytest.raises(RuntimeError):
        backfill.backfill_daily_snapshots(spark, root, out, days)
    monkeypatch.undo()
    written = {f: f.stat().st_mtime_ns for f in Path(out).glob("*/date_save=*/*")}
    assert {f.parent.name for f in written} == {f"date_save={d}" for d in days[:2]}
    found = rows(backfill.backfill_daily_snapshots(spark, root, out, days))
    assert all(f.stat().st_mtime_ns == t for f, t in written.items())
    assert [r[:2] for r in found] == sorted((c, d) for c in backfill.COLLECTORS for d in days)
    assert found == rows(backfill.backfill_daily_snapshots(spark, root, f"{tmp_root}/once", days))


@pytest.mark.parametrize("job", [music_jobs.artist_current_state, music_jobs.artist_history_scd2])
def test_kept_tables_go_on_from_the_last_run(spark, tmp_root, job):
    root, out = str(data_dir() / "odd"), f"{tmp_root}/kept"
    days = all_days(landed.payloads(spark, root))[:4]
    job(spark, root, days[:2], out)
    job(spark, root, days[2:], out)
    files = sorted(Path(out).rglob("*.parquet"))
    again = rows(job(spark, root, days[3], out))
    assert again == rows(job(spark, root, days, f"{tmp_root}/once"))
    assert sorted(Path(out).rglob("*.parquet")) == files


def test_channel_map_merges_follow_each_other(spark, tmp_root):
    root = str(data_dir() / "sf0.001")
    first = rows(identity_jobs.merge_channel_map(spark, root, out=f"{tmp_root}/a").fillna("Null"))
    second = identity_jobs.merge_channel_map(spark, root, out=f"{tmp_root}/b", kept=f"{tmp_root}/a")
    assert rows(second.fillna("Null")) == first


def test_backfill_works_out_several_days_together(spark, tmp_root, monkeypatch):
    root, calls, build = str(data_dir() / "sf0.001"), [], backfill.music.music_snapshot
    days = all_days(landed.payloads(spark, root))[:2]
    monkeypatch.setattr(backfill.music, "music_snapshot", lambda r, p, d: calls.append(d) or build(r, p, d))
    backfill.backfill_daily_snapshots(spark, root, f"{tmp_root}/bf", days)
    assert calls == [days]
