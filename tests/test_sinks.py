"""Round trips of the readers and sinks, each in a fresh temporary folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from encore.sources import landed, sinks

DAY = dt.date(2026, 5, 4)


def snap(spark, rows):
    return spark.createDataFrame(rows, "artist string, n bigint, date_save date")


def test_write_once_day_and_rerun_is_a_no_op(spark, tmp_root):
    root = f"{tmp_root}/snap"
    assert sinks.write_daily_partitions(snap(spark, [("a", 1, DAY), ("b", 2, DAY)]), root) == [DAY]
    assert sinks.write_daily_partitions(snap(spark, [("c", 3, DAY)]), root) == []
    got = landed.read_snapshots(spark, root, "artist string, n bigint, date_save date").collect()
    assert sorted(r["artist"] for r in got) == ["a", "b"]
    nxt = DAY + dt.timedelta(1)
    assert sinks.write_snapshot(snap(spark, [("c", 3, nxt)]), root, nxt)
    assert landed.read_snapshots(spark, root).count() == 3


def test_folder_without_marker_raises(spark, tmp_root):
    root = f"{tmp_root}/snap"
    os.makedirs(f"{root}/date_save={DAY}")
    with pytest.raises(sinks.IncompletePartition):
        sinks.write_daily_partitions(snap(spark, [("a", 1, DAY)]), root)


def test_empty_day_is_marked_complete(spark, tmp_root):
    root = f"{tmp_root}/snap"
    sinks.write_daily_partitions(snap(spark, []), root, days=[DAY])
    assert sinks.day_state(spark, root, DAY) == "complete"


def test_roster_csv_with_byte_order_mark(spark, tmp_root):
    path = f"{tmp_root}/roster.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffartists\nBlue Fox\nana&leo\nZoé's\n\n")
    got = [r["artists"] for r in landed.read_roster(spark, path).collect()]
    assert "Blue Fox" in got and "Zoé's" in got


def test_missing_registry_is_an_empty_typed_table(spark, tmp_root):
    reg = landed.read_registry(spark, f"{tmp_root}/nothing")
    assert reg.count() == 0 and reg.columns == ["name", "name_common", "id"]


def test_lookup_csv_round_trip_and_never_overwrites(spark, tmp_root):
    df = spark.createDataFrame([("A;B", None, "x"), ("C", "UC1", None)], "artist string, channel string, username string")
    path = f"{tmp_root}/map"
    sinks.write_lookup_csv(df, path, null_text="Null")
    back = landed.read_channel_map(spark, path)
    assert sorted(tuple(r) for r in back.na.fill("~").collect()) == [("A;B", "~", "x"), ("C", "UC1", "~")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "Null" in text and text.startswith("artist;channel;username")
    with pytest.raises(Exception):
        sinks.write_lookup_csv(df, path)


def test_dated_csv_is_replaced_on_rerun(spark, tmp_root):
    df = spark.createDataFrame([("a", "1 234", "5")], "artist string, likes string, followers string")
    p1 = sinks.write_dated_csv(df, tmp_root, DAY)
    p2 = sinks.write_dated_csv(df.limit(0), tmp_root, DAY)
    assert p1 == p2 and p1.endswith("2026-05-04")
    assert spark.read.csv(p1, header=True).count() == 0


def test_migrate_history_one_pass_and_refuses_existing_target(spark, tmp_root):
    legacy = spark.createDataFrame(
        [("a", 1, "05/01/2026"), ("a", 1, "05/01/2026"), ("b", 2, "05/01/26"), ("c", 3, "2026-01-05")],
        "artist_name string, followers bigint, date string",
    )
    dst = f"{tmp_root}/hist"
    done = sinks.migrate_snapshots(legacy, dst)
    assert (done["rows"], done["unreadable"]) == (4, 1)
    back = landed.read_snapshots(spark, dst)
    assert back.count() == 3 and {r["date_save"] for r in back.collect()} == {dt.date(2026, 1, 5)}
    assert [(r.artist_name, r.date) for r in spark.read.parquet(done["quarantine"]).collect()] == [("c", "2026-01-05")]
    with pytest.raises(FileExistsError):
        sinks.migrate_snapshots(legacy, dst)


def test_export_history_patterns(spark, tmp_root):
    hist = spark.createDataFrame([("a", DAY)], "artist_name string, date_save date")
    out = sinks.export_history_csv(hist, f"{tmp_root}/csv", pattern="dd/MM/yyyy")
    assert out.first()["date_save"] == "04/05/2026"
    files = [f for f in os.listdir(f"{tmp_root}/csv") if f.endswith(".csv")]
    assert len(files) == 1
    with pytest.raises(ValueError):
        sinks.export_history_csv(hist, f"{tmp_root}/csv2", pattern="MM-dd")


def test_refresh_and_video_jobs_read_kept_csv_files(spark, tmp_root):
    from conftest import data_dir
    from encore.plans import identity as identity_jobs, video as video_jobs

    root = str(data_dir() / "sf0.001")
    roster_csv = f"{tmp_root}/roster.csv"
    names = [r["artists"] for r in landed.roster(spark, root).collect() if r["artists"] is not None]
    with open(roster_csv, "w", encoding="utf-8") as f:
        f.write("\ufeffartists\n" + "\n".join(n.lstrip("\ufeff") for n in names) + "\n")
    reg_csv = f"{tmp_root}/registry"
    sinks.write_lookup_csv(landed.registry(spark, root), reg_csv)
    from_csv = identity_jobs.refresh_registry(spark, root, registry_csv=reg_csv, roster_csv=roster_csv, out=f"{tmp_root}/r1")
    from_tables = identity_jobs.refresh_registry(spark, root, out=f"{tmp_root}/r2")
    assert sorted(from_csv.collect()) == sorted(from_tables.collect())
    empty = identity_jobs.refresh_registry(spark, root, registry_csv=f"{tmp_root}/none", roster_csv=roster_csv,
                                           out=f"{tmp_root}/r3")
    assert empty.columns == ["name", "name_common", "id"]
    cm_csv = f"{tmp_root}/cm"
    sinks.write_lookup_csv(landed.channel_map(spark, root), cm_csv, null_text="Null")
    a = video_jobs.video_snapshot(spark, root, channel_map_csv=cm_csv, out=f"{tmp_root}/v1")
    b = video_jobs.video_snapshot(spark, root, out=f"{tmp_root}/v2")
    assert a.count() == b.count()


def test_music_snapshot_rerun_leaves_complete_days_and_rejects_untouched(spark, tmp_root):
    from conftest import data_dir
    from encore.plans import music as music_jobs

    root = str(data_dir() / "sf0.001")
    out = f"{tmp_root}/music"
    first = music_jobs.music_snapshot(spark, root, out=out).count()
    rejects = spark.read.parquet(out + "_rejects").count()
    again = music_jobs.music_snapshot(spark, root, out=out).count()
    assert first == again and spark.read.parquet(out + "_rejects").count() == rejects


def test_both_folder_layouts_are_one_history(spark, tmp_root):
    later, last = dt.date(2026, 5, 11), dt.date(2026, 5, 18)
    df = spark.createDataFrame([("a", 1, DAY), ("b", 2, DAY), ("a", 3, later), ("c", 4, None)], "artist string, n bigint, date_save date")
    assert sinks.write_day_folders(df, f"{tmp_root}/old") == [DAY, later]
    sinks.write_daily_partitions(df.filter("n IN (2, 3)").withColumn("date_save", F.date_add("date_save", 7)), f"{tmp_root}/saved")
    roots, schema = [f"{tmp_root}/old", f"{tmp_root}/saved", f"{tmp_root}/none"], "artist string, n bigint"
    rows = sorted((r.artist, r.n, r.date_save) for r in landed.read_history(spark, roots, schema).collect())
    assert rows == [("a", 1, DAY), ("a", 3, later), ("a", 3, last), ("b", 2, DAY)]
    one = landed.read_history(spark, roots, schema, [last])
    assert one.count() == 1 and all("date_save=2026-05-18" in f for f in one.inputFiles())
    assert landed.read_history(spark, roots, schema, [dt.date(2020, 1, 1)]).isEmpty()


def test_a_single_export_file_needs_no_shuffle(spark, tmp_root):
    rows = spark.range(1000).selectExpr("id", "date'2026-05-01' + cast(id % 3 as int) AS date_save").repartition(6)
    sinks.write_daily_partitions(rows, f"{tmp_root}/kept", order=("id",))
    saved = spark.read.parquet(f"{tmp_root}/kept")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("export", "one file")
    out = sinks.export_history_csv(saved, f"{tmp_root}/csv")
    stages = [s for j in tracker.getJobIdsForGroup("export") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1 and len([f for f in os.listdir(f"{tmp_root}/csv") if f.endswith(".csv")]) == 1
    assert spark.read.csv(f"{tmp_root}/csv", header=True).count() == out.count() == 1000
