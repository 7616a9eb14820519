"""The live music snapshot equals a full build of what has landed, however the stream is cut, ordered or stopped."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from encore.operators import music
from encore.sources.landed import PAYLOADS_SCHEMA
from encore.streaming.live_music import complete_batches, live_music_snapshot, live_rejects
from test_music import example


def landing(spark, tmp_root, registry):
    root = f"{tmp_root}/landing"
    registry.write.parquet(f"{root}/registry.parquet")
    return root


def land(rows, root, n):
    rows.coalesce(1).write.parquet(f"{root}/payloads-{n:03d}.parquet")


def assert_current(spark, root, out, registry):
    got = live_music_snapshot(spark, root, out)
    landed = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{root}/payloads*.parquet")
    assert spark_rows(got, got.columns) == spark_rows(music.music_snapshot(registry, landed), got.columns)
    return got


@pytest.mark.parametrize("seed", [1, 2])
def test_parts_arrive_in_any_order(spark, tmp_root, seed):
    registry, payloads = example(spark)
    rows = payloads.collect()
    random.Random(seed).shuffle(rows)
    root, out = landing(spark, tmp_root, registry), f"{tmp_root}/live"
    for n in range(0, len(rows), 2):
        land(spark.createDataFrame(rows[n:n + 2], PAYLOADS_SCHEMA), root, n)
        assert_current(spark, root, out, registry)
    assert sorted((r["endpoint"], r["reason"]) for r in live_rejects(spark, out).collect()) == [
        ("artist_albums", "status"), ("top_tracks", "unparsable")]


def test_late_responses_join_their_own_day(spark, tmp_root):
    """Landed days: the first half of the rows by landing time, then the rest with all copies again."""
    source = str(data_dir() / "sf0.001")
    registry = spark.read.parquet(f"{source}/registry.parquet")
    payloads = spark.read.parquet(f"{source}/payloads.parquet").select(*PAYLOADS_SCHEMA.names)
    half = payloads.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    root, out = landing(spark, tmp_root, registry), f"{tmp_root}/live"
    land(payloads.filter(F.col("fetched_at") <= half), root, 0)
    first = assert_current(spark, root, out, registry).count()
    land(payloads, root, 1)
    assert assert_current(spark, root, out, registry).count() > first > 0


def test_only_touched_artists_are_joined_again_and_stops_are_safe(spark, tmp_root):
    registry, payloads = example(spark)
    second = payloads.withColumn("request_key", F.regexp_replace("request_key", "a1", "c1")).withColumn(
        "body", F.regexp_replace(F.regexp_replace("body", "a1", "c1"), "Blue Fox", "Red Owl"))
    registry = registry.unionByName(spark.createDataFrame([("Red Owl", "redowl", "c1")], registry.schema))
    root, out = landing(spark, tmp_root, registry), f"{tmp_root}/live"
    land(payloads, root, 0)
    assert_current(spark, root, out, registry)
    land(second.filter("endpoint in ('artists', 'top_tracks')"), root, 1)
    assert_current(spark, root, out, registry)
    done = complete_batches(spark, out)
    last = spark.read.parquet(f"{out}/catalog/{done[-1]}")
    assert {r["artist_id"] for r in last.collect()} == {"c1", "c1a9"}
    # a batch that stopped before its marker is done again, complete ones are skipped
    shutil.move(f"{out}/rows/{done[-1]}/_SUCCESS", f"{tmp_root}/lost_marker")
    for name in ("1", ".1.crc"):
        shutil.move(f"{out}/checkpoint/commits/{name}", f"{tmp_root}/lost_{name}")
    assert_current(spark, root, out, registry)
    again = complete_batches(spark, out)
    assert again[0] == done[0] and len(again) == 2 and again[1] != done[1]
