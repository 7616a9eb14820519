"""Jobs without a fixed output: forecasts, inferred schemas, related artists and distinct-count estimates."""

import datetime as dt

from pyspark.sql import functions as F

from builders import DAY, payload, payloads, registry
from conftest import data_dir
from encore.operators import music_reports, video_reports
from encore.operators import payloads as payloads_operators
from encore.plans import landing


def stats(video, day, views):
    return payload("video_statistics", video, {"items": [{"id": video, "statistics": {"viewCount": str(views)}}]}, day=day)


def test_views_forecast_extends_a_linear_trend_and_never_drops(spark):
    rows = [stats("up", DAY + dt.timedelta(t), 100 + 10 * t) for t in range(5)]
    rows += [stats("down", DAY + dt.timedelta(t), 500 - 20 * t) for t in range(3)]
    rows += [stats("once", DAY, 42)]
    got = {r["video_id"]: r for r in video_reports.views_forecast(payloads(spark, rows)).collect()}
    assert got["up"]["forecast_views"] == 100 + 10 * 11 and got["up"]["forecast_day"] == DAY + dt.timedelta(11)
    assert abs(got["up"]["daily_gain"] - 10.0) < 1e-9
    assert got["down"]["forecast_views"] == 460
    assert got["once"]["forecast_views"] == 42 and got["once"]["days"] == 1


def test_inferred_schema_reads_landed_bodies(spark):
    df = landing.infer_payload_schema(spark, str(data_dir() / "sf0.01"), "artists")
    assert "artists" in df.columns and df.count() > 0
    assert landing.infer_payload_schema(spark, str(data_dir() / "sf0.01"), "no_such_endpoint").count() == 0


def test_inferred_schema_merges_fields_and_reads_mixed_types_as_text(spark):
    bodies = [{"n": 1, "o": {"VOID": None, "a b": [1, 2]}}, {"n": 2.5, "o": {"c": True}, "m": "x"}, {"m": {"k": 1}}, {"e": {}}]
    rows = [payload("search", str(i), b) for i, b in enumerate(bodies)] + [payload("search", "broken", "{"), payload("search", "0", bodies[0])]
    got = payloads_operators.inferred_bodies(payloads(spark, rows))
    assert sorted(got.columns) == ["e", "m", "n", "o"]
    assert sorted(got.schema["o"].dataType.names) == ["VOID", "a b", "c"]
    assert sorted((r["n"] is not None and float(r["n"]), r["m"]) for r in got.collect() if r["n"] is not None) == [(1.0, None), (2.5, "x")]
    assert [r["m"] for r in got.collect() if r["m"] not in (None, "x")] == ['{"k":1}']


def test_related_artists_flattened_for_tracked_artists(spark):
    body = {"artists": [{"id": "r1", "name": "R One", "followers": {"total": 5}, "popularity": 9}, None,
                        {"id": "r2", "name": "R Two", "followers": {"total": 6}, "popularity": 8}]}
    p = payloads(spark, [payload("related_artists", "a1", body), payload("related_artists", "a1", body),
                         payload("related_artists", "zz", body)])
    got = sorted(tuple(r) for r in music_reports.related_artists(p, registry(spark, [("A", "a", "a1")])).collect())
    assert got == [("a1", DAY, 0, "r1", "R One", 5, 9), ("a1", DAY, 2, "r2", "R Two", 6, 8)]


def test_distinct_track_estimate_within_five_percent(spark):
    p = spark.read.parquet(str(data_dir() / "sf0.01" / "payloads.parquet"))
    est = music_reports.approx_distinct_tracks(p).first()
    from encore.operators.music import album_objects, track_objects
    t = track_objects(p).select(F.col("e.id").alias("x"))
    t = t.unionByName(album_objects(p).select(F.explode("e.tracks.items.id").alias("x")))
    a = track_objects(p).select(F.col("e.album.id").alias("x")).unionByName(album_objects(p).select(F.col("e.id").alias("x")))
    exact_t = t.filter(F.col("x").isNotNull()).distinct().count()
    exact_a = a.filter(F.col("x").isNotNull()).distinct().count()
    assert abs(est["tracks"] - exact_t) <= 0.05 * exact_t
    assert abs(est["albums"] - exact_a) <= 0.05 * exact_a
