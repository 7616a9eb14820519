"""The worked music example: top tracks, deduplicated full albums and album tracks."""

from builders import DAY, payload, payloads, registry, track
from encore.operators import music


def example(spark):
    reg = registry(spark, [("Blue Fox", "bluefox", "a1")])
    artists = {"artists": [{"id": "a1", "name": "Blue Fox", "followers": {"total": 100}, "popularity": 40}, None,
                           {"id": "a9", "name": "Other", "followers": {"total": 1}, "popularity": 1}]}
    tops = {"tracks": [
        track("t1", "One", ["a1"], "b1", ["a1"]),
        track("t3", "Three", ["a1"], "b3", ["a1"], album_type="single"),
        track("t4", "Four", ["a1"], "b4", ["a1", "a9"]),
        None,
    ]}
    listing = {"items": [{"id": "b1", "name": "One", "album_type": "album"},
                         {"id": "b2", "name": "One", "album_type": "album"},
                         {"id": "b3", "name": "Solo", "album_type": "single"}]}
    albums = {"albums": [
        {"id": "b1", "name": "One", "popularity": 60, "total_tracks": 2, "release_date": "2019", "album_type": "album",
         "type": "album", "artists": [{"id": "a1"}], "tracks": {"items": [{"id": "t1", "name": "One"}, {"id": "t2", "name": "Two"}]}},
        {"id": "b2", "name": "One", "popularity": 10, "total_tracks": 0, "release_date": "2019", "album_type": "album",
         "type": "album", "artists": [{"id": "a1"}], "tracks": {"items": []}},
    ]}
    tracks = {"tracks": [track("t1", "One", ["a1"], "b1"), track("t2", "Two", ["a9", "a1"], "b1")]}
    rows = [
        payload("artists", "a1", artists), payload("artists", "a1", artists),
        payload("top_tracks", "a1", tops), payload("top_tracks", "a1", '{"tracks": [', status=200),
        payload("artist_albums", "a1", listing), payload("artist_albums", "a1", {"error": 1}, page=1, status=500),
        payload("albums", "b1,b2", albums), payload("tracks", "t1,t2", tracks),
    ]
    return reg, payloads(spark, rows)


def test_music_snapshot_worked_example(spark):
    reg, p = example(spark)
    snap = music.music_snapshot(reg, p, DAY).collect()
    got = sorted((r["track_id"], r["type"], r["track_popularity"], r["track_number"], r["artist_name"]) for r in snap)
    assert got == [("t1", "track", 50, 1, "bluefox"), ("t1,t2", "album", 60, 2, "bluefox"), ("t3", "track", 50, 1, "bluefox")]
    assert all(r["followers"] == 100 and r["date_save"] == DAY for r in snap)


def test_first_album_credit_keeps_multi_artist_top_track(spark):
    reg, p = example(spark)
    rows = music.music_snapshot(reg, p, DAY, credit="first").collect()
    assert sorted(r["track_id"] for r in rows) == ["t1", "t1,t2", "t3", "t4"]


def test_top_tracks_daily_drops_concatenated_credit(spark):
    reg, p = example(spark)
    assert sorted(r["track_id"] for r in music.top_tracks_daily(reg, p, DAY).collect()) == ["t1", "t3"]


def test_dedupe_albums_lowest_position_wins(spark):
    reg, p = example(spark)
    kept = music.dedupe_albums(music.filter_full_albums(music.album_listing(p, DAY))).collect()
    assert [(r["name"], r["id"]) for r in kept] == [("One", "b1")]


def test_renamed_artist_drops_out(spark):
    _, p = example(spark)
    reg = registry(spark, [("Blue Fox Old", "bluefox", "a1")])
    assert music.music_snapshot(reg, p, DAY).count() == 0
    assert music.music_snapshot(reg.drop("x"), p, DAY).count() == 0
