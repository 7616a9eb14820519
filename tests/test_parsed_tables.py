"""Typed tables kept between runs (responses are made up for the tests)."""

import datetime as dt

from builders import DAY, payload, payloads, registry, track
from encore.operators import music, video
from encore.operators.payloads import ROW_KEY, parsed_entities
from encore.plans.tables import parsed_tables
from encore.sources.sinks import kept_versions


def landed():
    late = dt.datetime.combine(DAY + dt.timedelta(2), dt.time(1))
    artist = {"id": "a1", "name": "Blue Fox", "followers": {"total": 9}, "popularity": 1}
    return [
        payload("artists", "a1", {"artists": [artist, None, {"id": "a2", "name": " Other "}]}),
        payload("artists", "a1", {"artists": [artist, None, {"id": "a2", "name": " Other "}]}),
        payload("top_tracks", "a1", {"tracks": [track("t1", "Song", ["a1"], "b1", ["a1"])]}),
        payload("top_tracks", "a1", "busy", status=429),
        payload("playlist_items", "pl", '{"items": [', page=1),
        payload("playlist_items", "pl", {"items": [{"snippet": {"title": "V", "resourceId": {"videoId": "v1"}}}]}),
        payload("artist_albums", "a1", {"total": 0}),
        payload("artists", "a1", {"artists": [artist]}, day=DAY + dt.timedelta(1), fetched=late),
        payload("tracks", "t9", {"tracks": []}, day=DAY + dt.timedelta(1)),
    ]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_parse_only_new_responses(spark, tmp_root):
    everything = landed()
    whole = parsed_tables(payloads(spark, everything), f"{tmp_root}/whole")
    assert (DAY, "artists", "a1", 0, 2, "a2", " Other ") in rows(parsed_entities(whole))
    assert (DAY, "playlist_items", "pl", 0, 0, "v1", "V") in rows(parsed_entities(whole)) and len(rows(parsed_entities(whole))) == 5
    out = f"{tmp_root}/parts"
    for end in (0, 3, 7, len(everything), len(everything)):
        tables = parsed_tables(payloads(spark, everything[:end]), out)
    assert rows(parsed_entities(tables)) == rows(parsed_entities(whole))
    assert rows(tables.rejects()) == rows(whole.rejects()) and {r.reason for r in tables.rejects().collect()} == {"status", "unparsable"}
    versions = kept_versions(spark, out, "responses")
    assert len(versions) == 4  # the last run found nothing new
    held = [spark.read.parquet(f"{v}/responses").count() for v in versions[1:]]
    assert held == [3, 4, 2]
    assert tables.rows.select(*ROW_KEY).distinct().count() == 8


def test_operators_read_the_tables_like_landed_rows(spark, tmp_root):
    landed_rows = payloads(spark, landed())
    tables = parsed_tables(landed_rows, tmp_root)
    names = registry(spark, [("Blue Fox", "bluefox", "a1")])
    for job in (lambda p: music.music_snapshot(names, p), video.playlist_requests, lambda p: video.playlist_requests(p, DAY), music.artist_daily):
        assert rows(job(tables)) == rows(job(landed_rows)) != []


def test_entities_move_as_whole_responses(spark, tmp_root, capsys):
    found = parsed_entities(parsed_tables(payloads(spark, landed()), f"{tmp_root}/parsed"))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")
    key = ["date_save", "endpoint", "request_key", "page", "pos"]
    assert found.count() == found.select(*key).distinct().count() > 0
