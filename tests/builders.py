"""Small landed tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from encore.sources.landed import PAYLOADS_SCHEMA, VISITS_SCHEMA

DAY = dt.date(2026, 5, 4)


def payload(endpoint, key, body, day=DAY, page=0, status=200, fetched=None):
    text = body if isinstance(body, str) else json.dumps(body)
    fetched = fetched or dt.datetime.combine(day, dt.time(2, 0))
    return (endpoint, key, page, status, text, day, fetched)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def visit(kind, artist, pos, url="", html="", day=DAY, at=None):
    return (kind, artist, pos, url, html, day, at or dt.datetime.combine(day, dt.time(3, 0)))


def visits(spark, rows):
    return spark.createDataFrame(rows, VISITS_SCHEMA)


def roster(spark, names):
    return spark.createDataFrame([(n,) for n in names], "artists string")


def registry(spark, rows):
    return spark.createDataFrame(rows, "name string, name_common string, id string")


def channel_map(spark, rows):
    return spark.createDataFrame(rows, "artist string, channel string, username string")


def track(tid, name, artists, album_id, album_artists=None, popularity=50, number=1, album_type="album"):
    album = {"id": album_id, "name": "Album " + album_id, "release_date": "2020", "album_type": album_type}
    if album_artists is not None:
        album["artists"] = [{"id": a} for a in album_artists]
    return {"id": tid, "name": name, "popularity": popularity, "track_number": number, "type": "track",
            "artists": [{"id": a} for a in artists], "album": album}
