"""The weekly artist report and the registry correction against plain-Python versions and worked examples."""

import datetime as dt
from collections import defaultdict

import pytest

from builders import payload, payloads, registry
from compare import spark_rows
from conftest import data_dir
from encore.operators import identity as operators
from encore.plans import identity, landing, video
from encore.sources import landed
from encore.operators.video import channel_keys

COUNTS = ["music_followers", "video_subscribers", "social_followers"]


def monday(day):
    return day - dt.timedelta(day.weekday())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_artist_report_brute_force(spark, folder):
    root = str(data_dir() / folder)
    weeks = defaultdict(dict)
    for r in sorted(landing.cross_platform_daily(spark, root).collect(), key=lambda r: r["date_save"]):
        weeks[r["artist"], monday(r["date_save"])].update({c: r[c] for c in COUNTS if r[c] is not None})
    playlists = defaultdict(set)
    uploads = {r["request_key"]: r["uploads"] for r in video.channel_directory(spark, root).collect()}
    for r in channel_keys(landed.channel_map(spark, root)).collect():
        if uploads.get(r["request_key"]) is not None:
            playlists[r["artist"]].add(uploads[r["request_key"]])
    videos = [(r["playlist_id"], monday(r["published"].date())) for r in video.video_catalog(spark, root).collect() if r["published"]]
    shown = {}
    for r in landed.visits(spark, root).filter("kind = 'post' and url is not null").select("artist", "url", "date_save").collect():
        key = r["artist"], r["url"]
        shown[key] = min(shown.get(key, r["date_save"]), r["date_save"])
    want, last = [], defaultdict(dict)
    for (artist, week), values in sorted(weeks.items()):
        row = [artist, week]
        for c in COUNTS:
            now, before = values.get(c), last[artist].get(c)
            row += [now, None if now is None or before is None else now - before]
        last[artist].update(values)
        row.append(sum(p in playlists[artist] and w == week for p, w in videos))
        row.append(sum(a == artist and monday(d) == week for (a, _), d in shown.items()))
        want.append(tuple(row))
    report = landing.weekly_artist_report(spark, root)
    assert spark_rows(report, report.columns) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def hits(key, *found, day=dt.date(2026, 5, 4)):
    return payload("search", key, {"artists": {"items": [f and {"id": f[0], "name": f[1]} for f in found]}}, day=day)


def test_identities_follow_the_spelling(spark):
    reg = registry(spark, [
        ("Zoé", "zoe", "a1"), ("Other", "bluefox", "b1"), ("Wrong", "nobody", "c1"),
        ("Twin", "twin", "d2"), ("Twin", "twin", "d1"), ("Owl", "owl", "e9")])
    p = payloads(spark, [
        hits("zoe", ("a0", "Zoe"), ("a1", "Zoé")),
        hits("bluefox", ("b1", "Other"), None, ("b3", "BLUE FOX"), ("b2", "Blue Fox")),
        hits("bluefox", ("b2", "Blue Föx"), day=dt.date(2026, 5, 5)), hits("nobody", ("c1", "Wrong")), hits("ghost", ("g1", "Ghost")),
    ])
    found = operators.corrected_identities(reg.unionByName(reg), p.unionByName(p))
    assert sorted(tuple(r) for r in found.fillna("-").collect()) == [
        ("bluefox", "b2", "Blue Fox", "corrected"), ("nobody", "-", "-", "open"), ("owl", "e9", "Owl", "kept"),
        ("twin", "d1", "Twin", "corrected"), ("zoe", "a1", "Zoé", "kept")]
    after = operators.corrected_registry(reg, found)
    assert sorted((r["name_common"], r["id"]) for r in after.collect()) == [
        ("bluefox", "b2"), ("nobody", "c1"), ("owl", "e9"), ("twin", "d1"), ("zoe", "a1")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correction_covers_the_replayed_registry_and_writes_a_new_version(spark, tmp_root, folder):
    root = str(data_dir() / folder)
    report = identity.correct_registry(spark, root, out=f"{tmp_root}/out").collect()
    names = {r["name_common"] for r in identity.registry_replay(spark, root).collect()}
    assert len(report) == len(names) and {r["name_common"] for r in report} == names
    written = {(r["name_common"], r["id"]) for r in landed.read_registry(spark, f"{tmp_root}/out/corrected").collect()}
    assert {(r["name_common"], r["id"]) for r in report if r["id"] is not None} <= written
