"""Video snapshot cases on made-up channels: long, short, failed and missing playlists, and missing statistics."""

from builders import DAY, channel_map, payload, payloads, visit, visits
from encore.operators import video


def channel(key, title, subs, uploads):
    return [
        payload("channel_statistics", key, {"items": [{"statistics": {"subscriberCount": subs}}]}),
        payload("channel_snippet", key, {"items": [{"snippet": {"title": title}}]}),
        payload("channel_content", key, {"items": [{"contentDetails": {"relatedPlaylists": {"uploads": uploads}}}]}),
    ]


def items(prefix, n, start=0):
    return [{"snippet": {"title": f"{prefix} {i}", "publishedAt": "2026-05-01T10:00:00Z",
                         "resourceId": {"videoId": f"{prefix}{i:02d}"}}} for i in range(start, start + n)]


def example(spark):
    rows = []
    rows += channel("user/a", "A tv", "1 000", "UUa") + [
        payload("playlist_items", "UUa", {"items": items("a", 50)}, page=0),
        payload("playlist_items", "UUa", {"items": items("a", 2, 50)}, page=1),
    ]
    rows += channel("channel/UCb", "B tv", "20", "UUb") + [payload("playlist_items", "UUb", {"items": items("b", 9)})]
    rows += channel("user/c", "C tv", "30", "UUc") + [
        payload("playlist_items", "UUc", {"items": items("c", 50)}, page=0),
        payload("playlist_items", "UUc", {"error": {}}, page=1, status=500),
    ]
    rows += channel("user/d", "D tv", "40", "UUd")
    rows += channel("user/e", "E tv", "50", "UUe") + [payload("playlist_items", "UUe", {"items": items("e", 10)})]
    rows.append(payload("channel_statistics", "user/gone", {"kind": "list"}))
    fallback_ids = [f"f{i:02d}" for i in range(12)]
    rows.append(payload("video_snippet", ",".join(fallback_ids), {"items": [
        {"id": v, "snippet": {"title": "fb " + v, "publishedAt": "2026-05-02T08:30:00Z"}} for v in fallback_ids if v != "f05"]}))
    stat_ids = [f"a{i:02d}" for i in range(10)] + [f"e{i:02d}" for i in range(10) if i != 1] + fallback_ids
    rows.append(payload("video_statistics", ",".join(stat_ids), {"items": [
        {"id": v, "statistics": {"viewCount": "100", "likeCount": "7", "commentCount": "1"}} for v in stat_ids]}))
    cm = channel_map(spark, [("A", "Null", "a"), ("B", "UCb", "Null"), ("C", None, "c"), ("D", "Null", "d"),
                             ("E", "Null", "e"), ("Gone", "Null", "gone"), ("Nobody", "Null", "Null")])
    vis = [visit("video", "B", i, f"https://t/watch?v=f{i:02d}") for i in range(3)]
    vis += [visit("video", "C", i, f"https://t/watch?v=f{i:02d}&t=1" if i == 0 else f"https://t/watch?v=f{i:02d}") for i in range(12)]
    vis.append(visit("video", "C", 20, "https://t/shorts/zzz"))
    return cm, payloads(spark, rows), visits(spark, vis)


def test_video_snapshot_cases(spark):
    cm, p, v = example(spark)
    snap = video.video_snapshot(cm, p, v, DAY).collect()
    by = {}
    for r in snap:
        by.setdefault(r["artist_name"], []).append(r)
    assert sorted(by) == ["A", "B", "C", "E"]
    assert sorted(r["title"] for r in by["A"]) == sorted(f"a {i}" for i in range(10))
    assert all(r["url"].startswith("https://tube.example.net/watch?v=a") and r["followers"] == 1000 for r in by["A"])
    assert sorted(r["url"] for r in by["B"]) == [f"https://t/watch?v=f{i:02d}" for i in range(3)]
    # C falls back: f00 has a trailing parameter (no snippet), f05 has no snippet; the first ten of the rest
    assert len(by["C"]) == 10 and "https://t/watch?v=f05" not in {r["url"] for r in by["C"]}
    e = {r["title"]: r for r in by["E"]}
    assert len(e) == 10 and e["e 1"]["views"] is None and e["e 0"]["views"] == 100 and e["e 0"]["disliked"] is None
    assert by["A"][0]["channel"] == "A tv"


def test_playlist_coverage_flags(spark):
    cm, p, _ = example(spark)
    got = {r["artist"]: (r["items"], r["failed"], r["fallback"]) for r in video.playlist_coverage(cm, p, DAY).collect()}
    assert got == {"A": (52, False, False), "B": (9, False, True), "C": (50, True, True), "D": (0, False, True),
                   "E": (10, False, False)}


def test_stale_channel_reasons(spark):
    cm, p, _ = example(spark)
    got = sorted(tuple(r) for r in video.stale_channels(cm, p, DAY).na.fill("~").collect())
    assert got == [("Gone", "user/gone", "unknown"), ("Nobody", "~", "no_key")]
