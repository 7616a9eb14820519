"""Registry refresh and channel resolution on the worked example."""

import datetime as dt

from pyspark.sql import functions as F

from builders import DAY, channel_map, payload, payloads, registry, roster, visit, visits
from encore.operators import identity


def example(spark):
    r = roster(spark, ["\ufeffBlue Fox", "blue fox", "ana&leo", "zoe", "nobody", None])
    reg = registry(spark, [("Blue Fox", "bluefox", "a1"), ("Zoé", "zoe", "a2")])
    p = payloads(spark, [
        payload("search", "ana&leo", {"artists": {"items": [{"id": "a3", "name": "Ana & Leo"}, {"id": "a9", "name": "Ana"}]}}),
        payload("search", "zoe", {"artists": {"items": [{"id": "a2", "name": "Zoé"}]}}),
        payload("search", "nobody", {"artists": {"items": []}}),
        payload("search", "nobody", '{"artists": {"items": [', status=200),
        payload("search", "ana&leo", {"artists": {"items": [{"id": "zz", "name": "Other day"}]}}, day=DAY + dt.timedelta(1)),
    ])
    return r, reg, p


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pending_uses_platform_name(spark):
    r, reg, _ = example(spark)
    assert rows(identity.pending_artists(r, reg)) == [("ana&leo",), ("nobody",), ("zoe",)]


def test_refresh_adds_first_hit_and_is_idempotent(spark):
    r, reg, p = example(spark)
    new = identity.refresh_registry(r, reg, p, DAY)
    expected = [("Ana & Leo", "ana&leo", "a3"), ("Blue Fox", "bluefox", "a1"), ("Zoé", "zoe", "a2")]
    assert rows(new) == expected
    again = identity.refresh_registry(r, new, p, DAY)
    assert rows(again) == expected


def test_registry_counts(spark):
    r, reg, _ = example(spark)
    c = identity.registry_counts(identity.pending_artists(r, reg), reg).first()
    assert (c["pending"], c["registry"]) == (3, 2)


def test_search_audit_flags_accent_mismatch(spark):
    _, _, p = example(spark)
    audit = {r["request_key"]: r for r in identity.search_hit_audit(p.filter(F.col("date_save") == DAY)).collect()}
    assert audit["zoe"]["match"] is False and audit["ana&leo"]["match"] is True
    assert audit["nobody"]["hits"] == 0 and audit["nobody"]["match"] is None


def test_resolve_channels_first_result_only(spark):
    r = roster(spark, ["Blue Fox", "Ana"])
    v = visits(spark, [
        visit("channel_search", "Blue Fox", 0, "https://t/user/bluefox/videos?x=1"),
        visit("channel_search", "Blue Fox", 0, "https://t/user/bluefox/videos?x=1"),
        visit("channel_search", "Blue Fox", 1, "https://t/channel/UCzzz"),
        visit("channel_search", "Ana", 0, "https://t/user/ana/channel/UC9"),
        visit("channel_search", "ana", 0, "https://t/channel/UCnot"),
        visit("channel_search", "Ana", 0, "https://t/channel/UCold", day=DAY - dt.timedelta(1)),
    ])
    got = rows(identity.resolve_channels(r, v, DAY).na.fill("~"))
    assert got == [("Ana", "UC9", "~"), ("Ana", "~", "ana/channel/UC9"), ("Blue Fox", "~", "bluefox/videos?x=1")]


def test_merge_channel_map_replaces_re_resolved_artists(spark):
    old = channel_map(spark, [("Ana", "Null", "oldana"), ("Bob", "UC1", "Null"), ("Bob", "UC1", "Null"), ("Cy", None, None)])
    new = channel_map(spark, [("Ana", None, "ana")])
    got = rows(identity.merge_channel_map(old, new).na.fill("~"))
    assert got == [("Ana", "~", "ana"), ("Bob", "UC1", "~"), ("Cy", "~", "~")]


def test_roster_quality_counts_null_rows(spark):
    r, reg, _ = example(spark)
    got = {row["name_common"]: row for row in identity.roster_quality_report(r, reg).collect()}
    assert got["bluefox"]["rows"] == 2 and got["bluefox"]["spellings"] == 2 and got["bluefox"]["in_registry"]
    assert got[None]["rows"] == 1 and got[None]["spellings"] == 0 and not got[None]["in_registry"]
