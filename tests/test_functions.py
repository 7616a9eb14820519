"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from encore.functions import text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_normalize_name_keeps_tabs_accents_and_punctuation(spark):
    assert one(spark, text.normalize_name("v"), "\ufeffBlue Fox") == "bluefox"
    assert one(spark, text.normalize_name("v"), "Ana & Leo") == "ana&leo"
    assert one(spark, text.normalize_name("v"), "Zoé\tX") == "zoé\tx"
    assert one(spark, text.normalize_name("v"), "a\u00a0b") == "a\u00a0b"
    assert one(spark, text.normalize_name("v"), None) is None


def test_counter_text_to_integer(spark):
    cases = {"1 234": 1234, "1\u00a0708": 1708, "11\u202f463\u202f816": 11463816, "42850": 42850, "\t7\t": 7,
             "1,2 M": None, "12,345": None, "12,3 k": None, "": None, "   ": None, None: None, "-5": None}
    for raw, want in cases.items():
        assert one(spark, text.digits_to_long("v"), raw) == want, raw


def test_api_counter(spark):
    assert one(spark, text.api_counter("v"), "2029") == 2029
    assert one(spark, text.api_counter("v"), " 12 ") == 12
    assert one(spark, text.api_counter("v"), "1e3") is None
    assert one(spark, text.api_counter("v"), "99999999999999999999999") is None


def test_publish_times(spark):
    assert one(spark, text.publish_time_ntz("v"), "2021-06-04T10:00:00Z") == dt.datetime(2021, 6, 4, 10, 0)
    assert one(spark, text.publish_time_ntz("v"), "garbage") is None
    assert one(spark, text.publish_time_utc("v"), "2021-06-04T10:00:00Z") == dt.datetime(2021, 6, 4, 10, 0)


def test_legacy_dates(spark):
    assert one(spark, text.legacy_date("v"), "05/01/2026") == dt.date(2026, 1, 5)
    assert one(spark, text.legacy_date("v"), "05/01/26") == dt.date(2026, 1, 5)
    assert one(spark, text.legacy_date("v"), "2026-01-05") is None
    assert one(spark, text.legacy_date("v"), "31/02/2026") is None
    assert one(spark, text.legacy_date("v"), None) is None


def test_format_day_patterns(spark):
    d = dt.date(2026, 5, 4)
    got = [one(spark, text.format_day("v", p), d, "v date") for p in text.DATE_PATTERNS]
    assert got == ["04/05/2026", "20260504", "04/05/26", "2026-05-04"]


def test_url_markers(spark):
    assert one(spark, text.video_id_from_url("v"), "https://x/watch?v=abc&t=10") == "abc&t=10"
    assert one(spark, text.video_id_from_url("v"), "https://x/channel/UC1") is None
    assert one(spark, text.after_marker("v", "/user/"), "https://x/user/bob/videos?x=1") == "bob/videos?x=1"


def test_channel_request_key(spark):
    rows = [("Null", "bob"), ("UC1", "Null"), ("UC1", None), ("Null", "Null"), (None, None), ("UC1", "bob")]
    df = spark.createDataFrame(rows, "channel string, username string")
    got = [r[0] for r in df.select(text.channel_request_key("channel", "username")).collect()]
    assert got == ["user/bob", "channel/UC1", "channel/UC1", None, None, "user/bob"]
