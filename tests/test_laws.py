"""Laws: batching holds every id once, components match a brute-force union-find,
streams give the same table however they are split and restarted, approximations stay in bounds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import DAY, payload, payloads
from conftest import data_dir
from encore.operators import batching, graph, video_reports
from encore.sources.landed import PAYLOADS_SCHEMA
from encore.streaming import ingest


def test_batches_hold_every_id_once(spark):
    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(237)] + [("id005",), (None,)], "id string").repartition(7)
    b = batching.plan_request_batches(ids, size=50).orderBy("batch").collect()
    assert [r["n"] for r in b] == [50, 50, 50, 50, 37]
    flat = [x for r in b for x in r["request_key"].split(",")]
    assert flat == sorted(f"id{i:03d}" for i in range(237))
    sharded = batching.plan_request_batches(ids, size=20, shards=4).collect()
    got = sorted(x for r in sharded for x in r["request_key"].split(","))
    assert got == sorted(f"id{i:03d}" for i in range(237)) and max(r["n"] for r in sharded) <= 20
    assert sum(1 for r in sharded if r["n"] < 20) <= 4


def test_batch_counts_ceiling(spark):
    df = spark.createDataFrame([("a", i) for i in range(41)] + [("b", 0)], "k string, v int")
    got = {r["k"]: r["batches"] for r in batching.batch_counts(df, 20, "k").collect()}
    assert got == {"a": 3, "b": 1}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    want = union_find(edges)
    assert got == want
    shuffled = spark.createDataFrame(list(reversed([(b, a) for a, b in edges])), "u string, v string")
    assert {r["node"]: r["component"] for r in graph.connected_components(shuffled).collect()} == want


def test_stream_ingest_is_split_and_restart_proof(spark, tmp_root):
    src = str(data_dir() / "odd")
    rows = spark.read.parquet(f"{src}/payloads.parquet").orderBy("fetched_at").collect()
    land = f"{tmp_root}/landing"
    out = f"{tmp_root}/raw"
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    # the second part arrives twice: a re-delivery across batches
    for i, part in enumerate([thirds[0], thirds[1], thirds[1]]):
        spark.createDataFrame(part, PAYLOADS_SCHEMA).write.parquet(f"{land}/payloads-{i}.parquet")
    ingest.ingest_payloads_stream(spark, land, out)
    spark.createDataFrame(thirds[2], PAYLOADS_SCHEMA).write.parquet(f"{land}/payloads-3.parquet")
    result = ingest.ingest_payloads_stream(spark, land, out)  # restart: resumes from the checkpoint
    again = ingest.ingest_payloads_stream(spark, land, out)
    want = spark.read.parquet(f"{src}/payloads.parquet").distinct()
    assert result.count() == want.count() == again.count()
    assert result.exceptAll(want.select(*result.columns)).count() == 0


def test_approximate_distinct_and_quantiles_within_bounds(spark):
    root = str(data_dir() / "sf0.01")
    p = spark.read.parquet(f"{root}/payloads.parquet")
    est = {r["date_save"]: r["videos"] for r in video_reports.approx_distinct_videos_daily(p).collect()}
    items = p.filter((F.col("endpoint") == "playlist_items") & (F.col("status") == 200)).select(
        "date_save", F.explode(F.from_json("body", "items array<struct<snippet:struct<resourceId:struct<videoId:string>>>>").items).alias("e")
    ).select("date_save", F.col("e.snippet.resourceId.videoId").alias("v")).filter(F.col("v").isNotNull())
    exact = {r["date_save"]: r["n"] for r in items.groupBy("date_save").agg(F.count_distinct("v").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert (est[d] == n) if n < 100 else abs(est[d] - n) <= 0.06 * n
    q = video_reports.view_count_quantiles(p).collect()
    stats = video_reports.video_daily_stats(p).filter(F.col("views").isNotNull())
    for r in q[:5]:
        vals = sorted(x["views"] for x in stats.filter(F.col("date_save") == r["date_save"]).collect())
        n = len(vals)
        assert r["n"] == n
        for qq, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_day_filter_and_copies_do_not_change_video_stats(spark):
    body = {"items": [{"id": "v1", "statistics": {"viewCount": "10", "likeCount": "1 000"}}, {"id": "v1", "statistics": {"viewCount": "12"}}]}
    p = payloads(spark, [payload("video_statistics", "v1", body), payload("video_statistics", "v1", body),
                         payload("video_statistics", "v1", body, day=DAY + dt.timedelta(1), status=429)])
    from encore.operators.video import video_daily_stats
    got = [tuple(r) for r in video_daily_stats(p).collect()]
    assert got == [("v1", DAY, 12, 1000, None, None)]


def test_latest_followers_survive_restart_and_late_rows(spark, tmp_root):
    src = str(data_dir() / "odd")
    rows = spark.read.parquet(f"{src}/payloads.parquet").orderBy(F.desc("date_save")).collect()
    land, out = f"{tmp_root}/landing", f"{tmp_root}/state"
    half = len(rows) // 2
    # newest days first, so the second part holds only late responses for earlier days
    spark.createDataFrame(rows[:half], PAYLOADS_SCHEMA).write.parquet(f"{land}/payloads-0.parquet")
    first = {r["id"]: tuple(r) for r in ingest.latest_followers_stream(spark, land, out).collect()}
    spark.createDataFrame(rows[half:], PAYLOADS_SCHEMA).write.parquet(f"{land}/payloads-1.parquet")
    spark.createDataFrame(rows[:10], PAYLOADS_SCHEMA).write.parquet(f"{land}/payloads-2.parquet")
    final = {r["id"]: tuple(r) for r in ingest.latest_followers_stream(spark, land, out).collect()}
    whole = {r["id"]: tuple(r) for r in ingest.latest_followers_stream(spark, src, f"{tmp_root}/once").collect()}
    assert final == whole
    assert all(final[k] == v for k, v in first.items())
