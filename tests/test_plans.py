"""Plan checks: filters reach the scan, no cartesian products, Python only where pages are parsed."""

import contextlib
import io

import pytest

from conftest import data_dir
from encore.plans import identity, landing, music, video


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JVM_ONLY = [
    music.top_tracks_daily, music.artist_follower_trend, music.track_dimension, music.collaboration_edges,
    music.artist_popularity_rank, music.top_track_churn, identity.pending_artists, identity.search_hit_audit,
    video.video_daily_stats, video.video_catalog, video.channel_directory, video.video_engagement_daily,
    landing.request_outcomes, landing.quarantine_payloads, landing.late_rows_report,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_jvm_only_plans(spark, job):
    text = plan(job(spark, str(data_dir() / "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_endpoint_filter_reaches_the_scan(spark):
    text = plan(music.top_tracks_daily(spark, str(data_dir() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(status), EqualTo(endpoint,top_tracks)" in text
    # only the columns the job uses are read (no landing time, no page)
    assert "ReadSchema: struct<endpoint:string,request_key:string,status:int,body:string,date_save:date>" in text
    assert "ReadSchema: struct<endpoint:string,status:int,body:string,date_save:date>" in text
