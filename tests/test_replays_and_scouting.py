"""Replays, repaired snapshots, request batches within groups and the random walk, on small made-up tables."""

import datetime as dt

import numpy as np
import pytest

from builders import DAY
from encore.operators import batching, scouting
from encore.operators.identity import pending_artists
from encore.plans import identity, music
from encore.sources import landed


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_registry_changes_agree_with_the_replay(spark, sf001):
    changes = identity.registry_changes(spark, sf001).collect()
    replay = identity.registry_replay(spark, sf001)
    added = {(r.name, r.name_common, r.id, r.date_save) for r in changes if r.change == "added"}
    assert added == {tuple(r) for r in replay.collect() if r.added is not None}
    last = max(r.date_save for r in changes)
    left = {r.name_common for r in changes if r.change == "pending" and r.date_save == last}
    assert left == {r[0] for r in pending_artists(landed.roster(spark, sf001), replay).collect()}


def test_second_repair_changes_nothing(spark, sf001, tmp_root):
    out = f"{tmp_root}/snapshots"
    first = music.repair_late_snapshots(spark, sf001, out).collect()
    assert all(r.rows_before - r.removed + r.added == r.rows_after for r in first)
    assert any(r.added for r in first)
    again = music.repair_late_snapshots(spark, sf001, out).collect()
    assert all(r.removed == r.added == 0 for r in again)
    assert {r.date_save: r.rows_after for r in again} == {r.date_save: r.rows_after for r in first}


def test_batches_hold_each_id_once_within_its_day_and_endpoint(spark):
    later = DAY + dt.timedelta(days=1)
    ids = [(DAY, "albums", f"a{i:03d}") for i in range(45)] * 2 + [(later, "albums", "a001"), (DAY, "tracks", "t"),
                                                                   (DAY, "tracks", ""), (DAY, "tracks", None)]
    table = spark.createDataFrame(ids, "date_save date, endpoint string, id string")
    got = {(r.date_save, r.endpoint, r.batch): (r.request_key.split(","), r.n)
           for r in batching.plan_endpoint_batches(table).collect()}
    names = [f"a{i:03d}" for i in range(45)]
    assert got == {
        (DAY, "albums", 0): (names[:20], 20), (DAY, "albums", 1): (names[20:40], 20), (DAY, "albums", 2): (names[40:], 5),
        (later, "albums", 0): (["a001"], 1), (DAY, "tracks", 0): (["t"], 1),
    }


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("b", "a"), ("a", "x"), ("c", "a"), ("c", "y")],
    [("a", "x")],
    [("a", "a"), ("b", "a")],
])
def test_walk_shares_solve_the_stationary_equations(spark, edges):
    nodes = sorted({n for e in edges for n in e})
    sources = {s for s, _ in edges}
    move = np.zeros((len(nodes), len(nodes)))
    for i, n in enumerate(nodes):
        after = [d for s, d in edges if s == n]
        restart = 0.15 if after else 1.0
        for j, m in enumerate(nodes):
            move[i, j] = restart * (m in sources) / len(sources) + (0.85 * (m in after) / len(after) if after else 0)
    share = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        share = (share + share @ move) / 2
    got = {r.id: r.score for r in scouting.walk_shares(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert [got[n] for n in nodes] == pytest.approx(list(share), abs=1e-9)


def test_no_related_artists_give_no_candidates(spark):
    related = spark.createDataFrame([], "artist_id string, date_save date, rank int, related_id string, related_name string, "
                                        "followers bigint, popularity bigint")
    registry = spark.createDataFrame([("A", "a", "1")], landed.REGISTRY_SCHEMA)
    assert scouting.scouting_candidates(related, registry).collect() == []
