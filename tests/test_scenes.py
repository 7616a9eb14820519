"""Scenes are connected, cover every linked artist, and divide the network nearly as well as the best division found."""

import random
from collections import defaultdict
from itertools import combinations

from builders import payload, payloads
from encore.operators import scenes
from encore.plans import music
from encore.sources import landed


def neighbours(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    return near


def quality(links, scene):
    near, ends = neighbours(links), defaultdict(int)
    for a in near:
        ends[scene[a]] += len(near[a])
    return sum(scene[a] == scene[b] for a, b in links) / len(links) - sum((d / (2 * len(links))) ** 2 for d in ends.values())


def climbed(links, rng):
    """A random division, improved by moving one artist at a time until no move helps."""
    near, m = neighbours(links), len(links)
    scene = {a: rng.randrange(8) for a in sorted(near)}
    ends = defaultdict(int)
    for a in near:
        ends[scene[a]] += len(near[a])
    moved = True
    while moved:
        moved = False
        for a in sorted(near):
            ends[scene[a]] -= len(near[a])
            gain = {s: sum(scene[b] == s for b in near[a]) / m - len(near[a]) * ends[s] / (2 * m * m) for s in range(8)}
            best = max(gain, key=gain.get)
            if gain[best] > gain[scene[a]] + 1e-12:
                scene[a], moved = best, True
            ends[scene[a]] += len(near[a])
    return scene


def check(links, rows):
    scene, near = {r["artist_id"]: r["scene"] for r in rows}, neighbours(links)
    assert len(rows) == len(scene) and set(scene) == set(near)
    members = defaultdict(set)
    for a, s in scene.items():
        members[s].add(a)
    for s, inside in members.items():
        reached, edge = {s}, [s]
        while edge:
            new = near[edge.pop()] & inside - reached
            reached |= new
            edge += new
        assert reached == inside and s == min(inside)
    assert all(r["size"] == len(members[r["scene"]]) for r in rows)
    return scene


def test_scenes_of_the_landed_network(spark, sf001):
    rows = music.artist_scenes(spark, sf001).collect()
    related = landed.table(spark, sf001, "related_payloads").select(*landed.PAYLOAD_COLUMNS)
    links = [tuple(r) for r in scenes.related_links(related).collect()]
    scene = check(links, rows)
    best = max(quality(links, climbed(links, random.Random(seed))) for seed in range(60))
    assert quality(links, scene) > best - 0.05


def test_cliques_latest_lists_and_empty_input(spark):
    def listed(artist, others, **more):
        items = [o and {"id": o, "name": o.upper()} for o in others]
        return payload("related_artists", artist, {"artists": items}, **more)

    import datetime as dt
    groups = ["abcde", "pqrst"]
    rows = [listed(a, [a, None, *(b for b in g if b != a)]) for g in groups for a in g]
    rows += [listed("e", ["a", "p"], day=dt.date(2026, 5, 9)), listed("a", ["gone"], day=dt.date(2026, 5, 1)),
             listed("a", ["lost"], status=500, day=dt.date(2026, 5, 20))]
    p = payloads(spark, rows + rows[:3])
    links = [tuple(r) for r in scenes.related_links(p).collect()]
    assert sorted(links) == sorted([*(c for g in groups for c in combinations(g, 2)), ("e", "p")])
    assert set(check(links, scenes.artist_scenes(p).collect()).values()) == {"a", "p"}
    assert scenes.artist_scenes(p.limit(0)).collect() == []


def test_artists_with_many_links_take_few_turns(spark, monkeypatch):
    names = {hub: [f"{hub}{i:02}" for i in range(60)] for hub in "ab"}
    rows = [payload("related_artists", hub, {"artists": [{"id": x} for x in [*others, "a"]]}) for hub, others in names.items()]
    links = [(hub, x) for hub, others in names.items() for x in others] + [("a", "b")]
    tables, written = [], scenes._written
    monkeypatch.setattr(scenes, "_written", lambda rows: tables.append(1) or written(rows))
    scene = check(links, scenes.artist_scenes(payloads(spark, rows)).collect())
    assert quality(links, scene) > quality(links, {x: x[0] for link in links for x in link}) - 0.05
    assert len(tables) < 60
