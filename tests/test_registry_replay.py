"""The replay of all days at once against one refresh after the other, and registry text in CSV files (all names are made up)."""

import datetime as dt
import random

import pytest

from builders import DAY, channel_map, registry, roster
from encore.operators import identity
from encore.plans import identity as jobs
from encore.sources import landed, sinks

NAMES = ["a\nb", "a\r\nb", 'say "hi"', '"', "x;y", "\\", "back\\slash\\", "", " ", "é", "\\N.", "Null", "#", "a,b", "'"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", range(4))
def test_replay_equals_one_refresh_after_the_other(spark, seed):
    pick, days = random.Random(seed), [DAY + dt.timedelta(i) for i in range(7)]
    # names whose hits are often other names of the roster, so that they make each other known in chains
    names = [f"n{i}" for i in range(9)]
    hits = spark.createDataFrame(
        [(d, n, pick.choice([n.upper(), *names, f"{n}x", None]), f"id{pick.randint(0, 3)}") for d in days for n in names if pick.random() < 0.5],
        "date_save date, request_key string, name string, id string")
    artists, start = roster(spark, [*names, None]), registry(spark, [("N0", "n0", "id0"), ("N0", "n0", "id0"), ("n1x", "n1", "id1")])
    added, pending = identity.replay_refreshes(artists, start, hits)
    found, current = rows(identity.registry_versions(start, added, days)), {("N0", "n0", "id0"), ("n1x", "n1", "id1")}
    answers = [tuple(r) for r in hits.collect()]
    want = []
    for day in days:
        known = {name.lower().replace(" ", "") for name, _, _ in current if name is not None}
        current |= {(name, key, i) for d, key, name, i in answers if d == day and key not in known}
        want += [(*row, day) for row in current]
    assert found == sorted(want, key=str)
    known = {name.lower() for name, _, _ in current if name is not None}
    assert {r.artists for r in pending.collect() if r.known is None} == set(names) - known


def test_replay_writes_each_day_to_its_own_path(spark, sf001, tmp_root):
    final = jobs.registry_replay(spark, sf001, f"{tmp_root}/replay")
    versions = landed.read_registry_versions(spark, f"{tmp_root}/replay")
    last = versions.agg({"date_save": "max"}).first()[0]
    assert rows(versions.filter(versions["date_save"] == last).drop("date_save")) == rows(final.drop("added"))
    assert rows(landed.read_registry(spark, f"{tmp_root}/replay/date_save={last}")) == rows(final.drop("added"))


def test_lookup_files_keep_every_name(spark, tmp_root):
    table = [(n, f"{n}x", None if i % 3 else n) for i, n in enumerate(NAMES)]
    kept = landed.read_registry(spark, sinks.write_lookup_csv(registry(spark, table), f"{tmp_root}/registry"))
    assert rows(kept) == sorted(table, key=str)
    channels = [(n, "c", None) for n in NAMES if n != "Null"]
    kept = landed.read_channel_map(spark, sinks.write_lookup_csv(channel_map(spark, channels), f"{tmp_root}/map", null_text="Null"))
    assert rows(kept) == sorted(channels, key=str)
