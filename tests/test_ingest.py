"""Stream ingest goes on after files that hold nothing usable; what it cannot read is kept in the quarantine."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from encore.sources.landed import PAYLOADS_SCHEMA
from encore.streaming import ingest


@pytest.mark.parametrize("first", ["empty", "rejected", "other type", "no parquet"])
def test_ingest_goes_on_after_an_unusable_file(spark, tmp_root, first):
    rows = spark.read.parquet(str(data_dir() / "odd" / "payloads.parquet")).select(*PAYLOADS_SCHEMA.names).limit(40)
    land, out = f"{tmp_root}/landing", f"{tmp_root}/raw"
    made = {"empty": rows.limit(0), "rejected": rows.withColumn("body", F.lit(None).cast("string")),
            "other type": rows.withColumn("page", F.lit("one"))}
    if first in made:
        made[first].coalesce(1).write.parquet(f"{land}/payloads-0.parquet")
    else:
        Path(land).mkdir(parents=True)
        Path(land, "payloads-0.parquet").write_text("made up for this test: not a parquet file")
    assert ingest.ingest_payloads_stream(spark, land, out).count() == 0
    rows.coalesce(1).write.parquet(f"{land}/payloads-1.parquet")
    assert ingest.ingest_payloads_stream(spark, land, out).count() == rows.distinct().count()
    kept = spark.read.parquet(f"{out}_quarantine")
    assert kept.count() == {"empty": 0, "rejected": rows.count(), "other type": rows.count(), "no parquet": 1}[first]


def test_replayed_batch_adds_nothing(spark, tmp_root):
    rows = spark.read.parquet(str(data_dir() / "odd" / "payloads.parquet")).select(*PAYLOADS_SCHEMA.names).limit(40)
    land, out = f"{tmp_root}/landing", f"{tmp_root}/raw"
    rows.unionByName(rows.withColumn("status", F.lit(None).cast("int"))).write.parquet(f"{land}/payloads-0.parquet")
    want = ingest.ingest_payloads_stream(spark, land, out).count()
    # without its progress the stream starts again with the same first batch
    shutil.move(f"{out}_checkpoint", f"{tmp_root}/lost")
    assert ingest.ingest_payloads_stream(spark, land, out).count() == want
    assert spark.read.parquet(f"{out}_quarantine").count() == rows.count()
