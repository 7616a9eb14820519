"""Complete JSON bodies, exact CSV text, and exports that replace their target."""

import pytest
from pyspark.sql import functions as F

from encore.functions.json import parsed
from encore.sources import sinks


@pytest.mark.parametrize("body, whole", [
    ('{"a":1}', True), ('{"a":1}\n', True), (' [1, 2] ', True), ('{"a":1,"a":2}', True),
    ('{"a":1}{"b":2}', False), ('{"a":1} junk}', False), ("[1][2]", False), ("1 2", False), ("1,2", False), ('{"a":', False), ("", False),
])
def test_only_one_complete_json_value_is_usable(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(parsed("body").isNotNull().alias("ok")).first()
    assert row.ok is whole


def test_csv_keeps_outer_spaces(spark, tmp_root):
    df = spark.createDataFrame([(" Blue ", "x")], "artist string, channel string")
    exact = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert spark.read.csv(sinks.write_lookup_csv(df, f"{tmp_root}/a"), sep=";", **exact).first().artist == " Blue "
    assert spark.read.csv(sinks.write_dated_csv(df, tmp_root, "2026-05-04"), **exact).first().artist == " Blue "
