"""The corpus pipeline stage by stage, on the landed documents, on odd rows and on an empty table."""

import os
from pathlib import Path

import pytest
from encore.llm import near_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_removing_near_copies_moves_no_text_of_others(spark, capsys):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more"), (3, "another text of its own")], "doc_id long, text string")
    kept = near_dedup.drop_near_copies(docs)
    kept.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
