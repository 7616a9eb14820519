"""Accent-free names, which Spark has no built-in expression for."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF itself, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strip_accents(text: str) -> str:
    """Canonical decomposition without its combining marks: ``é`` becomes ``e``."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


@F.pandas_udf(T.StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """:func:`strip_accents` of each text."""
    return text.map(strip_accents, na_action="ignore")
