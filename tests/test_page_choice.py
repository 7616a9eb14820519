"""Which pages are read, and values at element paths (pages are made up for the tests)."""

import datetime as dt

import pyarrow as pa
import pytest

from builders import roster, visits
from encore.functions.paths import Place, first_value


OLD = '<html><body><div><section><main><div><header><section><ul><li>1<li><a><span title="12&nbsp;968">x</span></a>'
WRAPPED = '<html><body><div><div><div><section><main><div><header><section><ul><li>1</li><li><a><span title="7">x</a></ul>'
TEXT = "<html><head><title>t</title><body><main><header><ul><li><span>4</span> posts<li><a><b>1 2</b>34 followers</a>"


def test_paths_count_children_and_take_the_first_match():
    page = '<html><body><p>a<p id="x">b<br>c<div><i>1</i><b>2</b><i>3</i></div><div><i>4</i></div>'
    want = {"/html/body/p[2]": "bc", "/html/body/div/i[2]": "3", "/html/body/div[2]/i": "4", "/html/body/div/i": "1", "/html/body/div[3]": None}
    for path, value in want.items():
        assert first_value(page, (Place(path),))[1] == value
    assert first_value(page, (Place("/html/body/p[3]", "id"), Place("/html/body/p[2]", "id"))) == (2, "x")
    with pytest.raises(ValueError):
        Place("/html//a").steps()
