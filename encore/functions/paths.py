"""Values at element paths of crawled pages.

A path names elements from the page's root down, as in ``/html/body/div[2]/a``:
``[n]`` is the n-th child of that name, without it any such child matches.
Several paths are followed together while the page is parsed once.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from encore.functions import html as pages
from encore.functions.html import VOID_TAGS

# Ship this module's code with the UDF itself, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(pages)

STEP = re.compile(r"([^\[\]/]+)(?:\[(\d+)\])?")
#: Elements that end where the next one of their kind begins, and the element that keeps them apart.
SELF_CLOSING = {"body": (("head",), ("html",)), "li": (("li",), ("ul", "ol")),
                "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
                "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",))}
#: A paragraph also ends where a block begins.
SELF_CLOSING |= {tag: (("p",), ("table", "td", "th", "button")) for tag in (
    "p div ul ol dl table section article header footer main nav aside form pre blockquote hr h1 h2 h3 h4 h5 h6").split()}


@dataclass(frozen=True)
class Place:
    """What to read at a path: an attribute, or, without one, the text with that of nested elements.

    A final ``suffix`` of the value is cut off.
    """

    path: str
    attribute: str | None = None
    suffix: str = ""

    def steps(self) -> list[tuple[str, int | None]]:
        parts = self.path.strip("/").split("/")
        found = [STEP.fullmatch(p) for p in parts]
        if not all(found):
            raise ValueError(f"not an element path: {self.path}")
        return [(m[1].lower(), int(m[2]) if m[2] else None) for m in found]


class _PathParser(HTMLParser):
    """Follows all places at once: an open element knows, for each place, how many steps of its path lead there."""

    def __init__(self, places: tuple[Place, ...]):
        super().__init__(convert_charrefs=True)
        self.places = places
        self.steps = [p.steps() for p in places]
        self.values: list[str | None] = [None] * len(places)
        # open elements: name, children seen by name, places whose path reaches this element
        self.open: list[tuple[str, Counter, list[int]]] = [("", Counter(), list(range(len(places))))]
        self.texts: dict[int, tuple[int, list[str]]] = {}

    def handle_starttag(self, tag, attrs):
        siblings, apart = SELF_CLOSING.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in apart:
                break
            if self.open[at][0] in siblings:
                self._close(at)
                break
        depth = len(self.open) - 1
        _, children, reached = self.open[-1]
        children[tag] += 1
        here = [i for i in reached if depth < len(self.steps[i]) and self.steps[i][depth] in ((tag, None), (tag, children[tag]))]
        for i in here:
            if depth + 1 == len(self.steps[i]) and self.values[i] is None and i not in self.texts:
                if self.places[i].attribute is None:
                    self.texts[i] = len(self.open), []
                else:
                    self.values[i] = dict(reversed(attrs)).get(self.places[i].attribute) or ""
        self.open.append((tag, Counter(), here))
        if tag in VOID_TAGS:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def _close(self, at: int):
        del self.open[at:]
        for i in [i for i, (depth, _) in self.texts.items() if depth >= at]:
            self.values[i] = "".join(self.texts.pop(i)[1])

    def handle_data(self, data):
        for _, parts in self.texts.values():
            parts.append(data)


def first_value(html: str | None, places: tuple[Place, ...]) -> tuple[int | None, str | None]:
    """The number (from 1) of the first place with a non-empty value, and that value; nulls when there is none."""
    parser = _PathParser(places)
    parser.feed(html or "")
    parser.close()
    parser._close(1)
    for i, (place, value) in enumerate(zip(places, parser.values)):
        value = (value or "").removesuffix(place.suffix)
        if value:
            return i + 1, value
    return None, None


def value_at(html, places) -> F.Column:
    """Struct (path, value) of :func:`first_value` for a column of pages."""
    places = tuple(places)
    for place in places:
        place.steps()

    @F.pandas_udf("path int, value string")
    def read(column: pd.Series) -> pd.DataFrame:
        found = [first_value(page, places) for page in column]
        return pd.DataFrame({"path": pd.array([p for p, _ in found], "Int32"), "value": [v for _, v in found]})

    return read(html)
