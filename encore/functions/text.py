"""Column expressions for names, counters, dates and URLs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Date patterns the collectors use: run day in the registry folder names,
# the old snapshot column, the social export and the ISO file names.
DATE_PATTERNS = ("dd/MM/yyyy", "yyyyMMdd", "dd/MM/yy", "yyyy-MM-dd")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c) -> Column:
    """Remove one leading U+FEFF (the byte-order mark glued to a CSV's first value)."""
    return F.regexp_replace(_c(c), "^" + BOM, "")


def normalize_name(c) -> Column:
    """Lower-case and drop every ASCII space; tabs, accents and punctuation stay."""
    return F.replace(F.lower(strip_bom(c)), F.lit(" "), F.lit(""))


def digits_to_long(c, spaces: str = r"[\t\p{Zs}]") -> Column:
    """Counter text to an integer.

    ``spaces`` (tabs and Unicode space separators by default) are removed
    first; what remains must be a non-empty run of ASCII digits, otherwise the
    result is null (``'1,2 M'``, ``'12,345'``, ``''``).
    """
    cleaned = F.regexp_replace(_c(c), spaces, "")
    return F.when(cleaned.rlike("^[0-9]+$"), cleaned.try_cast("long"))


def api_counter(c) -> Column:
    """API counter text (horizontal white space removed, then ASCII digits only)."""
    return digits_to_long(c, r"\h")


def publish_time_ntz(c) -> Column:
    """``2021-06-04T10:00:00Z`` to the wall-clock ``timestamp_ntz`` 2021-06-04 10:00:00 (no zone shift)."""
    text = F.regexp_replace(F.regexp_replace(_c(c), "T", " "), "Z$", "")
    return text.try_cast("timestamp_ntz")


def publish_time_utc(c) -> Column:
    """``2021-06-04T10:00:00Z`` read as a UTC instant (``timestamp``)."""
    return F.from_utc_timestamp(publish_time_ntz(c).cast("timestamp"), F.current_timezone())


def utc_date(ts) -> Column:
    """UTC calendar date of a ``timestamp`` whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts), F.current_timezone()))


def legacy_date(c) -> Column:
    """Old snapshot day text: ``dd/MM/yyyy``, else ``dd/MM/yy`` with year 2000 + yy; else null."""
    col = _c(c)
    long_form = F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, "dd/MM/yyyy"))
    short_form = F.when(col.rlike(r"^\d{2}/\d{2}/\d{2}$"), F.try_to_date(col, "dd/MM/yy"))
    return F.coalesce(long_form, short_form)


def format_day(c, pattern: str = "yyyy-MM-dd") -> Column:
    """Render a date in one of :data:`DATE_PATTERNS`."""
    if pattern not in DATE_PATTERNS:
        raise ValueError(f"unsupported date pattern {pattern!r}; use one of {DATE_PATTERNS}")
    return F.date_format(_c(c), pattern)


def after_marker(url, marker: str) -> Column:
    """Everything after the first ``marker`` in ``url``; null when the marker is absent.

    Trailing path segments and parameters are kept.
    """
    return F.get(F.split(_c(url), _regex_quote(marker), 2), 1)


def _regex_quote(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch)
    return "".join(out)


def video_id_from_url(url) -> Column:
    """Video id of a watch address (text after the first ``/watch?v=``), else null."""
    return after_marker(url, "/watch?v=")


def channel_request_key(channel, username) -> Column:
    """Lookup key of a channel-map row: ``user/X`` when a user name is present, else ``channel/X``.

    The text ``Null`` and SQL null both mean absent.
    """
    user = present(username)
    chan = present(channel)
    return F.coalesce(F.concat(F.lit("user/"), user), F.concat(F.lit("channel/"), chan))


def present(c) -> Column:
    """Null for SQL null and for the text ``Null`` the crawler writes for an absent value."""
    col = _c(c)
    return F.when(col != F.lit("Null"), col)


def watch_url(video_id, prefix: str) -> Column:
    """Watch address of a playlist video: the prefix followed by the video id."""
    return F.concat(F.lit(prefix), _c(video_id))


def primary_artist(artists) -> Column:
    """The first credited artist id of an ``array<struct<id>>`` credit list (null when empty)."""
    return F.get(_c(artists)["id"], 0)


def join_arrays(c, sep: str) -> Column:
    """Join an array of strings with ``sep``; null elements are skipped."""
    return F.concat_ws(sep, _c(c))


def pluck_fields(df, paths: dict):
    """Select dotted paths as named columns; a path through an array of structs gives an array."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])
