"""Declared schemas of the landed API bodies and the "usable response" test.

Bodies are parsed once into a VARIANT with ``try_parse_json``; each endpoint
then reads only the fields it declares with ``try_variant_get``, so unused
parts of a body are never materialised.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF itself, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (JSON path, Spark DDL) of the entity array in each endpoint's body.
ARTIST = "struct<id:string,name:string,followers:struct<total:bigint>,popularity:bigint>"
ARTISTS = ("$.artists", f"array<{ARTIST}>")
SEARCH = ("$.artists.items", "array<struct<id:string,name:string>>")
TRACK = (
    "struct<id:string,name:string,popularity:bigint,track_number:bigint,type:string,"
    "artists:array<struct<id:string>>,"
    "album:struct<id:string,name:string,release_date:string,album_type:string,artists:array<struct<id:string>>>>"
)
TRACKS = ("$.tracks", f"array<{TRACK}>")
LISTING = ("$.items", "array<struct<id:string,name:string,album_type:string>>")
ALBUM = (
    "struct<id:string,name:string,popularity:bigint,total_tracks:bigint,release_date:string,"
    "album_type:string,type:string,artists:array<struct<id:string>>,"
    "tracks:struct<items:array<struct<id:string,name:string>>>>"
)
ALBUMS = ("$.albums", f"array<{ALBUM}>")
RELATED = ("$.artists", f"array<{ARTIST}>")
CHANNEL_ITEMS = (
    "$.items",
    "array<struct<id:string,statistics:struct<subscriberCount:string>,snippet:struct<title:string>,"
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>",
)
PLAYLIST_ITEMS = (
    "$.items",
    "array<struct<snippet:struct<title:string,publishedAt:string,resourceId:struct<videoId:string>>>>",
)
VIDEO_ITEMS = (
    "$.items",
    "array<struct<id:string,snippet:struct<title:string,publishedAt:string>,"
    "statistics:struct<viewCount:string,likeCount:string,dislikeCount:string,commentCount:string>>>",
)

ENDPOINT_SCHEMAS = {
    "search": SEARCH,
    "artists": ARTISTS,
    "top_tracks": TRACKS,
    "tracks": TRACKS,
    "artist_albums": LISTING,
    "albums": ALBUMS,
    "related_artists": RELATED,
    "channel_statistics": CHANNEL_ITEMS,
    "channel_snippet": CHANNEL_ITEMS,
    "channel_content": CHANNEL_ITEMS,
    "playlist_items": PLAYLIST_ITEMS,
    "video_statistics": VIDEO_ITEMS,
    "video_snippet": VIDEO_ITEMS,
}

#: Column of the typed tables that holds the entity list of an endpoint's responses.
LIST_COLUMNS = {
    "artists": ARTISTS, "hits": SEARCH, "tracks": TRACKS, "listing": LISTING, "albums": ALBUMS,
    "channels": CHANNEL_ITEMS, "playlist": PLAYLIST_ITEMS, "videos": VIDEO_ITEMS,
}


def list_column(endpoint: str) -> str:
    """The typed-table column for ``endpoint``."""
    return next(name for name, spec in LIST_COLUMNS.items() if spec == ENDPOINT_SCHEMAS[endpoint])


def parsed(body="body") -> Column:
    """The body as a VARIANT, or null when it is not one complete JSON value.

    The parser stops after the first value, so the body is read as the first
    element of an array that a mark closes: whatever else the body holds keeps
    the mark from being the second element.  White space around it is fine.
    """
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"#end#"]')))
    return F.when(F.try_variant_get(v, "$[1]", "string") == "#end#", F.try_variant_get(v, "$[0]", "variant"))


def field(v, spec: tuple[str, str]) -> Column:
    """Read a declared (path, type) out of a parsed body; null when absent or of another shape."""
    path, ddl = spec
    return F.try_variant_get(v, path, ddl)


FIELDS_TYPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))


class _Object(list):
    """The (key, value) pairs of a JSON object; a key may repeat."""


def found_fields(body: str) -> list[tuple[str, str]]:
    """Every (path, type) in a JSON text, once each, in order; elements of an array share the path ``[]``."""
    # only the kind of a number matters, so long ones are not converted
    top = json.loads(body, object_pairs_hook=_Object, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
    found, open_values = set(), [("", top)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Object):
            kind = "object"
            open_values += [(f"{path}.{key}" if path else key, v) for key, v in value]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", v) for v in value]
        else:
            kind = {str: "string", bool: "boolean", int: "integer", float: "decimal"}.get(type(value), "null")
        if value is not top:
            found.add((path, kind))
    return sorted(found)


@F.pandas_udf(FIELDS_TYPE)
def fields_of(body: pd.Series) -> pd.Series:
    """:func:`found_fields` of each body."""
    return body.map(lambda b: [{"path": p, "type": t} for p, t in found_fields(b)])
