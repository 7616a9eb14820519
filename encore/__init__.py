"""encore: daily artist-tracking analytics on Spark.

The library turns landed API responses (``payloads``) and crawled pages
(``visits``) into daily snapshots and reports about tracked artists on a music
platform, a video platform and a social platform.  Every job is a DataFrame
plan; Python runs on executors only to parse HTML pages.
"""

__all__ = ["session"]
