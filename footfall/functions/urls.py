"""URL helpers for distinguishing pages from static files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATIC_SUFFIXES = ("js", "css", "ico", "jpg", "png", "woff2")


def strip_query_string(url: Column | str) -> Column:
    """Return the URL without its query string."""
    return F.substring_index(url, "?", 1)


def is_static_file(path: Column) -> Column:
    """True for script, stylesheet, image and font extensions (ASCII case-insensitive)."""
    return path.rlike(rf"(?i)\.({'|'.join(STATIC_SUFFIXES)})\z")
