"""Article attributes read from a URL: section, sub-section and title.

The URL is taken as sent, usually without a scheme: everything from the first
``/`` that follows at least one other character is the path.  The path is split
on ``/`` with empty pieces dropped.  The first two segments are the section and
sub-section; the title is the last segment that does not look like an id,
falling back to numeric ids and then to hex ids.  Each value then has ``-``
turned into spaces and is title-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.columns import title_case
from adlytics.functions.names import col_of

# Path of a URL: group 1, from the first "/" preceded by at least one character.
PATH_PATTERN = r"(?s)^[^/]+(/.*)$"

# Segment penalties when choosing the title: long hex ids worst, numeric ids next.
HEX_ID_PATTERN = r"^[0-9a-f\-]{20,}$"
NUMERIC_ID_PATTERN = r"^[0-9]{6,}$"

# Scheme prefix, and query string or fragment, removed when URLs are normalised.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://"
QUERY_OR_FRAGMENT_PATTERN = r"[?#].*$"

DEFAULT_SECTION = "home"
DEFAULT_SUB_SECTION = "general"


def normalised(url: Column | str) -> Column:
    """The URL without scheme, query string or fragment."""
    no_scheme = F.regexp_replace(col_of(url), SCHEME_PATTERN, "")
    return F.regexp_replace(no_scheme, QUERY_OR_FRAGMENT_PATTERN, "")


def path_segments(url: Column | str, normalize: bool = False) -> Column:
    """Non-empty path segments of the lower-cased URL (empty array without a path).

    By default the URL is read as sent, so a scheme makes the host the first
    segment and query strings stay in the last one; ``normalize`` strips both first.
    """
    u = normalised(url) if normalize else col_of(url)
    path = F.regexp_extract(F.lower(u), PATH_PATTERN, 1)
    return F.filter(F.split(path, "/"), lambda s: s != F.lit(""))


def _penalty(seg: Column) -> Column:
    return (F.when(seg.rlike(HEX_ID_PATTERN), F.lit(2))
            .when(seg.rlike(NUMERIC_ID_PATTERN), F.lit(1))
            .otherwise(F.lit(0)))


def title_segment(segments: Column) -> Column:
    """The last segment among those with the lowest penalty; null without segments."""
    ranked = F.transform(
        segments,
        lambda s, i: F.struct(_penalty(s).alias("penalty"), (-i).alias("neg_pos"), s.alias("seg")),
    )
    return F.array_min(ranked).getField("seg")


def readable(c: Column) -> Column:
    """Dashes to spaces, then title case."""
    return title_case(F.replace(c, F.lit("-"), F.lit(" ")))


def article_fields(url: Column | str, normalize: bool = False) -> dict[str, Column]:
    """Section, sub-section and title columns derived from a URL column."""
    segs = path_segments(url, normalize)
    return {
        "section": readable(F.coalesce(F.get(segs, 0), F.lit(DEFAULT_SECTION))),
        "sub_section": readable(F.coalesce(F.get(segs, 1), F.lit(DEFAULT_SUB_SECTION))),
        "article_title": readable(title_segment(segs)),
    }
