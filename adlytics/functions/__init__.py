"""Column expressions: keys, parsing, URL and user-agent rules."""

from adlytics.functions.agents import browser_name, device_type, os_type
from adlytics.functions.columns import (
    identity_key,
    or_unknown,
    parse_integer,
    parse_number,
    title_case,
    utc_wall_clock,
)
from adlytics.functions.urls import article_fields, path_segments, title_segment

__all__ = [
    "article_fields",
    "browser_name",
    "device_type",
    "identity_key",
    "or_unknown",
    "os_type",
    "parse_integer",
    "parse_number",
    "path_segments",
    "title_case",
    "title_segment",
    "utc_wall_clock",
]
