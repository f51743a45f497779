"""Raw inputs: fixed schemas and readers."""

from adlytics.sources.readers import (
    RawTables,
    load_raw,
    read_campaign_dumps,
    read_campaigns,
    read_companies,
    read_events,
    read_products,
    table_path,
)

__all__ = [
    "RawTables",
    "load_raw",
    "read_campaign_dumps",
    "read_campaigns",
    "read_companies",
    "read_events",
    "read_products",
    "table_path",
]
