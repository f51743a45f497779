"""adlytics: an ad-event warehouse built on Spark DataFrames.

Raw tracker events (tag loads, ad mounts, product impressions, clicks) and the
product and campaign catalogues are cleaned, deduplicated and shaped into a star
schema, kept current by incremental loads, checked for data quality and
summarised by reports.  Everything is expressed with the DataFrame API and
Spark's built-in functions so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
