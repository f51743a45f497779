"""Fixed schemas of the raw inputs.

Reading with a declared schema keeps the boundary stable: a new column in a
landing file is ignored, a missing one reads as null, and no job depends on
schema inference.
"""

from pyspark.sql import types as T

MOUNT_ELEMENT = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("mount_index", T.StringType()),
])

PRODUCT_ELEMENT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.StringType()),
    T.StructField("product_url", T.StringType()),
    T.StructField("product_image_url", T.StringType()),
])

EVENT_CONTEXT = T.StructType([
    T.StructField("eid", T.StringType()),
    T.StructField("did", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("pvid", T.StringType()),
    T.StructField("ua", T.StringType()),
    T.StructField("url", T.StringType()),
])

EVENT_DATA_SCALARS = [
    "brand_id", "click_id", "image_id", "product_id", "product_image_url",
    "product_name", "product_price", "product_url",
]

EVENT_DATA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_DATA_SCALARS]
    + [
        T.StructField("mounts", T.ArrayType(MOUNT_ELEMENT)),
        T.StructField("products", T.ArrayType(PRODUCT_ELEMENT)),
    ]
)

# The tracker feed as landed: one nested row per received event, plus the day of
# the landing file that carried it.
EVENTS = T.StructType([
    T.StructField("event_created_at", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_context", EVENT_CONTEXT),
    T.StructField("event_data", EVENT_DATA),
    T.StructField("file_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("product_url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("cpc_rate", T.DoubleType()),
    T.StructField("cpm_rate", T.StringType()),
    T.StructField("cpa_percentage", T.DoubleType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("company_domain", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("current_record", T.BooleanType()),
])

# Domain to standard company name; both typed as text.
COMPANIES = T.StructType([
    T.StructField("company_domain", T.StringType()),
    T.StructField("standard_company_name", T.StringType()),
])

# Daily extracts of the live campaigns.
CAMPAIGN_DUMPS = T.StructType([
    T.StructField("dumped_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("company_domain", T.StringType()),
])
