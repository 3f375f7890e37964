"""Raw marketplace tables: declared schemas and readers that bind by column name.

The exports keep every timestamp as text (``YYYY-MM-DD HH:MM:SS``); parsing is a
separate, explicit step (see ``functions.columns``) so that the strict and the
lenient cleaning variants can differ only in that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of the eight raw tables, in export order.
RAW_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "shop_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "shop_sellers": (
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    ),
    "shop_products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_translation": (
        "product_category_name string, product_category_name_english string"
    ),
}

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_TIMESTAMPS = ["shipping_limit_date"]
REVIEW_TIMESTAMPS = ["review_creation_date", "review_answer_timestamp"]


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def bind_by_name(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns are dropped, so a file with more columns or another column
    order reads the same.  A missing column is an error.
    """
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields]
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw Parquet table from ``data_dir`` bound to its declared schema."""
    return bind_by_name(spark.read.parquet(table_path(data_dir, table)), table)


def load_raw_tables(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None
) -> dict[str, DataFrame]:
    """Read the raw tables (all eight by default) as a name -> DataFrame dict."""
    names = tables or list(RAW_SCHEMAS)
    return {name: read_table(spark, data_dir, name) for name in names}
