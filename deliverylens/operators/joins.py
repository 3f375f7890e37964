"""Joins that assemble the merged order x item x review table.

Join plan (all left equi-joins, null keys match nothing):

* geolocation is reduced to one centroid per zip prefix *before* joining, so
  the hot zip prefix is combined map-side by the partial aggregate and the
  joins never fan out on coordinates;
* dimensions are attached to the side that carries their key: buyers to the
  orders (customer_id), sellers and products to the items, so the large
  buyer join happens once per order, not once per item x review;
* orders, items and reviews then meet on ``order_id``; the two joins share
  one hash partitioning, so Spark shuffles each input once.

Small sides (the 72-row glossary, centroids, sellers) are left to adaptive
execution, which broadcasts them only when their measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.  The glossary
alone is hinted, because its size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column order of the merged table.
MERGED_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value", "customer_unique_id",
    "customer_zip_code_prefix", "customer_city", "customer_state", "seller_zip_code_prefix",
    "seller_city", "seller_state", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm", "review_id",
    "review_score", "review_creation_date", "review_answer_timestamp", "customer_lat",
    "customer_lng", "seller_lat", "seller_lng", "review_comment_title",
    "review_comment_message",
]

PRODUCT_COLUMNS = [
    "product_id", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]


def geo_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix; repeated rows and outliers count."""
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("centroid_lat"),
            F.avg("geolocation_lng").alias("centroid_lng"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Replace a category by its English name where the glossary has exactly
    that name; otherwise keep it."""
    glossary = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_category_en"),
    )
    joined = products.join(
        glossary, products["product_category_name"] == glossary["_category"], "left"
    )
    return joined.withColumn(
        "product_category_name", F.coalesce(F.col("_category_en"), F.col("product_category_name"))
    ).drop("_category", "_category_en")


def attach_coordinates(df: DataFrame, centroids: DataFrame, zip_col: str, role: str) -> DataFrame:
    """Add ``<role>_lat``/``<role>_lng`` from the centroid of ``zip_col``."""
    c = centroids.select(
        F.col("zip_code_prefix").alias(f"_{role}_zip"),
        F.col("centroid_lat").alias(f"{role}_lat"),
        F.col("centroid_lng").alias(f"{role}_lng"),
    )
    return df.join(c, df[zip_col] == c[f"_{role}_zip"], "left").drop(f"_{role}_zip")


def merge_tables(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    geolocation: DataFrame,
    products: DataFrame | None = None,
    translation: DataFrame | None = None,
    stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> DataFrame:
    """Merge the raw tables into one row per order x item x review.

    Every order row survives (repeats kept); an order without items or
    reviews keeps one row with nulls there.  Without ``products`` the product
    columns are left out (the lean variant).

    ``stage`` can write the finished seller and product sides.  Their size is
    then known when the item joins are planned: where they fit they are
    broadcast, and the items are only shuffled by order, not by seller.
    """
    centroids = geo_centroids(geolocation)

    buyers = attach_coordinates(customers, centroids, "customer_zip_code_prefix", "customer")
    orders_x = orders.join(buyers, "customer_id", "left")

    items_x = items.join(
        stage(attach_coordinates(sellers, centroids, "seller_zip_code_prefix", "seller"), "sellers"),
        "seller_id",
        "left",
    )
    if products is not None:
        prods = products.select(*PRODUCT_COLUMNS)
        if translation is not None:
            prods = translate_categories(prods, translation)
        items_x = items_x.join(stage(prods, "products"), "product_id", "left")

    merged = orders_x.join(items_x, "order_id", "left").join(reviews, "order_id", "left")
    cols = [c for c in MERGED_COLUMNS if c in merged.columns]
    return merged.select(*cols)


def keep_top_groups(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Rows whose non-null ``key`` is among the ``k`` most frequent values
    (ties by key ascending).  The top-k list has at most ``k`` rows."""
    top = (
        df.where(F.col(key).isNotNull())
        .groupBy(key).count()
        .orderBy(F.desc("count"), F.asc(key))
        .limit(k)
        .select(key)
    )
    return df.join(F.broadcast(top), key, "left_semi")
