"""The three cleaned fact tables, as chains of operators.

* ``standard`` (the default input of every finding): eight strict timestamps,
  delivered orders only, global product-size medians, comments dropped, lead
  times, the latest review per item, a 0.995 trim on delivery days, distance
  and route.
* ``imputed``: as standard, but comments are kept, missing coordinates get
  their state's median, and there is no distance or route.
* ``lean``: no product tables, lenient timestamps (review dates stay text),
  state-median coordinates, calendar and bad-review features, an arrow route.

Each chain takes a ``stage`` callback.  By default it does nothing, which keeps
the chain lazy for tests; the layer builders pass one that writes the
intermediate to the shared folder, because the median and quantile steps read
their input twice and must not re-run the joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import (
    bad_review_flag,
    haversine_km,
    month_label,
    quarter_label_dashed,
    route,
)
from deliverylens.operators.cleaning import (
    PRODUCT_SIZE_COLUMNS,
    add_lead_times,
    assert_timestamps_parse,
    dedupe_latest_review,
    drop_review_text,
    filter_delivered,
    impute_global_median,
    impute_state_coordinates,
    parse_timestamps,
    trim_upper_quantile,
)
from deliverylens.operators.joins import MERGED_COLUMNS, merge_tables
from deliverylens.sources.raw import ITEM_TIMESTAMPS, ORDER_TIMESTAMPS, REVIEW_TIMESTAMPS

Stage = Callable[[DataFrame, str], DataFrame]

ALL_TIMESTAMPS = ORDER_TIMESTAMPS + ITEM_TIMESTAMPS + REVIEW_TIMESTAMPS
LEAD_TIME_COLUMNS = ["actual_delivery_days", "estimated_delivery_days", "delivery_delay", "is_late"]
_NO_COMMENTS = [c for c in MERGED_COLUMNS if not c.startswith("review_comment_")]
_NO_PRODUCTS = [
    c for c in _NO_COMMENTS
    if not c.startswith("product_") or c == "product_id"
]

STANDARD_FACT_COLUMNS = _NO_COMMENTS + LEAD_TIME_COLUMNS + ["haversine_distance_km", "shipping_route"]
IMPUTED_FACT_COLUMNS = _NO_COMMENTS + LEAD_TIME_COLUMNS + ["review_comment_title", "review_comment_message"]
LEAN_FACT_COLUMNS = _NO_PRODUCTS + LEAD_TIME_COLUMNS + [
    "review_comment_title", "review_comment_message",
    "is_bad_review", "order_year", "order_quarter", "order_month", "shipping_route",
]


def _no_stage(df: DataFrame, name: str) -> DataFrame:
    return df


def merged_orders(tables: dict[str, DataFrame], stage: Stage = _no_stage) -> DataFrame:
    """Raw tables -> merged order x item x review table, text as stored."""
    return merge_tables(
        tables["shop_orders"], tables["order_items"], tables["shop_customers"],
        tables["shop_sellers"], tables["order_reviews"], tables["geolocation"],
        tables.get("shop_products"), tables.get("category_translation"), stage,
    )


def delivered_rows(merged: DataFrame, strict: bool = True,
                   timestamps: list[str] | None = None) -> DataFrame:
    """Typed merged rows of delivered orders.

    Strict parsing checks every merged row first (an eager one-row
    aggregate), so a malformed text fails the run even on an order that the
    status filter would drop.
    """
    cols = timestamps or ALL_TIMESTAMPS
    if strict:
        assert_timestamps_parse(merged, cols)
    typed = parse_timestamps(merged, cols, strict=strict)
    return filter_delivered(typed)


def standard_fact(merged: DataFrame, stage: Stage = _no_stage,
                  approx_trim_accuracy: int | None = None) -> DataFrame:
    """Merged table -> the standard fact (43 columns, one row per item)."""
    delivered = stage(delivered_rows(merged), "standard_delivered")
    filled = impute_global_median(delivered, PRODUCT_SIZE_COLUMNS)
    items = dedupe_latest_review(add_lead_times(drop_review_text(filled)))
    items = stage(items, "standard_items")
    kept = trim_upper_quantile(items, "actual_delivery_days", 0.995, approx_trim_accuracy)
    return kept.withColumns(
        {
            "haversine_distance_km": haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
            "shipping_route": route("seller_state", "customer_state"),
        }
    ).select(*STANDARD_FACT_COLUMNS)


def imputed_fact(merged: DataFrame, stage: Stage = _no_stage) -> DataFrame:
    """Merged table -> fact with comments and state-median coordinates."""
    delivered = stage(delivered_rows(merged), "imputed_delivered")
    filled = impute_state_coordinates(impute_global_median(delivered, PRODUCT_SIZE_COLUMNS), stage)
    items = dedupe_latest_review(add_lead_times(filled))
    items = stage(items, "imputed_items")
    return trim_upper_quantile(items).select(*IMPUTED_FACT_COLUMNS)


def lean_fact(merged: DataFrame, stage: Stage = _no_stage) -> DataFrame:
    """Merged table without products -> lean fact with calendar features.

    Timestamps are parsed leniently; the review dates stay text and the latest
    review is picked by comparing that text.
    """
    delivered = stage(
        delivered_rows(merged, strict=False, timestamps=ORDER_TIMESTAMPS + ITEM_TIMESTAMPS),
        "lean_delivered",
    )
    filled = impute_state_coordinates(delivered, stage)
    featured = add_lead_times(filled).withColumns(
        {
            "is_bad_review": bad_review_flag("review_score", 2),
            "order_year": F.year("order_purchase_timestamp"),
            "order_quarter": quarter_label_dashed("order_purchase_timestamp"),
            "order_month": month_label("order_purchase_timestamp"),
            "shipping_route": route("seller_state", "customer_state", " → "),
        }
    )
    items = stage(dedupe_latest_review(featured), "lean_items")
    return trim_upper_quantile(items).select(*LEAN_FACT_COLUMNS)
