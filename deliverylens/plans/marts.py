"""BI extracts built from the standard fact: a row-level sample and a
five-key summary, exported as CSV with title-case headers, plus the
dashboard roll-ups of the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import (
    count_if,
    delivery_status,
    pct,
    quarter_label_dashed,
    review_tier,
    risk_label,
    round_half_even,
    route,
)
from deliverylens.operators.ranking import hash_sample

ORDERS_MASTER_COLUMNS = [
    "order_id", "order_year", "order_quarter", "order_purchase_timestamp", "delivery_delay",
    "actual_delivery_days", "estimated_delivery_days", "review_score", "seller_state",
    "seller_city", "seller_id", "seller_lat", "seller_lng", "customer_state", "customer_city",
    "customer_lat", "customer_lng", "shipping_route", "haversine_distance_km",
    "delivery_status", "review_tier",
]
SUMMARY_KEYS = ["seller_state", "customer_state", "order_year", "order_quarter", "seller_id"]


def title_case(name: str) -> str:
    """'late_rate_pct' -> 'Late Rate Pct'."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.split("_"))


def with_title_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[title_case(c) for c in df.columns])


def with_calendar(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {
            "order_year": F.year("order_purchase_timestamp"),
            "order_quarter": quarter_label_dashed("order_purchase_timestamp"),
        }
    )


def orders_master(fact: DataFrame, rows: int = 30000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(rows, fact rows)`` fact rows, 21 columns."""
    sample = hash_sample(fact, ["order_id", "order_item_id"], rows, seed)
    labelled = with_calendar(sample).withColumns(
        {
            "delivery_status": delivery_status("is_late"),
            "review_tier": review_tier("review_score"),
        }
    )
    return labelled.select(*ORDERS_MASTER_COLUMNS)


def aggregated_summary(fact: DataFrame, high_risk_pct: float = 13.0) -> DataFrame:
    """Delivery and review metrics per seller state, customer state, year,
    quarter ('Q4-2017') and seller, with a risk label and the route."""
    keyed = with_calendar(fact)
    complete = F.lit(True)
    for k in SUMMARY_KEYS:
        complete = complete & F.col(k).isNotNull()
    agg = keyed.where(complete).groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(F.col("is_late")).alias("late_orders"),
        round_half_even(F.avg("delivery_delay")).alias("avg_delay_days"),
        round_half_even(F.avg("review_score"), 3).alias("avg_review_score"),
        count_if(F.col("review_score") == 1).alias("bad_reviews"),
        F.avg("haversine_distance_km").alias("avg_distance_km"),
    )
    agg = agg.withColumns(
        {
            "late_rate_pct": round_half_even(pct("late_orders", "total_orders")),
            "bad_review_rate": round_half_even(pct("bad_reviews", "total_orders")),
        }
    )
    return agg.withColumns(
        {
            "high_risk_seller": risk_label("late_rate_pct", high_risk_pct),
            "shipping_route": route("seller_state", "customer_state"),
        }
    )


AGGREGATED_SUMMARY_SQL = """
SELECT seller_state, customer_state, year(order_purchase_timestamp)::INT AS order_year,
       'Q' || quarter(order_purchase_timestamp) || '-' || strftime(order_purchase_timestamp, '%Y') AS order_quarter,
       seller_id, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay_days,
       round_even(avg(review_score) * 1000, 0) / 1000 AS avg_review_score,
       count_if(coalesce(review_score = 1, false))::BIGINT AS bad_reviews,
       avg(haversine_distance_km) AS avg_distance_km,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct,
       round_even(count_if(coalesce(review_score = 1, false)) * 100.0 / count(*) * 100, 0) / 100 AS bad_review_rate,
       CASE WHEN round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 > 13
            THEN 'High Risk' ELSE 'Normal' END AS high_risk_seller,
       seller_state || ' -> ' || customer_state AS shipping_route
FROM fact
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND seller_id IS NOT NULL
GROUP BY ALL
"""


def summary_rollups(summary: DataFrame) -> DataFrame:
    """Subtotals of the summary by year, quarter and seller state, and a grand
    total; rates are recomputed from the summed counts."""
    rolled = summary.rollup("order_year", "order_quarter", "seller_state").agg(
        F.grouping_id().alias("_gid"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("late_orders").alias("late_orders"),
        F.sum("bad_reviews").alias("bad_reviews"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("level"), "order_year", "order_quarter", "seller_state",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("late_orders").cast("bigint").alias("late_orders"),
        F.col("bad_reviews").cast("bigint").alias("bad_reviews"),
        round_half_even(pct("late_orders", "total_orders")).alias("late_rate_pct"),
        round_half_even(pct("bad_reviews", "total_orders")).alias("bad_review_rate"),
    )


SUMMARY_ROLLUPS_SQL = f"""
WITH s AS ({AGGREGATED_SUMMARY_SQL})
SELECT CASE GROUPING(order_year, order_quarter, seller_state) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END::INT
         AS level,
       order_year, order_quarter, seller_state, sum(total_orders)::BIGINT AS total_orders,
       sum(late_orders)::BIGINT AS late_orders, sum(bad_reviews)::BIGINT AS bad_reviews,
       round_even(sum(late_orders) * 100.0 / sum(total_orders) * 100, 0) / 100 AS late_rate_pct,
       round_even(sum(bad_reviews) * 100.0 / sum(total_orders) * 100, 0) / 100 AS bad_review_rate
FROM s GROUP BY ROLLUP (order_year, order_quarter, seller_state)
"""


DASHBOARD_FILTERS = ("order_year", "order_quarter", "seller_state", "customer_state", "product_category_name")


def dashboard_kpis(fact: DataFrame, **filters) -> DataFrame:
    """The dashboard's headline figures for one filter selection.

    Filters are any of year, quarter ('Q4-2017'), seller state, customer
    state and product category, each a value or a list of values; rates are
    recomputed from the counts of the selected rows, never averaged.
    """
    unknown = set(filters) - set(DASHBOARD_FILTERS)
    if unknown:
        raise ValueError(f"unknown filters {sorted(unknown)}; use {DASHBOARD_FILTERS}")
    rows = with_calendar(fact)
    for name, value in filters.items():
        if value is None:
            continue
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        rows = rows.where(F.col(name).isin(values))
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(F.col("is_late")).alias("late_orders"),
        count_if(F.col("review_score") == 1).alias("bad_reviews"),
        F.avg("delivery_delay").alias("avg_delay_days"),
        F.avg("review_score").alias("avg_review_score"),
    )
    return counts.withColumns(
        {
            "late_rate_pct": round_half_even(pct("late_orders", "total_orders")),
            "bad_review_rate": round_half_even(pct("bad_reviews", "total_orders")),
        }
    )
