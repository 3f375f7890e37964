"""Lateness compared like with like: sellers on the same routes, routes between two years.

All functions take the standard fact, one row per delivered order item.  They
work on sums per route, so no pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import count_if, pct


def seller_expected_lateness(fact: DataFrame) -> DataFrame:
    """Late rows of each seller beside those expected from other sellers on the same route in the same quarter.

    A row that no other seller's row can be compared with is left out.
    """
    cell = ["shipping_route", "year", "quarter"]
    sellers = fact.where("seller_id is not null and shipping_route is not null").groupBy(
        "seller_id", "shipping_route", F.year("order_purchase_timestamp").alias("year"), F.quarter("order_purchase_timestamp").alias("quarter")
    ).agg(F.count("*").alias("n"), count_if(F.col("is_late")).alias("n_late"))
    everyone = sellers.groupBy(*cell).agg(F.sum("n").alias("all_n"), F.sum("n_late").alias("all_late"))
    peers = F.col("all_n") - F.col("n")
    expected = F.col("n") * (F.col("all_late") - F.col("n_late")) / peers
    return sellers.join(everyone, cell).where(peers > 0).groupBy("seller_id").agg(
        F.sum("n").alias("compared_orders"), F.sum("n_late").alias("late_orders"), F.sum(expected).alias("expected_late")
    ).withColumn("lateness_ratio", F.try_divide(F.col("late_orders").cast("double"), F.col("expected_late")))


SELLER_EXPECTED_LATENESS_SQL = """
WITH item AS (
    SELECT seller_id, shipping_route, year(order_purchase_timestamp) AS y, quarter(order_purchase_timestamp) AS q, is_late
    FROM fact WHERE seller_id IS NOT NULL AND shipping_route IS NOT NULL
), seller AS (
    SELECT seller_id, shipping_route, y, q, count(*) AS n, count(*) FILTER (is_late) AS n_late FROM item GROUP BY ALL
), compared AS (
    SELECT s.seller_id, s.shipping_route, s.y, s.q, any_value(s.n) AS n, any_value(s.n_late) AS n_late,
           avg(CAST(p.is_late AS INT)) AS peer_rate
    FROM seller s JOIN item p USING (shipping_route, y, q)
    WHERE p.seller_id <> s.seller_id GROUP BY ALL
)
SELECT seller_id, CAST(sum(n) AS BIGINT) AS compared_orders, CAST(sum(n_late) AS BIGINT) AS late_orders,
       sum(n * peer_rate) AS expected_late, sum(n_late) / nullif(sum(n * peer_rate), 0) AS lateness_ratio
FROM compared GROUP BY seller_id
"""


def late_rate_rise_by_route(fact: DataFrame, before: int = 2017, after: int = 2018) -> DataFrame:
    """Each route's part in the change of the late rate between two years, in percentage points.

    ``rate_effect`` is the part from the route's own rate, ``volume_effect`` the
    part from its share of all rows.  Over all routes they sum to the change.
    """
    years = (before, after)
    year, late = F.year("order_purchase_timestamp"), F.col("is_late")
    routes = fact.where(year.isin(*years) & F.col("shipping_route").isNotNull()).groupBy("shipping_route").agg(
        *[count_if(year == y).alias(f"orders_{y}") for y in years], *[count_if((year == y) & late).alias(f"late_{y}") for y in years]
    )
    totals = routes.agg(*[F.sum(f"{c}_{y}").alias(f"_all_{c}_{y}") for c in ("orders", "late") for y in years])
    share = [F.try_divide(F.col(f"orders_{y}").cast("double"), F.col(f"_all_orders_{y}")) for y in years]
    own = [pct(f"late_{y}", f"orders_{y}") for y in years]
    rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    overall = sum(pct(f"_all_late_{y}", f"_all_orders_{y}") for y in years) / 2
    return routes.crossJoin(F.broadcast(totals)).select(
        "shipping_route", *[f"orders_{y}" for y in years], *[f"late_{y}" for y in years],
        ((rate[1] - rate[0]) * (share[0] + share[1]) / 2).alias("rate_effect"),
        ((share[1] - share[0]) * ((rate[0] + rate[1]) / 2 - overall)).alias("volume_effect"),
    )


LATE_RATE_RISE_BY_ROUTE_SQL = """
WITH route AS (
    SELECT shipping_route,
           count(*) FILTER (year(order_purchase_timestamp) = 2017) AS n17,
           count(*) FILTER (year(order_purchase_timestamp) = 2018) AS n18,
           count(*) FILTER (year(order_purchase_timestamp) = 2017 AND is_late) AS l17,
           count(*) FILTER (year(order_purchase_timestamp) = 2018 AND is_late) AS l18
    FROM fact WHERE shipping_route IS NOT NULL AND year(order_purchase_timestamp) IN (2017, 2018) GROUP BY shipping_route
), figures AS (
    SELECT *, n17 / nullif(sum(n17) OVER (), 0) AS s17, n18 / nullif(sum(n18) OVER (), 0) AS s18,
           coalesce(l17 / nullif(n17, 0), l18 / nullif(n18, 0)) * 100 AS r17,
           coalesce(l18 / nullif(n18, 0), l17 / nullif(n17, 0)) * 100 AS r18,
           (sum(l17) OVER () / nullif(sum(n17) OVER (), 0) + sum(l18) OVER () / nullif(sum(n18) OVER (), 0)) * 50 AS m
    FROM route
)
SELECT shipping_route, n17 AS orders_2017, n18 AS orders_2018, l17 AS late_2017, l18 AS late_2018,
       (r18 - r17) * (s17 + s18) / 2 AS rate_effect, (s18 - s17) * ((r17 + r18) / 2 - m) AS volume_effect
FROM figures
"""
