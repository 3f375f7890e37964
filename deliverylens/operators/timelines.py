"""Figures by day: parcels in carriers' hands, and buyers who come back.

Orders are counted per day first.  Running totals then go over days only, whose
number does not grow with the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import MICROS_PER_DAY, count_if, pct


def _micros(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def carrier_backlog(orders: DataFrame) -> DataFrame:
    """Orders in carriers' hands on each calendar day, with transit time and late rate of that day's handovers.

    ``orders`` has typed timestamps; rows with one order_id are copies.
    """
    bought, handed, arrived, due = (
        "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    days = lambda end: F.floor(_micros(bought, end) / MICROS_PER_DAY)
    sent = orders.where((F.col("order_status") == "delivered") & (F.col(handed) <= F.col(arrived))).dropDuplicates(["order_id"])
    # Each order is an event on its day of handover and one on its day of delivery.
    events = sent.select(_micros(handed, arrived).alias("transit"), (days(arrived) > days(due)).alias("late"), F.explode(F.array(
        F.struct(F.to_date(handed).alias("day"), F.lit(True).alias("out")), F.struct(F.to_date(arrived).alias("day"), F.lit(False).alias("out"))
    )).alias("e")).select("e.*", "transit", "late")
    by_day = events.groupBy("day").agg(
        count_if(F.col("out")).alias("handed_over"), count_if(~F.col("out")).alias("delivered"),
        F.sum(F.when(F.col("out"), F.col("transit"))).alias("transit"), count_if(F.col("out") & F.col("late")).alias("late_orders"),
    )
    calendar = by_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    filled = calendar.join(by_day, "day", "left").fillna(0, ["handed_over", "delivered", "late_orders"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day", "handed_over", "delivered", F.sum(F.col("handed_over") - F.col("delivered")).over(so_far).alias("in_transit"),
        F.try_divide(F.col("transit") / (MICROS_PER_DAY / 24), F.col("handed_over")).alias("avg_transit_hours"),
        "late_orders", pct("late_orders", "handed_over").alias("late_rate_pct"),
    )


CARRIER_BACKLOG_SQL = """
WITH typed AS (
    SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed, CAST(order_delivered_customer_date AS TIMESTAMP) AS arrived,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS due
    FROM shop_orders WHERE order_status = 'delivered'
), sent AS (
    SELECT *, floor(date_diff('second', bought, arrived) / 86400) > floor(date_diff('second', bought, due) / 86400) AS late
    FROM typed WHERE handed <= arrived
), calendar AS (
    SELECT CAST(unnest(generate_series(min(CAST(handed AS DATE)), max(CAST(arrived AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM sent
)
SELECT day, count(*) FILTER (CAST(handed AS DATE) = day) AS handed_over, count(*) FILTER (CAST(arrived AS DATE) = day) AS delivered,
       count(*) FILTER (CAST(handed AS DATE) <= day AND CAST(arrived AS DATE) > day) AS in_transit,
       avg(date_diff('second', handed, arrived) / 3600) FILTER (CAST(handed AS DATE) = day) AS avg_transit_hours,
       count(*) FILTER (CAST(handed AS DATE) = day AND late) AS late_orders,
       avg(CAST(late AS INT) * 100) FILTER (CAST(handed AS DATE) = day) AS late_rate_pct
FROM calendar JOIN sent ON day BETWEEN CAST(handed AS DATE) AND CAST(arrived AS DATE) OR day = CAST(handed AS DATE)
GROUP BY day
UNION ALL
SELECT day, 0, 0, 0, NULL, 0, NULL FROM calendar
WHERE NOT EXISTS (SELECT 1 FROM sent WHERE day BETWEEN CAST(handed AS DATE) AND CAST(arrived AS DATE))
"""


def return_after_first_delivery(fact: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of persons who have ordered again by each day after their first delivery, late or not.

    A product-limit estimate: persons count as long as they were observed.
    ``orders`` has typed timestamps.
    """
    first = fact.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.min(F.struct("order_delivered_customer_date", "order_id", "is_late")).alias("first")
    )
    purchases = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    ).select("customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("again"))
    delivered = F.col("first.order_delivered_customer_date")
    later = (F.col("again") > delivered) & (F.col("order_id") != F.col("first.order_id"))
    persons = first.join(purchases, "customer_unique_id", "left").groupBy("customer_unique_id").agg(
        F.first("first").alias("first"), F.min(F.when(later, F.col("again"))).alias("again")
    )
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    observed = persons.crossJoin(F.broadcast(latest)).where(delivered <= F.col("latest"))
    until = F.coalesce("again", "latest")
    day = F.floor(F.timestamp_diff("MICROSECOND", delivered, until) / MICROS_PER_DAY)
    by_day = observed.groupBy(F.col("first.is_late").alias("first_late"), day.alias("day")).agg(
        F.count("*").alias("n"), F.count("again").alias("returned")
    )
    group = Window.partitionBy("first_late")
    onward = group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_day.withColumn("at_risk", F.sum("n").over(onward)).where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select("first_late", "day", "at_risk", "returned", ((1 - stayed_away) * 100).alias("returned_pct"))


RETURN_AFTER_FIRST_DELIVERY_SQL = """
WITH first AS (
    SELECT customer_unique_id, order_id, order_delivered_customer_date AS delivered, is_late FROM fact
    WHERE customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_delivered_customer_date, order_id) = 1
), purchase AS (
    SELECT customer_unique_id, order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought
    FROM shop_orders JOIN shop_customers USING (customer_id)
), person AS (
    SELECT f.is_late AS first_late, f.delivered,
           (SELECT min(bought) FROM purchase p
            WHERE p.customer_unique_id = f.customer_unique_id AND p.order_id <> f.order_id AND p.bought > f.delivered) AS again,
           (SELECT max(CAST(order_purchase_timestamp AS TIMESTAMP)) FROM shop_orders) AS latest
    FROM first f
), timed AS (
    SELECT first_late, again IS NOT NULL AS returns,
           CAST(floor(date_diff('second', delivered, coalesce(again, latest)) / 86400) AS BIGINT) AS day
    FROM person WHERE delivered <= latest
), daily AS (
    SELECT d.first_late, d.day, (SELECT count(*) FROM timed t WHERE t.first_late = d.first_late AND t.day >= d.day) AS at_risk,
           count(*) AS returned
    FROM timed d WHERE returns GROUP BY d.first_late, d.day
)
SELECT first_late, day, at_risk, returned,
       (1 - product(1 - returned / at_risk) OVER (PARTITION BY first_late ORDER BY day)) * 100 AS returned_pct
FROM daily
"""
