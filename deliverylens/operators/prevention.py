"""Warnings and remedies: alerts for open orders, buffers tried on the past, and complaints."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import MICROS_PER_DAY, count_if, haversine_km, pct, quarter_label_dashed, try_parse_timestamp, whole_days

SIGNS = ["days_gone", "days_to_promise", "handed", "days_on_road", "road_to_promise", "distance", "unknown_distance"]


def _days(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", *[F.col(c) if isinstance(c, str) else c for c in (start, end)]) / F.lit(float(MICROS_PER_DAY))


def _orders(merged: DataFrame) -> DataFrame:
    """One typed row per order of the merged table, with its longest shipping distance."""
    times = {"purchased": "order_purchase_timestamp", "handed_at": "order_delivered_carrier_date",
             "delivered": "order_delivered_customer_date", "promised": "order_estimated_delivery_date"}
    return merged.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_status").alias("status"),
        *[F.min(try_parse_timestamp(c)).alias(name) for name, c in times.items()],
        F.max(haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")).alias("km"),
    )


def _signs(orders: DataFrame) -> DataFrame:
    """What is known of each order at its time ``seen``."""
    handed = F.coalesce(F.col("handed_at") <= F.col("seen"), F.lit(False))
    return orders.withColumns({
        "handed_over": handed, "handed": handed.cast("double"),
        "days_gone": _days("purchased", "seen"), "days_to_promise": _days("seen", "promised"),
        "days_on_road": F.when(handed, _days("handed_at", "seen")).otherwise(0.0),
        "road_to_promise": F.when(handed, _days("seen", "promised")).otherwise(0.0),
        "distance": F.coalesce("km", F.lit(0.0)), "unknown_distance": F.col("km").isNull().cast("double"),
    })


def delay_alerts(merged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Open orders whose promise is still ahead at ``as_of``, with their chance of being late.

    ``as_of`` is the latest purchase by default.  The model learns from orders
    delivered by then, each seen at one moment (by a hash of its id) at which it
    was still open and its promise ahead, just like the orders it scores.  An
    order that is open for long can be met on more days and weighs more.
    """
    orders = _orders(merged)
    if as_of is None:
        as_of = orders.agg(F.max("purchased")).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    late = whole_days("purchased", "delivered") - whole_days("purchased", "promised") > 0
    moment = F.pmod(F.xxhash64("order_id"), F.lit(1000)) / 1000
    open_days = _days("purchased", F.least("delivered", "promised"))
    past = orders.where((F.col("status") == "delivered") & (F.col("delivered") <= now)).withColumns(
        {"label": late.cast("double"), "weight": open_days}
    ).where("weight > 0 and label is not null").withColumn(
        "seen", F.timestamp_add("SECOND", (moment * F.col("weight") * 86400).cast("int"), F.col("purchased"))
    )
    vectors = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    examples = vectors.transform(_signs(past)).select("signs", "label", "weight")
    listed = _signs(orders.where(
        (F.col("purchased") <= now) & (F.col("promised") > now) & (F.col("delivered").isNull() | (F.col("delivered") > now))
        & ~F.col("status").isin("canceled", "unavailable") & ~((F.col("status") == "delivered") & F.col("delivered").isNull())
    ).withColumn("seen", now))
    n, n_late = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < n_late < n:
        model = LogisticRegression(featuresCol="signs", weightCol="weight", regParam=0.001).fit(examples)
        listed = model.transform(vectors.transform(listed)).withColumn("late_probability", vector_to_array("probability")[1])
    else:  # nothing to tell late orders from others by
        listed = listed.withColumn("late_probability", F.lit((n_late + 0.5) / (n + 1)))
    return listed.select(
        "order_id", "customer_id", F.col("promised").alias("promised_date"), whole_days("seen", "promised").alias("days_left"),
        "handed_over", "late_probability",
    )


def eta_buffer_backtest(fact: DataFrame, q: float = 0.9) -> DataFrame:
    """Per purchase quarter, lateness and promise error with and without route buffers.

    A route's buffer is the ``q`` quantile of its delays, rounded up and at least
    0, over deliveries made before the quarter began; without any it is 0.
    """
    quarter = lambda c: F.year(c) * 4 + F.quarter(c)
    # Counts per route, quarter and delay: few rows, whatever the number of deliveries.
    bought = fact.groupBy(
        "shipping_route", quarter("order_purchase_timestamp").alias("quarter"),
        quarter_label_dashed("order_purchase_timestamp").alias("order_quarter"), "delivery_delay",
    ).agg(F.count("*").alias("n"))
    known = fact.where("shipping_route is not null and delivery_delay is not null").groupBy(
        "shipping_route", quarter("order_delivered_customer_date").alias("delivered"), "delivery_delay"
    ).agg(F.count("*").alias("n"))
    buffers = bought.select("shipping_route", "quarter").distinct().join(known, "shipping_route").where("delivered < quarter").groupBy(
        "shipping_route", "quarter"
    ).agg(F.greatest(F.ceil(F.round(F.percentile("delivery_delay", F.lit(q), F.col("n")), 9)), F.lit(0)).alias("buffer"))
    delay, n = F.col("delivery_delay"), F.col("n")
    buffer = F.coalesce("buffer", F.lit(0))
    mean = lambda c: F.try_divide(F.sum(c * n).cast("double"), F.sum(F.when(c.isNotNull(), n)))
    share = lambda late: pct(F.sum(F.when(late, n).otherwise(0)), F.sum(n))
    return bought.join(buffers, ["shipping_route", "quarter"], "left").groupBy("order_quarter").agg(
        F.sum(n).alias("total_orders"), mean(buffer).alias("avg_buffer_days"),
        share(delay > 0).alias("late_rate_pct"), share(delay - buffer > 0).alias("buffered_late_rate_pct"),
        mean(F.abs(delay)).alias("mean_abs_error"), mean(F.abs(delay - buffer)).alias("buffered_mean_abs_error"),
    )


ETA_BUFFER_BACKTEST_SQL = """
WITH rows AS (
    SELECT *, date_trunc('quarter', order_purchase_timestamp) AS q FROM fact),
buffers AS (
    SELECT r.shipping_route, r.q, greatest(ceil(round(quantile_cont(f.delivery_delay, 0.9), 9)), 0) AS buffer
    FROM (SELECT DISTINCT shipping_route, q FROM rows) r
    JOIN fact f ON f.shipping_route = r.shipping_route AND f.order_delivered_customer_date < r.q
    GROUP BY 1, 2),
buffered AS (
    SELECT r.q, r.delivery_delay AS delay, coalesce(b.buffer, 0) AS buffer
    FROM rows r LEFT JOIN buffers b ON b.shipping_route = r.shipping_route AND b.q = r.q)
SELECT 'Q' || quarter(q) || '-' || year(q) AS order_quarter, count(*)::BIGINT AS total_orders, avg(buffer) AS avg_buffer_days,
       count_if(delay > 0) * 100.0 / count(*) AS late_rate_pct, count_if(delay - buffer > 0) * 100.0 / count(*) AS buffered_late_rate_pct,
       avg(abs(delay)) AS mean_abs_error, avg(abs(delay - buffer)) AS buffered_mean_abs_error
FROM buffered GROUP BY q
"""


def comment_terms(message: str) -> list[str]:
    """Distinct runs of letters of a message, without accents and in lower case."""
    plain = (c for c in unicodedata.normalize("NFD", message) if unicodedata.category(c)[0] != "M")
    return sorted({word.lower() for word in "".join(c if c.isalpha() else " " for c in plain).split()})


def _terms(message: str) -> Column:
    @F.pandas_udf("array<string>")
    def terms(messages: pd.Series) -> pd.Series:
        return messages.map(comment_terms)

    return terms(message)


def late_comment_terms(fact: DataFrame) -> DataFrame:
    """Words of review comments, and how much more often they occur for late orders.

    ``fact`` is the variant that keeps the comments.  Each order counts once.
    """
    late = F.col("is_late")
    orders = fact.where("review_comment_message is not null").select("order_id", "is_late", "review_comment_message").dropDuplicates(["order_id"])
    counted = orders.agg(count_if(late).alias("all_late"), count_if(~late).alias("all_on_time"))
    terms = orders.select("is_late", F.explode(_terms("review_comment_message")).alias("term")).groupBy("term").agg(
        count_if(late).alias("late_orders"), count_if(~late).alias("on_time_orders")
    )
    return terms.crossJoin(F.broadcast(counted)).select(
        "term", "late_orders", "on_time_orders", pct("late_orders", "all_late").alias("late_share_pct"),
        pct("on_time_orders", "all_on_time").alias("on_time_share_pct"),
    ).withColumn("lift", F.try_divide("late_share_pct", "on_time_share_pct"))
