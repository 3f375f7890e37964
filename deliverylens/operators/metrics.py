"""Group metrics over the cleaned fact: KPIs, trends, regional, route, city,
seller and review scorecards.

Every function takes the fact DataFrame and returns a small DataFrame.  All
are hash aggregates with a partial (map-side) phase, so a hot group such as
the largest seller state is combined before the shuffle.  "Orders" are item
rows, as in the fact's grain.  ``r2`` is rounding to 2 places, halves to even.

Each ``*_SQL`` constant states the same result in SQL over a view ``fact``;
the tests run it on an independent engine and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import (
    count_if,
    delivery_status,
    month_label,
    pct,
    quarter_label,
    round_half_even,
)

r2 = round_half_even


def _late():
    return count_if(F.col("is_late"))


# --- headline KPI -----------------------------------------------------------

def overall_late_rate(fact: DataFrame) -> DataFrame:
    """Share of item rows that arrived late, with a severity band."""
    return with_severity(fact.agg(pct(_late(), F.count(F.lit(1))).alias("late_rate_pct")))


def with_severity(rate: DataFrame) -> DataFrame:
    return rate.withColumn(
        "severity",
        F.when(F.col("late_rate_pct") < 5, "minor")
        .when(F.col("late_rate_pct") <= 10, "moderate")
        .when(F.col("late_rate_pct") > 10, "severe"),
    )


OVERALL_LATE_RATE_SQL = """
SELECT late_rate_pct,
       CASE WHEN late_rate_pct < 5 THEN 'minor' WHEN late_rate_pct <= 10 THEN 'moderate'
            WHEN late_rate_pct > 10 THEN 'severe' END AS severity
FROM (SELECT count_if(is_late) * 100.0 / nullif(count(*), 0) AS late_rate_pct FROM fact)
"""


# --- trends -------------------------------------------------------------------

def yearly_performance(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(F.year("order_purchase_timestamp").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            r2(F.avg("delivery_delay")).alias("avg_delay_days"),
        )
        .withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    )


YEARLY_PERFORMANCE_SQL = """
SELECT year(order_purchase_timestamp)::INT AS order_year, count(*)::BIGINT AS total_orders,
       count_if(is_late)::BIGINT AS late_orders,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay_days,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct
FROM fact GROUP BY 1
"""


def quarterly_performance(fact: DataFrame, min_rows: int = 100) -> DataFrame:
    """Per purchase quarter ('2017Q4'), quarters with more than ``min_rows`` rows."""
    return (
        fact.groupBy(quarter_label("order_purchase_timestamp").alias("order_quarter"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            F.avg("delivery_delay").alias("avg_delay_days"),
        )
        .where(F.col("total_orders") > min_rows)
        .withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    )


QUARTERLY_PERFORMANCE_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y') || 'Q' || quarter(order_purchase_timestamp) AS order_quarter,
       count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       avg(delivery_delay) AS avg_delay_days,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct
FROM fact GROUP BY 1 HAVING count(*) > 100
"""


def monthly_avg_delay(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        F.avg("delivery_delay").alias("avg_delay_days")
    )


MONTHLY_AVG_DELAY_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, avg(delivery_delay) AS avg_delay_days
FROM fact GROUP BY 1
"""


def holiday_month_lift(fact: DataFrame) -> DataFrame:
    """Monthly late rows and their ratio to the median month (the holiday spike)."""
    monthly = fact.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), _late().alias("late_orders")
    )
    median = monthly.agg(F.median("late_orders").alias("_median_late"))
    return (
        monthly.crossJoin(F.broadcast(median))
        .select(
            "order_month", "total_orders", "late_orders",
            pct("late_orders", "total_orders").alias("late_rate_pct"),
            F.try_divide(F.col("late_orders").cast("double"), F.col("_median_late")).alias("lift"),
        )
    )


HOLIDAY_MONTH_LIFT_SQL = """
WITH m AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*)::BIGINT AS total_orders,
           count_if(is_late)::BIGINT AS late_orders
    FROM fact GROUP BY 1)
SELECT order_month, total_orders, late_orders, late_orders * 100.0 / total_orders AS late_rate_pct,
       late_orders / nullif((SELECT median(late_orders) FROM m), 0) AS lift
FROM m
"""


# --- regional, route and city ---------------------------------------------------

def state_performance(fact: DataFrame, keep_raw_delay: bool = False) -> DataFrame:
    """Per seller state: volume, mean delay, late rate and mean distance (all r2)."""
    out = (
        fact.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.avg("delivery_delay").alias("_avg_delay"),
            _late().alias("_late"),
            F.avg("haversine_distance_km").alias("_avg_distance"),
        )
        .select(
            "seller_state", "total_orders",
            r2("_avg_delay").alias("avg_delay"),
            r2(pct("_late", "total_orders")).alias("late_rate_pct"),
            r2("_avg_distance").alias("avg_distance_km"),
            "_avg_delay",
        )
    )
    return out if keep_raw_delay else out.drop("_avg_delay")


STATE_PERFORMANCE_SQL = """
SELECT seller_state, count(*)::BIGINT AS total_orders,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct,
       round_even(avg(haversine_distance_km) * 100, 0) / 100 AS avg_distance_km
FROM fact WHERE seller_state IS NOT NULL GROUP BY 1
"""


def route_performance(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("shipping_route").isNotNull())
        .groupBy("shipping_route")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            F.avg("delivery_delay").alias("avg_delay"),
            F.avg("haversine_distance_km").alias("avg_distance_km"),
        )
        .withColumn("late_rate_pct", r2(pct("late_orders", "total_orders")))
    )


ROUTE_PERFORMANCE_SQL = """
SELECT shipping_route, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       avg(delivery_delay) AS avg_delay, avg(haversine_distance_km) AS avg_distance_km,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct
FROM fact WHERE shipping_route IS NOT NULL GROUP BY 1
"""


def city_performance(fact: DataFrame, min_rows: int = 50) -> DataFrame:
    """Per seller (city, state) as stored, cities with at least ``min_rows`` rows."""
    return (
        fact.where(F.col("seller_city").isNotNull() & F.col("seller_state").isNotNull())
        .groupBy("seller_city", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.avg("delivery_delay").alias("avg_delay"),
            _late().alias("_late"),
        )
        .where(F.col("total_orders") >= min_rows)
        .select("seller_city", "seller_state", "total_orders", "avg_delay",
                pct("_late", "total_orders").alias("late_rate_pct"))
    )


CITY_PERFORMANCE_SQL = """
SELECT seller_city, seller_state, count(*)::BIGINT AS total_orders, avg(delivery_delay) AS avg_delay,
       count_if(is_late) * 100.0 / count(*) AS late_rate_pct
FROM fact WHERE seller_city IS NOT NULL AND seller_state IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 50
"""


def late_rate_by_customer_state(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            r2(F.avg("delivery_delay")).alias("avg_delay"),
            r2(F.avg("estimated_delivery_days")).alias("avg_estimated_days"),
        )
        .select("customer_state", "total_orders", "late_orders",
                r2(pct("late_orders", "total_orders")).alias("late_rate_pct"),
                "avg_delay", "avg_estimated_days")
    )


LATE_RATE_BY_CUSTOMER_STATE_SQL = """
SELECT customer_state, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay,
       round_even(avg(estimated_delivery_days) * 100, 0) / 100 AS avg_estimated_days
FROM fact WHERE customer_state IS NOT NULL GROUP BY 1
"""


def eta_bias_by_destination(fact: DataFrame) -> DataFrame:
    """How far the promise underestimated late deliveries, per destination state."""
    both = F.col("actual_delivery_days").isNotNull() & F.col("estimated_delivery_days").isNotNull()
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            F.avg(F.when(F.col("is_late"), F.col("delivery_delay"))).alias("avg_days_late"),
            F.avg("delivery_delay").alias("avg_delay"),
            F.avg(F.when(both, F.col("actual_delivery_days") - F.col("estimated_delivery_days")))
            .alias("avg_actual_minus_estimated"),
        )
    )


ETA_BIAS_BY_DESTINATION_SQL = """
SELECT customer_state, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       avg(CASE WHEN is_late THEN delivery_delay END) AS avg_days_late,
       avg(delivery_delay) AS avg_delay,
       avg(actual_delivery_days - estimated_delivery_days) AS avg_actual_minus_estimated
FROM fact WHERE customer_state IS NOT NULL GROUP BY 1
"""


def late_rate_by_category(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            r2(F.avg("delivery_delay")).alias("avg_delay"),
        )
        .select("product_category_name", "total_orders", "late_orders",
                r2(pct("late_orders", "total_orders")).alias("late_rate_pct"), "avg_delay")
    )


LATE_RATE_BY_CATEGORY_SQL = """
SELECT product_category_name, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay
FROM fact WHERE product_category_name IS NOT NULL GROUP BY 1
"""


def weight_band(weight_g: str = "product_weight_g"):
    w = F.col(weight_g)
    return (
        F.when(w.isNull(), "unknown")
        .when(w < 1000, "under 1 kg")
        .when(w < 5000, "1-5 kg")
        .when(w < 10000, "5-10 kg")
        .otherwise("10 kg and over")
    )


def late_rate_by_weight_band(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(weight_band().alias("weight_band"))
        .agg(F.count(F.lit(1)).alias("total_orders"), _late().alias("late_orders"))
        .withColumn("late_rate_pct", pct("late_orders", "total_orders"))
    )


LATE_RATE_BY_WEIGHT_BAND_SQL = """
SELECT CASE WHEN product_weight_g IS NULL THEN 'unknown' WHEN product_weight_g < 1000 THEN 'under 1 kg'
            WHEN product_weight_g < 5000 THEN '1-5 kg' WHEN product_weight_g < 10000 THEN '5-10 kg'
            ELSE '10 kg and over' END AS weight_band,
       count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       count_if(is_late) * 100.0 / count(*) AS late_rate_pct
FROM fact GROUP BY 1
"""


def heavy_item_late_risk(fact: DataFrame, heavy_g: float = 10000.0) -> DataFrame:
    """Relative risk of a late delivery for items of at least ``heavy_g`` grams."""
    w = F.col("product_weight_g")
    heavy = w >= heavy_g
    known = w.isNotNull()
    agg = fact.agg(
        count_if(known & heavy).alias("heavy_rows"),
        count_if(known & heavy & F.col("is_late")).alias("heavy_late"),
        count_if(known & ~heavy).alias("other_rows"),
        count_if(known & ~heavy & F.col("is_late")).alias("other_late"),
    )
    agg = agg.withColumns(
        {
            "heavy_late_rate_pct": pct("heavy_late", "heavy_rows"),
            "other_late_rate_pct": pct("other_late", "other_rows"),
        }
    )
    agg = agg.withColumn(
        "relative_risk", F.try_divide(F.col("heavy_late_rate_pct"), F.col("other_late_rate_pct"))
    )
    return agg.withColumn("extra_risk_pct", (F.col("relative_risk") - 1) * 100)


HEAVY_ITEM_LATE_RISK_SQL = """
WITH c AS (
    SELECT count_if(coalesce(product_weight_g >= 10000, false))::BIGINT AS heavy_rows,
           count_if(coalesce(product_weight_g >= 10000 AND is_late, false))::BIGINT AS heavy_late,
           count_if(coalesce(product_weight_g < 10000, false))::BIGINT AS other_rows,
           count_if(coalesce(product_weight_g < 10000 AND is_late, false))::BIGINT AS other_late
    FROM fact),
r AS (
    SELECT *, heavy_late * 100.0 / nullif(heavy_rows, 0) AS heavy_late_rate_pct,
           other_late * 100.0 / nullif(other_rows, 0) AS other_late_rate_pct FROM c)
SELECT *, heavy_late_rate_pct / nullif(other_late_rate_pct, 0) AS relative_risk,
       (heavy_late_rate_pct / nullif(other_late_rate_pct, 0) - 1) * 100 AS extra_risk_pct
FROM r
"""


# --- sellers ----------------------------------------------------------------------

def seller_scorecard(fact: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per seller with at least ``min_rows`` rows: volume, late rows, mean delay,
    mean review and delay rate (r2).  State and city are the seller's value."""
    return (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.max("seller_state").alias("seller_state"),
            F.max("seller_city").alias("seller_city"),
            F.count(F.lit(1)).alias("total_orders"),
            _late().alias("late_orders"),
            r2(F.avg("delivery_delay")).alias("avg_delay"),
            r2(F.avg("review_score")).alias("avg_review_score"),
        )
        .where(F.col("total_orders") >= min_rows)
        .withColumn("delay_rate_pct", r2(pct("late_orders", "total_orders")))
    )


SELLER_SCORECARD_SQL = """
SELECT seller_id, max(seller_state) AS seller_state, max(seller_city) AS seller_city,
       count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay,
       round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
       round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS delay_rate_pct
FROM fact WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
"""


def seller_risk_counts(scorecard: DataFrame, threshold: float = 13.0) -> DataFrame:
    return scorecard.agg(
        F.count(F.lit(1)).alias("sellers"),
        count_if(F.col("delay_rate_pct") > threshold).alias("high_risk_sellers"),
    )


SELLER_RISK_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS sellers, count_if(coalesce(delay_rate_pct > 13, false))::BIGINT AS high_risk_sellers
FROM ({SELLER_SCORECARD_SQL})
"""


def dispatch_hours():
    secs = F.timestamp_diff("SECOND", F.col("order_approved_at"), F.col("order_delivered_carrier_date"))
    return secs / F.lit(3600.0)


def dispatch_latency(fact: DataFrame, sla_hours: float = 48.0) -> DataFrame:
    """Carrier handover minus approval, and how many late rows waited over the SLA."""
    measured = fact.where(
        F.col("order_approved_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull()
    ).withColumn("dispatch_hours", dispatch_hours())
    return measured.agg(
        F.count(F.lit(1)).alias("rows_measured"),
        F.avg("dispatch_hours").alias("avg_dispatch_hours"),
        _late().alias("late_rows"),
        count_if(F.col("is_late") & (F.col("dispatch_hours") > sla_hours)).alias("late_over_48h"),
    ).withColumn("share_late_over_48h_pct", pct("late_over_48h", "late_rows"))


DISPATCH_LATENCY_SQL = """
WITH m AS (
    SELECT is_late, date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0 AS h
    FROM fact WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT count(*)::BIGINT AS rows_measured, avg(h) AS avg_dispatch_hours,
       count_if(is_late)::BIGINT AS late_rows, count_if(is_late AND h > 48)::BIGINT AS late_over_48h,
       count_if(is_late AND h > 48) * 100.0 / nullif(count_if(is_late), 0) AS share_late_over_48h_pct
FROM m
"""


def seller_dispatch_scorecard(fact: DataFrame, sla_hours: float = 48.0) -> DataFrame:
    h = dispatch_hours()
    return (
        fact.where(F.col("seller_id").isNotNull())
        .withColumn("_h", h)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count("_h").alias("rows_measured"),
            F.avg("_h").alias("avg_dispatch_hours"),
            count_if(F.col("_h") > sla_hours).alias("breach_rows"),
            _late().alias("late_orders"),
        )
        .select("seller_id", "total_orders", "rows_measured", "avg_dispatch_hours", "breach_rows",
                pct("breach_rows", "rows_measured").alias("breach_rate_pct"), "late_orders")
    )


SELLER_DISPATCH_SCORECARD_SQL = """
WITH m AS (
    SELECT seller_id, is_late,
           date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0 AS h
    FROM fact WHERE seller_id IS NOT NULL)
SELECT seller_id, count(*)::BIGINT AS total_orders, count(h)::BIGINT AS rows_measured,
       avg(h) AS avg_dispatch_hours, count_if(coalesce(h > 48, false))::BIGINT AS breach_rows,
       count_if(coalesce(h > 48, false)) * 100.0 / nullif(count(h), 0) AS breach_rate_pct,
       count_if(is_late)::BIGINT AS late_orders
FROM m GROUP BY 1
"""


def seller_state_counts(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("seller_state").isNotNull()).groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("rows")
    )


SELLER_STATE_COUNTS_SQL = """
SELECT seller_state, count(*)::BIGINT AS rows FROM fact WHERE seller_state IS NOT NULL GROUP BY 1
"""


# --- reviews ---------------------------------------------------------------------

def bad_review_by_year(fact: DataFrame, max_score: int = 2) -> DataFrame:
    return (
        fact.groupBy(F.year("order_purchase_timestamp").alias("order_year"))
        .agg(
            F.count("review_score").alias("total_reviews"),
            count_if(F.col("review_score") <= max_score).alias("bad_reviews"),
        )
        .withColumn("bad_review_rate_pct", r2(pct("bad_reviews", "total_reviews")))
    )


BAD_REVIEW_BY_YEAR_SQL = """
SELECT year(order_purchase_timestamp)::INT AS order_year, count(review_score)::BIGINT AS total_reviews,
       count_if(coalesce(review_score <= 2, false))::BIGINT AS bad_reviews,
       round_even(count_if(coalesce(review_score <= 2, false)) * 100.0 / nullif(count(review_score), 0) * 100, 0) / 100
         AS bad_review_rate_pct
FROM fact GROUP BY 1
"""


def review_by_lateness(fact: DataFrame) -> DataFrame:
    return fact.groupBy(delivery_status("is_late").alias("delivery_status")).agg(
        F.avg("review_score").alias("avg_review_score"),
        F.median("review_score").alias("median_review_score"),
        F.count("review_score").alias("review_count"),
    )


REVIEW_BY_LATENESS_SQL = """
SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
       avg(review_score) AS avg_review_score, median(review_score)::DOUBLE AS median_review_score,
       count(review_score)::BIGINT AS review_count
FROM fact GROUP BY 1
"""


def review_box_stats(fact: DataFrame) -> DataFrame:
    """Box-plot figures of review scores, late versus on time.

    The fact is read once and reduced to a histogram (status, score, rows);
    quartiles (weighted by the rows), whiskers and outlier counts are window
    and group operations over that histogram, which has one row per distinct
    score and status.
    """
    hist = (
        fact.where(F.col("review_score").isNotNull())
        .groupBy(delivery_status("is_late").alias("delivery_status"), F.col("review_score").alias("score"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_status = Window.partitionBy("delivery_status")
    quartiles = F.percentile(F.col("score"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    h = hist.withColumns({"_q": quartiles.over(per_status), "score_count": F.sum("n").over(per_status)})
    h = h.withColumns({"q1": F.col("_q")[0], "median": F.col("_q")[1], "q3": F.col("_q")[2]})
    iqr = F.col("q3") - F.col("q1")
    h = h.withColumns(
        {
            "lower_whisker": F.min(F.when(F.col("score") >= F.col("q1") - 1.5 * iqr, F.col("score")))
            .over(per_status).cast("double"),
            "upper_whisker": F.max(F.when(F.col("score") <= F.col("q3") + 1.5 * iqr, F.col("score")))
            .over(per_status).cast("double"),
        }
    )
    outside = (F.col("score") < F.col("lower_whisker")) | (F.col("score") > F.col("upper_whisker"))
    return h.groupBy(
        "delivery_status", "q1", "median", "q3", "lower_whisker", "upper_whisker", "score_count"
    ).agg(F.sum(F.when(outside, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("outliers")).select(
        "delivery_status", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers",
        F.col("score_count").cast("bigint").alias("score_count"),
    )


REVIEW_BOX_STATS_SQL = """
WITH s AS (
    SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status, review_score AS x
    FROM fact WHERE review_score IS NOT NULL),
q AS (
    SELECT delivery_status, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, count(*)::BIGINT AS score_count
    FROM s GROUP BY 1),
w AS (
    SELECT q.delivery_status, q.q1, q.median, q.q3, q.score_count,
           min(CASE WHEN x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN x END)::DOUBLE AS lower_whisker,
           max(CASE WHEN x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN x END)::DOUBLE AS upper_whisker
    FROM s JOIN q USING (delivery_status) GROUP BY ALL)
SELECT w.delivery_status, q1, median, q3, lower_whisker, upper_whisker,
       count_if(coalesce(x < lower_whisker OR x > upper_whisker, false))::BIGINT AS outliers, score_count
FROM w JOIN s USING (delivery_status) GROUP BY ALL
"""


def one_star_by_state(fact: DataFrame) -> DataFrame:
    """One-star rows per seller state over all the state's rows."""
    return (
        fact.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(
            count_if(F.col("review_score") == 1).alias("one_star_reviews"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .where(F.col("one_star_reviews") > 0)
        .withColumn("one_star_rate_pct", r2(pct("one_star_reviews", "total_orders")))
    )


ONE_STAR_BY_STATE_SQL = """
SELECT seller_state, count_if(coalesce(review_score = 1, false))::BIGINT AS one_star_reviews, count(*)::BIGINT AS total_orders,
       round_even(count_if(coalesce(review_score = 1, false)) * 100.0 / count(*) * 100, 0) / 100 AS one_star_rate_pct
FROM fact WHERE seller_state IS NOT NULL GROUP BY 1 HAVING count_if(coalesce(review_score = 1, false)) > 0
"""


def satisfaction_gap(fact: DataFrame) -> DataFrame:
    s = F.col("review_score")
    late = F.col("is_late")
    out = fact.agg(
        F.count(F.when(~late, s)).alias("on_time_reviews"),
        F.count(F.when(late, s)).alias("late_reviews"),
        F.avg(F.when(~late, s)).alias("on_time_avg"),
        F.avg(F.when(late, s)).alias("late_avg"),
    )
    return with_gap(out)


def with_gap(averages: DataFrame) -> DataFrame:
    """Add the difference of ``on_time_avg`` and ``late_avg``, in points and as a share of the former."""
    out = averages.withColumn("gap", F.col("on_time_avg") - F.col("late_avg"))
    return out.withColumn("gap_pct", F.try_divide(F.col("gap"), F.col("on_time_avg")) * 100)


SATISFACTION_GAP_SQL = """
WITH a AS (
    SELECT count(CASE WHEN NOT is_late THEN review_score END)::BIGINT AS on_time_reviews,
           count(CASE WHEN is_late THEN review_score END)::BIGINT AS late_reviews,
           avg(CASE WHEN NOT is_late THEN review_score END) AS on_time_avg,
           avg(CASE WHEN is_late THEN review_score END) AS late_avg
    FROM fact)
SELECT *, on_time_avg - late_avg AS gap, (on_time_avg - late_avg) / nullif(on_time_avg, 0) * 100 AS gap_pct
FROM a
"""


def bad_review_impact(fact: DataFrame, max_score: int = 2) -> DataFrame:
    """How late rows concentrate bad reviews, per cohort, with the rate
    difference and ratio between the cohorts repeated on each row."""
    per = fact.groupBy(delivery_status("is_late").alias("cohort")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("review_score") <= max_score).alias("bad_reviews"),
    )
    return impact_of_cohorts(per)


def impact_of_cohorts(per: DataFrame) -> DataFrame:
    """Shares and rates of the cohorts 'Late' and 'On Time' from their orders and bad_reviews."""
    totals = per.agg(
        F.sum("orders").alias("_all_orders"),
        F.sum("bad_reviews").alias("_all_bad"),
        F.max(F.when(F.col("cohort") == "Late", pct("bad_reviews", "orders"))).alias("_late_rate"),
        F.max(F.when(F.col("cohort") == "On Time", pct("bad_reviews", "orders"))).alias("_on_time_rate"),
    )
    return per.crossJoin(F.broadcast(totals)).select(
        "cohort", "orders",
        pct("orders", "_all_orders").alias("pct_of_orders"),
        "bad_reviews",
        pct("bad_reviews", "orders").alias("bad_review_rate_pct"),
        pct("bad_reviews", "_all_bad").alias("pct_of_bad_reviews"),
        (F.col("_late_rate") - F.col("_on_time_rate")).alias("rate_difference"),
        F.try_divide(F.col("_late_rate"), F.col("_on_time_rate")).alias("rate_ratio"),
    )


BAD_REVIEW_IMPACT_SQL = """
WITH per AS (
    SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS cohort, count(*)::BIGINT AS orders,
           count_if(coalesce(review_score <= 2, false))::BIGINT AS bad_reviews
    FROM fact GROUP BY 1),
t AS (
    SELECT sum(orders) AS all_orders, sum(bad_reviews) AS all_bad,
           max(CASE WHEN cohort = 'Late' THEN bad_reviews * 100.0 / orders END) AS late_rate,
           max(CASE WHEN cohort = 'On Time' THEN bad_reviews * 100.0 / orders END) AS on_time_rate
    FROM per)
SELECT cohort, orders, orders * 100.0 / all_orders AS pct_of_orders, bad_reviews,
       bad_reviews * 100.0 / orders AS bad_review_rate_pct,
       bad_reviews * 100.0 / nullif(all_bad, 0) AS pct_of_bad_reviews,
       late_rate - on_time_rate AS rate_difference, late_rate / nullif(on_time_rate, 0) AS rate_ratio
FROM per CROSS JOIN t
"""


def contingency_table(fact: DataFrame, bad_score: int = 1) -> DataFrame:
    """Rows per (one-star review, late) pair; all four pairs, zero included."""
    counts = fact.groupBy(
        F.coalesce(F.col("review_score") == bad_score, F.lit(False)).alias("is_bad_review"),
        F.col("is_late"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    spark = fact.sparkSession
    grid = spark.createDataFrame(
        [(b, late) for b in (False, True) for late in (False, True)],
        "is_bad_review boolean, is_late boolean",
    )
    return grid.join(counts, ["is_bad_review", "is_late"], "left").select(
        "is_bad_review", "is_late", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


CONTINGENCY_TABLE_SQL = """
WITH grid AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) g(is_bad_review, is_late)),
c AS (SELECT coalesce(review_score = 1, false) AS is_bad_review, is_late, count(*) AS n FROM fact GROUP BY 1, 2)
SELECT grid.is_bad_review, grid.is_late, coalesce(c.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN c ON grid.is_bad_review = c.is_bad_review AND grid.is_late = c.is_late
"""


# --- customers -------------------------------------------------------------------

def _orders_counted(distinct_orders: bool):
    """Rows per customer: item rows (the fact's grain) or distinct orders."""
    return F.count_distinct("order_id") if distinct_orders else F.count(F.lit(1))


def customer_frequency(fact: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """One-time versus repeat customer ids, counting item rows per id (or
    distinct orders with ``distinct_orders``)."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _orders_counted(distinct_orders).alias("n")
    )
    out = per.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        count_if(F.col("n") == 1).alias("one_time_customers"),
        count_if(F.col("n") > 1).alias("repeat_customers"),
    )
    return out.withColumns(
        {
            "one_time_pct": pct("one_time_customers", "unique_customers"),
            "repeat_pct": pct("repeat_customers", "unique_customers"),
        }
    )


CUSTOMER_FREQUENCY_SQL = """
WITH p AS (SELECT customer_id, count(*) AS n FROM fact WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS unique_customers, count_if(coalesce(n = 1, false))::BIGINT AS one_time_customers,
       count_if(coalesce(n > 1, false))::BIGINT AS repeat_customers,
       count_if(coalesce(n = 1, false)) * 100.0 / nullif(count(*), 0) AS one_time_pct,
       count_if(coalesce(n > 1, false)) * 100.0 / nullif(count(*), 0) AS repeat_pct
FROM p
"""


def retention_by_lateness(fact: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Per customer id: any late row, and its rows (or distinct orders); then
    per late-experience cohort the customers, repeat customers, mean orders."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.bool_or("is_late").alias("had_late_experience"),
        _orders_counted(distinct_orders).alias("total_orders"),
    )
    return per.groupBy("had_late_experience").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("total_orders") > 1).alias("repeat_customers"),
        F.avg("total_orders").alias("avg_orders"),
    )


RETENTION_BY_LATENESS_SQL = """
WITH p AS (SELECT customer_id, bool_or(is_late) AS had_late_experience, count(*) AS total_orders
           FROM fact WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT had_late_experience, count(*)::BIGINT AS customers, count_if(coalesce(total_orders > 1, false))::BIGINT AS repeat_customers,
       avg(total_orders) AS avg_orders
FROM p GROUP BY 1
"""


def ltv_at_risk(retention: DataFrame, order_value: float = 50.0) -> DataFrame:
    """Lifetime value at risk: order gap between never-late and ever-late customers."""
    one = retention.agg(
        F.max(F.when(F.col("had_late_experience"), F.col("customers"))).alias("late_customers"),
        F.max(F.when(~F.col("had_late_experience"), F.col("avg_orders"))).alias("avg_orders_never_late"),
        F.max(F.when(F.col("had_late_experience"), F.col("avg_orders"))).alias("avg_orders_ever_late"),
    )
    one = one.withColumn("gap", F.col("avg_orders_never_late") - F.col("avg_orders_ever_late"))
    return one.select(
        "late_customers", "avg_orders_never_late", "avg_orders_ever_late", "gap",
        (F.col("gap") * order_value).alias("loss_per_customer"),
        (F.col("late_customers") * F.col("gap") * order_value).alias("total_at_risk"),
        ((1 - F.try_divide(F.col("avg_orders_ever_late"), F.col("avg_orders_never_late"))) * 100)
        .alias("repeat_drop_pct"),
    )


LTV_AT_RISK_SQL = f"""
WITH r AS ({RETENTION_BY_LATENESS_SQL}),
o AS (
    SELECT max(CASE WHEN had_late_experience THEN customers END)::BIGINT AS late_customers,
           max(CASE WHEN NOT had_late_experience THEN avg_orders END) AS avg_orders_never_late,
           max(CASE WHEN had_late_experience THEN avg_orders END) AS avg_orders_ever_late
    FROM r)
SELECT late_customers, avg_orders_never_late, avg_orders_ever_late,
       avg_orders_never_late - avg_orders_ever_late AS gap,
       (avg_orders_never_late - avg_orders_ever_late) * 50 AS loss_per_customer,
       late_customers * (avg_orders_never_late - avg_orders_ever_late) * 50 AS total_at_risk,
       (1 - avg_orders_ever_late / nullif(avg_orders_never_late, 0)) * 100 AS repeat_drop_pct
FROM o
"""


def repeat_buyers(fact: DataFrame) -> DataFrame:
    """Repeat purchasing per real person (distinct orders), by late experience."""
    per = fact.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.bool_or("is_late").alias("had_late"),
    )
    out = per.groupBy("had_late").agg(
        F.count(F.lit(1)).alias("persons"),
        count_if(F.col("orders") > 1).alias("repeat_persons"),
        F.avg("orders").alias("avg_orders"),
    )
    return out.select("had_late", "persons", "repeat_persons",
                      pct("repeat_persons", "persons").alias("repeat_pct"), "avg_orders")


REPEAT_BUYERS_SQL = """
WITH p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders, bool_or(is_late) AS had_late
           FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT had_late, count(*)::BIGINT AS persons, count_if(coalesce(orders > 1, false))::BIGINT AS repeat_persons,
       count_if(coalesce(orders > 1, false)) * 100.0 / count(*) AS repeat_pct, avg(orders) AS avg_orders
FROM p GROUP BY 1
"""


# --- delay distribution ---------------------------------------------------------------

def eta_accuracy(fact: DataFrame) -> DataFrame:
    """Mean, sample deviation and percentiles of the delivery delay (days)."""
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    d = F.col("delivery_delay")
    agg = fact.agg(
        F.count(d).alias("n"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("stddev_delay"),
        F.percentile(d, F.array(*[F.lit(q) for q in qs])).alias("_q"),
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("n", "mean_delay", "stddev_delay", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


ETA_ACCURACY_SQL = """
SELECT count(delivery_delay)::BIGINT AS n, avg(delivery_delay) AS mean_delay,
       stddev_samp(delivery_delay) AS stddev_delay,
       quantile_cont(delivery_delay, 0.10) AS p10, quantile_cont(delivery_delay, 0.25) AS p25,
       quantile_cont(delivery_delay, 0.50) AS p50, quantile_cont(delivery_delay, 0.75) AS p75,
       quantile_cont(delivery_delay, 0.90) AS p90
FROM fact
"""


def route_eta_buffer(fact: DataFrame, q: float = 0.9) -> DataFrame:
    """Extra whole days per route so that ``q`` of past deliveries would have
    been on time (the route's ``q`` quantile of delay, rounded up, at least 0)."""
    return (
        fact.where(F.col("shipping_route").isNotNull())
        .groupBy("shipping_route")
        .agg(
            F.count("delivery_delay").alias("rows"),
            pct(_late(), F.count(F.lit(1))).alias("late_rate_pct"),
            F.percentile(F.col("delivery_delay"), F.lit(q)).alias("p90_delay"),
        )
        .where(F.col("rows") > 0)
        .withColumn("buffer_days", F.greatest(F.ceil(F.round("p90_delay", 9)), F.lit(0)).cast("bigint"))
    )


ROUTE_ETA_BUFFER_SQL = """
SELECT shipping_route, count(delivery_delay)::BIGINT AS rows, count_if(is_late) * 100.0 / count(*) AS late_rate_pct,
       quantile_cont(delivery_delay, 0.9) AS p90_delay,
       greatest(ceil(round(quantile_cont(delivery_delay, 0.9), 9)), 0)::BIGINT AS buffer_days
FROM fact WHERE shipping_route IS NOT NULL GROUP BY 1 HAVING count(delivery_delay) > 0
"""


# --- profile ----------------------------------------------------------------------------

def dataset_profile(merged: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the cleaning, year range, distance coverage and routes."""
    m = merged.agg(
        F.count(F.lit(1)).alias("merged_rows"),
        count_if(~F.coalesce(F.col("order_status") == "delivered", F.lit(False))).alias("not_delivered_rows"),
    )
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min(F.year("order_purchase_timestamp")).alias("first_year"),
        F.max(F.year("order_purchase_timestamp")).alias("last_year"),
        F.count("haversine_distance_km").alias("rows_with_distance"),
        F.count_distinct("shipping_route").alias("distinct_routes"),
    )
    return m.crossJoin(f).select(
        "merged_rows", "not_delivered_rows", "fact_rows",
        (F.col("merged_rows") - F.col("fact_rows")).alias("rows_removed"),
        F.lit(len(fact.columns)).alias("fact_columns"),
        "first_year", "last_year", "rows_with_distance", "distinct_routes",
    )


DATASET_PROFILE_SQL = """
WITH m AS (SELECT count(*)::BIGINT AS merged_rows,
                  count_if(order_status IS DISTINCT FROM 'delivered')::BIGINT AS not_delivered_rows FROM merged),
f AS (SELECT count(*)::BIGINT AS fact_rows, min(year(order_purchase_timestamp))::INT AS first_year,
             max(year(order_purchase_timestamp))::INT AS last_year,
             count(haversine_distance_km)::BIGINT AS rows_with_distance,
             count(DISTINCT shipping_route)::BIGINT AS distinct_routes FROM fact)
SELECT merged_rows, not_delivered_rows, fact_rows, merged_rows - fact_rows AS rows_removed, 43 AS fact_columns,
       first_year, last_year, rows_with_distance, distinct_routes
FROM m CROSS JOIN f
"""


# --- further findings ---------------------------------------------------------------

def route_hotspots(fact: DataFrame, min_rows: int = 50, hot_pct: float = 25.0) -> DataFrame:
    """Routes with at least ``min_rows`` item rows, their late rate, and
    whether it exceeds ``hot_pct`` (the regional hotspots of the findings)."""
    return (
        fact.where(F.col("shipping_route").isNotNull())
        .groupBy("shipping_route", "seller_state", "customer_state")
        .agg(F.count(F.lit(1)).alias("total_orders"), _late().alias("late_orders"))
        .where(F.col("total_orders") >= min_rows)
        .withColumn("late_rate_pct", pct("late_orders", "total_orders"))
        .withColumn("is_hotspot", F.col("late_rate_pct") > hot_pct)
    )


ROUTE_HOTSPOTS_SQL = """
SELECT shipping_route, seller_state, customer_state, count(*)::BIGINT AS total_orders,
       count_if(is_late)::BIGINT AS late_orders, count_if(is_late) * 100.0 / count(*) AS late_rate_pct,
       count_if(is_late) * 100.0 / count(*) > 25 AS is_hotspot
FROM fact WHERE shipping_route IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 50
"""


def dispatch_breach_by_state(fact: DataFrame, sla_hours: float = 48.0) -> DataFrame:
    """Per seller state: late rows with a measured handover, how many of them
    were handed over after ``sla_hours``, and that share."""
    h = dispatch_hours()
    return (
        fact.where(F.col("seller_state").isNotNull() & F.col("is_late"))
        .withColumn("_h", h)
        .where(F.col("_h").isNotNull())
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            count_if(F.col("_h") > sla_hours).alias("late_over_48h"),
            F.avg("_h").alias("avg_dispatch_hours_late"),
        )
        .withColumn("share_late_over_48h_pct", pct("late_over_48h", "late_rows"))
    )


DISPATCH_BREACH_BY_STATE_SQL = """
WITH m AS (
    SELECT seller_state, date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0 AS h
    FROM fact WHERE seller_state IS NOT NULL AND is_late
      AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT seller_state, count(*)::BIGINT AS late_rows, count_if(h > 48)::BIGINT AS late_over_48h,
       avg(h) AS avg_dispatch_hours_late, count_if(h > 48) * 100.0 / count(*) AS share_late_over_48h_pct
FROM m GROUP BY 1
"""


def late_rate_by_weekday(fact: DataFrame) -> DataFrame:
    """Late rate per weekday of purchase (1 = Sunday ... 7 = Saturday)."""
    return (
        fact.groupBy(
            F.dayofweek("order_purchase_timestamp").alias("purchase_weekday"),
            F.date_format("order_purchase_timestamp", "EEEE").alias("weekday_name"),
        )
        .agg(F.count(F.lit(1)).alias("total_orders"), _late().alias("late_orders"),
             F.avg("delivery_delay").alias("avg_delay"))
        .withColumn("late_rate_pct", pct("late_orders", "total_orders"))
    )


LATE_RATE_BY_WEEKDAY_SQL = """
SELECT (dayofweek(order_purchase_timestamp) + 1)::INT AS purchase_weekday,
       dayname(order_purchase_timestamp) AS weekday_name,
       count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
       avg(delivery_delay) AS avg_delay, count_if(is_late) * 100.0 / count(*) AS late_rate_pct
FROM fact GROUP BY 1, 2
"""
