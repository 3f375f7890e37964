"""Regional risk index for the executive view.

Per destination state the index blends three normalised signals, each scaled
to 0..1 across the states present (min-max; 0 when all states are equal):

* late rate (weight 0.5): share of item rows delivered late;
* lateness severity (weight 0.25): mean days late over the late rows;
* complaint rate (weight 0.25): share of rows with a 1- or 2-star review.

``risk_index`` is 100 times the weighted sum; ``risk_tier`` is 'High' from
66.67, 'Medium' from 33.33, else 'Low'.  The per-state table has one row per
state, so the normalisation runs on that small table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import count_if, pct

WEIGHTS = {"late_rate_pct": 0.5, "avg_days_late": 0.25, "bad_review_rate_pct": 0.25}


def regional_risk_index(fact: DataFrame, region: str = "customer_state") -> DataFrame:
    per = (
        fact.where(F.col(region).isNotNull())
        .groupBy(region)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            count_if(F.col("is_late")).alias("late_orders"),
            F.avg(F.when(F.col("is_late"), F.col("delivery_delay"))).alias("avg_days_late"),
            count_if(F.col("review_score") <= 2).alias("_bad"),
        )
    )
    return risk_index_of(per, region)


def risk_index_of(sums: DataFrame, region: str) -> DataFrame:
    """The index from each region's total_orders, late_orders, avg_days_late and _bad (bad reviews)."""
    per = (
        sums.withColumns(
            {
                "late_rate_pct": pct("late_orders", "total_orders"),
                "bad_review_rate_pct": pct("_bad", "total_orders"),
            }
        )
        .drop("_bad")
    )
    bounds = per.agg(
        *[F.min(c).alias(f"_min_{c}") for c in WEIGHTS],
        *[F.max(c).alias(f"_max_{c}") for c in WEIGHTS],
    )
    scored = per.crossJoin(F.broadcast(bounds))
    index = F.lit(0.0)
    for c, w in WEIGHTS.items():
        span = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        norm = F.coalesce(F.try_divide(F.col(c) - F.col(f"_min_{c}"), span), F.lit(0.0))
        index = index + F.lit(w) * norm
    scored = scored.withColumn("risk_index", index * 100)
    scored = scored.withColumn(
        "risk_tier",
        F.when(F.col("risk_index") >= 200 / 3, "High").when(F.col("risk_index") >= 100 / 3, "Medium").otherwise("Low"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("risk_index"), F.asc(region))).cast("int")
    return scored.select(rank.alias("risk_rank"), region, "total_orders", "late_orders", "late_rate_pct",
                         "avg_days_late", "bad_review_rate_pct", "risk_index", "risk_tier")


REGIONAL_RISK_INDEX_SQL = """
WITH per AS (
    SELECT customer_state, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders,
           count_if(is_late) * 100.0 / count(*) AS late_rate_pct,
           avg(CASE WHEN is_late THEN delivery_delay END) AS avg_days_late,
           count_if(coalesce(review_score <= 2, false)) * 100.0 / count(*) AS bad_review_rate_pct
    FROM fact WHERE customer_state IS NOT NULL GROUP BY 1),
b AS (SELECT min(late_rate_pct) AS l0, max(late_rate_pct) AS l1, min(avg_days_late) AS d0, max(avg_days_late) AS d1,
             min(bad_review_rate_pct) AS r0, max(bad_review_rate_pct) AS r1 FROM per),
s AS (
    SELECT per.*, 100 * (0.5 * coalesce((late_rate_pct - l0) / nullif(l1 - l0, 0), 0)
                       + 0.25 * coalesce((avg_days_late - d0) / nullif(d1 - d0, 0), 0)
                       + 0.25 * coalesce((bad_review_rate_pct - r0) / nullif(r1 - r0, 0), 0)) AS risk_index
    FROM per CROSS JOIN b)
SELECT row_number() OVER (ORDER BY risk_index DESC, customer_state)::INT AS risk_rank, customer_state, total_orders,
       late_orders, late_rate_pct, avg_days_late, bad_review_rate_pct, risk_index,
       CASE WHEN risk_index >= 200.0 / 3 THEN 'High' WHEN risk_index >= 100.0 / 3 THEN 'Medium' ELSE 'Low' END
         AS risk_tier
FROM s
"""
