"""Ordered views: top-k lists, repeatable samples, rolling means and Pareto
concentration curves.

* Top-k lists sort with ``orderBy(...).limit(k)``, which Spark runs as a
  per-partition top-k followed by one merge of at most k rows per partition;
  the rank is numbered on those k rows only.
* Samples keep the n rows with the smallest salted hash of their key: the
  same rows on every run and for any partitioning, favouring no value.  A
  histogram of hash buckets narrows the rows that are sorted to about n.
* The seller Pareto curve never sorts all sellers in one task.  Sellers are
  first reduced to a histogram of late counts (one row per distinct count),
  whose running totals give each count's starting rank; sellers that share a
  count are numbered inside sub-groups split by the leading characters of
  their id, each offset by an ordered histogram of those prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import count_if, pct


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a list of sort columns, ties broken by
    the later ones), with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    ranked = top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


HASH_BUCKET_SHIFT = 44  # 2**20 buckets of the 64-bit hash
KEY_PREFIX_CHARS = 4  # leading key characters that split a tie group (16**4 for hex ids)


def hash_sample(df: DataFrame, key: list[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest salted hash of
    ``key`` (ties by key), the same for any partitioning.

    A plain ``orderBy(hash).limit(n)`` would merge n rows from every input
    partition in one task.  Instead the hash range is cut into 2**20 buckets,
    a histogram of bucket counts (at most 2**20 rows) gives the first bucket
    by which n rows are reached, and only rows up to that bucket (about n
    plus one bucket) are sorted for the final n.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    hashed = df.withColumns({"_h": h, "_bucket": F.shiftright(h, HASH_BUCKET_SHIFT)})
    hist = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.withColumn("_cum", F.sum("_n").over(upto))
        .agg(F.min(F.when(F.col("_cum") >= n, F.col("_bucket"))).alias("_cut"))
    )
    candidates = hashed.crossJoin(F.broadcast(cut)).where(
        F.col("_cut").isNull() | (F.col("_bucket") <= F.col("_cut"))
    )
    return candidates.orderBy("_h", *key).limit(n).drop("_h", "_bucket", "_cut")


def rolling_mean(df: DataFrame, order_col: str, value_col: str, rows: int = 3,
                 out_col: str = "rolling_avg_delay") -> DataFrame:
    """Unweighted mean of the last ``rows`` rows (this one included), null
    until that many rows exist.  Meant for short series such as months."""
    w = Window.orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return df.withColumn(
        out_col, F.when(F.count(value_col).over(w) == rows, F.avg(value_col).over(w))
    )


ROLLING_MONTHLY_DELAY_SQL = """
WITH m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, avg(delivery_delay) AS avg_delay_days
           FROM fact GROUP BY 1)
SELECT order_month, avg_delay_days,
       CASE WHEN count(avg_delay_days) OVER w = 3 THEN avg(avg_delay_days) OVER w END AS rolling_avg_delay
FROM m WINDOW w AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def seller_late_counts(fact: DataFrame, min_rows: int = 10) -> DataFrame:
    return (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), count_if(F.col("is_late")).alias("late_orders"))
        .where(F.col("total_orders") >= min_rows)
    )


def pareto_curve(per_key: DataFrame, key: str, value: str = "late_orders") -> DataFrame:
    """Rank rows by ``value`` descending, ties by ``key`` ascending, and add
    ``rank``, ``cumulative_late``, ``pct_of_late`` and ``pct_of_sellers``.

    Scales with the number of keys: the global order is taken from the
    histogram of values, and ties are numbered per value.
    """
    # Keys that share a value are numbered in key order.  One value may hold
    # a large share of all keys (sellers with no late rows), so the key's
    # leading characters split each value into sub-groups: an ordered prefix
    # histogram gives each sub-group's offset, and the row number runs only
    # inside a (value, prefix) sub-group.  The per-value histogram that
    # places each value in the global order is summed from the same prefix
    # histogram, so the keyed rows are aggregated once.
    keyed = per_key.withColumn("_prefix", F.substring(F.col(key).cast("string"), 1, KEY_PREFIX_CHARS))
    sub = keyed.groupBy(value, "_prefix").agg(F.count(F.lit(1)).alias("_in_prefix"))
    hist = sub.groupBy(value).agg(
        F.sum("_in_prefix").alias("_keys"), F.sum(F.col("_in_prefix") * F.col(value)).alias("_sum")
    )
    w_desc = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = hist.select(
        value,
        F.coalesce(F.sum("_keys").over(w_desc), F.lit(0)).alias("_keys_before"),
        F.coalesce(F.sum("_sum").over(w_desc), F.lit(0)).alias("_late_before"),
        F.sum("_keys").over(w_all).alias("_n"),
        F.sum("_sum").over(w_all).alias("_total"),
    )
    before_prefix = Window.partitionBy(value).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.select(
        value, "_prefix", F.coalesce(F.sum("_in_prefix").over(before_prefix), F.lit(0)).alias("_prefix_before")
    )
    within = Window.partitionBy(value, "_prefix").orderBy(key)
    ranked = (
        keyed.join(starts, value)
        .join(offsets, [value, "_prefix"])
        .withColumn("_pos", F.col("_prefix_before") + F.row_number().over(within))
    )
    return ranked.select(
        *per_key.columns,
        (F.col("_keys_before") + F.col("_pos")).cast("int").alias("rank"),
        (F.col("_late_before") + F.col("_pos") * F.col(value)).cast("bigint").alias("cumulative_late"),
        F.col("_total").alias("_total"),
        F.col("_n").alias("_n"),
    ).select(
        *per_key.columns, "rank", "cumulative_late",
        F.try_divide(F.col("cumulative_late").cast("double"), F.col("_total")).alias("_share"),
        (F.col("rank") / F.col("_n") * 100).alias("pct_of_sellers"),
    ).withColumn("pct_of_late", F.col("_share") * 100).drop("_share")


def seller_pareto_curve(fact: DataFrame, min_rows: int = 10) -> DataFrame:
    return pareto_of_sellers(seller_late_counts(fact, min_rows))


def pareto_of_sellers(counts: DataFrame) -> DataFrame:
    """The curve from each seller's total_orders and late_orders."""
    per = counts.withColumn(
        "delay_rate", F.col("late_orders") / F.col("total_orders")
    )
    curve = pareto_curve(per, "seller_id")
    return curve.select(
        "seller_id", "total_orders", "late_orders", "delay_rate", "rank", "cumulative_late",
        "pct_of_late", "pct_of_sellers",
    )


SELLER_PARETO_CURVE_SQL = """
WITH s AS (SELECT seller_id, count(*)::BIGINT AS total_orders, count_if(is_late)::BIGINT AS late_orders
           FROM fact WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10),
r AS (SELECT *, late_orders / total_orders AS delay_rate,
             row_number() OVER (ORDER BY late_orders DESC, seller_id)::INT AS rank,
             sum(late_orders) OVER (ORDER BY late_orders DESC, seller_id ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative_late,
             sum(late_orders) OVER () AS total_late, count(*) OVER () AS n
      FROM s)
SELECT seller_id, total_orders, late_orders, delay_rate, rank, cumulative_late,
       cumulative_late * 100.0 / nullif(total_late, 0) AS pct_of_late, rank * 100.0 / n AS pct_of_sellers
FROM r
"""


def seller_pareto_cutoff(curve: DataFrame, share: float = 80.0) -> DataFrame:
    """How many sellers (and what share of them) hold ``share``% of late rows."""
    out = curve.agg(
        F.count(F.lit(1)).alias("eligible_sellers"),
        F.coalesce(F.sum("late_orders"), F.lit(0)).cast("bigint").alias("total_late"),
        F.min(F.when(F.col("pct_of_late") >= share, F.col("rank"))).alias("sellers_for_80"),
    )
    out = out.withColumn(
        "sellers_for_80", F.when(F.col("total_late") > 0, F.col("sellers_for_80")).cast("int")
    )
    return out.withColumn("pct_of_sellers", pct("sellers_for_80", "eligible_sellers"))


SELLER_PARETO_CUTOFF_SQL = f"""
WITH c AS ({SELLER_PARETO_CURVE_SQL})
SELECT count(*)::BIGINT AS eligible_sellers, coalesce(sum(late_orders), 0)::BIGINT AS total_late,
       CASE WHEN sum(late_orders) > 0 THEN min(CASE WHEN pct_of_late >= 80 THEN rank END) END::INT AS sellers_for_80,
       CASE WHEN sum(late_orders) > 0 THEN min(CASE WHEN pct_of_late >= 80 THEN rank END) * 100.0 / count(*) END
         AS pct_of_sellers
FROM c
"""


def state_pareto(fact: DataFrame, share: float = 80.0) -> DataFrame:
    """How many seller states hold ``share``% of late rows, and their late rows."""
    per = fact.where(F.col("seller_state").isNotNull()).groupBy("seller_state").agg(
        count_if(F.col("is_late")).alias("late_orders")
    )
    return pareto_of_states(per, share)


def pareto_of_states(per: DataFrame, share: float = 80.0) -> DataFrame:
    """The same from each state's late_orders."""
    w = Window.orderBy(F.desc("late_orders"), F.asc("seller_state"))
    ranked = per.select(
        "seller_state", "late_orders",
        F.row_number().over(w).alias("_rank"),
        F.sum("late_orders").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    total = ranked.agg(F.count(F.lit(1)).alias("states"), F.sum("late_orders").alias("total_late"))
    joined = ranked.crossJoin(F.broadcast(total))
    cut = joined.agg(
        F.max("states").alias("states"),
        F.max("total_late").alias("total_late"),
        F.min(F.when(F.col("_cum") >= F.col("total_late") * (share / 100.0), F.col("_rank"))).alias("_k"),
    )
    cut = cut.withColumn("_k", F.when(F.col("total_late") > 0, F.col("_k")))
    in_top = joined.crossJoin(F.broadcast(cut.select(F.col("_k").alias("_cut")))).agg(
        F.sum(F.when(F.col("_rank") <= F.col("_cut"), F.col("late_orders"))).alias("late_in_top_states")
    )
    return cut.crossJoin(in_top).select(
        F.coalesce(F.col("states"), F.lit(0)).cast("bigint").alias("states"),
        F.coalesce(F.col("total_late"), F.lit(0)).cast("bigint").alias("total_late"),
        F.col("_k").cast("int").alias("states_for_80"),
        pct("_k", "states").alias("pct_of_states"),
        F.when(F.col("_k").isNotNull(), F.col("late_in_top_states")).cast("bigint").alias("late_in_top_states"),
    )


STATE_PARETO_SQL = """
WITH s AS (SELECT seller_state, count_if(is_late)::BIGINT AS late_orders FROM fact
           WHERE seller_state IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY late_orders DESC, seller_state) AS rk,
             sum(late_orders) OVER (ORDER BY late_orders DESC, seller_state ROWS UNBOUNDED PRECEDING) AS cum,
             sum(late_orders) OVER () AS total, count(*) OVER () AS n
      FROM s),
k AS (SELECT max(n) AS states, max(total) AS total_late,
             CASE WHEN max(total) > 0 THEN min(CASE WHEN cum >= total * 0.8 THEN rk END) END AS k FROM r)
SELECT coalesce(states, 0)::BIGINT AS states, coalesce(total_late, 0)::BIGINT AS total_late, k::INT AS states_for_80,
       k * 100.0 / nullif(states, 0) AS pct_of_states,
       (SELECT sum(late_orders) FROM r WHERE rk <= k)::BIGINT AS late_in_top_states
FROM k
"""
