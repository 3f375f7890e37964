"""Cleaning steps of the fact pipelines: typing, filtering, imputation,
deduplication and outlier trimming.

Medians and quantiles are exact (Spark's ``percentile`` keeps one counter per
distinct value, which stays small for day counts, product sizes and zip
centroids).  Scalars such as a global median are computed as a one-row
aggregate and attached with a broadcast cross join of that single row, so
they never pass through the Python driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import (
    late_flag,
    parse_timestamp_strict,
    try_parse_timestamp,
    whole_days,
)

PRODUCT_SIZE_COLUMNS = [
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]
COMMENT_COLUMNS = ["review_comment_title", "review_comment_message"]
FACT_KEY = ["order_id", "order_item_id"]
#: Column of the written merged layer that marks each item's row with the latest review.
LATEST_REVIEW = "_latest_review"


def parse_timestamps(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Turn timestamp texts into timestamp_ntz.

    Strict: a non-null text that is not a real 'YYYY-MM-DD HH:MM:SS' time
    fails the job, naming the column.  Lenient: such texts become null.
    """
    present = [c for c in cols if c in df.columns]
    exprs = {
        c: parse_timestamp_strict(c) if strict else try_parse_timestamp(c) for c in present
    }
    return df.withColumns(exprs)


class UnparseableTimestamp(ValueError):
    """A non-null timestamp text that is not a real 'YYYY-MM-DD HH:MM:SS' time."""


def assert_timestamps_parse(df: DataFrame, cols: list[str]) -> None:
    """Fail when any row of ``df`` holds an unparseable timestamp text.

    Runs one aggregate over the timestamp columns of all rows (before any
    filter, which Spark would otherwise push below the parse) and brings one
    offending value per column to the driver.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return
    first_bad = df.agg(
        *[F.min(F.when(F.col(c).isNotNull() & try_parse_timestamp(c).isNull(), F.col(c))).alias(c) for c in present]
    ).first()
    for c in present:
        if first_bad[c] is not None:
            raise UnparseableTimestamp(f"unparseable timestamp in column {c}: {first_bad[c]!r}")


def filter_delivered(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_status") == "delivered")


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.dropna(how="any", subset=cols)


def drop_review_text(df: DataFrame) -> DataFrame:
    return df.drop(*COMMENT_COLUMNS)


def impute_global_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` by each column's exact median over ``df``."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    medians = df.agg(*[F.median(c).alias(f"_median_{c}") for c in present])
    filled = df.crossJoin(F.broadcast(medians))
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in present}
    ).drop(*[f"_median_{c}" for c in present])


def group_medians(df: DataFrame, group_col: str, cols: list[str]) -> DataFrame:
    """Exact median of each of ``cols`` per non-null ``group_col``."""
    return (
        df.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(*[F.median(c).alias(f"_median_{c}") for c in cols])
    )


def impute_group_median(df: DataFrame, group_col: str, cols: list[str],
                        stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Replace nulls in ``cols`` by the exact median of the same ``group_col``.

    A null group, or a group with no value in a column, leaves the null.
    Joined back on the key (not a window), so a null key matches nothing.
    The medians table has one row per group value; when ``stage`` writes it,
    its size is known and the wide rows need no shuffle for the join.
    """
    medians = stage(group_medians(df, group_col, cols).withColumnRenamed(group_col, "_group"), f"medians_{group_col}")
    joined = df.join(medians, df[group_col] == medians["_group"], "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols}
    ).drop("_group", *[f"_median_{c}" for c in cols])


def impute_state_coordinates(df: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Fill missing buyer and seller coordinates with their state's median."""
    out = impute_group_median(df, "customer_state", ["customer_lat", "customer_lng"], stage)
    return impute_group_median(out, "seller_state", ["seller_lat", "seller_lng"], stage)


def add_lead_times(df: DataFrame) -> DataFrame:
    """Whole days to delivery and to the promise, their difference and the late flag."""
    return df.withColumns(
        {
            "actual_delivery_days": whole_days(
                "order_purchase_timestamp", "order_delivered_customer_date"
            ),
            "estimated_delivery_days": whole_days(
                "order_purchase_timestamp", "order_estimated_delivery_date"
            ),
        }
    ).withColumn(
        "delivery_delay", F.col("actual_delivery_days") - F.col("estimated_delivery_days")
    ).withColumn("is_late", late_flag("delivery_delay"))


def _latest_first(date_col: str) -> list[Column]:
    # Two rows of one review id and date can still differ (a repeated review
    # with its score missing): the scored, later-answered one wins, so the
    # pick never depends on row order.
    return [
        F.col(date_col).desc_nulls_first(),
        F.col("review_id").desc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_answer_timestamp").desc_nulls_last(),
    ]


def mark_latest_review(merged: DataFrame) -> DataFrame:
    """Add ``LATEST_REVIEW``: whether ``dedupe_latest_review`` keeps the row among those of its order status.

    Straight after the joins on ``order_id`` the rows of an item are already
    together, so marking them there saves every later reader the shuffle.
    Timestamp texts of the declared shape sort like the times they name.
    """
    w = Window.partitionBy(*FACT_KEY, "order_status").orderBy(*_latest_first("review_creation_date"))
    return merged.withColumn(LATEST_REVIEW, F.row_number().over(w) == 1)


def dedupe_latest_review(df: DataFrame, date_col: str = "review_creation_date") -> DataFrame:
    """One row per (order_id, order_item_id): the row with the latest review
    date, a null date counting as latest, ties to the largest review_id.

    Rows of one order status that ``mark_latest_review`` has marked are only
    filtered.  Otherwise a window partitioned by the item key picks them, so a
    group holds only one item's reviews, and Spark plans the ``rank = 1``
    filter as a per-group limit.
    """
    if LATEST_REVIEW in df.columns:
        return df.where(LATEST_REVIEW).drop(LATEST_REVIEW)
    w = Window.partitionBy(*FACT_KEY).orderBy(*_latest_first(date_col))
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def quantile_threshold(df: DataFrame, col: str, q: float, approx_accuracy: int | None = None) -> DataFrame:
    """One-row table with ``threshold``: the linearly interpolated ``q``
    quantile of non-null ``col`` (exact), or an occurring value within a rank
    error of 1/accuracy when ``approx_accuracy`` is given."""
    if approx_accuracy is None:
        agg = F.percentile(F.col(col), F.lit(q))
    else:
        agg = F.percentile_approx(F.col(col), q, approx_accuracy)
    return df.agg(agg.alias("threshold"))


def trim_upper_quantile(df: DataFrame, col: str = "actual_delivery_days", q: float = 0.995,
                        approx_accuracy: int | None = None) -> DataFrame:
    """Keep rows whose ``col`` is at most its ``q`` quantile; null values go."""
    thr = quantile_threshold(df, col, q, approx_accuracy)
    return (
        df.crossJoin(F.broadcast(thr))
        .where(F.col(col) <= F.col("threshold"))
        .drop("threshold")
    )


def category_median_imputation(products: DataFrame) -> DataFrame:
    """Fill missing product sizes with the median of the product's category,
    falling back to the median over all products.

    Both medians are exact and taken over the stored values.  The category
    medians are a small table (one row per category) joined back on the
    category; the global medians are one broadcast row.
    """
    cols = PRODUCT_SIZE_COLUMNS
    base = products.select("product_id", "product_category_name", *cols)
    by_category = group_medians(base, "product_category_name", cols).select(
        F.col("product_category_name").alias("_category"),
        *[F.col(f"_median_{c}").alias(f"_cat_{c}") for c in cols],
    )
    overall = base.agg(*[F.median(c).alias(f"_all_{c}") for c in cols])
    joined = base.join(by_category, base["product_category_name"] == by_category["_category"], "left")
    joined = joined.crossJoin(F.broadcast(overall))
    return joined.select(
        "product_id", "product_category_name",
        *[F.coalesce(F.col(c), F.col(f"_cat_{c}"), F.col(f"_all_{c}")).alias(c) for c in cols],
    )


def mean_review_per_order(reviews: DataFrame) -> DataFrame:
    """One review summary per order, exact repeated rows counted once."""
    distinct_reviews = reviews.dropDuplicates()
    return distinct_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored_reviews"),
        F.avg("review_score").alias("avg_review_score"),
        F.max(try_parse_timestamp("review_creation_date")).alias("latest_review_date"),
    )


# Medians and cuts from kept counts ------------------------------------------------

#: What the facts' medians are taken of: (column, column of its group or None).
MEDIAN_COLUMNS = [(c, None) for c in PRODUCT_SIZE_COLUMNS] + [
    (f"{role}_{axis}", f"{role}_state") for role in ("customer", "seller") for axis in ("lat", "lng")
]


def value_counts(df: DataFrame, columns: list[tuple[str, str | None]], *keys: str) -> DataFrame:
    """(name, grp, value, n): how often each value of each column occurs in its group.

    Counts of separate rows add up, so they can be kept and corrected by those
    of the rows that come and go.  ``keys`` are further columns to count by.
    """
    entries = [
        F.struct(F.lit(c).alias("name"), (F.col(g) if g else F.lit(None)).cast("string").alias("grp"), F.col(c).cast("double").alias("value"))
        for c, g in columns
    ]
    each = df.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*").where("value is not null")
    return each.groupBy(*keys, "name", "grp", "value").agg(F.count("*").alias("n"))


def quantiles_of_counts(counts: DataFrame, quantiles: dict[str, float], by_group: bool = False) -> DataFrame:
    """The exact interpolated quantile of each named column, in one row or one per non-null ``grp``."""
    rows = counts.where(F.col("name").isin(*quantiles))
    grouped = rows.where("grp is not null").groupBy("grp") if by_group else rows.groupBy()
    return grouped.agg(*[
        F.percentile(F.when(F.col("name") == c, F.col("value")), F.lit(q), F.col("n")).alias(f"_quantile_{c}") for c, q in quantiles.items()
    ])
