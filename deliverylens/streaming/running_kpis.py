"""Structured Streaming versions of the running delivery KPIs.

Each stream reads a raw table as it arrives (new Parquet files in a folder),
keeps its state in the checkpoint folder, and writes every micro-batch's
updated rows to a folder of its own under the batch id.  The current result
is, per key, the row of the latest batch (``current_rows``).  Every so many
batches their current rows are merged into one base, and readers take the base
and the batches after it, so a result costs as much as its keys, however long
the stream has run.  ``start`` runs
a stream continuously; the jobs process what has arrived and stop.  A batch
retried after a failure writes a second folder holding the same rows, which
readers collapse; nothing is deleted, and a restart resumes from the
checkpoint without losing or double-counting rows.

No watermark is set: the KPIs must count rows that arrive long after their
purchase date, so duplicate and aggregate state is kept for all keys (the
recommended settings keep it in RocksDB on disk, Spark's default on the heap).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from deliverylens.functions.columns import count_if, late_flag, pct, try_parse_timestamp, whole_days
from deliverylens.plans.pointer import Pointer
from deliverylens.sources.raw import schema_of


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the raw table at ``path`` as a stream of its Parquet files.

    ``path`` is a folder that files arrive in, or a table kept as a single
    file.  It is passed as a glob that matches exactly that name (the last
    character in brackets): a folder is then listed for its files, and a
    single file is read without being taken as the folder of the stream.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    clean = path.rstrip("/")
    return reader.parquet(f"{clean[:-1]}[{clean[-1]}]")


def _order_delay(orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time, their purchase date and late flag."""
    typed = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        try_parse_timestamp("order_purchase_timestamp").alias("_purchase"),
        try_parse_timestamp("order_delivered_customer_date").alias("_delivered"),
        try_parse_timestamp("order_estimated_delivery_date").alias("_estimated"),
    )
    delay = whole_days("_purchase", "_delivered") - whole_days("_purchase", "_estimated")
    return typed.select(
        "order_id",
        F.to_date("_purchase").alias("purchase_date"),
        late_flag(delay).alias("is_late"),
    )


def daily_late_rate_stream(orders: DataFrame) -> DataFrame:
    """Running delivered and late orders per purchase date (repeats once)."""
    # Rows that share an order_id are copies, so one state entry per order
    # both removes exact repeats and counts each order once.
    per_order = _order_delay(orders).dropDuplicates(["order_id"])
    return per_order.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(F.col("is_late")).alias("late_orders"),
    )


def order_late_flags(orders: DataFrame) -> DataFrame:
    """(order_id, is_late) of each delivered order with a delivery time; the
    orders side of the seller scorecard, read with every result."""
    return _order_delay(orders).dropDuplicates(["order_id"]).select("order_id", "is_late")


def order_items_stream(items: DataFrame) -> DataFrame:
    """Each item of an order once, as it first arrives, delivered or not."""
    return items.select("order_id", "order_item_id", "seller_id").dropDuplicates(["order_id", "order_item_id"])


def seller_counts(items: DataFrame, order_flags: DataFrame) -> DataFrame:
    """Item and late-item counts per seller over the orders delivered by now.

    Items often arrive before their order is delivered, so the orders are
    joined when the result is read and not when an item passes.
    """
    return items.join(order_flags, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        count_if(F.col("is_late")).alias("late_items"),
    )


def latest_review_stream(reviews: DataFrame) -> DataFrame:
    """The current latest review per order: the latest creation date, a null
    date counting as latest, ties to the largest review_id."""
    created = try_parse_timestamp("review_creation_date")
    pick = F.max(
        F.struct(
            created.isNull().alias("undated"),
            created.alias("review_creation_date"),
            F.col("review_id").alias("review_id"),
            F.col("review_score").alias("review_score"),
        )
    )
    return reviews.groupBy("order_id").agg(pick.alias("_latest"))


#: Batches between two merges.
MERGE_EVERY = 20


def _base(spark: SparkSession, output: str) -> Pointer:
    return Pointer(spark, f"{output}_merged")


def merge_batches(spark: SparkSession, output: str, keys: list[str], upto: int) -> None:
    """Merge the current rows of all batches up to ``upto`` into a new base.

    Readers switch to it when it is finished.  A merge that stops halfway
    leaves them with the old base and the batches, which stay in place.
    """
    path = f"{output}_merged/base-{uuid.uuid4().hex[:12]}"
    current_rows(spark, output, keys, upto).write.mode("errorifexists").parquet(path)
    _base(spark, output).move(path, upto)


def _batch_writer(output: str, keys: list[str], merge_every: int):
    # Each attempt of a batch writes its own folder; a retried batch holds the
    # same rows as its first attempt, and readers take one row per key.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{output}/batch_id={batch_id}/attempt={attempt}")
        if (batch_id + 1) % merge_every == 0:
            merge_batches(batch.sparkSession, output, keys, batch_id)
    return write_batch


def start(stream: DataFrame, checkpoint: str, output: str, keys: list[str], interval: str | None = None,
          merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream, writing each batch's updated rows under
    ``output/batch_id=<n>`` (idempotent per batch); ``keys`` identify a row of
    the result.  With ``interval`` (for
    example '1 minute') it keeps running and picks up new files; without, it
    processes what is available and stops."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(output, keys, merge_every))
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_to_table(stream: DataFrame, checkpoint: str, output: str, keys: list[str]) -> None:
    """Process everything available, then stop."""
    start(stream, checkpoint, output, keys).awaitTermination()


def current_rows(spark: SparkSession, output: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Per key, the row written by the latest batch (of those up to ``upto``)."""
    rows = spark.read.parquet(output).withColumn("attempt", F.col("attempt").cast("string"))
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    base = _base(spark, output).current()
    if base is not None:
        merged = spark.read.schema(rows.drop("batch_id", "attempt").schema).parquet(base["path"])
        rows = rows.where(F.col("batch_id") > base["upto"]).unionByName(
            merged.withColumns({"batch_id": F.lit(-1), "attempt": F.lit("")})
        )
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"), F.asc("attempt"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id", "attempt")


def daily_late_rate(spark: SparkSession, orders_path: str, checkpoint: str, output: str,
                    files_per_batch: int | None = None) -> DataFrame:
    orders = read_stream(spark, orders_path, "shop_orders", files_per_batch)
    run_to_table(daily_late_rate_stream(orders), checkpoint, output, ["purchase_date"])
    cur = current_rows(spark, output, ["purchase_date"])
    return cur.select("purchase_date", "delivered_orders", "late_orders",
                      pct("late_orders", "delivered_orders").alias("late_rate_pct"))


def seller_scorecard(spark: SparkSession, items_path: str, order_flags: DataFrame, checkpoint: str, output: str,
                     files_per_batch: int | None = None) -> DataFrame:
    items = read_stream(spark, items_path, "order_items", files_per_batch)
    run_to_table(order_items_stream(items), checkpoint, output, ["order_id", "order_item_id"])
    cur = seller_counts(current_rows(spark, output, ["order_id", "order_item_id"]), order_flags)
    return cur.select("seller_id", "items", "late_items", pct("late_items", "items").alias("delay_rate_pct"))


def latest_review(spark: SparkSession, reviews_path: str, checkpoint: str, output: str,
                  files_per_batch: int | None = None) -> DataFrame:
    reviews = read_stream(spark, reviews_path, "order_reviews", files_per_batch)
    run_to_table(latest_review_stream(reviews), checkpoint, output, ["order_id"])
    cur = current_rows(spark, output, ["order_id"])
    return cur.select(
        "order_id",
        F.col("_latest.review_id").alias("review_id"),
        F.col("_latest.review_score").alias("review_score"),
        F.col("_latest.review_creation_date").alias("review_creation_date"),
    )


DAILY_LATE_RATE_SQL = """
WITH o AS (
    SELECT DISTINCT order_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p,
           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS d,
           strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS e
    FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
l AS (
    SELECT order_id, CAST(p AS DATE) AS purchase_date,
           floor(date_diff('microsecond', p, d) / 86400000000) - floor(date_diff('microsecond', p, e) / 86400000000) > 0
             AS is_late
    FROM o)
SELECT purchase_date, count(*)::BIGINT AS delivered_orders, count_if(is_late)::BIGINT AS late_orders,
       count_if(is_late) * 100.0 / count(*) AS late_rate_pct
FROM l GROUP BY 1
"""

SELLER_SCORECARD_SQL = """
WITH o AS (
    SELECT DISTINCT order_id,
           floor(date_diff('microsecond', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'),
                           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) / 86400000000)
         - floor(date_diff('microsecond', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'),
                           strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) / 86400000000) > 0 AS is_late
    FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items)
SELECT seller_id, count(*)::BIGINT AS items, count_if(is_late)::BIGINT AS late_items,
       count_if(is_late) * 100.0 / count(*) AS delay_rate_pct
FROM i JOIN o USING (order_id) GROUP BY 1
"""

LATEST_REVIEW_SQL = """
SELECT order_id, review_id, review_score, strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY review_creation_date IS NULL DESC, review_creation_date DESC, review_id DESC,
                                    review_score DESC) = 1
"""
