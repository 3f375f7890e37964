"""Checks of the raw tables before cleaning.

Each table is read once.  Its equal rows are first counted, which shows the
repeats and lets every other rule judge a row once, however often it occurs;
keys are looked up in the tables they point to.  A row that breaks rules goes to
a quarantine table, once for each rule with its number of copies, and the
report sums them per rule, zero included.  The raw tables are only read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.columns import try_parse_timestamp
from deliverylens.sources.raw import ITEM_TIMESTAMPS, ORDER_TIMESTAMPS, REVIEW_TIMESTAMPS

# (table, rule) pairs of the report, in report order.
RULES = [
    ("shop_orders", "repeated_row"), ("shop_orders", "bad_timestamp"), ("shop_orders", "orphan"),
    ("shop_orders", "delivered_before_purchase"), ("shop_orders", "handover_before_approval"),
    ("shop_orders", "delivered_without_date"),
    ("order_items", "repeated_row"), ("order_items", "bad_timestamp"), ("order_items", "orphan"),
    ("order_items", "missing_seller"), ("order_items", "missing_product"),
    ("shop_customers", "repeated_row"), ("shop_customers", "null_state"), ("shop_customers", "no_coordinates"),
    ("shop_sellers", "repeated_row"), ("shop_sellers", "null_state"), ("shop_sellers", "no_coordinates"),
    ("shop_products", "repeated_row"), ("shop_products", "null_category"),
    ("order_reviews", "repeated_row"), ("order_reviews", "bad_timestamp"), ("order_reviews", "orphan"),
    ("order_reviews", "score_out_of_range"),
    ("geolocation", "repeated_row"),
]

def _unparseable(cols: list[str]) -> Column:
    broken = F.lit(False)
    for c in cols:
        broken = broken | (F.col(c).isNotNull() & try_parse_timestamp(c).isNull())
    return broken


class Lookup(NamedTuple):
    """A rule broken by rows whose ``key`` does not occur in ``other_key`` of the table ``other``."""

    rule: str
    key: str
    other: str
    other_key: str


def judged_rows(df: DataFrame, table: str, rules: dict[str, Column], lookups: list[Lookup], tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, row_json, copies) of the rows of ``df`` that break a rule."""
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    for i, look in enumerate(lookups):
        known = tables[look.other].select(F.col(look.other_key).alias(f"_key{i}")).where(f"_key{i} is not null").distinct()
        # Null keys match nothing.
        rows = rows.join(known, F.col(look.key) == F.col(f"_key{i}"), "left")
        rules = rules | {look.rule: F.col(f"_key{i}").isNull()}
    copies = {rule: F.when(broken, F.col("_n")) for rule, broken in rules.items()}
    copies["repeated_row"] = F.when(F.col("_n") > 1, F.col("_n") - 1)
    broken = F.filter(F.array(*[F.struct(F.lit(r).alias("rule"), n.alias("copies")) for r, n in copies.items()]), lambda x: x["copies"].isNotNull())
    return rows.withColumn("_broken", F.explode(broken)).select(
        F.lit(table).alias("table_name"), "_broken.rule", F.to_json(F.struct(*columns)).alias("row_json"), "_broken.copies"
    )


def broken_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rule-breaking rows as (table_name, rule, row_json, copies).

    ``copies`` says how many equal rows break the rule; of a repeated row, all
    beyond the first.
    """
    time = try_parse_timestamp
    rules = {
        "shop_orders": {
            "bad_timestamp": _unparseable(ORDER_TIMESTAMPS),
            "delivered_before_purchase": time("order_delivered_customer_date") < time("order_purchase_timestamp"),
            "handover_before_approval": time("order_delivered_carrier_date") < time("order_approved_at"),
            "delivered_without_date": (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull(),
        },
        "order_items": {"bad_timestamp": _unparseable(ITEM_TIMESTAMPS)},
        "shop_customers": {"null_state": F.col("customer_state").isNull()},
        "shop_sellers": {"null_state": F.col("seller_state").isNull()},
        "shop_products": {"null_category": F.col("product_category_name").isNull()},
        "order_reviews": {
            "bad_timestamp": _unparseable(REVIEW_TIMESTAMPS),
            "score_out_of_range": F.col("review_score").isNull() | ~F.col("review_score").between(1, 5),
        },
        "geolocation": {},
    }
    zips = ("geolocation", "geolocation_zip_code_prefix")
    lookups = {
        "shop_orders": [Lookup("orphan", "customer_id", "shop_customers", "customer_id")],
        "order_items": [
            Lookup("orphan", "order_id", "shop_orders", "order_id"),
            Lookup("missing_seller", "seller_id", "shop_sellers", "seller_id"),
            Lookup("missing_product", "product_id", "shop_products", "product_id"),
        ],
        "shop_customers": [Lookup("no_coordinates", "customer_zip_code_prefix", *zips)],
        "shop_sellers": [Lookup("no_coordinates", "seller_zip_code_prefix", *zips)],
        "order_reviews": [Lookup("orphan", "order_id", "shop_orders", "order_id")],
    }
    parts = [judged_rows(tables[t], t, rules[t], lookups.get(t, []), tables) for t in rules]
    return reduce(DataFrame.unionByName, parts)


def rule_report(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Broken-row counts per (table_name, rule), zero included."""
    rules = spark.createDataFrame(RULES, "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.sum("copies").alias("broken_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("broken_rows"), F.lit(0)).cast("bigint").alias("broken_rows")
    )


def _bad_ts_sql(cols: list[str]) -> str:
    return " OR ".join(
        f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
        f" OR try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL))"
        for c in cols
    )


def _repeat_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


VALIDATE_RAW_INPUTS_SQL = f"""
SELECT table_name, rule, n::BIGINT AS broken_rows FROM (VALUES
  ('shop_orders', 'repeated_row', ({_repeat_sql('shop_orders')})),
  ('shop_orders', 'bad_timestamp', (SELECT count(*) FROM shop_orders WHERE {_bad_ts_sql(ORDER_TIMESTAMPS)})),
  ('shop_orders', 'orphan', (SELECT count(*) FROM shop_orders
       WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))),
  ('shop_orders', 'delivered_before_purchase', (SELECT count(*) FROM shop_orders
       WHERE try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
           < try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))),
  ('shop_orders', 'handover_before_approval', (SELECT count(*) FROM shop_orders
       WHERE try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
           < try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'))),
  ('shop_orders', 'delivered_without_date', (SELECT count(*) FROM shop_orders
       WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
  ('order_items', 'repeated_row', ({_repeat_sql('order_items')})),
  ('order_items', 'bad_timestamp', (SELECT count(*) FROM order_items WHERE {_bad_ts_sql(ITEM_TIMESTAMPS)})),
  ('order_items', 'orphan', (SELECT count(*) FROM order_items
       WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))),
  ('order_items', 'missing_seller', (SELECT count(*) FROM order_items
       WHERE seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL))),
  ('order_items', 'missing_product', (SELECT count(*) FROM order_items
       WHERE product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))),
  ('shop_customers', 'repeated_row', ({_repeat_sql('shop_customers')})),
  ('shop_customers', 'null_state', (SELECT count(*) FROM shop_customers WHERE customer_state IS NULL)),
  ('shop_customers', 'no_coordinates', (SELECT count(*) FROM shop_customers
       WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation))),
  ('shop_sellers', 'repeated_row', ({_repeat_sql('shop_sellers')})),
  ('shop_sellers', 'null_state', (SELECT count(*) FROM shop_sellers WHERE seller_state IS NULL)),
  ('shop_sellers', 'no_coordinates', (SELECT count(*) FROM shop_sellers
       WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation))),
  ('shop_products', 'repeated_row', ({_repeat_sql('shop_products')})),
  ('shop_products', 'null_category', (SELECT count(*) FROM shop_products WHERE product_category_name IS NULL)),
  ('order_reviews', 'repeated_row', ({_repeat_sql('order_reviews')})),
  ('order_reviews', 'bad_timestamp', (SELECT count(*) FROM order_reviews WHERE {_bad_ts_sql(REVIEW_TIMESTAMPS)})),
  ('order_reviews', 'orphan', (SELECT count(*) FROM order_reviews
       WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))),
  ('order_reviews', 'score_out_of_range', (SELECT count(*) FROM order_reviews
       WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5)),
  ('geolocation', 'repeated_row', ({_repeat_sql('geolocation')}))
) AS t(table_name, rule, n)
"""
