"""Named analytics jobs.  Each takes ``(spark, data_dir)``, where ``data_dir``
holds the raw marketplace tables as Parquet, and returns a DataFrame.

Findings read the standard fact, which is built once per input version and
kept in the shared layer store (see ``plans.layers``); the layer jobs build
and write their layer and return what was written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators import (
    approx, catalog, cleaning, comparisons, hubs, hypothesis, lateness, metrics, prevention, quality, ranking, regional, risk_model, sourcing,
    timelines,
)
from deliverylens.operators.joins import geo_centroids as _geo_centroids
from deliverylens.operators.joins import translate_categories
from deliverylens.plans import facts, layers, marts, report
from deliverylens.plans.store import LayerStore, input_fingerprint, is_single_file
from deliverylens.sources import csv_files
from deliverylens.sources.raw import ORDER_TIMESTAMPS, RAW_SCHEMAS, read_table, schema_of, table_path
from deliverylens.streaming import running_kpis


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.standard_fact(spark, data_dir)


# --- layers -------------------------------------------------------------------

def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables joined into one order x item x review table, text as stored."""
    return layers.merged_orders(spark, data_dir)


def cleaned_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard fact of delivered order items (the input of all findings)."""
    store = LayerStore(spark)
    return store.read(layers.fact_layer(spark, data_dir, "standard", store))


def cleaned_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact variant with comments kept and state-median coordinates."""
    store = LayerStore(spark)
    return store.read(layers.fact_layer(spark, data_dir, "imputed", store))


def cleaned_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lean fact from six tables with lenient timestamps and calendar features."""
    store = LayerStore(spark)
    return store.read(layers.fact_layer(spark, data_dir, "lean", store))


def geo_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean coordinate per zip prefix."""
    return _geo_centroids(read_table(spark, data_dir, "geolocation"))


def parse_timestamps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table typed; a malformed timestamp fails the job."""
    orders = read_table(spark, data_dir, "shop_orders")
    # Checked here, because Spark does not parse columns that nobody reads.
    cleaning.assert_timestamps_parse(orders, ORDER_TIMESTAMPS)
    return cleaning.parse_timestamps(orders, ORDER_TIMESTAMPS, strict=True)


def parse_timestamps_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table typed; a malformed timestamp becomes null."""
    return cleaning.parse_timestamps(read_table(spark, data_dir, "shop_orders"), ORDER_TIMESTAMPS, strict=False)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five merged rows by order, item and review id (nulls first)."""
    cols = ["order_id", "order_item_id", "review_id", "order_status", "customer_id",
            "product_id", "seller_id", "review_score"]
    merged = merged_orders(spark, data_dir).select(*cols)
    return merged.orderBy(
        F.asc_nulls_first("order_id"), F.asc_nulls_first("order_item_id"), F.asc_nulls_first("review_id")
    ).limit(5)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through the cleaning: merged rows, rows not delivered, fact rows, year range, distance coverage, routes."""
    return metrics.dataset_profile(merged_orders(spark, data_dir), _fact(spark, data_dir))


def category_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sizes filled with the category median, else the global median."""
    products = translate_categories(
        read_table(spark, data_dir, "shop_products"), read_table(spark, data_dir, "category_translation")
    )
    return cleaning.category_median_imputation(products)


def mean_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review summary per order (distinct reviews, scored reviews, mean score, latest date), instead of keeping only the latest."""
    return cleaning.mean_review_per_order(read_table(spark, data_dir, "order_reviews"))


# --- KPIs and trends ----------------------------------------------------------------

def overall_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: share of delivered order items that arrived late, with its severity band."""
    return metrics.overall_late_rate(_fact(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery performance per purchase year: item rows, late rows, mean delay, late rate."""
    return metrics.yearly_performance(_fact(spark, data_dir))


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery performance per purchase quarter, for quarters with more than 100 rows."""
    return metrics.quarterly_performance(_fact(spark, data_dir))


def monthly_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery delay per purchase month."""
    return metrics.monthly_avg_delay(_fact(spark, data_dir))


def rolling_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay with its three-month rolling mean over the months present."""
    return ranking.rolling_mean(metrics.monthly_avg_delay(_fact(spark, data_dir)), "order_month", "avg_delay_days")


def holiday_month_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly late rows and their ratio to the median month, to show the holiday-season spike."""
    return metrics.holiday_month_lift(_fact(spark, data_dir))


# --- regions, routes, cities ---------------------------------------------------------

def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per seller state: rows, mean delay, late rate, mean distance."""
    return metrics.state_performance(_fact(spark, data_dir))


def top_worst_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five seller states with the highest mean delivery delay."""
    states = metrics.state_performance(_fact(spark, data_dir), keep_raw_delay=True)
    top = ranking.top_k(states, [F.desc("_avg_delay"), F.asc("seller_state")], 5)
    return top.drop("_avg_delay")


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per seller-state to customer-state route."""
    return metrics.route_performance(_fact(spark, data_dir))


def top_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the most late item rows."""
    routes = metrics.route_performance(_fact(spark, data_dir))
    return ranking.top_k(routes, [F.desc("late_orders"), F.asc("shipping_route")], 10)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per seller city and state, for cities with at least 50 rows."""
    return metrics.city_performance(_fact(spark, data_dir))


def top_delay_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seller cities with the highest mean delay."""
    cities = metrics.city_performance(_fact(spark, data_dir))
    return ranking.top_k(cities, [F.desc("avg_delay"), F.asc("seller_city"), F.asc("seller_state")], 10)


def late_rate_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per destination state, with the mean promised days."""
    return metrics.late_rate_by_customer_state(_fact(spark, data_dir))


def eta_bias_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days the promise underestimated late deliveries, per destination state."""
    return metrics.eta_bias_by_destination(_fact(spark, data_dir))


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per product category."""
    return metrics.late_rate_by_category(_fact(spark, data_dir))


def late_rate_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per product weight band."""
    return metrics.late_rate_by_weight_band(_fact(spark, data_dir))


def heavy_item_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative risk of a late delivery for items of 10 kg and more versus the rest."""
    return metrics.heavy_item_late_risk(_fact(spark, data_dir))


def route_eta_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra whole days per route so that nine in ten past deliveries would have been on time."""
    return metrics.route_eta_buffer(_fact(spark, data_dir))


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and percentiles of the delivery delay."""
    return metrics.eta_accuracy(_fact(spark, data_dir))


def seller_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows per seller state."""
    return metrics.seller_state_counts(_fact(spark, data_dir))


# --- sellers ----------------------------------------------------------------------------

def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller volume, late rows, mean delay, mean review and delay rate (sellers with 10+ rows)."""
    return metrics.seller_scorecard(_fact(spark, data_dir))


def seller_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scorecard sellers there are and how many have a delay rate above 13%."""
    return metrics.seller_risk_counts(metrics.seller_scorecard(_fact(spark, data_dir)))


def top_worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty scorecard sellers with the highest delay rate."""
    card = metrics.seller_scorecard(_fact(spark, data_dir))
    return ranking.top_k(card, [F.desc("delay_rate_pct"), F.asc("seller_id")], 20)


def sample_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of up to 500 scorecard sellers for the rate-versus-review scatter."""
    return ranking.hash_sample(metrics.seller_scorecard(_fact(spark, data_dir)), ["seller_id"], 500)


def dispatch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier handover minus approval, and the share of late deliveries handed over after 48 hours."""
    return metrics.dispatch_latency(_fact(spark, data_dir))


def seller_dispatch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller dispatch SLA check: mean handover hours, breaches of 48 hours, late rows."""
    return metrics.seller_dispatch_scorecard(_fact(spark, data_dir))


def seller_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto curve of late rows over sellers with 10+ rows."""
    return ranking.seller_pareto_curve(_fact(spark, data_dir))


def seller_pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sellers, and what share of them, hold 80% of the late rows."""
    return ranking.seller_pareto_cutoff(ranking.seller_pareto_curve(_fact(spark, data_dir)))


def state_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many seller states hold 80% of the late rows, and their late rows."""
    return ranking.state_pareto(_fact(spark, data_dir))


# --- reviews and customers ----------------------------------------------------------

def bad_review_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed rows, one- and two-star rows and their rate per purchase year."""
    return metrics.bad_review_by_year(_fact(spark, data_dir))


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count of review scores, late versus on time."""
    return metrics.review_by_lateness(_fact(spark, data_dir))


def review_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of review scores, late versus on time."""
    return metrics.review_box_stats(_fact(spark, data_dir))


def one_star_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-star rows per seller state over all of its rows."""
    return metrics.one_star_by_state(_fact(spark, data_dir))


def top_one_star_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seller states with the most one-star rows."""
    states = metrics.one_star_by_state(_fact(spark, data_dir))
    return ranking.top_k(states, [F.desc("one_star_reviews"), F.asc("seller_state")], 10)


def sample_delay_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of up to 5,000 rows with both a delay and a score."""
    pairs = ["delivery_delay", "review_score"]
    fact = cleaning.complete_cases(_fact(spark, data_dir), pairs).select("order_id", "order_item_id", *pairs)
    return ranking.hash_sample(fact, ["order_id", "order_item_id"], 5000)


def satisfaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review of on-time versus late rows, as points and as a share of the on-time mean."""
    return metrics.satisfaction_gap(_fact(spark, data_dir))


def bad_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows concentrate bad reviews: shares, rates, difference and ratio."""
    return metrics.bad_review_impact(_fact(spark, data_dir))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (one-star review, late) pair, all four pairs."""
    return metrics.contingency_table(_fact(spark, data_dir))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time versus repeat customer ids, counting item rows."""
    return metrics.customer_frequency(_fact(spark, data_dir))


def retention_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat behaviour of customers who ever had a late delivery versus those who never did."""
    return metrics.retention_by_lateness(_fact(spark, data_dir))


def ltv_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value at risk: order gap between never-late and ever-late customers at 50 per order."""
    return metrics.ltv_at_risk(metrics.retention_by_lateness(_fact(spark, data_dir)))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchasing by real persons (distinct orders), by whether they ever had a late delivery."""
    return metrics.repeat_buyers(_fact(spark, data_dir))


# --- statistics ---------------------------------------------------------------------

def student_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test: do on-time rows get higher review scores than late rows?"""
    return hypothesis.student_t_test(_fact(spark, data_dir))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's unequal-variance t-test of review scores, on time versus late."""
    return hypothesis.welch_t_test(_fact(spark, data_dir))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between one-star reviews and late delivery."""
    return hypothesis.chi_square_test(metrics.contingency_table(_fact(spark, data_dir)))


def one_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of delivery delay across the five largest seller states."""
    return hypothesis.one_way_anova(_fact(spark, data_dir))


def distance_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of shipping distance with delay, and its test."""
    return hypothesis.pearson_test(_fact(spark, data_dir), "haversine_distance_km", "delivery_delay")


def delay_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of delay with review score, and its test."""
    return hypothesis.pearson_test(_fact(spark, data_dir), "delivery_delay", "review_score")


def seller_rate_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of seller delay rate with mean review, over the scorecard."""
    card = metrics.seller_scorecard(_fact(spark, data_dir))
    return hypothesis.pearson_test(card, "delay_rate_pct", "avg_review_score")


def delay_explained_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of delay on distance and its R squared."""
    return hypothesis.least_squares_fit(_fact(spark, data_dir), "haversine_distance_km", "delivery_delay")


# --- BI extracts -----------------------------------------------------------------------

def orders_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level BI sample; also exported as title-case CSV to the layer store."""
    layers.mart_layer(spark, data_dir, "orders_master")
    return marts.orders_master(_fact(spark, data_dir))


def aggregated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-key BI summary; also exported as title-case CSV to the layer store."""
    layers.mart_layer(spark, data_dir, "aggregated_summary")
    return marts.aggregated_summary(_fact(spark, data_dir))


def summary_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals of the BI summary by year, quarter and seller state, with a grand total."""
    return marts.summary_rollups(marts.aggregated_summary(_fact(spark, data_dir)))



# SQL statements of the ranked views and the raw-table jobs, for tests.
TOP_WORST_STATES_SQL = """
SELECT row_number() OVER (ORDER BY raw_delay DESC, seller_state)::INT AS rank, seller_state, total_orders,
       avg_delay, late_rate_pct, avg_distance_km
FROM (SELECT seller_state, count(*)::BIGINT AS total_orders, avg(delivery_delay) AS raw_delay,
             round_even(avg(delivery_delay) * 100, 0) / 100 AS avg_delay,
             round_even(count_if(is_late) * 100.0 / count(*) * 100, 0) / 100 AS late_rate_pct,
             round_even(avg(haversine_distance_km) * 100, 0) / 100 AS avg_distance_km
      FROM fact WHERE seller_state IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5
"""

TOP_LATE_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY late_orders DESC, shipping_route)::INT AS rank, *
FROM ({metrics.ROUTE_PERFORMANCE_SQL}) ORDER BY rank LIMIT 10
"""

TOP_DELAY_CITIES_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_delay DESC, seller_city, seller_state)::INT AS rank, *
FROM ({metrics.CITY_PERFORMANCE_SQL}) ORDER BY rank LIMIT 10
"""

TOP_WORST_SELLERS_SQL = f"""
SELECT row_number() OVER (ORDER BY delay_rate_pct DESC, seller_id)::INT AS rank, *
FROM ({metrics.SELLER_SCORECARD_SQL}) ORDER BY rank LIMIT 20
"""

TOP_ONE_STAR_STATES_SQL = f"""
SELECT row_number() OVER (ORDER BY one_star_reviews DESC, seller_state)::INT AS rank, *
FROM ({metrics.ONE_STAR_BY_STATE_SQL}) ORDER BY rank LIMIT 10
"""

PREVIEW_ROWS_SQL = """
SELECT order_id, order_item_id, review_id, order_status, customer_id, product_id, seller_id, review_score
FROM merged ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST, review_id NULLS FIRST LIMIT 5
"""

GEO_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS centroid_lat,
       avg(geolocation_lng) AS centroid_lng, count(*)::BIGINT AS observations
FROM geolocation GROUP BY 1
"""

PARSE_TIMESTAMPS_SQL = """
SELECT order_id, customer_id, order_status,
       try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
       try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
       try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
       try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
FROM shop_orders
"""

CATEGORY_MEDIAN_IMPUTATION_SQL = """
WITH p AS (
    SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM shop_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
c AS (SELECT product_category_name, median(product_weight_g) AS w, median(product_length_cm) AS l,
             median(product_height_cm) AS h, median(product_width_cm) AS wd
      FROM p WHERE product_category_name IS NOT NULL GROUP BY 1),
g AS (SELECT median(product_weight_g) AS w, median(product_length_cm) AS l,
             median(product_height_cm) AS h, median(product_width_cm) AS wd FROM p)
SELECT p.product_id, p.product_category_name,
       coalesce(p.product_weight_g, c.w, g.w) AS product_weight_g,
       coalesce(p.product_length_cm, c.l, g.l) AS product_length_cm,
       coalesce(p.product_height_cm, c.h, g.h) AS product_height_cm,
       coalesce(p.product_width_cm, c.wd, g.wd) AS product_width_cm
FROM p LEFT JOIN c ON p.product_category_name = c.product_category_name CROSS JOIN g
"""

MEAN_REVIEW_PER_ORDER_SQL = """
SELECT order_id, count(*)::BIGINT AS reviews, count(review_score)::BIGINT AS scored_reviews,
       avg(review_score) AS avg_review_score,
       max(strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')) AS latest_review_date
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1
"""


# --- approximate variants -------------------------------------------------------------

def approx_trim_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.995 cut on delivery days with a quantile sketch."""
    merged = merged_orders(spark, data_dir)
    items = cleaning.dedupe_latest_review(cleaning.add_lead_times(facts.delivered_rows(merged)))
    return approx.approx_trim_quantile(items)


def approx_state_coordinate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate state medians of buyer coordinates, for very large inputs."""
    delivered = cleaning.filter_delivered(merged_orders(spark, data_dir))
    return approx.approx_state_coordinate_medians(delivered)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons buying per destination state, for very large inputs."""
    return approx.approx_distinct_buyers(_fact(spark, data_dir))


# --- layers written for downstream readers ---------------------------------------------

def write_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact with one folder per purchase year; rows per year written."""
    store = LayerStore(spark)
    layer = layers.fact_by_year_layer(spark, data_dir, store)
    written = spark.read.parquet(layer.path)
    return written.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def raw_to_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw -> merged -> fact -> both extracts, resuming after a stop."""
    done = layers.refresh_marts(spark, data_dir)
    return spark.createDataFrame([(d.name, d.rows) for d in done], "layer string, rows bigint")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as the raw CSV format and read them back by header."""
    store = LayerStore(spark)
    version = layers.raw_version(spark, data_dir, ["order_reviews"])
    exported = store.ensure(
        "reviews_csv", version, lambda: read_table(spark, data_dir, "order_reviews"),
        fmt="csv", options=csv_files.WRITE_OPTIONS, read_options=csv_files.READ_OPTIONS,
    )
    return csv_files.read_csv(spark, exported.path, schema_of("order_reviews"),
                              timestamp_cols=("review_creation_date", "review_answer_timestamp"))


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-breaking row counts per raw table, with the rows quarantined."""
    store = LayerStore(spark)
    version = layers.raw_version(spark, data_dir, layers.ALL_TABLES)
    tables = {t: read_table(spark, data_dir, t) for t in layers.ALL_TABLES}
    quarantine = store.ensure(
        "quarantine", version, lambda: quality.broken_rows(tables), partition_by=["table_name", "rule"]
    )
    return quality.rule_report(spark, store.read(quarantine))


# --- streams ------------------------------------------------------------------------

#: Raise this number when a change of the code changes what a stream keeps.
STREAM_FORMAT = 3


def _stream_dirs(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> tuple[str, str]:
    """Checkpoint and output folders of a stream, keyed by the tables' paths
    (not their content): files that arrive later are picked up by the same
    checkpoint, counted once, on top of what was already counted.  A table that
    is one file has no later files: once rewritten, it is counted anew."""
    store = LayerStore(spark)
    parts = [f"format {STREAM_FORMAT}"]
    for path in (table_path(data_dir, t) for t in tables):
        parts.append(path)
        if is_single_file(spark, path):
            parts.append(input_fingerprint(spark, [path]))
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    base = f"{store.root}/streams/{name}/v={key}"
    return f"{base}/checkpoint", f"{base}/output"


def streaming_daily_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running late rate per purchase day, fed by the orders table as a stream."""
    ck, out = _stream_dirs(spark, data_dir, "daily_late_rate", ["shop_orders"])
    return running_kpis.daily_late_rate(spark, table_path(data_dir, "shop_orders"), ck, out)


def streaming_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-seller item and late-item counts, items streaming in."""
    ck, out = _stream_dirs(spark, data_dir, "seller_scorecard", ["order_items", "shop_orders"])
    store = LayerStore(spark)
    version = layers.raw_version(spark, data_dir, ["shop_orders"])
    flags = store.ensure(
        "order_late_flags", version,
        lambda: running_kpis.order_late_flags(read_table(spark, data_dir, "shop_orders")),
    )
    return running_kpis.seller_scorecard(
        spark, table_path(data_dir, "order_items"), store.read(flags), ck, out
    )


def streaming_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current latest review per order as reviews stream in."""
    ck, out = _stream_dirs(spark, data_dir, "latest_review", ["order_reviews"])
    return running_kpis.latest_review(spark, table_path(data_dir, "order_reviews"), ck, out)


# --- model, index, post-hoc test, report ---------------------------------------------

def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on delivered items, score the items of open orders."""
    return risk_model.score_open_orders(
        _fact(spark, data_dir), merged_orders(spark, data_dir), model_path=_model_path(spark, data_dir, "all"),
        keep=_keep_training_rows(spark, data_dir),
    )


def regional_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional risk index per destination state for the executive view."""
    return regional.regional_risk_index(_fact(spark, data_dir))


def tukey_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-Kramer comparison of mean delay between pairs of the five largest seller states."""
    return hypothesis.tukey_pairs(_fact(spark, data_dir))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis from fact to findings, as rows of (section, finding, key, value, note)."""
    store = LayerStore(spark)
    fact, version = layers.fact_version(spark, data_dir, store)
    return report.findings_report(store.read(fact), lambda df, name: store.stage(df, name, version))


CSV_ROUND_TRIP_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
       strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
FROM order_reviews
"""


# --- further findings ---------------------------------------------------------------

def route_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with 50+ item rows and whether their late rate exceeds 25%."""
    return metrics.route_hotspots(_fact(spark, data_dir))


def dispatch_breach_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller state, the share of late deliveries handed to the carrier after 48 hours."""
    return metrics.dispatch_breach_by_state(_fact(spark, data_dir))


def late_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per weekday of purchase."""
    return metrics.late_rate_by_weekday(_fact(spark, data_dir))


def risk_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the late-delivery risk model."""
    return risk_model.holdout_report(
        _fact(spark, data_dir), model_path=_model_path(spark, data_dir, "holdout"), keep=_keep_training_rows(spark, data_dir)
    )


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the risk model trained on the current fact version is saved."""
    store = LayerStore(spark)
    _, version = layers.fact_version(spark, data_dir, store)
    return f"{store.layer_dir('risk_model_' + name, version)}/model"


def _keep_training_rows(spark: SparkSession, data_dir: str) -> risk_model.Keep:
    """Writes the risk model's rows once for each fact version; all its jobs read them from there."""
    store = LayerStore(spark)
    _, version = layers.fact_version(spark, data_dir, store)
    return lambda rows: store.read(store.ensure("risk_training_rows", version, lambda: rows))


# --- why deliveries are late -----------------------------------------------------------

def eta_underestimate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many days the promise underestimated late deliveries, per destination region."""
    regions = spark.read.parquet(table_path(data_dir, "state_regions"))
    return lateness.eta_underestimate_by_region(_fact(spark, data_dir), regions)


def late_delivery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly distance, weight, handover, promise and season raise the odds of a late delivery."""
    return lateness.late_delivery_drivers(_fact(spark, data_dir))


def dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures for every selection of its filters."""
    return lateness.dashboard_figures(_fact(spark, data_dir))


def dispatch_sla_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries that come from sellers who breach the 48-hour handover."""
    return lateness.dispatch_sla_impact(_fact(spark, data_dir))


def lateness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stage of a delivery makes late ones late."""
    return lateness.lateness_breakdown(_fact(spark, data_dir))


# --- warnings and remedies ---------------------------------------------------------------

def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders whose promise is still ahead, with days left and the chance of a late delivery."""
    return prevention.delay_alerts(merged_orders(spark, data_dir))


def eta_buffer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate and promise error per quarter, had routes been given buffers learned before it."""
    return prevention.eta_buffer_backtest(_fact(spark, data_dir))


def late_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review comments by how much more often late orders hold them."""
    return prevention.late_comment_terms(cleaned_imputed(spark, data_dir))


def consolidation_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a consolidation hub would stand in each destination state: the point nearest to its buyers on average, beside the state's late rate and today's shipping distance."""
    store = LayerStore(spark)
    fact, version = layers.fact_version(spark, data_dir, store)
    return hubs.consolidation_hubs(store.read(fact), lambda df, name: store.stage(df, name, version))


# --- comparisons, timelines and the tables themselves ------------------------------------

def _typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_timestamps(read_table(spark, data_dir, "shop_orders"), ORDER_TIMESTAMPS, strict=False)


def seller_expected_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers' late rows beside those expected from others on the same routes, so that long routes and busy seasons are not held against them."""
    return comparisons.seller_expected_lateness(_fact(spark, data_dir))


def late_rate_rise_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the late rate changed from 2017 to 2018 because routes got worse or because sales moved to worse routes."""
    return comparisons.late_rate_rise_by_route(_fact(spark, data_dir))


def nearest_seller_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's shipping distance beside that from the nearest seller of the same category, to see where local stock is missing."""
    return sourcing.nearest_seller_distance(_fact(spark, data_dir))


def carrier_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in carriers' hands each day, to see whether carriers run out of capacity at peak times."""
    return timelines.carrier_backlog(_typed_orders(spark, data_dir))


def return_after_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether buyers come back less often after a late first delivery, by days since then."""
    return timelines.return_after_first_delivery(
        _fact(spark, data_dir), _typed_orders(spark, data_dir), read_table(spark, data_dir, "shop_customers")
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, fill, distinct values, range and commonest value of every column of the raw tables."""
    return catalog.data_dictionary({t: read_table(spark, data_dir, t) for t in RAW_SCHEMAS})


def city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for all spellings of a city among buyers, sellers and coordinates."""
    places = {"shop_customers": "customer", "shop_sellers": "seller", "geolocation": "geolocation"}
    return catalog.city_names([
        read_table(spark, data_dir, t).select(F.col(f"{of}_state").alias("state"), F.col(f"{of}_city").alias("spelling"))
        for t, of in places.items()
    ])
