"""Edge cases of the column expressions and cleaning steps, on rows built here."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deliverylens.functions import columns as C
from deliverylens.operators import cleaning
from helpers import assert_same_rows


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_whole_days_floor_and_late_flag(spark):
    rows = [
        ("2018-01-01 10:00:00", "2018-01-11 09:00:00", "2018-01-11 00:00:00"),
        ("2018-01-01 10:00:00", "2018-01-11 11:00:00", "2018-01-11 00:00:00"),
        ("2018-01-01 10:00:00", "2018-01-01 08:00:00", "2018-01-11 00:00:00"),
        ("2018-01-01 10:00:00", None, "2018-01-11 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "p string, d string, e string").select(
        C.try_parse_timestamp("p").alias("order_purchase_timestamp"),
        C.try_parse_timestamp("d").alias("order_delivered_customer_date"),
        C.try_parse_timestamp("e").alias("order_estimated_delivery_date"),
    )
    out = cleaning.add_lead_times(df).select(
        "actual_delivery_days", "estimated_delivery_days", "delivery_delay", "is_late"
    ).collect()
    assert [tuple(r) for r in out] == [(9, 9, 0, False), (10, 9, 1, True), (-1, 9, -10, False), (None, 9, None, False)]


def test_lead_times_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2018-03-10 23:00:00", "2018-03-11 01:00:00")], "a string, b string")
    expr = C.whole_days(C.try_parse_timestamp("a"), C.try_parse_timestamp("b")).alias("d")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = set()
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.add(df.select(expr).first()["d"])
        assert got == {0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_haversine_known_distances_and_nulls(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None


def test_route_is_null_when_a_state_is_missing(spark):
    df = spark.createDataFrame([("SP", "RJ"), (None, "RJ"), ("SP", None)], "s string, c string")
    assert [r[0] for r in df.select(C.route("s", "c")).collect()] == ["SP -> RJ", None, None]


def test_round_half_even_matches_scaled_rounding(spark):
    df = spark.createDataFrame([(0.125,), (2.345,), (1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(C.round_half_even("x")).collect()] == [0.12, 2.35, 1.0, None]


def test_bad_review_flag_thresholds(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "s int")
    assert [r[0] for r in df.select(C.bad_review_flag("s", 2)).collect()] == [True, True, False]
    assert [r[0] for r in df.select(C.bad_review_flag("s", 1)).collect()] == [True, False, False]


def test_strict_parse_fails_naming_the_column(spark):
    # Made-up timestamps for the test; the second names a day that does not exist.
    df = spark.createDataFrame([("2018-02-28 10:00:00",), ("2018-02-30 10:00:00",)], "order_approved_at string")
    with pytest.raises(PySparkException, match="order_approved_at"):
        cleaning.parse_timestamps(df, ["order_approved_at"], strict=True).collect()


def test_lenient_parse_nulls_malformed_text(spark):
    # Made-up, deliberately malformed timestamp texts.
    df = spark.createDataFrame(
        [("2018-02-28 10:00:00",), ("2018-02-30 10:00:00",), ("bad",), ("2018-2-28 1:00:00",), (None,)], "t string"
    )
    got = [r[0] for r in cleaning.parse_timestamps(df, ["t"], strict=False).collect()]
    assert got == [ts("2018-02-28 10:00:00"), None, None, None, None]


def test_latest_review_keeps_the_undated_one(spark):
    df = spark.createDataFrame(
        [("o1", 1, "r1", ts("2018-01-05 00:00:00"), 5, None), ("o1", 1, "r2", None, 1, None),
         ("o2", 1, "a", ts("2018-01-05 00:00:00"), 2, None), ("o2", 1, "b", ts("2018-01-05 00:00:00"), 4, None),
         ("o3", None, None, None, None, None)],
        "order_id string, order_item_id int, review_id string, review_creation_date timestamp_ntz, "
        "review_score int, review_answer_timestamp timestamp_ntz",
    )
    got = cleaning.dedupe_latest_review(df).select("order_id", "review_id").collect()
    assert sorted((r[0], r[1]) for r in got if r[0] != "o3") == [("o1", "r2"), ("o2", "b")]
    assert len(got) == 3


def test_marked_reviews_are_those_that_deduplication_keeps(spark):
    df = spark.createDataFrame(
        [("o1", 1, status, review, date, score, "2018-01-09 00:00:00")
         for status in ("delivered", "shipped")
         for review, date, score in [("r1", "2018-01-01 00:00:00", 5), ("r2", "2018-01-03 00:00:00", 1), ("r2", "2018-01-03 00:00:00", None)]]
        + [("o2", 1, "delivered", "a", None, 2, None), ("o2", 1, "delivered", "b", "2018-01-03 00:00:00", 4, None), ("o3", None, "delivered", None, None, None, None)],
        "order_id string, order_item_id int, order_status string, review_id string, review_creation_date string, "
        "review_score int, review_answer_timestamp string",
    )
    for status, count in (("delivered", 3), ("shipped", 1)):
        kept = cleaning.dedupe_latest_review(df.where(F.col("order_status") == status)).collect()
        marked = cleaning.dedupe_latest_review(cleaning.mark_latest_review(df).where(F.col("order_status") == status))
        assert marked.columns == df.columns and len(kept) == count
        assert_same_rows(marked.collect(), kept)


def test_group_median_fills_and_keeps_null_groups(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("a", 4.0), (None, 7.0), (None, None), ("b", None)], "st string, x double"
    )
    got = cleaning.impute_group_median(df, "st", ["x"]).collect()
    assert_same_rows(got, [("a", 1.0), ("a", 2.5), ("a", 4.0), (None, 7.0), (None, None), ("b", None)])


def test_trim_keeps_values_up_to_the_interpolated_quantile(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "actual_delivery_days int")
    thr = cleaning.quantile_threshold(df, "actual_delivery_days", 0.995).first()["threshold"]
    assert thr == pytest.approx(9.895)
    kept = [r[0] for r in cleaning.trim_upper_quantile(df).collect()]
    assert sorted(kept) == [1, 2, 3]


def test_category_median_falls_back_to_global(spark):
    cols = "product_id string, product_category_name string, product_weight_g double, " \
           "product_length_cm double, product_height_cm double, product_width_cm double"
    df = spark.createDataFrame(
        [("p1", "a", 100.0, 1.0, 1.0, 1.0), ("p2", "a", 300.0, 3.0, None, 3.0), ("p3", "a", None, None, None, None),
         ("p4", "b", None, 10.0, 10.0, 10.0), ("p5", None, None, None, 2.0, None), ("p6", "c", 0.0, 5.0, 5.0, 5.0)],
        cols,
    )
    got = {r["product_id"]: tuple(r)[2:] for r in cleaning.category_median_imputation(df).collect()}
    assert got["p3"] == (200.0, 2.0, 1.0, 2.0)
    assert got["p4"] == (100.0, 10.0, 10.0, 10.0)
    assert got["p5"] == (100.0, 4.0, 2.0, 4.0)
    assert got["p6"][0] == 0.0


def test_geo_centroid_counts_repeats(spark):
    from deliverylens.operators.joins import geo_centroids

    df = spark.createDataFrame(
        [(1000, -23.0, -46.0), (1000, -23.0, -46.0), (1000, -24.0, -47.0), (2000, 10.0, 20.0)],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double",
    )
    got = geo_centroids(df).collect()
    assert_same_rows(got, [(1000, -70.0 / 3, -139.0 / 3, 3), (2000, 10.0, 20.0, 1)])


def test_translation_is_exact_and_keeps_unknown_names(spark):
    from deliverylens.operators.joins import translate_categories

    products = spark.createDataFrame([("p1", "casa"), ("p2", "Casa"), ("p3", None)], "product_id string, product_category_name string")
    glossary = spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string")
    got = translate_categories(products, glossary).orderBy("product_id").collect()
    assert [r["product_category_name"] for r in got] == ["home", "Casa", None]


def test_keep_top_groups_breaks_ties_by_key(spark):
    from deliverylens.operators.joins import keep_top_groups

    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",), (None,), (None,), (None,)], "k string")
    got = sorted(r[0] for r in keep_top_groups(df, "k", 2).collect())
    assert got == ["a", "a", "c", "c"]



def test_strict_fact_fails_on_a_dropped_order_too(spark):
    from deliverylens.operators.cleaning import UnparseableTimestamp
    from deliverylens.plans import facts

    # Made-up orders; the canceled one carries a deliberately malformed approval time.
    good = "2018-01-01 10:00:00"
    rows = [("o1", "delivered", good, good, good, "2018-01-05 10:00:00", "2018-01-10 00:00:00"),
            ("o2", "canceled", good, "2018-13-01 00:00:00", None, None, "2018-01-10 00:00:00")]
    orders = spark.createDataFrame(
        rows, "order_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
              "order_delivered_carrier_date string, order_delivered_customer_date string, "
              "order_estimated_delivery_date string")
    with pytest.raises(UnparseableTimestamp, match="order_approved_at"):
        facts.delivered_rows(orders, timestamps=["order_purchase_timestamp", "order_approved_at"])
    lenient = facts.delivered_rows(orders, strict=False, timestamps=["order_approved_at"])
    assert [r["order_id"] for r in lenient.collect()] == ["o1"]


def test_repeat_counts_can_use_distinct_orders(spark):
    from deliverylens.operators import metrics

    fact = spark.createDataFrame(
        [("c1", "o1", False), ("c1", "o1", True), ("c2", "o2", False)],
        "customer_id string, order_id string, is_late boolean",
    )
    items = metrics.customer_frequency(fact).first()
    orders = metrics.customer_frequency(fact, distinct_orders=True).first()
    assert (items["repeat_customers"], orders["repeat_customers"]) == (1, 0)
    cohorts = {r["had_late_experience"]: r["avg_orders"]
               for r in metrics.retention_by_lateness(fact, distinct_orders=True).collect()}
    assert cohorts == {True: 1.0, False: 1.0}
