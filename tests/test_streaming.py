"""Streams fed in several files, out of order and with repeats, stopped and
restarted from their checkpoint, must end with the batch answer."""
from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from helpers import duck
from deliverylens.sources.raw import read_table
from deliverylens.streaming import running_kpis
from helpers import assert_same_rows


def write_in_pieces(df, folder, pieces, start=0):
    """Let ``df`` arrive in ``folder`` as ``pieces`` Parquet files, each a hash
    slice: every piece is written aside, then its file is moved in whole."""
    os.makedirs(folder, exist_ok=True)
    slices = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % pieces)
    for i in range(pieces):
        aside = f"{os.path.dirname(folder)}/written_aside/{os.path.basename(folder)}{start + i:03d}"
        slices.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(aside)
        (written,) = glob.glob(f"{aside}/*.parquet")
        os.rename(written, f"{folder}/piece{start + i:03d}.parquet")


def test_daily_late_rate_survives_restart(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "shop_orders")
    # Arrival: first most orders, then the rest again with repeats of already seen rows.
    first, second = orders.randomSplit([0.7, 0.3], seed=5)
    incoming = tmp_path / "incoming"
    write_in_pieces(first, str(incoming), 3)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    running_kpis.daily_late_rate(spark, str(incoming), ck, out, files_per_batch=1)
    write_in_pieces(second.unionByName(first.limit(50)), str(incoming), 2, start=3)
    got = running_kpis.daily_late_rate(spark, str(incoming), ck, out, files_per_batch=1)
    expected = duck(small_dir).execute(running_kpis.DAILY_LATE_RATE_SQL).fetchall()
    assert_same_rows(got.collect(), expected)


def test_latest_review_replaces_with_later_arrivals(spark, small_dir, tmp_path):
    reviews = read_table(spark, small_dir, "order_reviews")
    late_first = reviews.orderBy(F.desc_nulls_last("review_creation_date"))
    incoming = tmp_path / "reviews"
    write_in_pieces(late_first, str(incoming), 4)
    got = running_kpis.latest_review(spark, str(incoming), str(tmp_path / "ck"), str(tmp_path / "out"),
                                     files_per_batch=1)
    expected = duck(small_dir).execute(running_kpis.LATEST_REVIEW_SQL).fetchall()
    assert_same_rows(got.collect(), expected)


def test_seller_scorecard_stream_matches_batch(spark, small_dir, tmp_path):
    items = read_table(spark, small_dir, "order_items")
    incoming = tmp_path / "items"
    write_in_pieces(items.unionByName(items.limit(30)), str(incoming), 3)
    flags = running_kpis.order_late_flags(read_table(spark, small_dir, "shop_orders"))
    got = running_kpis.seller_scorecard(spark, str(incoming), flags, str(tmp_path / "ck"), str(tmp_path / "out"),
                                        files_per_batch=1)
    expected = duck(small_dir).execute(running_kpis.SELLER_SCORECARD_SQL).fetchall()
    assert_same_rows(got.collect(), expected)


def test_running_stream_picks_up_new_files(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "shop_orders")
    first, second = orders.randomSplit([0.5, 0.5], seed=11)
    incoming = tmp_path / "live"
    write_in_pieces(first, str(incoming), 1)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    stream = running_kpis.daily_late_rate_stream(running_kpis.read_stream(spark, str(incoming), "shop_orders"))
    query = running_kpis.start(stream, ck, out, ["purchase_date"], interval="1 second")
    try:
        query.processAllAvailable()
        write_in_pieces(second, str(incoming), 1, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = running_kpis.current_rows(spark, out, ["purchase_date"]).select(
        "purchase_date", "delivered_orders", "late_orders")
    expected = duck(small_dir).execute(
        "SELECT purchase_date, delivered_orders, late_orders FROM (" + running_kpis.DAILY_LATE_RATE_SQL + ")").fetchall()
    assert_same_rows(got.collect(), expected)


def test_stream_job_counts_files_that_arrive_later(spark, small_dir, tmp_path):
    from deliverylens import jobs

    orders = read_table(spark, small_dir, "shop_orders")
    first, second = orders.randomSplit([0.6, 0.4], seed=3)
    data_dir = tmp_path / "tables"
    write_in_pieces(first, str(data_dir / "shop_orders.parquet"), 2)
    before = jobs.streaming_daily_late_rate(spark, str(data_dir)).agg(F.sum("delivered_orders")).first()[0]
    write_in_pieces(second, str(data_dir / "shop_orders.parquet"), 2, start=2)
    got = jobs.streaming_daily_late_rate(spark, str(data_dir))
    expected = duck(small_dir).execute(running_kpis.DAILY_LATE_RATE_SQL).fetchall()
    assert_same_rows(got.collect(), expected)
    assert before < got.agg(F.sum("delivered_orders")).first()[0]


def test_merged_batches_give_the_same_rows(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(running_kpis, "merge_batches", stops_halfway(running_kpis.merge_batches))
    orders = read_table(spark, small_dir, "shop_orders")
    incoming, ck, out = (str(tmp_path / name) for name in ("incoming", "ck", "out"))
    write_in_pieces(orders, incoming, 7)
    stream = running_kpis.daily_late_rate_stream(running_kpis.read_stream(spark, incoming, "shop_orders", 1))
    expected = [r[:3] for r in duck(small_dir).execute(running_kpis.DAILY_LATE_RATE_SQL).fetchall()]
    # The first merge stops before its base is published; the stream goes on from its checkpoint.
    try:
        running_kpis.start(stream, ck, out, ["purchase_date"], merge_every=3).awaitTermination()
    except Exception as stopped:
        assert "stopped halfway" in str(stopped)
    assert running_kpis._base(spark, out).current() is None
    running_kpis.start(stream, ck, out, ["purchase_date"], merge_every=3).awaitTermination()
    assert_same_rows(running_kpis.current_rows(spark, out, ["purchase_date"]).collect(), expected)
    base = running_kpis._base(spark, out).current()
    assert base["upto"] >= 5
    # A result reads the base and the batches after it, one row a key in the base.
    merged = spark.read.parquet(base["path"])
    assert merged.count() == merged.select("purchase_date").distinct().count()


def stops_halfway(merge):
    """The merge, failing the first time after its rows are written."""
    calls = []

    def first_fails(spark, output, keys, upto):
        calls.append(upto)
        if len(calls) == 1:
            running_kpis.current_rows(spark, output, keys, upto).write.parquet(f"{output}_merged/base-unfinished")
            raise RuntimeError("stopped halfway")
        merge(spark, output, keys, upto)

    return first_fails


def test_a_single_file_rewritten_in_place_is_counted_anew(spark, small_dir, tmp_path):
    from deliverylens import jobs

    rows = read_table(spark, small_dir, "shop_orders").toPandas()
    for part in (rows[: len(rows) // 2], rows):
        part.to_parquet(tmp_path / "shop_orders.parquet")
        got = jobs.streaming_daily_late_rate(spark, str(tmp_path)).agg(F.sum("delivered_orders")).first()[0]
        delivered = part[(part["order_status"] == "delivered") & part["order_delivered_customer_date"].notna()]
        assert got == delivered["order_id"].nunique()
