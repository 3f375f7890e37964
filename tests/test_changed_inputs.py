"""Results must follow the inputs: tables rewritten in place, several deltas in
a row, orders delivered after their items arrived, a model save cut short."""
from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from deliverylens import jobs
from deliverylens.operators import metrics, risk_model
from deliverylens.plans import facts
from deliverylens.sources.raw import read_table
from deliverylens.streaming import running_kpis
from helpers import RAW_TABLES, assert_same_rows
from test_streaming import write_in_pieces


def rewrite(df, path, aside):
    """Replace the single file at ``path`` by the rows of ``df`` under the same name."""
    rows = df.toPandas()
    rows.to_parquet(aside)
    os.replace(aside, path)


def test_a_table_rewritten_in_place_is_read_again(spark, small_dir, tmp_path):
    data_dir = tmp_path / "tables"
    data_dir.mkdir()  # a copied folder would keep the mode of the given one, which can be read-only
    for table in RAW_TABLES:
        shutil.copyfile(f"{small_dir}/{table}.parquet", data_dir / f"{table}.parquet")
    before = jobs.merged_orders(spark, str(data_dir)).count()
    orders = read_table(spark, small_dir, "shop_orders").where(F.xxhash64("order_id") % 2 == 0)
    rewrite(orders, data_dir / "shop_orders.parquet", tmp_path / "aside.parquet")
    tables = {t: read_table(spark, str(data_dir), t) for t in RAW_TABLES}
    fresh = facts.merged_orders(tables).count()
    assert jobs.merged_orders(spark, str(data_dir)).count() == fresh < before
    by_year = jobs.yearly_performance(spark, str(data_dir)).agg(F.sum("total_orders")).first()[0]
    assert by_year == facts.standard_fact(facts.merged_orders(tables)).count()
    assert jobs.raw_to_marts_refresh(spark, str(data_dir)).where("layer = 'merged'").first()["rows"] == fresh


def test_items_count_once_their_order_is_delivered(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "shop_orders")
    early = running_kpis.order_late_flags(orders.where(F.xxhash64("order_id") % 2 == 0))
    write_in_pieces(read_table(spark, small_dir, "order_items"), str(tmp_path / "items"), 2)
    run = lambda flags: running_kpis.seller_scorecard(spark, str(tmp_path / "items"), flags, str(tmp_path / "ck"), str(tmp_path / "out"))
    first = run(early).agg(F.sum("items")).first()[0]
    got = run(running_kpis.order_late_flags(orders))
    expected = running_kpis.seller_counts(
        read_table(spark, small_dir, "order_items").dropDuplicates(["order_id", "order_item_id"]), running_kpis.order_late_flags(orders)
    )
    assert_same_rows(got.drop("delay_rate_pct").collect(), expected.collect())
    assert first < got.agg(F.sum("items")).first()[0]


@pytest.mark.parametrize("text", ["2018-01-01 10:00:00\n", "soon"])
def test_strict_parsing_fails_whatever_is_read(spark, small_dir, tmp_path, text):
    # A made-up malformed time in one row.
    orders = read_table(spark, small_dir, "shop_orders")
    broken = orders.limit(20).withColumn("order_approved_at", F.lit(text))
    broken.write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(Exception, match="order_approved_at"):
        jobs.parse_timestamps_strict(spark, str(tmp_path)).count()
    lenient = jobs.parse_timestamps_coerce(spark, str(tmp_path))
    assert lenient.where("order_approved_at is not null").count() == 0


def test_eta_buffer_of_a_whole_quantile_is_that_number(spark):
    rows = [("A -> B", 0, False)] * 12 + [("A -> B", 10, True)] * 2
    fact = spark.createDataFrame(rows, "shipping_route string, delivery_delay bigint, is_late boolean")
    assert metrics.route_eta_buffer(fact).first()["buffer_days"] == 7


def test_a_model_save_that_was_cut_short_is_not_read(spark, small_dir, tmp_path):
    fact = jobs.cleaned_standard(spark, small_dir)
    os.makedirs(tmp_path / "model" / "model-stopped" / "metadata")
    report = risk_model.holdout_report(fact, model_path=str(tmp_path / "model")).first()
    again = risk_model.holdout_report(fact, model_path=str(tmp_path / "model")).first()
    assert report == again and report["test_rows"] > 0 and 0 <= report["area_under_roc"] <= 1
    assert len(list((tmp_path / "model").glob("model-*"))) == 2
