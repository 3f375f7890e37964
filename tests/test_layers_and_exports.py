"""Written layers: resume after a stop, partitioned fact, CSV exchange,
quarantine of broken rows, the incremental upsert and the approximate
variants, each checked against an exact or full computation."""
from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import RAW_TABLES
from deliverylens import jobs
from deliverylens.operators import quality
from deliverylens.plans import layers, report
from deliverylens.plans.store import LayerStore
from deliverylens.sources import csv_files
from deliverylens.sources.raw import read_table, schema_of
from helpers import assert_same_rows


def test_store_rebuilds_a_layer_whose_manifest_is_missing(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    first = store.ensure("numbers", "v1", lambda: spark.range(10))
    assert first.rows == 10
    # A stop after the data but before the manifest leaves partial output:
    # simulate it with stray data under a version that has no manifest.
    spark.range(3).write.parquet(store.layer_dir("numbers", "v2") + "/data-stopped")
    again = LayerStore(spark, str(tmp_path / "store")).completed("numbers", "v2")
    assert again is None
    rebuilt = store.write(spark.range(7), "numbers", "v2")
    assert rebuilt.rows == 7 and store.read(rebuilt).count() == 7
    assert store.completed("numbers", "v2").path == rebuilt.path


def test_concurrent_attempts_do_not_mix(spark, tmp_path):
    root = str(tmp_path / "store")
    a = LayerStore(spark, root).write(spark.range(5), "numbers", "v1")
    b = LayerStore(spark, root).write(spark.range(5), "numbers", "v1")
    assert a.path != b.path
    done = LayerStore(spark, root).completed("numbers", "v1")
    assert done.path in (a.path, b.path) and spark.read.parquet(done.path).count() == 5


def test_fact_by_year_reads_back_whole(spark, small_dir):
    by_year = {r["order_year"]: r["rows"] for r in jobs.write_fact_by_year(spark, small_dir).collect()}
    fact = jobs.cleaned_standard(spark, small_dir)
    assert sum(by_year.values()) == fact.count()
    layer = layers.fact_by_year_layer(spark, small_dir)
    written = spark.read.parquet(layer.path)
    assert set(written.columns) == set(fact.columns) | {"order_year"}
    one_year = min(by_year)
    assert written.where(F.col("order_year") == one_year).count() == by_year[one_year]
    assert_same_rows(written.drop("order_year").collect(), fact.collect())


def test_csv_round_trip_keeps_every_byte(spark, odd_dir, tmp_path):
    reviews = read_table(spark, odd_dir, "order_reviews")
    # Made-up messages for the test: quotes, CR LF, padding, emoji and accents.
    extra = spark.createDataFrame(
        [("rx1", "o1", 5, ' "Ótimo" ', 'linha 1\r\nlinha 2 "x" 👍 ', "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
         ("rx2", "o2", None, None, "a,b;c", None, "2018-01-02 10:00:00")],
        schema_of("order_reviews"),
    )
    table = reviews.unionByName(extra)
    csv_files.write_csv(table, str(tmp_path / "reviews_csv"))
    back = csv_files.read_csv(spark, str(tmp_path / "reviews_csv"), schema_of("order_reviews"))
    assert_same_rows(back.collect(), table.collect())
    typed = jobs.csv_round_trip(spark, odd_dir)
    assert typed.schema["review_creation_date"].dataType.typeName() == "timestamp_ntz"
    assert typed.count() == reviews.count()


def test_bi_exports_have_title_case_headers(spark, small_dir):
    layer = layers.mart_layer(spark, small_dir, "aggregated_summary")
    header = open(sorted(glob.glob(f"{layer.path.removeprefix('file:')}/part-*.csv"))[0]).readline().strip()
    assert header.startswith("Seller State,Customer State,Order Year,Order Quarter,Seller Id,Total Orders")
    assert "Late Rate Pct" in header
    master = jobs.orders_master(spark, small_dir)
    assert master.count() == min(30000, jobs.cleaned_standard(spark, small_dir).count())


def test_the_current_export_is_found_and_whole(spark, odd_dir, small_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    assert layers.current_export(spark, "orders_master", store) is None
    first = layers.mart_layer(spark, small_dir, "orders_master", store)
    layers.publish_table(spark, "orders_master", "bi_orders", store)
    # An export that stopped before it was finished changes nothing.
    os.makedirs(tmp_path / "exports" / "orders_master" / "entry-000000002-stopped" / "_temporary")
    assert layers.current_export(spark, "orders_master", store) == first.path
    assert spark.table("bi_orders").count() == first.rows

    second = layers.mart_layer(spark, odd_dir, "orders_master", store)
    assert layers.current_export(spark, "orders_master", store) == second.path != first.path
    layers.publish_table(spark, "orders_master", "bi_orders", store)
    assert spark.table("bi_orders").count() == second.rows
    # Text is exported unchanged, spaces at its ends included.
    cities = {r[0] for r in spark.table("bi_orders").select("Customer City").distinct().collect()}
    fact = store.read(layers.fact_layer(spark, odd_dir, "standard", store))
    assert cities == {r[0] for r in fact.select("customer_city").distinct().collect()}
    assert any(c != c.strip() for c in cities if c)


def test_quarantine_holds_the_counted_rows(spark, odd_dir):
    report = {(r["table_name"], r["rule"]): r["broken_rows"] for r in jobs.validate_raw_inputs(spark, odd_dir).collect()}
    store = LayerStore(spark)
    version = layers.raw_version(spark, odd_dir, layers.ALL_TABLES)
    quarantine = spark.read.parquet(store.completed("quarantine", version).path)
    counted = {(r["table_name"], r["rule"]): r["copies"]
               for r in quarantine.groupBy("table_name", "rule").agg(F.sum("copies").alias("copies")).collect()}
    assert {k: v for k, v in report.items() if v} == counted
    assert report[("shop_orders", "repeated_row")] > 0


def test_each_raw_table_is_judged_in_one_pass(spark, small_dir):
    tables = {t: read_table(spark, small_dir, t) for t in RAW_TABLES}
    plan = quality.broken_rows(tables)._jdf.queryExecution().optimizedPlan().toString()
    # Seven tables, and one pruned read for each of the seven key lookups.
    assert plan.count("Relation [") == 7 + 7


def test_a_row_repeated_very_often_is_one_row_of_the_quarantine(spark, small_dir):
    tables = {t: read_table(spark, small_dir, t) for t in RAW_TABLES}
    seller = tables["shop_sellers"].limit(1).withColumn("seller_state", F.lit(None).cast("string"))
    tables["shop_sellers"] = seller.crossJoin(spark.range(100_000)).drop("id")
    broken = quality.broken_rows(tables).where("table_name = 'shop_sellers'").collect()
    assert {(r.rule, r.copies) for r in broken} >= {("repeated_row", 99_999), ("null_state", 100_000)}
    assert len(broken) <= 3


def split(tables, cutoff="2018-03-01 00:00:00"):
    """Stored state before ``cutoff`` and the arrivals after it."""
    orders, items, reviews = tables["shop_orders"], tables["order_items"], tables["order_reviews"]
    old = orders.where(F.col("order_purchase_timestamp") < cutoff)
    later = F.coalesce(F.col("order_delivered_customer_date") >= cutoff, F.lit(False))
    stored_orders = old.withColumn("order_status", F.when(later, F.lit("shipped")).otherwise(F.col("order_status")))
    ids = old.select("order_id").distinct()
    early = F.coalesce(F.col("review_creation_date") < cutoff, F.lit(True))
    stored = dict(tables, shop_orders=stored_orders, order_items=items.join(ids, "order_id", "left_semi"),
                  order_reviews=reviews.join(ids, "order_id", "left_semi").where(early))
    deltas = {
        "shop_orders": old.where(later).unionByName(orders.where(F.col("order_purchase_timestamp") >= cutoff)),
        "order_items": items.join(ids, "order_id", "left_anti"),
        "order_reviews": reviews.join(ids, "order_id", "left_anti").unionByName(
            reviews.join(ids, "order_id", "left_semi").where(~early)),
    }
    return stored, deltas


def test_written_layers_are_stored_densely(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    rows = spark.range(5000).selectExpr("md5(string(id)) AS order_id")
    layer = store.write(rows, "ids", "v1")
    assert store.read(layer).count() == 5000
    # 32 hexadecimal digits hold 16 bytes.
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 5000 * 24


def test_risk_model_beats_chance_on_held_out_orders(spark, medium_dir):
    from deliverylens.operators import risk_model

    auc = risk_model.holdout_auc(jobs.cleaned_standard(spark, medium_dir))
    assert auc > 0.6
    scored = jobs.late_delivery_risk_model(spark, medium_dir)
    probs = [r["late_probability"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_risk_models_share_rows_that_are_written_once(spark, small_dir):
    from deliverylens.operators import risk_model

    fact, version = layers.fact_version(spark, small_dir)
    report = jobs.risk_model_holdout(spark, small_dir).first()
    kept = LayerStore(spark).completed("risk_training_rows", version)
    assert kept.rows == fact.rows
    rows = spark.read.parquet(kept.path)
    assert report["test_rows"] == rows.where("split < 200").count()
    jobs.late_delivery_risk_model(spark, small_dir).count()
    assert len(glob.glob(os.path.dirname(kept.path.removeprefix("file:")) + "/data-*")) == 1
    # Only finished traits cross the shuffle, not the coordinates and sizes behind them.
    plan = risk_model.training_rows(LayerStore(spark).read(fact))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window"):].splitlines()[1]
    assert "distance_km" in below and "product_volume_cm3" in below


def test_refresh_resumes_and_counts(spark, small_dir):
    first = {r["layer"]: r["rows"] for r in jobs.raw_to_marts_refresh(spark, small_dir).collect()}
    again = {r["layer"]: r["rows"] for r in jobs.raw_to_marts_refresh(spark, small_dir).collect()}
    assert first == again
    assert first["fact"] == jobs.cleaned_standard(spark, small_dir).count()
    assert first["merged"] == jobs.merged_orders(spark, small_dir).count()
    assert os.environ.get("TEST_DATA_DIR")


def test_findings_report_agrees_with_the_single_findings(spark, small_dir):
    found = {(r["section"], r["finding"], r["key"]): r["value"] for r in jobs.findings_report(spark, small_dir).collect()}
    kpi = jobs.overall_late_rate(spark, small_dir).first()
    assert found[("kpi", "late_rate_pct", None)] == pytest.approx(kpi["late_rate_pct"])
    for r in jobs.yearly_performance(spark, small_dir).collect():
        assert found[("trend", "late_rate_pct", str(r["order_year"]))] == pytest.approx(r["late_rate_pct"])
    welch = jobs.welch_t_test(spark, small_dir).first()
    assert found[("tests", "p_value", "welch_t_test")] == pytest.approx(welch["p_value"])
    cut = jobs.seller_pareto_cutoff(spark, small_dir).first()
    assert found[("pareto", "sellers_for_80", None)] == cut["sellers_for_80"]
    for r in jobs.top_worst_states(spark, small_dir).collect():
        assert found[("regional", "avg_delay", r["seller_state"])] == pytest.approx(r["avg_delay"])
    for r in jobs.bad_review_impact(spark, small_dir).collect():
        assert found[("satisfaction", "pct_of_bad_reviews", r["cohort"])] == pytest.approx(r["pct_of_bad_reviews"])
    for name, statistic in (("student_t_test", "t_statistic"), ("chi_square_test", "statistic"), ("one_way_anova", "f_statistic")):
        test = getattr(jobs, name)(spark, small_dir).first()
        assert found[("tests", statistic, name)] == pytest.approx(test[statistic])
    gap, dispatch = jobs.satisfaction_gap(spark, small_dir).first(), jobs.dispatch_latency(spark, small_dir).first()
    assert found[("satisfaction", "gap_pct", None)] == pytest.approx(gap["gap_pct"])
    assert found[("dispatch", "share_late_over_48h_pct", None)] == pytest.approx(dispatch["share_late_over_48h_pct"])
    for r in jobs.regional_risk_index(spark, small_dir).where("risk_rank <= 5").collect():
        assert found[("regional", "risk_index", r["customer_state"])] == pytest.approx(r["risk_index"])


def test_findings_report_scans_the_fact_once(spark, small_dir, tmp_path):
    store, scanned = LayerStore(spark, str(tmp_path)), []

    def stage(df, name):
        scanned.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return store.stage(df, name, "v")

    result = report.findings_report(jobs.cleaned_standard(spark, small_dir), stage)
    assert scanned == [1]
    assert not any("fact_standard" in path for path in result.inputFiles())


def test_fingerprint_follows_the_input_files(spark, tmp_path):
    from deliverylens.plans.store import input_fingerprint

    folder = str(tmp_path / "table")
    spark.range(10).write.parquet(folder)
    first = input_fingerprint(spark, [folder], salt="t")
    assert input_fingerprint(spark, [folder], salt="t") == first
    spark.range(5).write.mode("append").parquet(folder)
    assert input_fingerprint(spark, [folder], salt="t") != first
    assert input_fingerprint(spark, [folder], salt="other") != input_fingerprint(spark, [folder], salt="t")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_invariants(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = jobs.cleaned_standard(spark, data_dir)
    n = fact.count()
    assert fact.select("order_id", "order_item_id").distinct().count() == n
    keyed = fact.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
                       & F.col("seller_id").isNotNull())
    summary_total = jobs.aggregated_summary(spark, data_dir).agg(F.sum("total_orders")).first()[0]
    assert summary_total == keyed.count()
    curve = jobs.seller_pareto_curve(spark, data_dir).orderBy(F.desc("rank")).first()
    assert curve["pct_of_sellers"] == pytest.approx(100.0)
    assert curve["pct_of_late"] is None or curve["pct_of_late"] == pytest.approx(100.0)
    by_year = jobs.yearly_performance(spark, data_dir).agg(F.sum("total_orders")).first()[0]
    assert by_year == n


def test_csv_export_binds_by_header_name(spark, small_dir, tmp_path):
    items = read_table(spark, small_dir, "order_items")
    # Columns in another order, one extra column, and item numbers written as '1.0'.
    shuffled = items.select(
        "price", F.lit("x").alias("extra"), "seller_id", "order_id",
        F.format_string("%.1f", F.col("order_item_id").cast("double")).alias("order_item_id"),
        "freight_value", "shipping_limit_date", "product_id",
    )
    csv_files.write_csv(shuffled, str(tmp_path / "items_csv"))
    back = csv_files.read_raw_export(spark, str(tmp_path / "items_csv"), "order_items")
    assert back.columns == items.columns
    assert_same_rows(back.collect(), items.collect())


def test_dashboard_kpis_recompute_rates_from_counts(spark, small_dir):
    from deliverylens.plans import marts

    fact = jobs.cleaned_standard(spark, small_dir)
    summary = jobs.aggregated_summary(spark, small_dir)
    year = summary.agg(F.max("order_year")).first()[0]
    state = summary.where(F.col("order_year") == year).orderBy(F.desc("total_orders")).first()["seller_state"]
    k = marts.dashboard_kpis(fact, order_year=year, seller_state=[state]).first()
    part = summary.where((F.col("order_year") == year) & (F.col("seller_state") == state)).agg(
        F.sum("total_orders"), F.sum("late_orders")).first()
    # The summary drops rows with a null customer state; the dashboard keeps them.
    assert k["total_orders"] >= part[0] and k["late_orders"] >= part[1]
    assert k["late_rate_pct"] == round(k["late_orders"] * 100 / k["total_orders"], 2)
    with pytest.raises(ValueError):
        marts.dashboard_kpis(fact, colour="red")
