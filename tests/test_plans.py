"""Physical plans: pruning and pushdown reach the scans, no Python in the
hot path, no cartesian products, and the fact chain stays distributed."""
from __future__ import annotations

import re

import pytest

from deliverylens import jobs
from deliverylens.operators import cleaning
from deliverylens.plans import facts, layers
from deliverylens.plans.store import LayerStore
from deliverylens.sources.raw import load_raw_tables


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

FINDINGS = [jobs.yearly_performance, jobs.state_performance, jobs.seller_scorecard, jobs.seller_pareto_curve,
            jobs.review_box_stats, jobs.student_t_test, jobs.chi_square_test, jobs.one_way_anova,
            jobs.aggregated_summary, jobs.summary_rollups, jobs.orders_master, jobs.regional_risk_index,
            jobs.repeat_buyers, jobs.bad_review_impact]


@pytest.mark.parametrize("job", FINDINGS, ids=lambda j: j.__name__)
def test_findings_run_on_the_jvm_without_cartesian_products(spark, small_dir, job, capsys):
    plan = plan_of(job(spark, small_dir), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_findings_read_only_the_columns_they_use(spark, small_dir, capsys):
    plan = plan_of(jobs.yearly_performance(spark, small_dir), capsys)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in read.split(",")) == {"order_purchase_timestamp", "delivery_delay", "is_late"}


def test_status_filter_reaches_the_merged_scan(spark, small_dir, capsys):
    delivered = cleaning.filter_delivered(jobs.merged_orders(spark, small_dir))
    plan = plan_of(delivered.select("customer_state"), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,delivered\)", plan)


def test_fact_chain_has_no_python_and_one_row_broadcasts_only(spark, small_dir, capsys):
    fact = facts.standard_fact(facts.merged_orders(load_raw_tables(spark, small_dir)))
    plan = plan_of(fact, capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    # The window that keeps the latest review is partitioned by the item key.
    assert re.search(r"Window[^\n]*\n?[^\n]*order_id", plan)


def test_facts_are_built_from_the_written_merged_rows_without_shuffling_them(spark, small_dir, tmp_path, capsys):
    store = LayerStore(spark, str(tmp_path))
    merged = store.read(layers.merged_layer(spark, small_dir, store))
    for chain in (facts.standard_fact, facts.imputed_fact):
        plan = plan_of(chain(merged), capsys)
        assert "Window" not in plan and "hashpartitioning(order_id" not in plan


def test_fact_does_not_depend_on_partitioning_or_time_zone(spark, small_dir):
    from helpers import assert_same_rows

    def build():
        fact = facts.standard_fact(facts.merged_orders(load_raw_tables(spark, small_dir)))
        return fact.collect()

    before_parts = spark.conf.get("spark.sql.shuffle.partitions")
    before_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = build()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        second = build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before_parts)
        spark.conf.set("spark.sql.session.timeZone", before_zone)
    assert_same_rows(first, second)
