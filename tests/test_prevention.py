"""Alerts, buffers and comment terms on a few made-up orders."""
from __future__ import annotations

import datetime as dt

import pytest

from deliverylens.operators import prevention

NOW = dt.datetime(2018, 3, 1, 12)
MERGED = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_delivered_carrier_date string, "
          "order_delivered_customer_date string, order_estimated_delivery_date string, customer_lat double, customer_lng double, "
          "seller_lat double, seller_lng double")


def order(name, status, bought, handed, delivered, promised, km=1.0):
    """Times in days from NOW."""
    at = lambda d: None if d is None else str(NOW + dt.timedelta(days=d))
    return (name, f"c-{name}", status, at(bought), at(handed), at(delivered), at(promised), 0.0, 0.0, 0.0, km)


LISTED = [
    order("plain", "shipped", -3, -1, None, 5.5), order("plain", "shipped", -3, -1, None, 5.5),
    order("later", "delivered", -3, 1, 9, 0.5, None),
]
NOT_LISTED = [
    order("overdue", "shipped", -9, -8, None, -1), order("future", "shipped", 1, None, None, 9), order("gone", "canceled", -3, None, None, 5),
    order("odd", "delivered", -3, -2, None, 5), order("done", "delivered", -9, -8, -2, 5),
]


def past(i):
    late = i % 3 == 0
    return order(f"past{i}", "delivered", -60 + i % 20, -58 + i % 20, (-35 if late else -50) + i % 20, -40 + i % 20, 9.0 if late else 1.0)


def test_alerts_list_open_orders_with_a_promise_ahead(spark):
    merged = spark.createDataFrame(LISTED + NOT_LISTED + [past(i) for i in range(60)], MERGED)
    got = {r.order_id: r for r in prevention.delay_alerts(merged, NOW).collect()}
    assert set(got) == {"plain", "later"}
    assert (got["plain"].customer_id, got["plain"].days_left, got["plain"].handed_over) == ("c-plain", 5, True)
    assert (got["later"].days_left, got["later"].handed_over) == (0, False)
    assert all(0 <= r.late_probability <= 1 for r in got.values())


def test_alerts_use_nothing_that_happened_later(spark):
    rows = LISTED + [past(i) for i in range(60)]
    later = [order(f"x{i}", "delivered", -5, 1, 2 + i, 1) for i in range(30)]
    score = lambda more: {r.order_id: r.late_probability for r in prevention.delay_alerts(spark.createDataFrame(rows + more, MERGED), NOW).collect()}
    with_later, without = score(later), score([])
    assert all(with_later[k] == pytest.approx(without[k]) for k in without)


def test_deliveries_without_a_promise_teach_nothing(spark):
    rows = LISTED + [past(i) for i in range(60)]
    score = lambda more: {r.order_id: r.late_probability for r in prevention.delay_alerts(spark.createDataFrame(rows + more, MERGED), NOW).collect()}
    with_it = score([order("unpromised", "delivered", -20, -19, -9, None)])
    assert with_it == pytest.approx(score([]))


def test_alerts_without_a_past(spark):
    rows = prevention.delay_alerts(spark.createDataFrame(LISTED, MERGED), NOW).collect()
    assert [r.late_probability for r in rows] == [0.5, 0.5]
    assert prevention.delay_alerts(spark.createDataFrame([], MERGED)).collect() == []


def test_buffers_learn_from_earlier_deliveries_only(spark):
    row = lambda route, bought, delivered, delay: (route, dt.datetime(*bought), dt.datetime(*delivered), delay)
    fact = spark.createDataFrame([
        row("a", (2017, 12, 1), (2017, 12, 9), 3), row("a", (2017, 12, 30), (2018, 1, 20), 50),
        row("a", (2018, 2, 1), (2018, 2, 9), 2), row("b", (2018, 2, 1), (2018, 2, 9), 1), row(None, (2018, 2, 1), (2018, 2, 9), -4),
    ], "shipping_route string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, delivery_delay bigint")
    got = {r.order_quarter: tuple(r)[1:] for r in prevention.eta_buffer_backtest(fact).collect()}
    assert got["Q4-2017"] == (2, 0.0, 100.0, 100.0, 26.5, 26.5)
    assert got["Q1-2018"] == (3, 1.0, pytest.approx(200 / 3), pytest.approx(100 / 3), pytest.approx(7 / 3), 2.0)


def test_terms_ignore_case_accents_and_signs(spark):
    assert prevention.comment_terms("NÃO chegou!!não_2x\nCHEGOU² Пришёл👍") == ["chegou", "nao", "x", "пришел"]
    fact = spark.createDataFrame([
        ("1", True, "Atrasou, atrasou"), ("1", True, "Atrasou, atrasou"), ("2", True, "ruim"), ("3", False, "bom. atrasou"), ("4", False, "..."), ("5", True, None),
    ], "order_id string, is_late boolean, review_comment_message string")
    got = {r.term: tuple(r)[1:] for r in prevention.late_comment_terms(fact).collect()}
    assert got == {"atrasou": (1, 1, 50.0, 50.0, 1.0), "ruim": (1, 0, 50.0, 0.0, None), "bom": (0, 1, 0.0, 50.0, 0.0)}
