"""Lateness findings against figures worked out by hand on a few made-up rows."""
from __future__ import annotations

import datetime as dt
import math

import pytest

from deliverylens import jobs
from deliverylens.operators import lateness

DAY = dt.datetime(2018, 3, 1)
SCHEMA = ("seller_id string, seller_state string, customer_state string, product_category_name string, review_score int, is_late boolean, "
          "delivery_delay bigint, estimated_delivery_days bigint, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def row(seller, state, category, score, promised, approval, dispatch, transit):
    """An item bought on 1 March; parts in hours, the promise in days."""
    approved = DAY + dt.timedelta(hours=approval)
    handed = None if dispatch is None else approved + dt.timedelta(hours=dispatch)
    delivered = (handed or approved) + dt.timedelta(hours=transit)
    delay = (delivered - DAY).days - promised
    return (seller, "SP", state, category, score, delay > 0, delay, promised, DAY, approved, handed, delivered, DAY + dt.timedelta(days=promised))


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        row("a", "AM", "toys", 1, 5, 24, 72, 72),     # 7 days: late by 2; with 48 hours of handover still 6 days
        row("a", "AM", "toys", 5, 6, 24, 72, 72),     # 7 days: late by 1; with 48 hours in time
        row("b", "RJ", None, 4, 9, 24, 24, 72),       # 5 days: early by 4
        row("b", None, "toys", None, 2, 0, 24, 72),   # 4 days: late by 2
        row("c", "XX", "toys", 3, 9, 24, None, 24),   # no handover time, early by 7
    ], SCHEMA)


def test_underestimate_by_region(spark, fact):
    regions = spark.createDataFrame([("AM", "North"), ("RJ", "Southeast")], "state string, region string")
    got = sorted(map(tuple, lateness.eta_underestimate_by_region(fact, regions).collect()))
    assert got == [("North", 2, 2, 1.5, 1.5), ("Southeast", 1, 0, None, -4.0)]


def test_sla_impact(fact):
    got = {r.seller_group: r for r in lateness.dispatch_sla_impact(fact).collect()}
    assert tuple(got["breach"])[1:] == (1, 2, 2, pytest.approx(200 / 3), 1, 50.0)
    assert tuple(got["keep"])[1:] == (1, 2, 1, pytest.approx(100 / 3), 1, 0.0)
    assert tuple(got["unmeasured"])[1:] == (1, 1, 0, 0.0, 0, None)


def test_breakdown_parts_sum_to_the_whole(fact):
    got = {r.part: r for r in lateness.lateness_breakdown(fact).collect()}
    assert (got["dispatch"].late_hours, got["dispatch"].on_time_hours) == (56.0, 24.0)
    assert got["promise"].late_hours == pytest.approx(-24 * 13 / 3)
    assert sum(r.share_pct for r in got.values()) == pytest.approx(100)


def test_dashboard_figures_of_each_selection(fact):
    rows = lateness.dashboard_figures(fact).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(got) == len(rows)
    assert got[(None,) * 5] == (5, 3, 60.0, pytest.approx(-6 / 5), 48.0, 0.5)
    assert got[(2018, "Q1-2018", "SP", "AM", "toys")] == (2, 2, 100.0, 1.5, 72.0, None)
    assert got[(None, None, None, None, "toys")][0] == 4
    assert not any(key[3] == "RJ" and key[4] is not None for key in got)


def test_drivers_solve_the_likelihood_equations(spark, small_dir):
    fact = jobs.cleaned_standard(spark, small_dir)
    weights = {r.trait: r for r in lateness.late_delivery_drivers(fact).collect()}
    assert set(weights) == {"distance_km", "weight_g", "dispatch_hours", "promised_days", "holiday"}
    assert all(math.isclose(r.odds_ratio, math.exp(r.weight)) for r in weights.values())
    assert weights["distance_km"].weight > 0 > weights["promised_days"].weight
