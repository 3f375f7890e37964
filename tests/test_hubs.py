"""Hubs against a grid search that closes in on the least mean distance."""
from __future__ import annotations

import math

import numpy as np
import pytest

from deliverylens import jobs
from deliverylens.operators import hubs

SCHEMA = "customer_state string, customer_lat double, customer_lng double, is_late boolean, haversine_distance_km double"


def mean_km(lat, lng, places):
    """Mean great-circle distance of (lat, lng) arrays to weighted places."""
    p, q = np.radians(lat)[..., None], np.radians(places[:, 0])
    turn = np.radians(lng)[..., None] - np.radians(places[:, 1])
    h = np.sin((p - q) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(turn / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, h))) @ places[:, 2] / places[:, 2].sum()


def least_mean_km(places):
    """Finer and finer grids around the best points of the one before, and all places themselves."""
    lat, lng = np.meshgrid(np.linspace(-90, 90, 91), np.linspace(-180, 180, 181))
    best, width = min(mean_km(places[:, 0], places[:, 1], places)), 2.0
    while width > 1e-5:
        cost = mean_km(lat.ravel(), lng.ravel(), places)
        top = np.argsort(cost)[:12]
        best = min(best, cost[top[0]])
        offset = np.linspace(-1.5, 1.5, 13) * width
        dlat, dlng = np.meshgrid(offset, offset)
        at = np.clip(lat.ravel()[top][:, None] + dlat.ravel(), -90, 90)
        lng = lng.ravel()[top][:, None] + dlng.ravel() / np.maximum(0.01, np.cos(np.radians(at)))
        lat, width = at, width / 3
    return best


def states():
    rng = np.random.default_rng(1)
    spread = lambda lat, lng, size, n=60: np.c_[np.clip(rng.normal(lat, size, n), -90, 90), (rng.normal(lng, size, n) + 540) % 360 - 180]
    return {
        "town": np.r_[spread(-23, -46, 0.2), spread(-20, -50, 2)],
        "date line": spread(10, 180, 3),
        "pole": np.c_[rng.uniform(80, 90, 50), rng.uniform(-180, 180, 50)],
        "south pole": np.array([[-89.0, 0], [-89, 120], [-89, -120], [-88, 60]]),
        "one place": np.array([[-3.5, -38.25]] * 4),
        "two places": np.array([[-3.0, -38], [-3, -38], [-3, -38], [-9, -35]]),
        "heavy place": np.r_[spread(-10, -40, 1, 30), [[-10.5, -40.2]] * 20],
        "in a line": np.c_[np.linspace(-30, -5, 40), np.linspace(-50, -35, 40)],
        "two far towns": np.r_[spread(40, -100, 1, 30), spread(-30, 80, 1, 31)],
        "far outliers": np.r_[spread(-8, -36, 0.5), [[50.0, 10], [-8, 140]]],
        "all over": np.c_[np.degrees(np.arcsin(rng.uniform(-1, 1, 80))), rng.uniform(-180, 180, 80)],
    }


def test_no_other_point_is_nearer(spark):
    rows = [(name, *map(float, p), i % 4 == 0, 10.0 * i if i % 2 else None) for name, points in states().items() for i, p in enumerate(points)]
    rows += [("town", None, 1.0, True, 1.0), (None, 1.0, 1.0, True, 1.0)]
    got = {r.customer_state: r for r in hubs.consolidation_hubs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(states())
    for name, points in states().items():
        places, hub = np.c_[points, np.ones(len(points))], got[name]
        least = least_mean_km(places)
        assert hub.mean_hub_km <= least + max(0.001 * least, 0.01), name
        assert hub.mean_hub_km == pytest.approx(float(mean_km(np.array(hub.hub_lat), np.array(hub.hub_lng), places)), abs=1e-5)
        assert hub.total_orders == len(points)
        assert hub.late_rate_pct == pytest.approx(100 * math.ceil(len(points) / 4) / len(points))
    assert got["one place"].mean_hub_km < 1e-3 and got["one place"].mean_seller_km == 20


def test_hubs_of_the_fact(spark, medium_dir):
    fact = jobs.cleaned_standard(spark, medium_dir).where("customer_state is not null and customer_lat is not null and customer_lng is not null")
    places = fact.groupBy("customer_state", "customer_lat", "customer_lng").count().toPandas()
    got = jobs.consolidation_hubs(spark, medium_dir).collect()
    assert len(got) == places["customer_state"].nunique()
    for hub in sorted(got, key=lambda r: -r.total_orders)[:8]:
        of_state = places[places["customer_state"] == hub.customer_state].iloc[:, 1:].to_numpy(float)
        least = least_mean_km(of_state)
        assert hub.mean_hub_km <= least + max(0.001 * least, 0.01)
