"""The nearest source found through the grid against all distances."""
from __future__ import annotations

import math
import random

import pytest

from deliverylens.operators import sourcing


def arc_km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_source_over_poles_and_date_line(spark):
    rng = random.Random(1)
    near = lambda: (rng.uniform(-24, -22), rng.uniform(-47, -43))
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    places = [("a", *near()) for _ in range(40)] + [("a", *anywhere()) for _ in range(40)]
    places += [("b", 10.0, 179.99), ("b", 89.9, 0.0), ("b", -10.0, 0.0), ("c", 1.0, 1.0)]
    sources = [("a", *near()) for _ in range(30)] + [("a", *anywhere()) for _ in range(5)] + [("b", 10.0, -179.99), ("b", 89.9, 180.0)]
    schema = "kind string, lat double, lng double"
    got = sourcing.nearest_km(spark.createDataFrame(places, schema), spark.createDataFrame(sources, schema)).collect()
    assert len(got) == len(places)
    for r in got:
        nearest = min((arc_km((r.lat, r.lng), s[1:]) for s in sources if s[0] == r.kind), default=None)
        assert r.km == (nearest if nearest is None else pytest.approx(nearest, rel=1e-9, abs=1e-6))
