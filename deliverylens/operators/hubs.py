"""Where a consolidation hub would stand: the point of least mean distance to a state's buyers.

That point, the geometric median on the globe, has no closed form.  It is
found in a few aggregations over all buyers.  Each pass sorts a state's buyers
into cells around the hub found before; a cell's width is a fortieth of its
distance, so there are few cells, whatever the number of buyers, and the mean
distance from the hub hardly changes when a cell's buyers stand at its middle.
Each state's cells then give a better hub, around which the next pass is finer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import EARTH_RADIUS_KM, count_if, haversine_km, pct

#: Cell width over distance.  Its square, halved, bounds the relative error of a pass that starts at the hub.
CELL_WIDTH = 1 / 40
PASSES = 3
_INNER_KM = 0.005  # all buyers this near to the old hub share one cell
_TURNS = 2000
_SLOPE = 1e-4  # a mean distance that can fall by less than this share of the way is the least


def _angles(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(1, np.linalg.norm(points - at, axis=1) / 2))


def _descend(points: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Weiszfeld steps along the globe from ``at`` (unit vectors; weights sum to 1)."""
    for _ in range(_TURNS):
        angles = _angles(points, at)
        away = angles > 1e-10
        toward = points[away] - (points[away] @ at)[:, None] * at
        length = np.linalg.norm(toward, axis=1)
        toward /= np.maximum(length, 1e-300)[:, None]
        pull = weights[away] @ toward
        strength, here = np.linalg.norm(pull), weights[~away].sum()
        # The weight that stands at the point itself holds it back.
        if strength - here <= _SLOPE:
            break
        step = (1 - here / strength) * pull / (weights[away] / angles[away]).sum()
        size = np.linalg.norm(step)
        moved = np.cos(size) * at + np.sin(size) * step / size
        at = moved / np.linalg.norm(moved)
        if size < 1e-7:  # creeping towards a buyer's place: try the place itself
            nearest = points[np.argmin(_angles(points, at))]
            if weights @ _angles(points, nearest) <= weights @ _angles(points, at):
                at = nearest
    return at


def median_point(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The unit vector with the least weighted mean angle to ``points`` (unit vectors).

    On a globe there can be several hollows, so the search starts at the best
    of points spread over the whole globe, of the heaviest places and of their mean.
    """
    weights = weights / weights.sum()
    i = np.arange(400) + 0.5
    z, turn = 1 - i / 200, np.pi * (1 + 5 ** 0.5) * i
    ring = np.sqrt(1 - z ** 2)
    mean = weights @ points
    starts = np.vstack([
        np.stack([ring * np.cos(turn), ring * np.sin(turn), z], axis=1),
        points[np.argsort(-weights, kind="stable")[:20]],
        [mean / np.linalg.norm(mean)] if np.linalg.norm(mean) > 1e-9 else points[:1],
    ])
    cost = lambda at: weights @ _angles(points, at)
    best = sorted(starts.tolist(), key=lambda at: cost(np.array(at)))[:5]
    return min((_descend(points, weights, np.array(at)) for at in best), key=cost)


def _hub_of_cells(cells: pd.DataFrame) -> pd.DataFrame:
    vectors, weights = cells[["x", "y", "z"]].to_numpy(), cells["n"].to_numpy(float)
    length = np.linalg.norm(vectors, axis=1)
    whole = length > 1e-12
    x, y, z = median_point(vectors[whole] / length[whole, None], weights[whole])
    return pd.DataFrame({
        "customer_state": cells["customer_state"].iloc[:1],
        "hub_lat": np.degrees(np.arctan2(z, np.hypot(x, y))), "hub_lng": np.degrees(np.arctan2(y, x)),
    })


def _nearer_hubs(places: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """One hub per state from its buyers' cells around ``hubs`` (at first, around the north pole)."""
    if hubs is None:
        around = places.withColumns({"hub_lat": F.lit(90.0), "hub_lng": F.lit(0.0)})
    else:
        around = places.join(hubs, "customer_state")
    p1, p2 = F.radians("hub_lat"), F.radians("customer_lat")
    turn, lng = F.radians(F.col("customer_lng") - F.col("hub_lng")), F.radians("customer_lng")
    bearing = F.atan2(F.sin(turn) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(turn))
    km = haversine_km("hub_lat", "hub_lng", "customer_lat", "customer_lng")
    outside = km > _INNER_KM
    if hubs is None:  # no hub yet: cells of equal size all over the globe
        ring, sector = F.floor(km / (EARTH_RADIUS_KM * CELL_WIDTH)), F.floor(bearing / CELL_WIDTH)
    else:
        ring = F.when(outside, F.floor(F.log(km / _INNER_KM) / CELL_WIDTH)).otherwise(-1)
        sector = F.when(outside, F.floor(bearing / CELL_WIDTH)).otherwise(0)
    n = F.col("n")
    cells = around.groupBy("customer_state", ring.alias("ring"), sector.alias("sector")).agg(
        F.sum("n").alias("n"), F.sum(n * F.cos(p2) * F.cos(lng)).alias("x"), F.sum(n * F.cos(p2) * F.sin(lng)).alias("y"),
        F.sum(n * F.sin(p2)).alias("z"),
    )
    return cells.groupBy("customer_state").applyInPandas(_hub_of_cells, "customer_state string, hub_lat double, hub_lng double")


def consolidation_hubs(fact: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Per destination state the point nearest to its buyers on average, each item row counting once.

    Beside it the state's rows, late rate and mean distance from today's
    sellers.  ``mean_hub_km`` is measured from the returned point over all rows
    and exceeds the least possible mean by no more than 0.1% or 10 metres.
    Rows without a state or coordinates are left out.  ``stage`` can write
    intermediates that are read again.
    """
    # One row per place: a state's rows share the coordinates of their zip codes.
    places = stage(
        fact.where("customer_state is not null and customer_lat is not null and customer_lng is not null")
        .groupBy("customer_state", "customer_lat", "customer_lng").agg(
            F.count("*").alias("n"), count_if(F.col("is_late")).alias("late"),
            F.sum("haversine_distance_km").alias("km"), F.count("haversine_distance_km").alias("with_km"),
        ), "hub_places",
    )
    hubs = None
    for i in range(PASSES + 1):
        hubs = stage(_nearer_hubs(places, hubs), f"hubs_{i}")
    to_hub = haversine_km("hub_lat", "hub_lng", "customer_lat", "customer_lng")
    return places.join(hubs, "customer_state").groupBy("customer_state", "hub_lat", "hub_lng").agg(
        F.sum("n").alias("total_orders"), F.sum("late").alias("late"), F.try_divide(F.sum("km"), F.sum("with_km")).alias("mean_seller_km"),
        (F.sum(F.col("n") * to_hub) / F.sum("n")).alias("mean_hub_km"),
    ).select(
        "customer_state", "total_orders", pct("late", "total_orders").alias("late_rate_pct"), "mean_seller_km",
        "hub_lat", "hub_lng", "mean_hub_km",
    )
