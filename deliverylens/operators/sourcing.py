"""How far goods travel, and how far they would from the nearest seller of the same category.

Distances are taken between distinct places, not rows.  Sellers are looked for
in neighbouring cells of a grid, and in wider cells only for places without a
seller nearby, so most pairs of places never meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import EARTH_RADIUS_KM, count_if, haversine_km

#: Cell widths in earth radii, about 60 km and 320 km; cells of the last width reach around the globe.
CELL_WIDTHS = (0.01, 0.05, 2.0)
#: Nearer than a metre is the same place.
SAME_PLACE_KM = 0.001


def _cell(lat: str, lng: str, width: float) -> list[Column]:
    """The cube of a grid through the globe that holds the point: no seam at the date line, none at the poles."""
    across = F.cos(F.radians(lat))
    point = (across * F.cos(F.radians(lng)), across * F.sin(F.radians(lng)), F.sin(F.radians(lat)))
    return [F.floor(c / width) for c in point]


def nearest_km(places: DataFrame, sources: DataFrame) -> DataFrame:
    """(kind, lat, lng, km): distance from each place to the nearest source of its kind.

    ``places`` and ``sources`` have the columns kind, lat and lng without
    repeated rows.  Places whose kind has no source get a null distance.
    """
    key, cell = ["kind", "lat", "lng"], ["x", "y", "z"]
    done, left = [], places.select(*key)
    for width in CELL_WIDTHS:
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = sources.select("kind", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
        for name, at in zip(cell, _cell("to_lat", "to_lng", width)):
            around = around.withColumn(name, at).select("*", F.explode(steps).alias("step")).withColumn(name, F.col(name) + F.col("step")).drop("step")
        here = left.select(*key, *[at.alias(name) for name, at in zip(cell, _cell("lat", "lng", width))])
        near = here.join(around, ["kind", *cell], "left").groupBy(*key).agg(F.min(haversine_km("lat", "lng", "to_lat", "to_lng")).alias("km"))
        if width == CELL_WIDTHS[-1]:
            done.append(near)
        else:
            # Sources outside the neighbouring cells are more than a cell's width away.
            sure = F.coalesce(F.col("km") <= width * EARTH_RADIUS_KM, F.lit(False))
            done.append(near.where(sure))
            left = near.where(~sure)
    return reduce(DataFrame.union, done)


def nearest_seller_distance(fact: DataFrame) -> DataFrame:
    """Mean shipping distance beside that from the nearest seller of the category, per destination state and category.

    A wide gap between the two shows where goods come from afar although a seller is near.
    """
    kind = F.col("product_category_name").alias("kind")
    sources = fact.where("product_category_name is not null and seller_lat is not null and seller_lng is not null").select(
        kind, F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng")
    ).distinct()
    bought = fact.where("customer_state is not null and product_category_name is not null and haversine_distance_km is not null").groupBy(
        "customer_state", kind, F.col("customer_lat").alias("lat"), F.col("customer_lng").alias("lng")
    ).agg(F.count("*").alias("n"), count_if(F.col("is_late")).alias("n_late"), F.sum("haversine_distance_km").alias("sum_km"))
    nearest = nearest_km(bought.select("kind", "lat", "lng").distinct(), sources)
    km = F.when(F.col("km") < SAME_PLACE_KM, 0.0).otherwise(F.col("km"))
    return bought.join(nearest, ["kind", "lat", "lng"]).groupBy("customer_state", F.col("kind").alias("product_category_name")).agg(
        F.sum("n").alias("total_orders"), F.sum("n_late").alias("late_orders"),
        (F.sum("sum_km") / F.sum("n")).alias("avg_km"), (F.sum(km * F.col("n")) / F.sum("n")).alias("avg_nearest_km"),
    )


NEAREST_SELLER_DISTANCE_SQL = """
WITH source AS (
    SELECT DISTINCT product_category_name, seller_lat, seller_lng FROM fact
    WHERE product_category_name IS NOT NULL AND seller_lat IS NOT NULL AND seller_lng IS NOT NULL
), bought AS (
    SELECT product_category_name, customer_state, customer_lat, customer_lng, count(*) AS n,
           count(*) FILTER (is_late) AS n_late, sum(haversine_distance_km) AS sum_km
    FROM fact WHERE product_category_name IS NOT NULL AND customer_state IS NOT NULL AND haversine_distance_km IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT product_category_name, customer_state, customer_lat, customer_lng, any_value(n) AS n, any_value(n_late) AS n_late,
           any_value(sum_km) AS sum_km,
           min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(seller_lat - customer_lat) / 2), 2)
               + cos(radians(customer_lat)) * cos(radians(seller_lat)) * pow(sin(radians(seller_lng - customer_lng) / 2), 2))))) AS km
    FROM bought JOIN source USING (product_category_name) GROUP BY ALL
)
SELECT customer_state, product_category_name, CAST(sum(n) AS BIGINT) AS total_orders, CAST(sum(n_late) AS BIGINT) AS late_orders,
       sum(sum_km) / sum(n) AS avg_km, sum(n * CASE WHEN km < 0.001 THEN 0 ELSE km END) / sum(n) AS avg_nearest_km
FROM nearest GROUP BY customer_state, product_category_name
"""
