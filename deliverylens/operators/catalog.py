"""What the raw tables hold: a dictionary of their columns and one name per city."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def _kind(data_type) -> str:
    if isinstance(data_type, StringType):
        return "string"
    return "double" if isinstance(data_type, (DoubleType, FloatType)) else "int"


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, fill, distinct values, range and commonest value of every column of ``tables``.

    Each table is read once.  Its values are counted column by column, and the
    columns are then described from the counts, so a value that fills a whole
    column is one row after the first step.  NaN counts as null.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name, _kind(f.dataType)) for t, df in tables.items() for f in df.schema]

    def values(name: str, df: DataFrame) -> DataFrame:
        cells = []
        for f in df.schema:
            text = _kind(f.dataType) == "string"
            number = F.lit(None) if text else F.nanvl(F.col(f.name).cast("double"), F.lit(None).cast("double"))
            cells.append(F.struct(
                F.lit(f.name).alias("column_name"), (F.col(f.name) if text else F.lit(None)).cast("string").alias("text"),
                number.cast("double").alias("number"),
            ))
        return df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("cell")).select("table_name", "cell.*")

    key = ["table_name", "column_name"]
    counts = reduce(DataFrame.union, [values(t, df) for t, df in tables.items()]).groupBy(*key, "text", "number").agg(F.count("*").alias("n"))
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    # The commonest value first, then the first in code point order.
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), F.col("text"))))
    described = counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n"))).alias("filled_rows"), F.count_if(filled).alias("distinct_values"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("text").alias("min_text"), F.max("text").alias("max_text"), top.alias("top"),
    )
    listed = spark.createDataFrame(columns, "table_name string, column_name string, data_type string")
    return listed.join(described, key, "left").select(
        *key, "data_type", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled_rows", "distinct_values")],
        "min_number", "max_number", "min_text", "max_text", F.col("top.text").alias("top_text"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"),
    )


def plain_city(spelling: str, state: str | None) -> str:
    """The city without accents, case, padding and a final '/ state'."""
    letters = (c for c in unicodedata.normalize("NFD", spelling) if not unicodedata.category(c).startswith("M"))
    name = "".join(letters).lower()
    if state is not None:
        name = re.sub(rf"\s*/\s*{re.escape(state.lower())}\s*\Z", "", name)
    return " ".join(name.split())


@F.pandas_udf(StringType())
def _plain_cities(spelling: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([plain_city(s, None if pd.isna(t) else t) for s, t in zip(spelling, state)], dtype=object)


def city_names(places: list[DataFrame]) -> DataFrame:
    """The name of the city behind every spelling, with the rows that use it.

    ``places`` have the columns state and spelling.  Rows are counted first, so
    only distinct spellings are taken apart.
    """
    spellings = reduce(DataFrame.union, [p.select("state", "spelling") for p in places]).where("spelling is not null")
    counted = spellings.groupBy("state", "spelling").agg(F.count("*").alias("rows"))
    return counted.select("state", "spelling", _plain_cities("spelling", "state").alias("city_name"), "rows")


CITY_NAMES_SQL = r"""
WITH place AS (
    SELECT customer_state AS state, customer_city AS spelling FROM shop_customers
    UNION ALL SELECT seller_state, seller_city FROM shop_sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
), plain AS (
    SELECT state, spelling, lower(strip_accents(spelling)) AS city, count(*) AS n FROM place WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT state, spelling,
       trim(regexp_replace(CASE WHEN state IS NULL THEN city ELSE regexp_replace(city, '\s*/\s*' || lower(state) || '\s*$', '') END, '\s+', ' ', 'g')) AS city_name,
       n AS rows
FROM plain
"""
