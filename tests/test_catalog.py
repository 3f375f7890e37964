"""The column dictionary and the city names against small rows and plain Python."""
from __future__ import annotations

import math

from deliverylens import jobs
from deliverylens.operators import catalog
from helpers import RAW_TABLES, assert_same_rows, duck


def test_every_column_is_described(spark, odd_dir):
    con, expected = duck(odd_dir), []
    for table in RAW_TABLES:
        for name, kind in con.execute(f"SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = '{table}'").fetchall():
            values = [v for (v,) in con.execute(f'SELECT "{name}" FROM {table}').fetchall()]
            kept = [v for v in values if v is not None and v == v]
            counts = {}
            for v in kept:
                counts[v] = counts.get(v, 0) + 1
            text = kind == "VARCHAR"
            ends = (min(kept), max(kept)) if kept else (None, None)
            top = min(counts, key=lambda v: (-counts[v], v)) if kept else None
            numbers = (None, None) if text or not kept else tuple(map(float, ends))
            expected.append((
                table, name, "string" if text else "double" if kind == "DOUBLE" else "int", len(values), len(kept), len(counts),
                *numbers, *(ends if text else (None, None)), top if text else None, counts[top] if kept else 0,
            ))
    assert_same_rows(jobs.data_dictionary(spark, odd_dir).collect(), expected)


def test_empty_columns_and_ties_are_described(spark):
    rows = spark.createDataFrame([("b", math.nan, None), ("a", 2.0, None), ("", None, None)], "t string, d double, i int")
    got = {r.column_name: r for r in catalog.data_dictionary({"x": rows}).collect()}
    assert (got["t"].top_text, got["t"].top_rows, got["t"].distinct_values) == ("", 1, 3)
    assert (got["d"].filled_rows, got["d"].max_number, got["i"].data_type, got["i"].top_rows) == (1, 2.0, "int", 0)
    assert [r.rows for r in catalog.data_dictionary({"x": rows.limit(0)}).collect()] == [0, 0, 0]


def test_spellings_of_one_city_get_one_name():
    for spelling in ("São  Paulo", " SAO PAULO / sp ", "são paulo/SP", "sao paulo"):
        assert catalog.plain_city(spelling, "SP") == "sao paulo"
    assert catalog.plain_city("lages / sc / sc", "SC") == "lages / sc"
    assert catalog.plain_city("lages / sc", None) == "lages / sc"
    assert catalog.plain_city("embu-guacu", "SP") == "embu-guacu"
