"""Comparison helpers for the tests."""
from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (dt.datetime, dt.date)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def as_bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same_rows(got, expected, rel=1e-9, abs_=1e-9):
    a, b = as_bag(got), as_bag(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert x == y, (ra, rb)


RAW_TABLES = ["shop_orders", "order_items", "shop_customers", "shop_sellers", "shop_products",
              "order_reviews", "geolocation", "category_translation"]


def duck(data_dir: str):
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
