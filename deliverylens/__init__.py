"""Delivery-performance analytics for a marketplace, built on Spark DataFrames.

The package turns raw marketplace exports (orders, items, buyers, sellers,
products, reviews, zip coordinates and a category glossary) into one cleaned
fact table of delivered order items, and computes late-delivery KPIs,
scorecards, concentration curves, hypothesis tests and BI extracts from it.

Layout:

* ``sources``   -- reading the raw tables by name with declared types; CSV I/O.
* ``functions`` -- column expressions (lead times, distance, labels, rounding)
  and distribution functions for p-values.
* ``operators`` -- DataFrame-to-DataFrame building blocks: joins, cleaning,
  aggregates, rankings, statistical tests, data checks, the risk model.
* ``plans``     -- the layer chains (merged table, the three cleaned facts,
  the BI marts) and the durable layer store they are written to.
* ``streaming`` -- Structured Streaming versions of the running KPIs.
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
