"""Layer builders: raw tables -> merged table -> cleaned facts, each written
once per input version to the shared layer store and read back from there.

Findings read the written standard fact instead of re-running the joins,
the same way the analysis notebooks of a data team read the cleaned table.
A layer's version combines the fingerprint of its input files with the number
of its format, so a change to either rebuilds it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deliverylens.operators.cleaning import LATEST_REVIEW, mark_latest_review
from deliverylens.plans import facts, marts
from deliverylens.plans.pointer import Pointer
from deliverylens.plans.store import Layer, LayerStore, input_fingerprint
from deliverylens.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from deliverylens.sources.raw import RAW_SCHEMAS, load_raw_tables, table_path

ALL_TABLES = list(RAW_SCHEMAS)
LEAN_TABLES = [
    "shop_orders", "order_items", "shop_customers", "shop_sellers", "order_reviews", "geolocation",
]


#: Raise this number when a change of the code changes what a layer holds.
LAYER_FORMAT = 5


def raw_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    paths = [table_path(data_dir, t) for t in tables]
    return input_fingerprint(spark, paths, salt=f"{LAYER_FORMAT}|{','.join(tables)}")


def _stage_medians(store: LayerStore, version: str):
    # The input is a written table whose items are marked, so rows are read
    # again at the cost of a scan and only the group medians are worth staging.
    def stage(df: DataFrame, name: str) -> DataFrame:
        if name.endswith(("_delivered", "_items")):
            return df
        return store.stage(df, name, version)
    return stage


def merged_layer(spark: SparkSession, data_dir: str, store: LayerStore | None = None,
                 lean: bool = False) -> Layer:
    """The written merged rows, with each item's latest review marked."""
    store = store or LayerStore(spark)
    tables = LEAN_TABLES if lean else ALL_TABLES
    version = raw_version(spark, data_dir, tables)
    name = "merged_lean" if lean else "merged"
    return store.ensure(
        name, version, lambda: mark_latest_review(facts.merged_orders(
            load_raw_tables(spark, data_dir, tables), lambda df, side: store.stage(df, f"{name}_{side}", version)
        ))
    )


def merged_orders(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """The written merged table, without the marks that the facts are built from."""
    store = store or LayerStore(spark)
    return store.read(merged_layer(spark, data_dir, store)).drop(LATEST_REVIEW)


def fact_layer(spark: SparkSession, data_dir: str, variant: str = "standard",
               store: LayerStore | None = None) -> Layer:
    """Build (or reuse) the written cleaned fact of the given variant."""
    store = store or LayerStore(spark)
    lean = variant == "lean"
    merged = merged_layer(spark, data_dir, store, lean=lean)
    version = Path(merged.path).parent.name.removeprefix("v=")
    chain = {"standard": facts.standard_fact, "imputed": facts.imputed_fact, "lean": facts.lean_fact}[variant]
    stage = _stage_medians(store, version)
    return store.ensure(
        f"fact_{variant}", version, lambda: chain(store.read(merged), stage=stage)
    )


def standard_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written standard fact for the raw tables under ``data_dir``."""
    store = LayerStore(spark)
    return store.read(fact_layer(spark, data_dir, "standard", store))


MARTS = {"orders_master": marts.orders_master, "aggregated_summary": marts.aggregated_summary}


def mart_layer(spark: SparkSession, data_dir: str, name: str,
               store: LayerStore | None = None) -> Layer:
    """Export a BI extract of the standard fact as CSV with title-case headers.

    The finished export becomes the current one (see ``current_export``).
    """
    store = store or LayerStore(spark)
    fact = fact_layer(spark, data_dir, "standard", store)
    version = Path(fact.path).parent.name.removeprefix("v=")
    export = store.ensure(
        name, version,
        lambda: marts.with_title_headers(MARTS[name](store.read(fact))),
        fmt="csv", options=WRITE_OPTIONS, read_options=READ_OPTIONS,
    )
    _export_pointer(store, name).move(export.path)
    return export


def _export_pointer(store: LayerStore, name: str) -> Pointer:
    return Pointer(store.spark, f"{store.root}/exports/{name}")


def current_export(spark: SparkSession, name: str, store: LayerStore | None = None) -> str | None:
    """Folder of the latest finished export of a BI extract, or None before the first.

    A store holds the exports of one marketplace; whichever was finished last
    is the current one.
    """
    entry = _export_pointer(store or LayerStore(spark), name).current()
    return entry["path"] if entry else None


def publish_table(spark: SparkSession, name: str, table: str, store: LayerStore | None = None) -> None:
    """Let the catalog's ``table`` show the current export of the extract ``name``.

    The table keeps its name; its location moves in one step.  BI tools that
    read through the catalog need no path.
    """
    path = current_export(spark, name, store)
    if path is None:
        raise ValueError(f"{name} was never exported")
    if spark.catalog.tableExists(table):
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    else:
        typed = spark.read.options(**READ_OPTIONS, inferSchema="true").csv(path).schema
        spark.catalog.createTable(table, path=path, source="csv", schema=typed, **READ_OPTIONS)


def fact_version(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> tuple[Layer, str]:
    store = store or LayerStore(spark)
    fact = fact_layer(spark, data_dir, "standard", store)
    return fact, Path(fact.path).parent.name.removeprefix("v=")


def refresh_marts(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> list[Layer]:
    """Raw tables -> merged -> standard fact -> both BI extracts, in order.

    Each layer reads the written output of the one before.  Layers whose
    output for the current inputs is complete are skipped, so a rerun after
    a stop resumes where it stopped; changed inputs give new versions and
    every layer is rebuilt.
    """
    store = store or LayerStore(spark)
    merged = merged_layer(spark, data_dir, store)
    fact = fact_layer(spark, data_dir, "standard", store)
    master = mart_layer(spark, data_dir, "orders_master", store)
    summary = mart_layer(spark, data_dir, "aggregated_summary", store)
    return [
        Layer("merged", merged.path, merged.rows),
        Layer("fact", fact.path, fact.rows),
        Layer("orders_master", master.path, master.rows),
        Layer("aggregated_summary", summary.path, summary.rows),
    ]


def fact_by_year_layer(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> Layer:
    """The standard fact written with one folder per purchase year."""
    from pyspark.sql import functions as F

    store = store or LayerStore(spark)
    fact, version = fact_version(spark, data_dir, store)
    return store.ensure(
        "fact_by_year", version,
        lambda: store.read(fact).withColumn("order_year", F.year("order_purchase_timestamp")),
        partition_by=["order_year"],
    )


# SQL statements of the results, over the views ``merged`` and ``fact``.
FACT_BY_YEAR_SQL = """
SELECT year(order_purchase_timestamp)::INT AS order_year, count(*)::BIGINT AS rows FROM fact GROUP BY 1
"""

REFRESH_COUNTS_SQL = """
SELECT 'merged' AS layer, (SELECT count(*) FROM merged)::BIGINT AS rows
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)::BIGINT
UNION ALL SELECT 'orders_master', least(30000, (SELECT count(*) FROM fact))::BIGINT
UNION ALL SELECT 'aggregated_summary', (
    SELECT count(*) FROM (SELECT DISTINCT seller_state, customer_state, year(order_purchase_timestamp),
                                 quarter(order_purchase_timestamp), seller_id
                          FROM fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
                                      AND seller_id IS NOT NULL))::BIGINT
"""
