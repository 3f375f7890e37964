"""Session settings sized to the input.

``recommended_conf`` turns the size of the raw tables into shuffle and scan
settings so that partitions fit in executor memory; ``input_bytes`` measures
that size from the file listing (no data is read).  All settings are SQL
settings that can be applied to a running session with ``apply``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.raw import RAW_SCHEMAS, table_path

MB = 1 << 20
# The merged table carries each order once per item and review, and Parquet
# expands in memory; shuffle volume is budgeted as a multiple of the input.
SHUFFLE_EXPANSION = 4


def input_bytes(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> int:
    """Total size of the raw tables' files under ``data_dir``."""
    frames = [
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(data_dir, t))
        .select("length")
        for t in (tables or list(RAW_SCHEMAS))
    ]
    listing = frames[0]
    for f in frames[1:]:
        listing = listing.unionByName(f)
    return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def recommended_conf(total_input_bytes: int, partition_bytes: int = 128 * MB,
                     scan_bytes: int = 256 * MB, min_partitions: int = 8) -> dict[str, str]:
    """Adaptive-execution and partition settings for an input of this size."""
    partitions = max(min_partitions, math.ceil(total_input_bytes * SHUFFLE_EXPANSION / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(spark: SparkSession, conf: dict[str, str]) -> None:
    for key, value in conf.items():
        spark.conf.set(key, value)
