"""Durable layer store: every pipeline layer is written to the cluster's shared
checkpoint folder, keyed by a fingerprint of its inputs.

* A layer is complete only when a manifest exists; the manifest is written
  after the data, so a stop at any point leaves either a whole layer or an
  unfinished attempt that no reader takes, and the next run builds anew.
* Each input version gets its own folder, so a rerun on the same inputs is a
  no-op and a rerun on changed inputs never mixes old and new files.
* Intermediate results that are read more than once (for example the rows a
  median is computed over and then filled) are staged as Parquet in the same
  place, which cuts lineage and survives the loss of executors.

The root is ``spark.checkpoint.dir`` when the session names one (the shared
folder on a cluster).  Only a local session may leave it unset and use a
folder under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Random ids fill most of a layer; this codec stores them in about half their length.
PARQUET_OPTIONS = {"compression": "zstd"}

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(key: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(key, threading.Lock())


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written layers and staged intermediates."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/deliverylens_checkpoints"


_FINISHED: dict[str, Layer] = {}


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Fingerprint of the files behind ``paths``: their names, sizes and
    modification times, read from the file listing (no file data).

    It is taken anew at every call, so a table rewritten under the same file
    name counts as changed.
    """
    # The binary-file source lists path, size and modification time of each
    # file; without its content column it reads no file data.
    meta = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
    # Combine the per-file entries on the executors with two independent,
    # order-free hash sums, so the listing itself never reaches the driver.
    entry = F.concat_ws("\x1f", "path", F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string"))
    sums = meta.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.pmod(F.xxhash64(F.lit(1), entry), F.lit(2_147_483_647))).alias("h1"),
        F.sum(F.pmod(F.xxhash64(F.lit(2), entry), F.lit(2_147_483_629))).alias("h2"),
    ).first()
    return hashlib.sha1(f"{salt}|{sums['files']}|{sums['h1']}|{sums['h2']}".encode()).hexdigest()[:16]


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` is one file and not a folder of files."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path").first()
    return found is not None and found["path"].rsplit("/", 1)[-1] == path.rstrip("/").rsplit("/", 1)[-1]


@dataclass
class Layer:
    name: str
    path: str
    rows: int


class LayerStore:
    """Writes layers whole, once per input version, under a shared root.

    Every build attempt writes its own ``data-<id>`` folder and then its own
    ``_manifest-<id>`` naming that folder and its row count.  A layer is
    complete when any manifest exists.  Attempts never write to the same
    place, so concurrent builders (other processes, other drivers) cannot
    corrupt each other, and an attempt stopped before its manifest leaves
    nothing that a reader would take.
    """

    MANIFEST_SCHEMA = "layer string, version string, rows bigint, path string"

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")

    def layer_dir(self, layer: str, version: str) -> str:
        return f"{self.root}/layers/{layer}/v={version}"

    def completed(self, layer: str, version: str) -> Layer | None:
        """The finished layer for this version, or None."""
        try:
            rows = (
                self.spark.read.schema(self.MANIFEST_SCHEMA)
                .json(f"{self.layer_dir(layer, version)}/_manifest-*")
                .orderBy("path")
                .limit(1)
                .collect()
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if not rows:
            return None
        return Layer(layer, rows[0]["path"], int(rows[0]["rows"]))

    def write(self, df: DataFrame, layer: str, version: str, fmt: str = "parquet",
              partition_by: list[str] | None = None, options: dict | None = None,
              read_options: dict | None = None) -> Layer:
        """Write ``df`` as a new attempt of the layer, then its manifest with
        the written row count."""
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.layer_dir(layer, version)}/data-{attempt}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in ((PARQUET_OPTIONS if fmt == "parquet" else {}) | (options or {})).items():
            writer = writer.option(k, v)
        writer.save(path)
        reader = self.spark.read.format(fmt)
        for k, v in (read_options if read_options is not None else options or {}).items():
            reader = reader.option(k, v)
        rows = reader.load(path).count()
        (
            self.spark.createDataFrame([(layer, version, rows, path)], self.MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.layer_dir(layer, version)}/_manifest-{attempt}")
        )
        return Layer(layer, path, rows)

    def ensure(self, layer: str, version: str, build, fmt: str = "parquet",
               partition_by: list[str] | None = None, options: dict | None = None,
               read_options: dict | None = None) -> Layer:
        """Return the finished layer, building it with ``build()`` if needed."""
        key = self.layer_dir(layer, version)
        with _lock_for(key):
            if key in _FINISHED:
                return _FINISHED[key]
            done = self.completed(layer, version)
            if done is None:
                done = self.write(build(), layer, version, fmt, partition_by, options, read_options)
            _FINISHED[key] = done
            return done

    def read(self, layer: Layer, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(layer.path)

    def stage(self, df: DataFrame, name: str, version: str) -> DataFrame:
        """Write an intermediate result once and read it back (cuts lineage)."""
        path = f"{self.root}/stage/{name}/v={version}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
        return self.spark.read.parquet(path)
