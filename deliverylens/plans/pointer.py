"""Pointers: a fixed place that names what is current.

Each move adds one small numbered entry, and the highest number counts.  An
entry appears in one step when its file is committed, so readers see the old
target or the new one, never something half done, and nothing is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class Pointer:
    """What is current at ``place``: a path and the number of what it covers."""

    ENTRY = "number bigint, path string, upto bigint"

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")

    def current(self):
        """The newest entry (number, path, upto), or None before the first move."""
        try:
            entries = self.spark.read.schema(self.ENTRY).json(f"{self.place}/entry-*")
            return max(entries.collect(), key=lambda e: (e["number"], e["path"]), default=None)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def move(self, path: str, upto: int = 0) -> None:
        """Make ``path``, which must be finished, the current one."""
        now = self.current()
        if now is not None and (now["path"], now["upto"]) == (path, upto):
            return
        number = now["number"] + 1 if now else 1
        self.spark.createDataFrame([(number, path, upto)], self.ENTRY).coalesce(1).write.mode("errorifexists").json(
            f"{self.place}/entry-{number:09d}-{uuid.uuid4().hex[:8]}"
        )
