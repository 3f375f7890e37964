"""Quartile bucket digests: short fingerprints whose distance tells how alike two texts are.

Every three consecutive bytes of a text are hashed to a bucket.  A bucket's
count is encoded by the quartile it falls in among all buckets, in two bits, and
the text's length in one byte on a logarithmic scale.  Two digests are compared
by the quartile steps between their buckets and the difference in length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.llm.common import staged

#: Buckets (a power of two).  More of them tell texts of one language apart better.
BUCKETS = 512
#: Bytes counted at once, which bounds the memory for long texts.
PIECE = 1 << 18
LENGTH_STEP = 1.25


def digest(data: bytes) -> bytes:
    """Length code, then a two-bit quartile code for each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    padded = data.ljust(3, b"\0") if data else data  # one or two bytes make a triplet too
    for i in range(0, max(0, len(padded) - 2), PIECE):
        b = np.frombuffer(padded[i:i + PIECE + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > edges).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    length = min(255, round(math.log(len(data) + 1, LENGTH_STEP)))
    return bytes([length]) + packed.astype(np.uint8).tobytes()


#: Difference of two buckets by their quartiles; opposite ones weigh double.
_STEPS = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]])


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, down to 0; the difference score is capped at that of unrelated texts.

    Unrelated texts differ as much as two digests whose buckets are shuffled.
    Short texts leave most buckets empty, so what they share there says nothing.
    """
    u, v = ((np.frombuffer(z, np.uint8, offset=1)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).ravel() for z in (a, b))
    unrelated = np.bincount(u, minlength=4) @ _STEPS @ np.bincount(v, minlength=4) / len(u)
    score = _STEPS[u, v].sum() / max(unrelated, 1) + abs(a[0] - b[0]) / 64
    return max(0.0, 1.0 - float(score))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another text."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_FIELDS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "part", "head", "tail"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]


def _compared(doc_id: int | None, text: str, own: bytes, following: str, next_own: bytes) -> tuple:
    changed = edited(text, following).encode()
    own_changed = digest(changed)
    return (doc_id, len(text), hashlib.sha256(changed).hexdigest(), own, own_changed, likeness(own, own_changed), likeness(own, next_own))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _FIELDS[: len(rows[0])])


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; the ends of the partition are left open.

    The last row holds the text of the partition's first and last document.
    """
    part, head, last = TaskContext.get().partitionId(), None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_id, text = doc_id.as_py(), text.as_py()
            own = digest(text.encode())
            if last is None:
                head = text
            else:
                rows.append((*_compared(*last, text, own), None, None, None))
            last = (doc_id, text, own)
        if rows:
            yield _batch(rows)
    if last is not None:
        yield _batch([(last[0], None, None, None, None, None, None, part, head, last[1])])


def _compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
            yield _batch([_compared(doc_id, text, digest(text.encode()), following, digest(following.encode()))])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digest each document, an edited version of it and the next document, and compare them.

    Documents stand in descending order of doc_id, the first one after the last;
    equal ids are ordered by text and null ids come last.  The edited version
    has the last third of the code points replaced by the next document's
    beginning.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (0 to 1).  A null text counts
    as empty; other columns are ignored; an empty table gives an empty result.

    Partitions hold consecutive documents, so only the texts at their ends have
    to be brought together afterwards.
    """
    order = F.desc_nulls_last("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    compared = staged(
        rows.repartitionByRange(order).sortWithinPartitions(order, "text")
        .mapInArrow(_compare_in_order, f"{RESULT}, part int, head string, tail string"), "digests",
    )
    ends = compared.where("part is not null")
    # One row per partition, without texts.
    parts = ends.select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next"))
    heads = ends.select(F.col("part").alias("next"), F.col("head").alias("following"))
    open_ends = ends.select("part", "doc_id", "tail").join(following, "part").join(heads, "next").select("doc_id", "tail", "following")
    return compared.where("part is null").select(*_FIELDS[:7]).union(open_ends.mapInArrow(_compare_ends, RESULT)).withColumns(
        {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    )
