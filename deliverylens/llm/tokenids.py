"""Token-ID files as directly addressable codes.

Ids are cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id; a
bitmap marks the ids that go on, and level 1 holds the next chunk of just those,
and so on.  Counting the marks before a position leads from level to level, and a
directory of counts makes that a short step.  So any id, or any run of ids, is
read without decoding the others, and frequent small ids take less room.

The file format is Parquet, a row for each segment of consecutive documents:
``part`` and ``seq`` (their order), ``doc_ids``, ``ends`` (where each document's
ids end within the segment), and for each level ``chunks`` (a byte an id),
``marks`` (little-endian bitmap) and ``ranks`` (marks before every 512th
position, unsigned 64-bit).
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.llm.tokenlength import byte_letters

RANK_BITS = 512
SEGMENT_SCHEMA = ("part int, seq int, doc_ids array<long>, ends array<long>, "
                  "chunks array<binary>, marks array<binary>, ranks array<binary>")


class Segment:
    """Directly addressable ids of one segment."""

    def __init__(self, chunks: list[bytes], marks: list[bytes], ranks: list[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.marks = [np.frombuffer(m, np.uint8) for m in marks]
        self.ranks = [np.frombuffer(r, "<u8") for r in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        chunks, marks, ranks = [], [], []
        while True:
            more = ids > 0xFF
            bits = np.packbits(more, bitorder="little")
            blocks = np.zeros(-(-len(bits) // (RANK_BITS // 8)) * (RANK_BITS // 8), np.uint8)
            blocks[: len(bits)] = np.bitwise_count(bits)
            counts = blocks.reshape(-1, RANK_BITS // 8).sum(axis=1, dtype="<u8")
            chunks.append((ids & 0xFF).astype(np.uint8).tobytes())
            marks.append(bits.tobytes())
            ranks.append(np.r_[np.zeros(1, "<u8"), np.cumsum(counts, dtype="<u8")].tobytes())
            if not more.any():
                return chunks, marks, ranks
            ids = ids[more] >> 8

    def _rank(self, level: int, at: int) -> int:
        """Marked ids of a level before position ``at``."""
        block = at // RANK_BITS
        rest = self.marks[level][block * (RANK_BITS // 8): -(-at // 8)]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(rest).sum())
        if at % 8:
            count -= int(rest[-1] >> (at % 8)).bit_count()
        return count

    def __getitem__(self, at: int) -> int:
        return int(self.run(at, at + 1)[0])

    def run(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` as unsigned 32-bit numbers."""
        ids = self.chunks[0][start:stop].astype("<u4")
        where = np.arange(len(ids))
        for level in range(1, len(self.chunks)):
            first = start // 8
            bits = np.unpackbits(self.marks[level - 1][first: -(-stop // 8)], bitorder="little")
            where = where[bits[start - 8 * first: stop - 8 * first] > 0]
            if not len(where):
                break
            start = self._rank(level - 1, start)
            stop = start + len(where)
            ids[where] |= self.chunks[level][start:stop].astype("<u4") << (8 * level)
        return ids


class Remembered(dict):
    """Results of a function, with bounded room: those not asked for lately are forgotten.

    When ``room`` entries have gathered they become the older half; what is asked
    for again moves back from there, so frequent keys are never computed anew.
    """

    def __init__(self, compute: Callable[[str], bytes], room: int):
        self.compute, self.room, self.older = compute, room, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def _is_plain(word: str) -> bool:
    """Latin letters only, which lower-case one by one, as the tokenizer does it."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word)


def _lower_plain(word: str) -> str:
    return word.lower() if _is_plain(word) else word


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering its words.

    Only the tokenizer's own results are used.  Plain words go straight to its
    model, everything else through the whole tokenizer.  One memory serves whole
    pieces of text and the words cut out of them, so no word is kept twice.
    """

    def __init__(self, path: str, cached: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = {b: letter for b, letter in byte_letters().items() if chr(b) != letter}
        self.pieces = Remembered(self._piece, cached)

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without spaces: a word with closing punctuation is cut there.

        Some letters turn into a letter and a combining mark, which the
        tokenizer joins to the punctuation; such words stay whole.
        """
        word = piece.rstrip(".,;:!?")
        if len(word) < len(piece) and word and unicodedata.normalize("NFC", word[-1]).lower()[-1].isalpha():
            return self.pieces[_lower_plain(word)] + self.pieces[piece[len(word):]]
        lower = _lower_plain(piece)
        return self._ids(piece) if lower == piece else self.pieces[lower]

    def _ids(self, word: str) -> bytes:
        if _is_plain(word):
            # ASCII letters stand for themselves in the model's alphabet of bytes.
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = [t.id for t in self.model.tokenize(letters)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers.

        Arrow numbers the different words of the texts, so each is looked up once
        however often it occurs.
        """
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        known = pa.array(map(self.pieces.__getitem__, numbered.dictionary.to_pylist()), pa.large_binary())
        # The ids of all words stand one after another in the data of the looked-up column.
        _, ends, ids = known.take(numbered.indices).buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield ids[start:end].to_pybytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that its words outlast a task."""
    return WordEncoder(path)


def _encode_column(encoder: WordEncoder, texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[bytes]:
    """Ids of each text, encoding neighbours together while they have fewer than ``most_bytes``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes)))
        yield from encoder.encode(texts[start:stop])
        start = stop


def _encode_segments(path: str, end_id: int, segment_ids: int):
    closing = np.array([end_id], "<u4").tobytes()

    def segment(seq: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(x) // 4 for x in ids]).tolist()
        chunks, marks, ranks = Segment.encode(np.frombuffer(b"".join(ids), "<u4"))
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([ends], pa.list_(pa.int64())), *[pa.array([x], pa.list_(pa.binary())) for x in (chunks, marks, ranks)],
        ], ["part", "seq", "doc_ids", "ends", "chunks", "marks", "ranks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seq, size, doc_ids, ids = _encoder(path), 0, 0, [], []
        for batch in batches:
            for doc_id, found in zip(batch.column(0), _encode_column(encoder, batch.column(1))):
                doc_ids.append(doc_id.as_py())
                ids.append(found + closing)
                size += len(ids[-1]) // 4
                if size >= segment_ids:
                    yield segment(seq, doc_ids, ids)
                    seq, size, doc_ids, ids = seq + 1, 0, [], []
        if ids:
            yield segment(seq, doc_ids, ids)
        # The worker lives on for other work; Arrow would hold on to the room of the texts.
        pa.default_memory_pool().release_unused()

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, segment_ids: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write them to a new folder.

    Each document ends with ``end_id``; a null or empty text has just that.
    Null doc_ids come first; equal ids stand together, ordered by text.  A
    segment closes at the document that brings it to ``segment_ids`` ids.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode_segments(tokenizer_path, end_id, segment_ids), SEGMENT_SCHEMA).write.parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            segment = Segment(row["chunks"], row["marks"], row["ranks"])
            starts = [0, *row["ends"][:-1]]
            n = len(starts)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts, pa.int64()), pa.array([b - a for a, b in zip(starts, row["ends"])], pa.int64()),
                pa.array([zlib.crc32(segment.run(a, b).tobytes()) for a, b in zip(starts, row["ends"])], pa.int64()),
            ], ["part", "seq", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of a folder.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the
    end id, and ``ids_crc32`` is taken over the ids as little-endian unsigned
    32-bit numbers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = segments.select("part", "seq", F.element_at("ends", -1).alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part, so this window stays as small as the file list.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "seq", (F.col("part_start") + F.coalesce(F.sum("n").over(earlier("part", "seq")), F.lit(0))).alias("segment_start")
    )
    found = segments.mapInArrow(_read_documents, "part int, seq int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("segment_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
