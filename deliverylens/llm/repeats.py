"""Remove long passages that occur elsewhere in the corpus, by prefix-free parsing.

A rolling hash over short grams triggers phrase boundaries: a phrase is a run of
positions whose windows of ``length`` bytes share the same smallest gram hash, the
trigger.  Triggers depend on the window's own bytes alone, so equal windows fall
into phrases with equal triggers wherever they stand.  The corpus becomes a parse
of phrases over a dictionary of distinct ones:

* a trigger that occurs once rules out that any of its windows repeats;
* phrases that are equal as a whole repeat as a whole, however many copies the
  corpus holds, and no byte of them is looked at again;
* only distinct phrases under a common trigger need their suffixes sorted.  Equal
  windows have equal triggers, so the dictionary's suffix array falls into
  independent parts, one for each trigger.  Neighbours in it that agree in
  ``length`` bytes are one string, and the parse tells how often the corpus
  holds the phrases in which they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.common import staged

U = np.uint64
GRAM = 32
#: Positions parsed at once; arrays of this size stay in the processor's cache.
PIECE = 1 << 17
#: Bytes of one trigger's distinct phrases whose suffixes are sorted within a task.
#: Of larger triggers the windows are dealt out one by one, with the same result.
TRIGGER_AT_ONCE = 1 << 21
#: Bytes of phrases, whole triggers each, that are sorted together.
SORTED_AT_ONCE = 1 << 16
BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


#: A random-looking number for each byte value.
LETTERS = _mix(np.arange(1, 257, dtype=U) * U(BASE))


def rolling_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all windows of each length, by doubling: (u v) = u * BASE^|v| + v."""
    doubled, size = {1: LETTERS[data]}, 1
    while 2 * size <= max(lengths):
        h = doubled[size]
        doubled[2 * size] = h[:-size] * U(pow(BASE, size, 1 << 64)) + h[size:] if len(h) > size else h[:0]
        size *= 2
    result = []
    for length in lengths:
        n, at, whole = max(0, len(data) - length + 1), 0, None
        for size in sorted(doubled, reverse=True):
            if length - at >= size:
                part = doubled[size][at:at + n]
                whole = part if whole is None else whole * U(pow(BASE, size, 1 << 64)) + part
                at += size
        result.append(whole)
    return result


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def parse(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of one text piece: start, number of windows, trigger, content hash, repeats inside."""
    grams, windows = rolling_hashes(data, GRAM, length)
    trigger = sliding_min(_mix(grams), length - GRAM + 1)
    starts = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
    counts = np.diff(np.r_[starts, len(windows)])
    windows = _mix(windows)
    content = np.add.reduceat(windows, starts)
    inside = np.zeros(len(starts), bool)
    ordered = np.sort(windows)
    if (ordered[1:] == ordered[:-1]).any():
        inside = np.array([len(np.unique(windows[s:s + n])) < n for s, n in zip(starts.tolist(), counts.tolist())])
    return starts, counts, trigger[starts], content, inside


def _parse_texts(length: int):
    names = ["row_key", "start", "n", "trigger", "content", "inside"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for at in range(0, len(data) - length + 1, PIECE):
                    starts, counts, *rest = parse(data[at:at + PIECE + length - 1], length)
                    found.append((np.full(len(starts), key), starts + at, counts, *rest))
                    held += len(starts)
                if held > 50_000:
                    yield _phrases(found)
                    found, held = [], 0
            if found:
                yield _phrases(found)

    def _phrases(found: list[tuple]) -> pa.RecordBatch:
        key, start, n, trigger, content, inside = (np.concatenate(c) for c in zip(*found))
        return pa.RecordBatch.from_arrays([
            pa.array(key), pa.array(start.astype(np.int64)), pa.array(n.astype(np.int32)),
            pa.array(trigger.view(np.int64)), pa.array(content.view(np.int64)), pa.array(inside),
        ], names)

    return run


def _cut_phrases(length: int):
    """Bytes of the asked phrases of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, text, asked = batch.columns
            for k, t, phrases in zip(key, text, asked):
                data, rows = t.as_py(), phrases.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([k.as_py()] * len(rows), pa.int64()), *[pa.array([r[f] for r in rows], pa.int64()) for f in ("start", "trigger", "copies", "size")],
                    pa.array([data[r["start"]:r["start"] + r["n"] + length - 1] for r in rows], pa.binary()),
                ], ["row_key", "start", "trigger", "copies", "size", "phrase"])

    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Place of each suffix in sorted order; those that agree in ``length`` bytes share one.

    Suffixes are sorted by their first 8 bytes and then by twice as many each
    time, as a pair of places already known.  ``length`` is at least 8.
    """
    key, size = data.astype(U), 1
    while size < 8:
        key[:-size] = key[:-size] << U(8 * size) | key[size:]
        key[-size:] <<= U(8 * size)
        size *= 2
    while True:
        order = np.argsort(key)
        ordered = key[order]
        places = np.empty(len(key), U)
        places[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        if size == length:
            return places.astype(np.int64)
        step = min(size, length - size)
        key = places * U(len(places) + 1)
        key[:-step] += places[step:] + U(1)
        size += step


def _sort_suffixes(length: int):
    """Sort the suffixes of the phrases of each trigger; yield repeated windows as runs."""

    def repeated(group: list[tuple]) -> pa.RecordBatch:
        keys, starts, copies, phrases = zip(*group)
        sizes = np.array([len(p) for p in phrases])
        windows = sizes - length + 1
        first = np.cumsum(windows) - windows
        of = np.repeat(np.arange(len(group)), windows)
        place = np.arange(len(of)) - first[of]
        ranks = suffix_ranks(np.frombuffer(b"".join(phrases), np.uint8), length)[(np.cumsum(sizes) - sizes)[of] + place]
        copies = np.array(copies)[of]
        # Phrases with several copies repeat as a whole and are reported as such.
        often = (np.bincount(ranks, copies)[ranks] > 1) & (copies == 1)
        begins = often & ((place == 0) | ~np.r_[False, often[:-1]])
        ends = often & ((place == windows[of] - 1) | ~np.r_[often[1:], False])
        at = np.flatnonzero(begins)
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(keys)[of[at]]), pa.array(np.array(starts)[of[at]] + place[at]), pa.array(np.flatnonzero(ends) - at + 1),
        ], ["row_key", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, at, held = [], None, 0
        for batch in batches:
            for key, start, trigger, copies, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                if trigger != at and held > SORTED_AT_ONCE:
                    yield repeated(group)
                    group, held = [], 0
                at = trigger
                group.append((key, start, copies, phrase))
                held += len(phrase)
        if group:
            yield repeated(group)

    return run


def _list_windows(length: int):
    """Every window of each phrase, named by two independent 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, trigger, copies, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(phrase, np.uint8)
                names = [rolling_hashes(letters, length)[0].view(np.int64) for letters in (data, 255 - data)]
                n = len(names[0])
                for i in range(0, n, PIECE):
                    m = min(PIECE, n - i)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(m, key)), pa.array(start + i + np.arange(m)), pa.array(np.full(m, copies)), *[pa.array(h[i:i + m]) for h in names],
                    ], ["row_key", "at", "copies", "window", "other"])

    return run


def _remove(length: int):
    """Drop the bytes that repeated windows cover and describe what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*batch.columns):
                data, spans = text.as_py(), []
                for r in sorted((r["start"], r["start"] + r["n"] + length - 1) for r in runs.as_py() or []):
                    if spans and r[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r[1])
                    else:
                        spans.append(list(r))
                left, at = hashlib.sha256(), 0
                for a, b in spans:
                    left.update(data[at:a])
                    at = b
                left.update(data[at:])
                rows.append((doc_id.as_py(), len(data), sum(b - a for a, b in spans), len(spans), left.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return run


def repeated_windows(texts: DataFrame, length: int, at_once: int = TRIGGER_AT_ONCE) -> DataFrame:
    """(row_key, start, n): runs of start positions whose window occurs elsewhere too.

    ``texts`` holds row_key (long) and data (binary).
    """
    phrases = texts.mapInArrow(_parse_texts(length), "row_key long, start long, n int, trigger long, content long, inside boolean")
    triggers = phrases.groupBy("trigger").agg(
        F.count("*").alias("seen"), F.min("content").alias("lo"), F.max("content").alias("hi"), F.max("inside").alias("inside"),
    ).where("seen > 1 or inside").select("trigger", (F.col("inside") | (F.col("lo") != F.col("hi"))).alias("differ"))
    shared = staged(phrases.drop("inside").join(triggers, "trigger"), "phrases")
    # The dictionary: each distinct phrase once, with its copies and where the first stands.
    entries = shared.where("differ").groupBy("trigger", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "n")).alias("first")
    )
    entries = staged(entries, "dictionary")
    sizes = entries.groupBy("trigger").agg(F.sum(F.col("first.n") + (length - 1)).alias("size"))
    asked = entries.join(sizes, "trigger").groupBy(F.col("first.row_key").alias("row_key")).agg(
        F.collect_list(F.struct("first.start", "first.n", "trigger", "copies", "size")).alias("asked")
    )
    cut = staged(
        texts.join(asked, "row_key").select("row_key", "data", "asked").dropDuplicates(["row_key"])
        .mapInArrow(_cut_phrases(length), "row_key long, start long, trigger long, copies long, size long, phrase binary"), "phrase-bytes",
    )
    columns = ["row_key", "start", "trigger", "copies", "phrase"]
    neighbours = (
        cut.where(F.col("size") <= at_once).select(*columns).repartition("trigger").sortWithinPartitions("trigger")
        .mapInArrow(_sort_suffixes(length), "row_key long, start long, n long")
    )
    # Triggers with very long or very many different phrases: the windows themselves are dealt out.
    listed = cut.where(F.col("size") > at_once).select(*columns).mapInArrow(_list_windows(length), "row_key long, at long, copies long, window long, other long")
    often = listed.groupBy("window", "other").agg(F.sum("copies").alias("total")).where("total > 1")
    dealt = listed.where("copies = 1").join(often, ["window", "other"]).select("row_key", F.col("at").alias("start"), F.lit(1).cast("long").alias("n"))
    copied = entries.where("copies > 1").select("trigger", "content")
    whole = shared.where("not differ").select("row_key", "start", F.col("n").cast("long")).union(
        shared.where("differ").join(copied, ["trigger", "content"]).select("row_key", "start", F.col("n").cast("long"))
    )
    return whole.union(neighbours).union(dealt)


def remove_repeats(docs: DataFrame, length: int = 200, at_once: int = TRIGGER_AT_ONCE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for each row of ``docs`` (doc_id, text).

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus is removed; strings never cross documents and are judged on
    the input.  A null text counts as empty.  Repeated rows are copies of each
    other and lose all they can.  Other columns are ignored; an empty table
    gives an empty result.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), data.alias("data"), F.xxhash64("doc_id", "text").alias("row_key"))
    runs = repeated_windows(rows.where(F.octet_length("data") >= length).select("row_key", "data"), length, at_once)
    # Repeated rows share a key and name the same runs, each of which is kept once.
    lists = runs.groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    return rows.join(lists, "row_key", "left").select("doc_id", "data", "runs").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
