"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar texts differ in few bits.  Two fingerprints that
differ in at most ``max_bits`` bits, cut into ``blocks`` parts, agree in at
least ``blocks - max_bits`` parts.  Every fingerprint is therefore filed under
each choice of that many parts, only fingerprints filed together are compared,
and each comparison is verified by its exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.common import staged
from deliverylens.llm.components import connected_components

HASH_SEED = 42
#: Fingerprints of one block group that are compared at once; larger groups
#: are compared chunk by chunk in separate tasks.
CHUNK = 4096
_BITS_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    starts = [0, *ends[: len(words) - k].tolist()]
    stops = (ends[k - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BITS_AT_ONCE):
        part = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i:i + _BITS_AT_ONCE], stops[i:i + _BITS_AT_ONCE])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long, computed in Arrow batches."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(text)


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of blocks - max_bits parts."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all prints connected by steps of at most max_bits bits.

    A print leaves the search once it is reached, so a group of n near copies
    yields n - 1 links, not all of its pairs.
    """
    links, rest = [], prints.view(np.uint64)  # bits of signed values would be counted without the sign
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).view(np.int64).reshape(-1, 2)
    none = pa.nulls(len(pairs), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none, none], ["a", "b", "grp", "chunk"])


def _link_groups(max_bits: int, chunk: int):
    """Stream prints sorted by group; yield links, and the prints of groups over one chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, n_chunks = None, np.empty(0, np.int64), 0

        def overflow(prints: np.ndarray, group: int, number: int) -> pa.RecordBatch:
            n = len(prints)
            return pa.RecordBatch.from_arrays(
                [pa.array(prints), pa.nulls(n, pa.int64()), pa.array(np.full(n, group)), pa.array(np.full(n, number))],
                ["a", "b", "grp", "chunk"],
            )

        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            prints = batch.column(1).to_numpy(zero_copy_only=False)
            if not len(groups):
                continue
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            stops = np.r_[starts[1:], len(groups)]
            # Groups of one print that lie inside the batch have no partner.
            busy = (stops - starts > 1) | (starts == 0) | (stops == len(groups))
            links: list[tuple[int, int]] = []
            for s, e in zip(starts[busy].tolist(), stops[busy].tolist()):
                if groups[s] != at:
                    if len(held) > 1:
                        links += spanning_links(held, max_bits)
                    if n_chunks:
                        yield overflow(held, at, n_chunks)
                    at, held, n_chunks = groups[s], np.empty(0, np.int64), 0
                held = np.r_[held, prints[s:e]]
                while len(held) > chunk:
                    links += spanning_links(held[:chunk], max_bits)
                    yield overflow(held[:chunk], at, n_chunks)
                    held, n_chunks = held[chunk:], n_chunks + 1
            if links:
                yield _links_batch(links)
        if len(held) > 1:
            yield _links_batch(spanning_links(held, max_bits))
        if n_chunks:
            yield overflow(held, at, n_chunks)

    return run


def _link_chunk_pairs(max_bits: int):
    def run(table):
        links = spanning_links(table.column("a").to_numpy(), max_bits)
        pairs = np.array(links, np.uint64).view(np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int = 7, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most max_bits apart.

    More blocks make the groups smaller and the filings more: 7 blocks file a
    print 35 times under 27 bits or more, 8 blocks 70 times under 32 bits.
    """
    masks = block_masks(blocks, max_bits)
    filed = prints.select(
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("grp"),
        "fingerprint",
    )
    found = staged(
        filed.repartition("grp").sortWithinPartitions("grp")
        .mapInArrow(_link_groups(max_bits, chunk), "a long, b long, grp long, chunk long"),
        "simhash-links",
    )
    # Groups over one chunk: every two chunks meet in a task of their own.
    large = found.where("b is null")
    chunks = large.groupBy("grp").agg((F.max("chunk") + 1).alias("n_chunks"))
    met = large.join(chunks, "grp").select(
        "grp", "a", "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1)).alias("other")
    ).where("chunk <> other").select(
        "grp", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "a"
    )
    across = met.groupBy("grp", "i", "j").applyInArrow(_link_chunk_pairs(max_bits), "a long, b long")
    return found.where("b is not null").select("a", "b").union(across)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the
    smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, the document's own included.  A null or empty text has fingerprint
    zero and links like any other.  Repeated rows stay and share a component;
    a null doc_id never names a component unless all its members are null.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    # Equal fingerprints are one node, however many documents carry them.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(nodes, max_bits, blocks))
    labelled = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = labelled.join(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
