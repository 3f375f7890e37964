"""SimHash groups against an all-pairs comparison."""
from __future__ import annotations

import random

import numpy as np
import xxhash

from deliverylens.llm import simhash
from deliverylens.llm.components import connected_components


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def groups_by_brute_force(prints, max_bits):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    values = np.array(prints, np.uint64)
    for p in prints:
        for q in values[np.bitwise_count(values ^ np.uint64(p)) <= max_bits].tolist():
            parent[root(p)] = root(q)
    return {p: root(p) for p in prints}


def partition(labels):
    sets = {}
    for member, label in labels.items():
        sets.setdefault(label, set()).add(member)
    return sorted(tuple(sorted(s)) for s in sets.values() if len(s) > 1)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(15):
        centre = rng.getrandbits(64)
        for _ in range(40):
            near = centre
            for _ in range(rng.randint(0, 6)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    prints = sorted(prints)
    want = partition({signed(p): label for p, label in groups_by_brute_force(prints, 4).items()})
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    for chunk in (4096, 7):  # groups within one chunk, and groups over many
        links = simhash.fingerprint_links(table, 4, chunk=chunk)
        assert partition({r.node: r.component for r in connected_components(links).collect()}) == want


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One TWO\tthree  four\nfive É"
    words = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.text_fingerprint(text, 4) == want
    assert simhash.text_fingerprint("A b", 4) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.text_fingerprint(None, 4) == simhash.text_fingerprint(" \n", 4) == 0


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(5, "a b c d e f", 1), (3, "A b c d e f", 1), (3, "A b c d e f", 1), (9, None, 1), (8, " ", 1), (1, "other words here now", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
