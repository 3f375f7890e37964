"""Repeats, digests, decontamination and token counts against brute force on small rows."""
from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np

import pytest

from deliverylens.llm import decontamination, digest, repeats, tokenlength


def removed_by_brute_force(rows, length):
    seen = Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, b in texts:
        seen.update(b[k:k + length] for k in range(len(b) - length + 1))
    result = []
    for i, b in texts:
        gone = set()
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(x - 1 not in gone for x in gone)
        left = bytes(c for x, c in enumerate(b) if x not in gone)
        result.append((i, len(b), len(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(result)


def test_repeats_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, "ab" * 400), (2, "x" * 900), (3, "y" * 201), (4, None), (5, ""), (6, "z" * 200)]
    base = "".join(rng.choice("abcdéfgh ") for _ in range(3000))
    for i in range(7, 40):
        start = rng.randrange(2500)
        text = base[start:start + rng.randint(150, 1500)]
        cut = rng.randrange(len(text))
        rows.append((i, "".join(rng.choice("klmn ") for _ in range(rng.randint(0, 300))) + text[:cut] + rng.choice(["", "Q"]) + text[cut:]))
    rows += rows[-2:]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    want = removed_by_brute_force(rows, 200)
    for at_once in (repeats.TRIGGER_AT_ONCE, 4096, 3):  # windows sorted within tasks, in part, and dealt out
        assert sorted(map(tuple, repeats.remove_repeats(docs, at_once=at_once).collect())) == want
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_ruled_lines_and_rows_repeated_very_often(spark):
    ruled = [(i, f"{i} " + "=" * (3000 + i % 7) + f" {i}") for i in range(30)]
    lone = (90, "".join(random.Random(1).choice("abcdefgh") for _ in range(900)))
    copied = (91, "".join(random.Random(2).choice("abcdefgh") for _ in range(1500)))
    docs = spark.createDataFrame([*ruled, lone, *[copied] * 2000], "doc_id long, text string")
    want = removed_by_brute_force([*ruled, lone, copied, copied], 200)
    for at_once in (repeats.TRIGGER_AT_ONCE, 5000):
        got = list(map(tuple, repeats.remove_repeats(docs, at_once=at_once).collect()))
        assert sum(r[0] == 91 for r in got) == 2000
        assert sorted(set(got)) == sorted(set(want))


def test_suffixes_sort_by_their_first_bytes():
    rng = random.Random(8)
    for length in (8, 50, 200):
        data = bytes(rng.choice(b"ab\0\xff") for _ in range(300)) * 2 + b"a" * 400
        heads = [data[i:i + length] for i in range(len(data) - length + 1)]
        ranks = repeats.suffix_ranks(np.frombuffer(data, np.uint8), length)[:len(heads)]
        order = sorted(range(len(heads)), key=heads.__getitem__)
        for a, b in zip(order, order[1:]):
            assert ranks[a] == ranks[b] if heads[a] == heads[b] else ranks[a] < ranks[b]


def test_digests_follow_the_document_order(spark):
    rng = random.Random(2)
    rows = [(i, None if i == 4 else "".join(rng.choice("abcdeé ") for _ in range(rng.choice([0, 1, 5, 400])))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in digest.compare_with_edits(docs).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == digest.digest(text.encode()).hex()
        assert 0 <= got[i].near_next <= 1 and (edited != text or got[i].near_edited == 1)
    assert digest.compare_with_edits(docs.limit(0)).collect() == []


def hits_by_brute_force(docs, items, length):
    words = lambda t: [w for w in re.split("[^a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - length + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + length]), set()).add(str(i))
    result = []
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        result.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(result)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["a", "B", "c9", "É", "dé"]) for _ in range(n))
    items = [(i, say(rng.choice([2, 4, 7]))) for i in range(12)] + [(12, None), (13, "?!"), (10, "A, b")]
    docs = [(i, say(rng.choice([0, 3, 30]))) for i in range(40)] + [(40, None), (41, "x—a-B!"), (41, "x—a-B!")]
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    assert sorted(map(tuple, got.collect())) == hits_by_brute_force(docs, items, 4)


def test_documents_without_an_id_are_judged_by_their_own_text(spark):
    docs = spark.createDataFrame([(None, "x one two"), (None, "other words"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two")], "item_id long, text string")
    got = decontamination.contamination(docs, items, 2).collect()
    assert sorted((r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got) == [(0, 0, 0, False), (2, 0, 0, False), (3, 2, 0, True)]


def test_proximity_allows_other_words_between(spark):
    docs = spark.createDataFrame([(1, "one two extra three"), (2, "one two"), (3, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    found = lambda slop: sorted({r.doc_id for r in decontamination.phrase_matches(docs, items, 3, slop).collect()})
    assert found(0) == [3]
    assert found(1) == [1, 3]


def test_contamination_of_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, "x")], "doc_id long, text string, term long, words string")
    items = spark.createDataFrame([(7, "one two", 0)], "item_id long, text string, row long")
    hits = lambda d, i: [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in decontamination.contamination(d, i, 2).collect()]
    assert hits(docs, items) == [(1, 3, 2, 1)]
    assert hits(docs, items.limit(0)) == [(1, 3, 0, 0)]
    assert hits(docs.limit(0), items) == []


def test_contamination_is_the_same_when_no_table_is_broadcast(spark):
    docs = spark.createDataFrame([(i, "the " * i + "quick brown fox jumps") for i in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the quick brown fox"), (2, "the the the the the")], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = decontamination.contamination(docs, items, 4).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, got)) == hits_by_brute_force(docs.collect(), items.collect(), 4)


def greedy_pieces(word, entries):
    rest, n = [*word, "</w>"], 0
    while rest:
        k = next((k for k in range(len(rest), 0, -1) if "".join(rest[:k]) in entries), None)
        if k is None:
            return None
        rest, n = rest[k:], n + 1
    return n


def test_automaton_counts_greedy_pieces():
    rng = random.Random(3)
    for _ in range(300):
        entries = {"".join(rng.choices("abc", k=rng.randint(1, 5))) + rng.choice(["", "</w>"]) for _ in range(rng.randint(3, 25))}
        automaton = tokenlength.LongestMatch(list(entries))
        for _ in range(10):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert automaton.count(word) == greedy_pieces(word, entries)


def test_token_lengths_of_odd_texts(spark, tmp_path):
    letters = tokenlength.byte_letters()
    entries = [letters[b] for b in "é".encode()] + ["a", "ab</w>", letters["é".encode()[1]] + "</w>"]
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"vocab": {e: i for i, e in enumerate(entries)}}}), encoding="utf-8")
    docs = spark.createDataFrame([(1, "AB aab"), (2, None), (3, " "), (4, "É zz")], "doc_id long, text string")
    got = sorted(map(tuple, tokenlength.token_lengths(docs, str(path)).collect()))
    assert got == [(1, 2, 3), (2, 0, 0), (3, 0, 0), (4, 2, 3)]


def test_real_vocabulary_counts_greedy_pieces(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    entries = set(tokenlength.load_vocabulary(path))
    counts = tokenlength.LongestMatch(list(entries))
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    words = {w.encode().decode("latin-1") for t in texts for w in t.lower().split()}
    assert len(words) > 5000
    for word in words:
        if len(word) < 200:
            assert counts.count(word) == greedy_pieces(word, entries), word


@pytest.mark.parametrize("size", [5, 10, 20, 50, 100, 2000])
def test_likeness_tells_texts_of_any_length_apart(size):
    rng = random.Random(size)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    unrelated, near = [], []
    for _ in range(40):
        one, other = text(size), text(size)
        unrelated.append(digest.likeness(digest.digest(one.encode()), digest.digest(other.encode())))
        near.append(digest.likeness(digest.digest(one.encode()), digest.digest(digest.edited(one, other).encode())))
        assert digest.likeness(digest.digest(one.encode()), digest.digest(one.encode())) == 1
    assert sum(unrelated) / 40 < 0.15
    assert sum(near) / 40 > sum(unrelated) / 40 + 0.3
