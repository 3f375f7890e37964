"""Round trips of token-ID files and archives; mixing and sharding rules."""
from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deliverylens.llm import mixing, sharding, tokenids, warc

ODD_TEXTS = [
    "İstanbul ΣΑΣ don't WON'T. 'S x's", "áb É.  x\x1cy\x85z w", "<|endoftext|>. hi",
    "ß ẞ ǅ ﬁ. ...,a.b,.c!? 12a3.4,", "\r\n\t a\tb", None, "", "plain words, plain words.", "\U0001d49c ªº.",
    "İ. \ufb2a, \u0958!",  # letters that the tokenizer takes apart
]


def test_any_id_is_read_without_the_others():
    ids = np.random.default_rng(1).choice([3, 200, 256, 70_000, 20_000_000], 5000).astype("<u4")
    segment = tokenids.Segment(*tokenids.Segment.encode(ids))
    assert [segment[i] for i in range(0, 5000, 37)] == ids[::37].tolist()
    for a, b in ((0, 5000), (511, 1030), (9, 9), (4999, 5000)):
        assert segment.run(a, b).tolist() == ids[a:b].tolist()


def test_frequent_words_are_encoded_once_however_many_rare_ones_pass():
    asked = []
    ids = tokenids.Remembered(lambda word: asked.append(word) or word.encode(), room=4)
    for rare in range(50):
        assert ids["the"] == b"the" and ids[str(rare)] == str(rare).encode()
    assert asked.count("the") == 1 and len(ids) + len(ids.older) <= 8


def test_texts_encoded_together_keep_their_own_ids():
    encoder = tokenids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["one  two\nthree", None, "", "Two, one.", "été " * 5, "one"])
    alone = [next(encoder.encode(texts[i:i + 1])) for i in range(len(texts))]
    assert alone[1] == alone[2] == b"" and alone[5] == alone[0][:len(alone[5])] != b""
    for most_bytes in (1, 12, 1000):
        assert list(tokenids._encode_column(encoder, texts, most_bytes)) == alone


def test_a_word_takes_room_once_however_it_is_met():
    encoder = tokenids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    list(encoder.encode(pa.array(["one two three", "two. one"])))
    memories = [m for m in vars(encoder).values() if isinstance(m, tokenids.Remembered)]
    assert sorted(word for m in memories for word in [*m, *m.older]) == [".", "one", "three", "two", "two."]


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i * 7 % 50, ODD_TEXTS[i % len(ODD_TEXTS)]) for i in range(50)] + [(3, "a copy"), (3, "a copy")]
    tokenids.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, str(tmp_path / "ids"), segment_ids=60)
    want, at = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, tokenids.read_token_files(spark, str(tmp_path / "ids")).collect())) == sorted(want)


def test_archives_return_the_pages(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1 é</p>" * 900  # made up to look like a record inside a payload
    rows = [(5, "http://a/ b", long), (2, None, long), (9, "u", None), (7, "u", "tiny"), (6, "u", "tiny"), (8, "u", long + "x"), (8, "u", long + "x")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"), segment_bytes=3000)
    want = []
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if h == html)
        again = len(payload) >= 100 and first != page
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    got = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_a_missing_segment_is_an_error():
    with pytest.raises(ValueError):
        warc._reassemble(10, None, [b"short"])


def mixed(spark, rows):
    return mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), slopes=(0.5, -1, 0))


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 17), ["b", "a", None, "c"][i % 4] if i % 3 else "a", 1) for i in range(2000)] + [(2000, None, "empty", 1)]
    got = mixed(spark, rows).select("doc_id", "source", "size", "mix").collect()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        m = r.mix
        sizes[r.source] = sizes.get(r.source, 0) + m.size
        taken[r.source] = taken.get(r.source, 0) + m.size * m.copies
        targets[r.source] = m.target
        assert len(m.positions) == m.copies <= 2 and all(0 <= p <= 1 for p in m.positions)
    # Sources by code point, null last, weigh 3, 1, 2 in turn.
    weights = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    want, open_ = {}, dict(weights)
    left = 1.5 * sum(sizes.values())
    while True:
        level = left / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > 2 * sizes[s]]
        if not full:
            want |= {s: level * w for s, w in open_.items()}
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
            del open_[s]
    for s in weights:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - targets[s]) <= 17
    again = {r.doc_id: r.mix for r in mixed(spark, rows[::-1]).collect()}
    assert all(again[r.doc_id] == r.mix for r in got)
    ordered = mixing.training_order(mixed(spark, rows))
    assert ordered.columns == ["doc_id", "text", "source", "size"]
    assert ordered.count() == sum(r.mix.copies for r in got)
    assert mixed(spark, []).collect() == []


def test_mixed_rows_come_in_training_order(spark):
    rows = [(i, "w " * (i % 5), "abc"[i % 3], 1) for i in range(600)]
    first = [r.mix.positions[0] if r.mix.positions else 2 for r in mixed(spark, rows).collect()]
    assert len(first) == 600 and first == sorted(first)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 9 = 0, null, 'same') AS text", "1 AS shard")
    rows = sharding.assign_shards(docs, sharding.even_tree(16), sharding.even_tree(17)).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) and 180 < len(s) < 330 for s in slots.values())
    assert sum(r.grown_shard == 16 for r in rows) > 100


@pytest.mark.parametrize("shards", [1, 15, 16, 31])
def test_any_tree_grows_without_moving_rows_between_old_shards(spark, shards):
    tree = sharding.even_tree(shards)
    key = F.col("id")
    for new in (shards, shards + 1):
        grown = sharding.with_new_shard(tree)
        placed = spark.range(6000).select(sharding.shard_of(key, tree).alias("old"), sharding.shard_of(key, grown).alias("new"))
        assert placed.where(f"new <> old and new <> {new}").count() == 0
        assert placed.where(f"new = {new}").count() == pytest.approx(6000 / (new + 1), rel=0.3)
        tree = grown


def test_documents_are_due_when_their_schedule_has_asked_for_the_words_before_them(spark):
    rows = [(i, "w " * (1 + i % 13), "abc"[i % 3], 1) for i in range(900)] + [(5, "w " * 6, "c", 1)]
    copies = {}
    for r in mixed(spark, rows).collect():
        copies.setdefault((r.source, r.mix.target), []).extend((p, r.mix.size) for p in r.mix.positions)
    for (source, target), due in copies.items():
        slope, before = {"a": 0.5, "b": -1, "c": 0}[source], 0
        for position, size in sorted(due):
            # The weight at time t is 1 + slope * (2t - 1); demand is its sum up to the position.
            t = (np.arange(2000) + 0.5) / 2000 * position
            assert (1 + slope * (2 * t - 1)).mean() * position == pytest.approx(min(1, before / target), abs=1e-6)
            before += size
