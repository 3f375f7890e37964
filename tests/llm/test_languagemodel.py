"""The language model against sums over all state paths, plain counts and held-out texts."""
from __future__ import annotations

import math
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverylens.llm import languagemodel as lm
from deliverylens.llm import queries

SCHEMA = "doc_id long, text string"


def random_model(states, classes, seed=0):
    rng = np.random.default_rng(seed)
    return lm.Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.uniform(0.1, 2, (states, classes)))


def paths(model, text):
    """Weight of every state path through ``text``."""
    for path in product(range(len(model.start)), repeat=len(text)):
        weight = model.start[path[0]] * math.prod(model.step[a, b] for a, b in zip(path, path[1:]))
        yield path, weight * math.prod(model.lift[s, c] for s, c in zip(path, text))


TEXTS = [np.array(t) for t in ([0], [3, 1, 2, 0], [1, 1], [2, 3, 3, 1, 0, 2], [0, 2, 1], [4, 4, 4, 4])]


@pytest.mark.parametrize("rescale_every", [1, 3, 16])
def test_forward_sums_over_all_paths(rescale_every):
    model, batch = random_model(3, 5), lm._Batch(TEXTS)
    got = np.empty(len(TEXTS))
    got[batch.order] = batch.forward(model, rescale_every)[0]
    assert got == pytest.approx([math.log10(sum(w for _, w in paths(model, t))) for t in TEXTS])


def test_expected_counts_weigh_all_paths():
    model = random_model(3, 5)
    start, step, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for text in TEXTS:
        weighted = list(paths(model, text))
        total = sum(w for _, w in weighted)
        for path, weight in weighted:
            start[path[0]] += weight / total
            for a, b in zip(path, path[1:]):
                step[a, b] += weight / total
            for s, c in zip(path, text):
                emitted[s, c] += weight / total
    got = lm._Batch(TEXTS).expected_counts(model)
    assert got[:-1] == pytest.approx(np.concatenate([start, step.ravel(), emitted.ravel()]))


def expected_base(rows, held_out):
    """(n_tokens, n_known, train_tokens, base score) of each text by plain counting."""
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if not held_out(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    return {i: (len(ws), sum(counts[w] > 0 for w in ws), n, pytest.approx(sum(math.log10((counts[w] + .1) / (n + .1 * (v + 1))) for w in ws)))
            for i, ws in tokens.items()}


@pytest.mark.parametrize("sizes", [lm.Sizes(), lm.Sizes(20, 6, 3)])  # with 20 common words most get their counts by the join
def test_counts_with_few_and_many_common_words(spark, sizes):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'aB'[i % 2]}w{int(x)}" for x in rng.pareto(1, 30))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "x" * 70_000), (104, "É é A a"), (105, "a " * 9000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "score": F.lit("x"), "codes": F.lit(2)})
    got = lm.text_scores(docs, F.col("doc_id") % 4 == 0, states=2, passes=1, sizes=sizes).collect()
    want = expected_base(rows, lambda i: i % 4 == 0)
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == want
    assert all(r.score < 0 and r.held_out == (r.doc_id % 4 == 0) for r in got)


@pytest.mark.parametrize("sizes", [lm.Sizes(), lm.Sizes(2, 1, 1)])
def test_probabilities_of_all_texts_add_up(spark, sizes):
    """Over all texts of up to n words, known or not, the probabilities stay below 1 and near it."""
    words = ["a", "b", "unseen"]
    texts = [" ".join(t) for n in range(7) for t in product(words, repeat=n)]
    rows = [(-i, t) for i, t in enumerate(["a", "b a", "", "a b", "b", ""], 1)] + list(enumerate(texts))
    scores = lm.text_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") >= 0, states=2, passes=3, sizes=sizes)
    total = scores.where("doc_id >= 0").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.9 < total < 1.0001


def test_held_out_texts_are_likelier_than_by_single_words(spark, medium_dir):
    got = queries.text_probabilities(spark, medium_dir)
    held_out = got.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"), F.count("*")).first()
    assert held_out[3] == sum(crc32(str(i).encode()) % 10 == 0 for i in range(1000))
    assert held_out[0] > held_out[1] + 0.2 * held_out[2]


def test_odd_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "one"), (2, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = lm.text_scores(docs, F.col("doc_id") == 2, states=2, passes=2).collect()
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.train_tokens) for r in got) == [(0, True, 2, 6), (1, False, 3, 6), (1, False, 3, 6), (2, True, 1, 6)]
    assert lm.text_scores(docs, F.lit(True), states=2).count() == 4  # nothing to learn from
    assert lm.text_scores(docs.limit(0), F.lit(False)).collect() == []
