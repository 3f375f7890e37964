"""Toxicity: folding, exceptions and held-out accuracy.  All texts are made up for the test."""
from __future__ import annotations

import random

from pyspark.sql import functions as F

from deliverylens.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("GR0еP, x!") == " groep  x  "
    assert toxicity.fold(None) == "  "


def test_exceptions_take_the_weight_back():
    automaton = toxicity.Lexicon({" groep ": 5.0, " groep bank ": -5.0}).automaton()
    assert toxicity.text_score("you gr0ep", automaton) > 0.3
    assert toxicity.text_score("the groep bank is open", automaton) == 0
    assert toxicity.text_score("", automaton) == toxicity.text_score(None, automaton) == 0


def test_learned_lexicon_finds_unseen_toxic_documents(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=60)
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["groepish", "groepen", "snarkle"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(900, None, 1), (901, "groepen", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = F.col("doc_id") % 3 > 0
    lexicon = toxicity.learn_lexicon(table, table.where(seen).select("doc_id", "toxic"))
    scored = table.where(~seen).select("text", "toxic", toxicity.toxicity_column(F.col("text"), lexicon).alias("score")).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scored if r.text and r.toxic is not None)
    assert all(r.score == 0 for r in scored if r.text is None)


def test_no_examples_give_an_empty_lexicon(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert lexicon.weights == {}
    assert docs.select(toxicity.toxicity_column(F.col("text"), lexicon)).first()[0] == 0


def test_the_lexicon_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    long_name = "b" * 70  # longer than any window around a word would be
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=12)
        if i % 3 == 0:
            words[5] = "snarkle"
        elif i % 3 == 1 and i % 2:
            words[5:7] = ["snarkle", long_name]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
        if i % 4 == 0:  # near copies, of which one teaches
            rows.append((1000 + i, " ".join([*words[:-1], "other"]), int(i % 3 == 0)))
    found = []
    for parts in (1, 3, 7):
        table = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, toxic int").repartition(parts)
        found.append(toxicity.learn_lexicon(table, table.select("doc_id", "toxic"), min_evidence=10).weights)
    assert found[0] == found[1] == found[2]
    exceptions = [p for p, weight in found[0].items() if weight < 0]
    assert f" snarkle {long_name} " in exceptions
