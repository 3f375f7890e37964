"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

The lexicon is learned from labelled documents: word beginnings and whole words
that occur far more often in toxic than in other documents, weighted by their
log odds.  Texts are folded first (case, look-alike letters of other
scripts, digits and signs that stand for letters), so disguised spellings meet
the same entry.  Phrases around an entry that only occur in clean documents are
exceptions: they take back the entry's weight.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKES = dict(zip("авеѕіјкмнорстухԁɡωαβεηικνορτυχ", "abesijkmhopctyxdgwabenikvoptux"))
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))

#: Lengths of the word beginnings that can become entries.
SHORTEST, LONGEST = 4, 9
#: Clean documents that must share a phrase before it counts as an exception.
EXCEPTION_DOCS = 3


class _Folding(dict):
    """str.translate table that works out a character when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        base = LOOK_ALIKES.get(char) or SUBSTITUTES.get(char) or unicodedata.normalize("NFKC", char)[0]
        base = LOOK_ALIKES.get(base, base).lower()
        if unicodedata.category(char) in ("Mn", "Cf"):
            base = ""
        elif not base.isalpha():
            base = " "
        self[code] = base
        return base


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Folded text: letters in words that single or repeated spaces part, a space at both ends."""
    return f" {(text or '').lower().translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded patterns and their weights; exceptions have negative weights."""

    weights: dict[str, float]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            found.add_word(pattern, weight)
        found.make_automaton()
        return found


def _beginnings(words: set[str]) -> set[str]:
    """Anchored patterns: word beginnings, and whole words with the space that ends them."""
    found = set()
    for w in words:
        if len(w) >= SHORTEST:
            found.update(f" {w[:n]}" for n in range(SHORTEST, min(len(w), LONGEST) + 1))
            found.add(f" {w} ")
    return found


def _smallest_shingle(seed: int):
    """Smallest hash of a text's five-word shingles; near copies mostly share it."""

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        def of(text: str) -> int:
            words = text.split()
            return min(xxhash.xxh32_intdigest(" ".join(words[i:i + 5]), seed) for i in range(max(1, len(words) - 4)))

        return pd.Series([of(t) for t in texts], dtype="int64")

    return smallest


def _count(patterns_of):
    """Count per task in how many toxic and other documents each pattern occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                counts[int(label)].update(patterns_of(fold(text)))
        for label, found in counts.items():
            if found:
                yield pd.DataFrame({"pattern": list(found), "toxic": label, "docs": list(found.values())})

    return run


def _by_label(rows: DataFrame, patterns_of) -> DataFrame:
    counted = rows.mapInPandas(_count(patterns_of), "pattern string, toxic int, docs long")
    return counted.groupBy("pattern").agg(
        F.sum(F.expr("if(toxic = 1, docs, 0)")).alias("t"), F.sum(F.expr("if(toxic = 1, 0, docs)")).alias("c")
    )


def _phrases(lexicon: dict[str, float]):
    automaton = Lexicon(lexicon).automaton()

    def found(text: str) -> set[str]:
        phrases = set()
        for end, _ in automaton.iter(text):
            a = text.rfind(" ", 0, end - 1) if text[end] == " " else text.rfind(" ", 0, end)
            b = text.find(" ", a + 1)
            word = text[a + 1:b]
            # Neighbours of any length, but only those that one space parts from the word.
            if a > 0 and text[a - 1] != " ":
                phrases.add(f"{text[text.rfind(' ', 0, a):a]} {word} ")
            if text[b + 1:b + 2] not in ("", " "):
                phrases.add(f" {word} {text[b + 1:text.find(' ', b + 1)]} ")
        return phrases

    return found


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 8000,
                  min_evidence: float = 24.0) -> Lexicon:
    """Learn the lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled documents are used, half of them toxic where
    there are as many, chosen by a hash of their id; that bounds the lexicon and
    the work whatever the size of the tables.  Null labels and null texts teach
    nothing.  ``min_evidence`` is the log-likelihood ratio an entry must reach;
    chance alone lets about one in a million patterns reach 24.  Without examples of
    both kinds the lexicon is empty.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(max_rows // 2).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(max_rows // 2)
    )
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Copies of one toxic document would make each of its words look telling.
    rows = rows.withColumns({f"copy{i}": _smallest_shingle(i)("text") for i in range(3)})
    for i in range(3):  # of each group the smallest id teaches, so the lexicon does not depend on the order of rows
        rows = rows.groupBy("toxic", f"copy{i}").agg(F.min(F.struct("doc_id", "text", *[f"copy{k}" for k in range(3) if k != i])).alias("one")).select(
            "toxic", f"copy{i}", "one.*"
        )
    rows = rows.select("text", "toxic").persist()
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    t, c, both = F.col("t"), F.col("c"), F.col("t") + F.col("c")
    weight = F.log((t + 0.5) / (toxic + 1.0)) - F.log((c + 0.5) / (clean + 1.0))
    # Log-likelihood ratio: how unlikely chance alone would spread the pattern so.
    share = toxic / max(1, toxic + clean)
    evidence = 2 * (t * F.log(F.greatest(t, F.lit(1)) / (both * share)) + c * F.log(F.greatest(c, F.lit(1)) / (both * (1 - share))))
    found = [] if not toxic or not clean else (
        _by_label(rows, lambda text: _beginnings(set(text.split())))
        .select("pattern", weight.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") > 0) & (F.col("evidence") >= min_evidence))
        .orderBy(F.desc("evidence"), F.desc(F.length("pattern")), "pattern")
        .collect()
    )
    # Of a word beginning and its continuations, the one that tells most is kept.
    kept: dict[str, float] = {}
    covered: set[str] = set()
    for r in found:
        p = r["pattern"]
        starts = {p[:n] for n in range(SHORTEST + 1, len(p) + 1)}
        if p not in covered and not starts & kept.keys():
            kept[p] = r["weight"]
            covered |= starts
    if kept:
        shared = (
            _by_label(rows, _phrases(kept)).where(f"t = 0 and c >= {EXCEPTION_DOCS}")
            .orderBy("pattern").collect()
        )
        automaton = Lexicon(kept).automaton()
        kept |= {r["pattern"]: -sum(w for _, w in automaton.iter(r["pattern"])) for r in shared}
    rows.unpersist()
    return Lexicon(kept)


def text_score(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """0 to 1: the weight found, against the square root of the text's length."""
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    found = math.fsum(w for _, w in automaton.iter(folded))
    if found <= 0:
        return 0.0
    share = found / math.sqrt(16 + len(folded) / 125)
    return share / (1 + share)


def toxicity_column(text: Column, lexicon: Lexicon) -> Column:
    """Score of each text, computed in Arrow batches.

    Null and empty texts score 0, and so does everything under an empty lexicon.
    """
    weights = lexicon.weights
    cache: list[ahocorasick.Automaton] = []

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        if not cache:
            cache.append(Lexicon(weights).automaton())
        return pd.Series([text_score(t, cache[0]) for t in texts], dtype="float64")

    return toxicity(text)
