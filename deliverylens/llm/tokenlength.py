"""Count word pieces by a linear longest-match automaton, without building them.

Greedy longest match repeatedly takes the longest vocabulary entry that begins
the rest of a word.  The automaton is a trie of the entries whose failure links
say, for each node, where matching goes on after the pieces that the node's
string is bound to give have been popped, and how many those are.  Every
character then moves the automaton at most one step down and each failure link
pops at least one piece, so a word costs time linear in its length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ends a word within the automaton; no byte of a word is written like this.
WORD_END = "\U0010FFFF"
#: Word counts that a task remembers before it starts afresh.
CACHED_WORDS = 500_000


class LongestMatch:
    """Automaton over ``vocabulary``; words end with the mark ``end``, as entries that close a word do."""

    def __init__(self, vocabulary: list[str], end: str = "</w>"):
        self.end = end
        # Nodes are numbers; children[n] maps a character to the next node, the
        # word-end mark counting as one character.
        self.children: list[dict[str, int]] = [{}]
        final: list[int] = [0]  # 1 where the node's string is an entry
        order: list[tuple[int, int, str]] = []  # node, parent, character; parents first
        for entry in sorted({v[: -len(end)] + WORD_END if v.endswith(end) else v for v in vocabulary if v and v != end}):
            node = 0
            for char in entry:
                below = self.children[node].get(char)
                if below is None:
                    below = len(self.children)
                    self.children.append({})
                    final.append(0)
                    self.children[node][char] = below
                    order.append((below, node, char))
                node = below
            final[node] = 1
        self.fail: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        depth = [0] * len(self.children)
        for node, parent, _ in order:
            depth[node] = depth[parent] + 1
        for node, parent, char in sorted(order, key=lambda x: depth[x[0]]):
            if final[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            at, popped = self.fail[parent], self.popped[parent]
            while at is not None and char not in self.children[at]:
                popped += self.popped[at]
                at = self.fail[at]
            if at is not None:
                self.fail[node], self.popped[node] = self.children[at][char], popped

    def count(self, word: str) -> int | None:
        """Number of pieces of a word, or None if greedy matching gets stuck."""
        node, pieces = 0, 0
        for char in (*word, WORD_END):
            while char not in self.children[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return None
            node = self.children[node][char]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
            if node is None:
                return None
        return pieces


class _Counts(dict):
    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self.automaton.count(word.encode().decode("latin-1"))
        self[word] = n = 1 if n is None else n  # an unknown word is one unknown token
        return n


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def load_vocabulary(path: str) -> list[str]:
    """Entries of a byte-level tokenizer file that marks word ends, a character per byte."""
    with open(path, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    byte_of = {ord(letter): b for b, letter in byte_letters().items()}
    return [e.translate(byte_of) for e in entries]


@lru_cache(maxsize=1)
def _counts(vocabulary_path: str) -> _Counts:
    """One automaton for each Python worker, so that its words outlast a task."""
    return _Counts(LongestMatch(load_vocabulary(vocabulary_path)))


def _count_batches(vocabulary_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _counts(vocabulary_path).__getitem__
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                split = (text.as_py() or "").lower().split()
                words.append(len(split))
                tokens.append(sum(map(of, split)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return run


def token_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of ``docs`` (doc_id, text).

    Words are parted by white space and lower-cased.  Their pieces are the
    greedy longest matches of their UTF-8 bytes among the entries of the
    tokenizer file; a word that cannot be cut into entries counts as one
    unknown token.  Null, empty and blank texts count 0.  Repeated rows are
    counted each; other columns are ignored; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count_batches(vocabulary_path), "doc_id long, n_words long, n_tokens long"
    )
