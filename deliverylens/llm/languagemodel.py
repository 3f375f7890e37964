"""Text probabilities from a hidden Markov language model.

Hidden states, which come to stand for languages, topics or kinds of text,
emit word classes, and a class emits its words.  The commonest words are
classes of their own; all others share classes by their last bytes.  Since a
word has one class, the probability of a text is that of its classes times
that of its words within them.  The first factor needs the order of the text
and a table of fixed size; the second only needs counts, so rare words, whose
number grows with the corpus, get theirs by a join.

Baum-Welch training sums the expected counts of all partitions in each pass.
Scores are exact: the forward recursion runs over whole texts, rescaled on its
way so that long texts don't vanish.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.common import staged

#: Ends every text; no word contains white space.
END = b"\n"
#: Count added to every word and to one that stands for all unseen words.
EXTRA = 0.1
#: Share of the overall distribution that each state keeps, so that no class is impossible.
_FLOOR = 1e-3
_TOKENS_AT_ONCE = 1 << 20
#: In training, longer texts count as several sequences.
_TRAINING_LENGTH = 4096
_COUNT_BLOCK = 1 << 13


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lowered, then the end."""
    return [*(text or "").encode().lower().split(), END]


class Sizes(NamedTuple):
    """Sizes of the tables that every task holds; common and shared together fit 16 bits."""

    common: int = 64_000  # words whose counts every task knows
    own: int = 8_192      # those of them with a class of their own
    shared: int = 1_024   # classes of all other words


def _shared_class(word: bytes, shared: int) -> int:
    return crc32(word[-3:]) % shared


class Vocabulary(NamedTuple):
    """What every task knows of the words.

    Codes below ``sizes.common`` name a common word, others a shared class.
    """

    sizes: Sizes
    words: list[bytes]     # common words, the end first
    counts: np.ndarray     # of the common words
    n_tokens: int          # all tokens that were counted
    n_words: int           # all distinct ones
    class_tokens: np.ndarray  # per shared class, of all its words
    class_words: np.ndarray

    @property
    def own(self) -> int:
        return min(self.sizes.own, len(self.words))

    def classes(self) -> np.ndarray:
        """Class of each code."""
        shared = [self.own + _shared_class(w, self.sizes.shared) for w in self.words[self.own:]]
        unused = [0] * (self.sizes.common - len(self.words))
        return np.array([*range(self.own), *shared, *unused, *range(self.own, self.own + self.sizes.shared)])

    def class_shares(self) -> np.ndarray:
        """Overall probability of each class."""
        counts = np.r_[self.counts[:self.own], self.class_tokens] + EXTRA
        return counts / counts.sum()

    def room(self) -> np.ndarray:
        """Per shared class what the counts of its words are divided by."""
        return self.class_tokens + EXTRA * (self.class_words + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``; each task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > 500_000:
                    yield table()
                    counts.clear()
        yield table()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, sizes: Sizes = Sizes()) -> Vocabulary:
    """The fixed-size part of ``counts`` (word, n) that every task needs."""
    is_end = F.col("word") == F.lit(END)
    # The commonest words are those above a level of counts.  Levels are few, so no
    # task and not the driver has to sort more words than fit the table.
    level = F.floor(F.log2("n") * 64)
    room, lowest = sizes.common - 1, float("inf")
    for r in sorted(counts.where(~is_end).groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        lowest = r["level"]
    top = [] if lowest == float("inf") else counts.where(~is_end & (level >= lowest)).collect()
    ends = counts.where(is_end).first()
    common = [(END, ends["n"] if ends else 0), *sorted(map(tuple, top), key=lambda x: (-x[1], x[0]))]
    words = [bytes(w) for w, _ in common]
    number = np.array([n for _, n in common], np.float64)
    tokens, distinct = np.zeros((2, sizes.shared))
    shared = F.crc32(F.substring("word", -3, 3)) % sizes.shared
    n_tokens = n_words = 0
    for c, n, k in counts.groupBy(shared).agg(F.sum("n"), F.count("n")).collect():
        tokens[c], distinct[c] = n, k
        n_tokens, n_words = n_tokens + n, n_words + k
    # Words with a class of their own leave the shared ones.
    for w, n in common[:sizes.own]:
        if n:
            tokens[_shared_class(w, sizes.shared)] -= n
            distinct[_shared_class(w, sizes.shared)] -= 1
    return Vocabulary(sizes, words, number, n_tokens, n_words, tokens, distinct)


class _Codes(dict):
    """Codes of words; those of rare words are worked out when they first occur."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__((w, i) for i, w in enumerate(vocabulary.words))
        self.sizes = vocabulary.sizes

    def __missing__(self, word: bytes) -> int:
        code = self.sizes.common + _shared_class(word, self.sizes.shared)
        if len(self) < 1_000_000 and len(word) < 100:
            self[word] = code
        return code


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` by ``codes`` (16 bits a token) and ``rare``, the words outside the common ones.

    ``rare`` has word, times and room, the divisor of its class.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, room, common = _Codes(known.value), known.value.room(), known.value.sizes.common
        for batch in batches:
            # Rare words of all texts one after the other, and where each text's begin.
            codes, words, times, starts = [], [], [], [0]
            for text in batch.column("text"):
                tokens = tokens_of(text.as_py())
                found = np.fromiter(map(table.__getitem__, tokens), np.uint16, len(tokens))
                codes.append(found.tobytes())
                others = Counter(map(tokens.__getitem__, np.flatnonzero(found >= common).tolist()))
                words += others
                times += others.values()
                starts.append(len(words))
            rooms = room[np.fromiter(map(table.__getitem__, words), np.int64, len(words)) - common]
            rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64()), pa.array(rooms)], ["word", "times", "room"])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(codes, pa.binary()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rare)],
                [*rest, "codes", "rare"],
            )

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.mapInArrow(run, f"{kept}, codes binary, rare array<struct<word:binary,times:bigint,room:double>>")


class Model(NamedTuple):
    start: np.ndarray  # probability of each first state
    step: np.ndarray   # of each next state (column) after each state (row)
    lift: np.ndarray   # per state and class, its probability over the overall one


class _Batch:
    """Sequences side by side: all first tokens, then all second ones, and so on, longest sequence first."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        steps = np.arange(self.lengths[0])
        active = np.searchsorted(-self.lengths, -steps, side="left")  # sequences longer than each step
        self.offsets = [0, *np.cumsum(active).tolist()]
        starts = np.r_[0, np.cumsum(lengths)[:-1]][self.order]
        step = np.repeat(steps, active)
        member = np.arange(len(step)) - np.repeat(self.offsets[:-1], active)
        self.codes = np.concatenate(sequences)[starts[member] + step]
        self.last = np.array(self.offsets)[self.lengths - 1] + np.arange(len(lengths))

    def forward(self, model: Model, rescale_every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(log10 likelihood, state weights, rescaled lifts); the last two have one column a token."""
        lifts = np.empty((len(model.start), len(self.codes)), model.lift.dtype)
        for state, lift in enumerate(model.lift):
            np.take(lift, self.codes, out=lifts[state], mode="clip")
        weights, score = np.empty_like(lifts), np.zeros(len(self.lengths))
        from_before, before = np.ascontiguousarray(model.step.T), None
        for t, (a, b) in enumerate(zip(self.offsets, self.offsets[1:])):
            now = weights[:, a:b]
            np.multiply(from_before @ before[:, :b - a] if t else model.start[:, None], lifts[:, a:b], out=now)
            if t % rescale_every == 0:
                total = now.sum(axis=0)
                now /= total
                lifts[:, a:b] /= total
                score[:b - a] += np.log10(total, dtype=np.float64)
            before = now
        score += np.log10(weights[:, self.last].sum(axis=0), dtype=np.float64)
        return score, weights, lifts

    def expected_counts(self, model: Model) -> np.ndarray:
        """Expected first states, state changes and emissions, and the log10 likelihood, in one row of numbers."""
        score, weights, lifts = self.forward(model, rescale_every=4)
        after = np.empty_like(weights)
        after[:, self.last] = 1 / weights[:, self.last].sum(axis=0)
        changes, o = np.zeros(model.step.shape), self.offsets
        for t in range(len(o) - 3, -1, -1):
            a, b, c = o[t:t + 3]
            ahead = lifts[:, b:c] * after[:, b:c]
            changes += weights[:, a:a + c - b] @ ahead.T
            after[:, a:a + c - b] = model.step @ ahead
        after *= weights
        emitted = [np.bincount(self.codes, share, model.lift.shape[1]) for share in after]
        return np.concatenate([after[:, :o[1]].sum(axis=1), (changes * model.step).ravel(), *emitted, [score.sum()]])


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(values)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums.keys(), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["block", "counts"]
    )


def train(encoded: DataFrame, classes: np.ndarray, shares: np.ndarray, states: int = 8, passes: int = 6, seed: int = 1) -> Model:
    """Baum-Welch over the column ``codes`` of ``encoded``.

    ``classes`` maps codes to classes, ``shares`` are the classes' overall
    probabilities.  Each task sums its expected counts; blocks of them are then
    added up across tasks, so the driver only sees one table of fixed size.
    """
    random = np.random.default_rng(seed)
    lift = random.dirichlet(np.full(states, 2.0), len(shares)).T * states
    step = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(step, 0.9 if states > 1 else 1.0)
    model = Model(np.full(states, 1 / states), step, lift / (lift @ shares)[:, None])
    context = encoded.sparkSession.sparkContext
    for _ in range(passes):
        known = context.broadcast((Model(*[x.astype(np.float32) for x in model]), classes))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, class_of = known.value
            total, held, size = 0, [], 0
            for batch in batches:
                for codes in batch.column(0):
                    sequence = class_of[np.frombuffer(codes.as_buffer(), np.uint16)]
                    for i in range(0, len(sequence), _TRAINING_LENGTH):
                        held.append(sequence[i:i + _TRAINING_LENGTH])
                        size += len(held[-1])
                        if size >= _TOKENS_AT_ONCE:
                            total, held, size = total + _Batch(held).expected_counts(now), [], 0
            if held:
                total = total + _Batch(held).expected_counts(now)
            if np.ndim(total):
                blocks = [total[i:i + _COUNT_BLOCK].tobytes() for i in range(0, len(total), _COUNT_BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

        sums = encoded.select("codes").mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(
            _sum_counts, "block int, counts binary"
        )
        blocks = sorted((r.block, r.counts) for r in sums.collect())
        known.unpersist()
        if not blocks:
            break
        counts = np.frombuffer(b"".join(c for _, c in blocks))
        start, changes, emitted = np.split(counts[:-1], [states, states + states ** 2])
        emitted, changes = emitted.reshape(states, -1), changes.reshape(states, states) + EXTRA
        total = emitted.sum(axis=1, keepdims=True)
        own = np.where(total > 0, emitted / np.maximum(total, EXTRA), shares)
        model = Model(
            (start + EXTRA) / (start + EXTRA).sum(), changes / changes.sum(axis=1, keepdims=True), (1 - _FLOOR) * own / shares + _FLOOR
        )
    return model


def class_scores(encoded: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Replace ``codes`` by n_tokens, and by what follows from the common words alone:
    n_known, base_score and score."""
    known = encoded.sparkSession.sparkContext.broadcast((vocabulary, model))
    rest = [c for c in encoded.columns if c != "codes"]
    added = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, now = known.value
        class_of, n = words.classes(), len(words.words)
        seen, base, within = np.zeros((3, len(class_of)))
        seen[:n] = words.counts > 0
        base[:n] = np.log10((words.counts + EXTRA) / (words.n_tokens + EXTRA * (words.n_words + 1)))
        shared = class_of[words.own:n]
        within[words.own:n] = np.log10((words.counts[words.own:] + EXTRA) / words.room()[shared - words.own])
        within += np.log10(words.class_shares())[class_of]
        for batch in batches:
            texts = [np.frombuffer(c.as_buffer(), np.uint16) for c in batch.column("codes")]
            sums = np.array([(len(t), seen[t].sum(), base[t].sum(), within[t].sum()) for t in texts]).reshape(-1, 4)
            start = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= _TOKENS_AT_ONCE or i == len(texts) - 1:
                    group = _Batch([class_of[t] for t in texts[start:i + 1]])
                    sums[start + group.order, 3] += group.forward(now, rescale_every=16)[0]
                    start, size = i + 1, 0
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], *[pa.array(sums[:, i].astype(np.int64)) for i in (0, 1)], *[pa.array(sums[:, i]) for i in (2, 3)]],
                [*rest, *added],
            )

    kept = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in rest)
    return encoded.mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double")


def text_scores(docs: DataFrame, held_out: Column, states: int = 8, passes: int = 6, sizes: Sizes = Sizes()) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text), learned from those not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those that
    occur in training texts), train_tokens, base_score (single words by their
    smoothed counts) and score (the hidden Markov model).  Both scores treat
    all unseen words as one.

    A null or empty text is an end alone; a text whose ``held_out`` is null is
    held out.  Repeated rows stay and count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = staged(count_words(docs.where(~F.col("held_out"))), "word-counts")
    vocabulary = learn_vocabulary(counts, sizes)
    encoded = staged(encode(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where(~F.col("held_out")), vocabulary.classes(), vocabulary.class_shares(), states, passes)
    common = class_scores(encoded.drop("rare"), vocabulary, model)

    n = F.coalesce("n", F.lit(0)) + EXTRA
    everything = vocabulary.n_tokens + EXTRA * (vocabulary.n_words + 1)
    rare = encoded.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(n / everything)).alias("more_base"),
        F.sum(F.col("times") * F.log10(n / F.col("room"))).alias("more_score"),
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return common.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known"), F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"),
    )
