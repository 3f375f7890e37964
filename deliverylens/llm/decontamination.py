"""Find benchmark passages in documents with a distributed positional inverted index.

The index lists, for every word that benchmark items use, its positions in all
documents.  A passage is found by intersecting lists: the positions of its two
rarest words, each shifted by the word's place in the passage, must name the same
start; the starts left are then confirmed in the lists of the other words.  All
steps are DataFrame functions.  Tables are broadcast only where Spark finds them
small; larger ones are joined by a shuffle, which splits frequent words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.common import lower_ascii, staged

#: Everything that separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Under this term the index lists the end of every document: its row's id and number of words.
END = -1
MATCH = ["row", "window", "length", "start"]


def words_of(text: Column) -> Column:
    """Words of the text with A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, words): all runs of window_words words; a shorter item is one run."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    last = F.greatest(F.lit(0), F.size("words") - window_words)
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window_words))
    return words.select("item_id", F.explode(runs).alias("words"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, row, at, doc_id): positions in ``docs`` of the words in ``terms`` (word, term).

    The index is a written table.  Each task writes its own documents' postings
    as one segment sorted by term, so building it moves no postings between
    executors.  ``row`` numbers the rows of ``docs``, whatever their ids.
    """
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    postings = words.select("doc_id", "row", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word")).join(terms, "word")
    ended = F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id")
    return staged(postings.select("term", "row", "at", ended).sortWithinPartitions("term", "row", "at"), "postings")


class _Search:
    """The index of ``docs`` for the windows of ``items``, and the matches found in it."""

    def __init__(self, docs: DataFrame, items: DataFrame, window_words: int):
        runs = item_windows(items, window_words)
        windows = staged(runs.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
        end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
        vocabulary = windows.select(F.explode("words").alias("word")).distinct().withColumn("term", F.monotonically_increasing_id())
        terms = staged(vocabulary.union(end), "terms")
        self.index = positional_index(docs, terms)
        self.items = runs.join(windows, "words").select("window", "item_id")
        self.documents = self.index.where(F.col("term") == END).select("row", "doc_id", F.col("at").cast("long").alias("n_words"))
        # A window's lists from the shortest on.  If a word has none, the window occurs nowhere.
        sizes = self.index.groupBy("term").agg(F.count("*").alias("n"))
        places = windows.select("window", F.posexplode("words").alias("place", "word")).join(terms, "word").join(sizes, "term", "left")
        lists = places.groupBy("window").agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("lists"))
        self.lists = staged(lists.where("lists[0].n is not null").withColumn("length", F.size("lists")), "lists")

    def starts(self, n_lists: int) -> DataFrame:
        """Starts of windows on which their ``n_lists`` shortest lists agree."""
        shortest = self.lists.select("window", "length", F.explode(F.slice("lists", 1, n_lists)).alias("of")).select(
            "window", "length", "of.term", "of.place"
        )
        shifted = self.index.join(shortest, "term").withColumn("start", F.col("at") - F.col("place"))
        if n_lists == 1:
            return shifted.select(*MATCH)
        agreeing = shifted.where("start >= 0").groupBy(*MATCH).agg(F.count("*").alias("n"))
        return agreeing.where(F.col("n") == F.least(F.lit(n_lists), "length")).select(*MATCH)

    def exact(self) -> DataFrame:
        """(row, window, length, start) of windows that occur word by word."""
        starts = staged(self.starts(2), "starts")
        entry = ["row", "term", "at"]
        others = starts.where("length > 2").join(self.lists.drop("length"), "window").select(
            *MATCH, F.explode(F.slice("lists", F.lit(3), F.col("length"))).alias("of")
        ).select(*MATCH, "of.term", (F.col("start") + F.col("of.place")).alias("at"))
        # Neighbouring windows ask for the same postings: each is looked up once.
        asked = staged(others.select(*entry).distinct(), "asked-postings")
        # They grow with the documents, so they are merged with the index and never broadcast.
        present = self.index.select(*entry).join(asked.hint("merge"), entry, "left_semi")
        confirmed = others.join(present, entry).groupBy(*MATCH).agg(F.count("*").alias("n")).where("n = length - 2")
        return starts.where("length <= 2").union(confirmed.select(*MATCH))

    def near(self, slop: int) -> DataFrame:
        """(row, window, length, start) of windows all of whose words stand within ``slop`` words of their rarest one's window."""
        terms = self.lists.select("window", F.array_distinct("lists.term").alias("terms"))
        wanted = self.starts(1).join(terms, "window").select(*MATCH, F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
        around = F.col("at").between(F.col("start") - slop, F.col("start") + F.col("length") - 1 + slop)
        found = wanted.join(self.index.select("row", "term", "at"), ["row", "term"]).where(around)
        complete = found.groupBy(*MATCH, "n_terms").agg(F.count_distinct("term").alias("n")).where("n = n_terms")
        return complete.withColumn("start", F.greatest("start", F.lit(0))).select(*MATCH)


def phrase_matches(docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0) -> DataFrame:
    """(doc_id, start, length, item_id): where windows of items occur in documents.

    ``start`` counts the document's words from 0.  With ``slop`` 0 a window must
    occur word by word.  Otherwise a proximity match is enough: all its words
    within ``slop`` words before and after their place around the rarest one.
    """
    search = _Search(docs, items, window_words)
    matches = search.near(slop) if slop else search.exact()
    return matches.join(search.items, "window").join(search.documents, "row").select("doc_id", "start", "length", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) per row of ``docs``.

    ``n_hit`` counts the document's words inside any occurrence of an item's
    window.  ``items_sha256`` is taken over the sorted, comma-joined ids of the
    items with such windows.  Null and wordless texts have no words and no hits;
    items without words never occur; items with a null id count as hits but are
    not listed.  Repeated rows each get the result; other columns are ignored.
    Without documents the result is empty; without items no document is hit.
    """
    search = _Search(docs, items, window_words)
    matches = staged(search.exact(), "matches")
    hits = matches.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    listed = matches.select("row", "window").distinct().join(search.items, "window").select("row", F.col("item_id").cast("string")).distinct()
    result = hits.groupBy("row").agg(F.count("*").alias("n_hit")).join(
        listed.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")), "row"
    )
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return search.documents.join(result, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
