"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir), works on whole tables and returns one
row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm import decontamination, digest, languagemodel, mixing, repeats, sharding, simhash, tokenids, tokenlength, toxicity, warc
from deliverylens.llm.common import new_folder, read_table

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
SHARDS = 16
#: Sources take these weights and schedules in turn: the first fades out, the second is even, the third grows.
MIX = {"weights": (3, 1, 2), "slopes": (-0.5, 0.0, 0.5), "budget": 1.5, "most": 2.0}
WORD_TOKENIZER = "word_bpe_49k.json"


def _tokenizer(name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, never teaches the lexicon.

    Documents without an id have no label and count as held out.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    lexicon = toxicity_lexicon(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity_column(F.col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=200)


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document against an edited version of it and the next document."""
    return digest.compare_with_edits(read_table(spark, data_dir, "documents"))


def encode_to_files(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to new files and describe each document from them."""
    path = new_folder(docs.sparkSession, "token-ids")
    tokenids.write_token_files(docs, _tokenizer(), path, end_id=2)
    return tokenids.read_token_files(docs.sparkSession, path)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from the written files."""
    return encode_to_files(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document training takes when sources are mixed 3 : 1 : 2, and when it takes them."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), **MIX)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.positions"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), tree, sharding.with_new_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to ten-word passages of benchmark items."""
    return decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window_words=10
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the written WARC archives."""
    path = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, revisit_bytes=100)
    return warc.read_archives(spark, path)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return tokenlength.token_lengths(read_table(spark, data_dir, "documents"), _tokenizer())


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model that never saw a tenth of them."""
    never_seen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return languagemodel.text_scores(read_table(spark, data_dir, "documents"), never_seen)
