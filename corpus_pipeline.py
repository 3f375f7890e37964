"""Training-corpus pipeline: from raw documents to token-ID files.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All stages but the last
keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm import decontamination, mixing, queries, simhash, toxicity
from deliverylens.llm.common import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the limit."""
    lexicon = queries.toxicity_lexicon(spark, data_dir)
    return docs.where(toxicity.toxicity_column(F.col("text"), lexicon) < queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of repeated rows one stays.  Different texts under one id are different
    documents; a document without an id stands for its group if no other has one.
    """
    # An id with its text's checksum names a document even where ids repeat or lack.
    name = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text"))
    groups = simhash.near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_name")).distinct()
    return docs.withColumn("_name", name).join(kept, "_name", "left_semi").dropDuplicates(["_name"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), window_words=10)
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks, in training order."""
    return mixing.training_order(mixing.schedule(docs, **queries.MIX))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token-ID files; return each document's place in them."""
    return queries.encode_to_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
