"""From raw documents to token files for training: ``run(spark, data_dir)``.

Each stage reads what the one before kept, as Parquet under the session's
shared folder, and returns the documents that it keeps; the last one returns a
row per document in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm import mixing, near_duplicates, phrases, quality
from linkstats.llm.jobs import read_table
from linkstats.llm.storage import store
from linkstats.llm.token_files import read_token_digests, write_token_files
from linkstats.session import new_output_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.filter_quality(docs, model, least=0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Each row is judged by its own text, also where ids are repeated; without an
    id, a hash of the text stands for it.  Texts without a word are no duplicates of
    each other.  Of rows with the same id and text one is kept.
    """
    # Below zero, where they are least likely to meet given ids.
    own_id = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(2**63)))).alias("_id")
    keyed = docs.select("*", own_id, F.xxhash64("text").alias("_text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_id").alias("doc_id"), "text"), percent=80)
    copies = groups.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).distinct()
    left = keyed.join(store(copies, "copies"), ["_id", "_text"], "left_anti")
    return left.dropDuplicates(["_id", "_text"]).select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark, by their texts and whatever their ids."""
    by_text = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = phrases.passage_overlap(by_text, read_table(spark, data_dir, "benchmark"))
    leaks = store(found.where("contaminated").select(F.col("doc_id").alias("_text")).distinct(), "leaks")
    return docs.withColumn("_text", F.xxhash64("text")).join(leaks, "_text", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some more than once, until each source has its share of all words."""
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs, weights=[5, 2, 1]))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files, and list the documents that they hold."""
    path = new_output_path(spark, "training-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_digests(spark, path, write_token_files(docs, path, tokenizer, end_id=1))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", unseen_documents),
    ("mixing", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
