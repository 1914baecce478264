"""One job per operator over the tables of a folder: ``job(spark, data_dir)``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm import near_duplicates as texts
from linkstats.llm import exact_duplicates as copies
from linkstats.llm import infilling, languages, licenses, mixing, phrases, quality, resharding, scoring, vector_codes, vectors
from linkstats.llm.token_files import read_token_digests, write_token_files
from linkstats.session import new_output_path
from linkstats.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are 85 % the same."""
    return texts.near_duplicates(read_table(spark, data_dir, "documents"), percent=85).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item."""
    found = phrases.passage_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    plan = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=[5, 2, 1])
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws.shard")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and check what is read back from them."""
    path = new_output_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_digests(spark, path, manifest)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.learn_quality(docs.where(~quality.held_out()), labels.where(~quality.held_out()))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select("doc_id", quality.held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.learn_languages(docs.where(~quality.held_out()))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", quality.held_out().alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a masked model trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return scoring.score_texts(docs, scoring.learn_model(docs))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents from six shards, dealt by id, to eight of equal bytes; describe the new ones as written."""
    docs = read_table(spark, data_dir, "documents").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(6)))
    moved = resharding.reshard(docs, 8, new_output_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return moved.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose whole texts are the same but for the kind and length of white space."""
    return copies.exact_duplicates(read_table(spark, data_dir, "documents"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as sixteen bytes each, with what that loses."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), parts=16, entries=64, rounds=2)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    return coded.select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their middles moved to the end, and what is restored from that."""
    moved = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored_text("output", "form"), 256).alias("restored_sha256")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
