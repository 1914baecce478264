"""The stages from raw documents to token files, on rows with missing and repeated ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from linkstats.llm import jobs, quality
from linkstats.llm.near_duplicates import near_duplicates
from tests.llm.conftest import words

DOCUMENTS = jobs.SCHEMAS["documents"]
LEAK = words(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items, made up for these tests."""
    path = tmp_path_factory.mktemp("tables")
    labels = [(i, int(i % 3 > 0), 0) for i in range(60)] + [(None, 1, 0), (3, None, 1)]
    spark.createDataFrame(labels, jobs.SCHEMAS["labels"]).write.parquet(str(path / "labels.parquet"))
    items = [(1, LEAK), (2, None), (None, ""), (3, words(501, 12))]
    spark.createDataFrame(items, jobs.SCHEMAS["benchmark"]).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, None) for i, text, source in rows], DOCUMENTS).repartition(3)


def test_duplicates_go_by_text_not_by_id(spark, folder):
    a, b, c = (words(i, 60) for i in range(3))
    rows = [(1, a, "x"), (2, a + " end", "y"), (5, b, "x"), (5, a.upper(), "x"), (None, c, None), (None, c, None), (None, a, "x"),
            (7, None, "x"), (8, None, "x"), (8, None, "x"), (None, "", "x"), (9, " \n", None)]
    kept = [(row.doc_id, row.text) for row in pipeline.distinct_documents(spark, table(spark, rows), folder).collect()]
    texts = [text for _, text in kept if text and text.strip()]
    assert sorted(text.lower().removesuffix(" end") for text in texts) == sorted([a, b, c])
    assert (5, b) in kept and (None, c) in kept
    blank = [row for row in kept if row[1] not in texts]
    assert sorted(blank, key=str) == sorted([(7, None), (8, None), (None, ""), (9, " \n")], key=str)


def test_leaks_go_by_text_not_by_id(spark, folder):
    clean = words(3, 60)
    rows = [(1, clean, "x"), (1, f"so {LEAK} there", "x"), (None, LEAK.upper(), "x"), (None, clean + " end", None), (2, None, "x")]
    kept = pipeline.unseen_documents(spark, table(spark, rows), folder).collect()
    assert sorted(((row.doc_id, row.text) for row in kept), key=str) == sorted([(1, clean), (None, clean + " end"), (2, None)], key=str)


def test_mix_keeps_columns_and_odd_rows(spark, folder):
    rows = [(i % 5 or None, words(i, 40), ["x", None][i % 2]) for i in range(40)]
    mixed = pipeline.mixed_documents(spark, table(spark, rows), folder)
    assert mixed.columns == table(spark, rows).columns
    found = mixed.collect()
    given = {row[:2] for row in rows}
    assert found and all(any(row.doc_id == i and text.startswith(row.text) for i, text in given) for row in found)
    assert all(row.n_chars == len(row.text) for row in found)
    # Names that the operator might use itself.
    clashing = table(spark, rows).selectExpr("*", "1 as a", "2 as b", "3 as draw", "4 as cut", "5 as doc", "6 as size")
    again = pipeline.mixed_documents(spark, clashing, folder)
    assert again.count() == len(found) and again.where("a + b + draw + cut + doc + size <> 21").isEmpty()


def test_quality_and_token_stages_take_odd_rows(spark, folder):
    rows = [(i, words(i, 30), "x") for i in range(60)] + [(None, words(99, 30), None), (3, None, "x"), (3, "", "x")]
    docs = table(spark, rows)
    good = pipeline.good_documents(spark, docs, folder)
    assert good.columns == docs.columns and good.exceptAll(docs).isEmpty()
    tokens = pipeline.tokenized_documents(spark, docs, folder).collect()
    assert len(tokens) == len(rows) and sum(row.doc_id is None for row in tokens) == 1
    assert sum(row.n_tokens == 1 for row in tokens) == 2


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, folder, name, stage):
    assert stage(spark, table(spark, [(1, "x", "x")]).limit(0), folder).count() == 0


def test_repeated_rows_stay_one_document(spark):
    text = words(1, 40)
    rows = [(1, text, "x")] * 400 + [(2, text + " more", "x")] * 400 + [(3, words(2, 40), "x")]
    found = near_duplicates(table(spark, rows)).groupBy("doc_id", "component_id", "kept").count().collect()
    assert sorted(map(tuple, found)) == [(1, 1, True, 400), (2, 1, False, 400), (3, 3, True, 1)]


def test_languages_are_not_learned_from_held_out_texts(spark, tmp_path):
    rows = [(i, " ".join([["der hund", "le chien"][i % 2]] * 9), ["de", "fr"][i % 2], "x", None) for i in range(80)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    other = F.when(quality.held_out(), F.lit("zzz qqq www")).otherwise(F.col("text"))
    found = []
    for name, given in {"as-is": docs, "changed": docs.withColumn("text", other)}.items():
        given.coalesce(1).write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
        predicted = jobs.document_languages(spark, os.path.join(tmp_path, name)).where("not held_out")
        found.append(sorted(map(tuple, predicted.collect())))
    assert found[0] == found[1] and {row[2] for row in found[0]} == {"de", "fr"}
