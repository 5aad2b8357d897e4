import os

from pyspark.sql import functions as F

import corpus_pipeline
from auric.llm import mixing
from tests.conftest import sf_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark):
    root = sf_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    languages = corpus_pipeline.keep_known_languages(spark, docs, root)
    assert languages.columns == docs.columns
    assert languages.count() >= 0.99 * docs.where("text RLIKE '[a-zA-Z]'").count()
    single = corpus_pipeline.keep_one_of_each_group(spark, languages, root)
    assert single.columns == docs.columns
    assert 0.7 * docs.count() < single.count() < docs.count()


def test_run_encodes_the_corpus(spark):
    found = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    assert found.columns == ["doc_id", "ids", "n_ids", "decodes"]
    assert found.count() > 50 and found.where("NOT decodes").count() == 0


def test_sources_of_long_documents_meet_their_target(spark):
    # 60 of 200 equally long documents are from one source; the many small ones stop at twice their size, which leaves it a third.
    source = F.when(F.col("id") < 60, "c2").otherwise(F.concat(F.lit("c"), (F.col("id") % 20 + 10).cast("string")))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.lit(70_000)).alias("text"), F.lit("en").alias(
        "lang"), source.alias("source"), F.lit(140_000).cast("long").alias("n_chars"))
    target = mixing.mix_sources(docs).where("doc_id = 0").first()["target"] / 70_000
    taken = corpus_pipeline.mix_to_weights(spark, docs, "").where("source = 'c2'").count()
    assert target < 30 and abs(taken - target) < 10


def test_copies_of_a_document_differ_in_their_pieces(spark):
    text = "the international organisation of understanding neighbours " * 5
    docs = spark.createDataFrame([(1, text, "en", "a", 1)] * 2 + [(None, text, "en", "a", 1)] * 2, COLUMNS)
    found = corpus_pipeline.encode(spark, docs, "").collect()
    assert len({tuple(r["ids"]) for r in found}) == 4 and all(r["decodes"] for r in found)


def test_odd_rows(spark):
    text = "the house and the garden of the people that were there with them "
    rows = [(1, text * 3, "en", "a", 1), (1, text * 3, "en", "a", 1), (None, text, None, None, None),
            (3, None, "en", "a", 0), (4, "", None, "b", 0), (5, text * 2 + "mail a.b@example.com", "en", None, 7)]
    for docs in (spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([], COLUMNS)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "").collect()
            docs = spark.createDataFrame(out, COLUMNS)
        found = {r["doc_id"] for r in corpus_pipeline.encode(spark, docs, "").collect()}
        assert found <= {None, 1, 5} and (not out or None in found)
