"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, sf_dir) and works on everything that the stage before it kept;
its result is written as Parquet and read again for the next one.  All but the last return the
columns of ``documents``:

* texts without a recognisable language go;
* one document of each group of near duplicates stays, the one with the smallest id;
* personal data is replaced by pseudonyms;
* sources are mixed to their target weights, which drops some documents and repeats others;
* texts become piece ids.

Documents without an id cannot be told apart by the second and fourth stage, which keep them as
they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auric.llm import language, merge_dropout, mixing, pseudonyms, simhash
from auric.session import store

#: Texts whose most likely language is less likely than this among all known ones go.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    model = language.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    found = docs.select(F.struct("*").alias("row"), language.language_of(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)) \
        .select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts and their lengths brought up to date."""
    changed = docs.withColumn("text", pseudonyms.pseudonymise(F.col("text"), "replace this key")["text"])
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes their words.

    A part of a document becomes a whole copy with that probability, drawn by a hash of its id, so
    sources meet their targets on average however long their documents are.
    """
    share = F.max(F.try_divide("taken", "size"))
    draw = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 32)) / (1 << 32)
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(share.alias("share")).select(
        "doc_id", (F.floor("share") + (draw < F.col("share") % 1).cast("int")).cast("int").alias("copies")).where("copies > 0")
    taken = docs.join(copies, "doc_id").select(*[docs[c] for c in docs.columns], F.explode(
        F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select(*docs.columns)
    return taken.unionByName(docs.where("doc_id IS NULL"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_ids, decodes); the copies of a document are cut into pieces differently.

    Copies are told apart by counting them, documents without an id by their place in the table.
    """
    placed = docs.withColumn("place", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    line = Window.partitionBy("doc_id", "place").orderBy(F.xxhash64("text"))
    numbered = placed.withColumn("copy", F.coalesce("place", F.row_number().over(line)))
    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.VOCABULARY)
    return merge_dropout.encode_documents(numbered, path, copy=F.col("copy"))


STAGES = [
    ("keep known languages", keep_known_languages),
    ("keep one of each group", keep_one_of_each_group),
    ("replace personal data", replace_personal_data),
    ("mix to weights", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
