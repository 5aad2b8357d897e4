import os
import tracemalloc
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from auric.llm.language import (
    VOCABULARY,
    LanguageModel,
    fit_languages,
    identify_languages,
    language_of,
    word_scores,
)
from tests.conftest import sf_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_forward_pass_adds_up_every_cut(spark):
    rows = [(i, t, k) for i, (t, k) in enumerate([("the then there", "en"), ("der den", "de"), ("then", "en")])]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), MODEL)
    assert np.allclose(model.chances.sum(axis=0), 1)
    single = {w: np.exp(word_scores([w], model)[0]) for w in ("then",)}
    # All cuts of the marked word, each piece's chance looked up by its hash.
    from auric.llm.language import _pieces
    word = "▁then"
    [(_, _, rows_)] = _pieces([word], model.hashes)
    total = 0
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            ends = [0, *cuts, len(word)]
            total += np.prod([model.chances[rows_[0, a, b - a - 1]] for a, b in zip(ends, ends[1:])], axis=0)
    assert np.allclose(total, single["then"])


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet"))
    found = identify_languages(docs, MODEL).join(docs, "doc_id").where(
        "held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    right, total = found.agg(F.count(F.when(F.col("lang") == F.col("lang_pred"), 1)), F.count("*")).first()
    assert total > 200 and right / total > 0.97


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "en"),
            (4, "", "de"), (5, "12 !? 34", "en"), (None, "the and", None), (2, "das haus und der garten", "de"),
            (7, "the" * 5000, None), (8, "日本", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    found = identify_languages(docs, MODEL).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (3, 4, 5)] == ["und"] * 3
    assert by_id[None]["held_out"] is False and by_id[None]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_no_rows_and_no_labels(spark):
    schema = "doc_id long, text string, lang string"
    assert identify_languages(spark.createDataFrame([], schema), MODEL).collect() == []
    docs = spark.createDataFrame([(1, "word", None)], schema)
    assert docs.select(language_of(F.col("text"), fit_languages(docs, MODEL)).alias("f")).first()[0][0] == "und"


def test_long_words_in_unknown_scripts_have_a_score(spark):
    rows = [(i, "the then there " * 50, k) for i, k in enumerate(("en", "de"))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), MODEL)
    model.chances[-2] = 1e-14  # as after learning from very many words
    texts = spark.createDataFrame([("ሀ" * n,) for n in (1, 31, 40, 5000)], "text string")
    scores = [r[0]["score"] for r in texts.select(language_of(F.col("text"), model)).collect()]
    assert all(0 < s <= 1 for s in scores)


def test_scoring_many_long_words_takes_little_memory():
    words = ["".join(chr(97 + (n * k) % 26) for k in range(1, 30)) for n in range(20_000)]
    model = LanguageModel(["a", "b"], np.arange(10, dtype=np.uint64), np.full((12, 2), 1e-3), np.zeros(2))
    tracemalloc.start()
    word_scores(words, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
