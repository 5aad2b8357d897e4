import os

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from auric.llm.merge_dropout import VOCABULARY, MergeCodec, encode_documents, packed
from tests.conftest import sf_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
USUAL, VARIED = MergeCodec(MODEL, dropout=0), MergeCodec(MODEL, dropout=0.3)


def texts():
    return [t for t in pq.read_table(os.path.join(sf_dir("sf0.001"), "documents.parquet"))["text"].to_pylist() if t]


def test_without_dropout_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    some = [*texts(), "  a  b\n\tc 日本 <s> </s>  \r\n", "a\x00b\x00 \x00", "aaaaaaaa" * 50, "    ", ""]
    assert [list(x) for x in USUAL.encode_all(some)] == [library.encode(t) for t in some]


def test_dropout_varies_and_repeats_with_its_seed():
    some = texts()[:50]
    ids = VARIED.encode_all(some)
    assert ids == MergeCodec(MODEL, dropout=0.3).encode_all(some)
    assert sum(map(len, ids)) > 1.1 * sum(map(len, USUAL.encode_all(some)))
    assert ids != MergeCodec(MODEL, dropout=0.3, seed=1).encode_all(some)


def test_every_occurrence_draws_its_own_skips():
    word = " international"
    kept = VARIED._merge_all([word] * 1000, np.arange(1000, dtype=np.uint64) * np.uint64(12345678912345))
    assert len(set(kept)) > 10
    ids = VARIED.encode_all(["a" + " a" * 9999])[0]  # one candidate in each word
    assert abs((len(ids) - 10_000) / 10_000 - 0.3) < 0.02


def test_kept_segmentations_equal_fresh_ones():
    words = [w for t in texts()[:20] for w in t.split()]
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(12345678912345)
    assert VARIED._merge_all(words, keys) == [packed(VARIED._merge_long(w, int(k))) for w, k in zip(words, keys)]


def test_both_agendas_agree():
    words = sorted({w for t in texts()[:20] for w in t.split()} | {"日本x", "a\x00b\x00"})
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(12345678912345)
    assert VARIED._merge_many(words, keys) == [packed(VARIED._merge_long(w, int(k))) for w, k in zip(words, keys)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8"))))
def test_every_text_decodes(some):
    some += ["▁ " + t for t in some]
    assert [VARIED.decode(x) for x in VARIED.encode_all(some)] == some


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a text"), (4, "long" * 50_000), (4, "long" * 50_000), (6, "w " * 100_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    got = encode_documents(docs, MODEL).collect()
    assert len(got) == len(rows) and all(r["decodes"] for r in got)
    assert {r["doc_id"]: r["ids"] for r in got if r["doc_id"] in (1, 2)} == {1: None, 2: []}
    assert all(r["n_ids"] == len(r["ids"] or []) for r in got)
    assert encode_documents(docs.limit(0), MODEL).collect() == []
