import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auric.llm import token_store
from auric.llm.token_store import VOCABULARY, WordEncoder, pack, read_documents, unpack, write_tokens
from tests.conftest import sf_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
WHOLE, ENCODER = Tokenizer.from_file(PATH), WordEncoder(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_values_come_back(values):
    words, large = pack(np.array(values, dtype=np.uint64))
    assert unpack(words, large, len(values)).tolist() == values
    assert len(large) == sum(v >= 2**60 for v in values)


def test_small_values_share_words():
    assert len(pack(np.zeros(600))[0]) == 10 and len(pack(np.full(300, 40_000))[0]) == 100


def plain(texts):
    return [WHOLE.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def by_words(texts):
    ids, ends = ENCODER.encode_all(pa.array(texts, pa.string()))
    return [x.tolist() for x in np.split(ids, ends)[:-1]]


def test_word_encoding_equals_the_tokenizer():
    texts = pq.read_table(os.path.join(sf_dir("sf0.01"), "documents.parquet"))["text"].to_pylist()[:400]
    assert by_words(texts) == plain(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aZé'.,! 's9 \ń")))))
def test_odd_words_equal_the_tokenizer(texts):
    assert by_words(texts) == plain(texts)


def test_documents_come_back_in_order(spark):
    rows = [(5, "Hello, world!"), (2, None), (None, "x"), (9, ""), (5, "Hello, world!"), (7, "long " * 70_000), (1, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(3)
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(plain([text])[0], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_documents(write_tokens(docs, PATH)).collect()), key=lambda r: r[1]) == want
    assert read_documents(write_tokens(docs.limit(0), PATH)).collect() == []


def test_a_word_is_encoded_once_for_thousands_of_texts(monkeypatch):
    slices = []

    class Encoder:
        def encode_all(self, texts):
            slices.append(len(texts))
            return np.ones(len(texts), dtype=np.uint32), np.arange(1, len(texts) + 1)

    monkeypatch.setattr(token_store, "_encoder", lambda path: Encoder())
    monkeypatch.setattr(token_store, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.record_batch({"doc_id": pa.array(range(10_000)), "text": ["word"] * 10_000})
    assert sum(len(b["ids"][0]) for b in token_store._blocks([batch], "")) == 10_000
    assert slices == [5000, 5000]
