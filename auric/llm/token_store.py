"""Token ids of a corpus in compact binary blocks (Simple-8b).

Every 64-bit word starts with a 4-bit selector that says how many ids share the other 60 bits:
60 ids of one bit, 30 of two, and so on to a single id.  An id of more than 60 bits escapes: its
word holds a place in the block's list of large ids.  A reader unpacks all words of a block with
the same selector at once, because the selectors alone give each word's first position.

The store is a Parquet table with one row per block, in ascending order of the document ids:
``part`` and ``first`` (ids before the block in its part), ``ids`` and ``ends`` (the block's
documents and where each one ends in it), ``words`` and ``large``.  Spark's writer commits whole
files only, so a lost executor leaves no partial block, and every file system that Spark can
write to will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from auric.session import store

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Ids in a word, by selector; the selector after the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
#: Ids after which a block is closed (a document is never split), and texts encoded together.
BLOCK_IDS, SLICE = 1 << 16, 5000
#: Words of Latin letters, perhaps with punctuation behind them.
MARKS = ".,;:!?"
PLAIN = rf"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{MARKS}]*$"
SCHEMA = "part int, first long, ids array<long>, ends array<long>, words binary, large binary"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned 64-bit ``values``, and the values that escaped."""
    values = np.asarray(values, dtype=np.uint64)
    padded = np.concatenate([values, np.zeros(COUNTS[0], dtype=np.uint64)])
    choice = np.full(len(values), ESCAPE)
    place = np.arange(len(padded))
    for selector in range(ESCAPE - 1, -1, -1):
        too_large = np.where(padded >> np.uint64(BITS[selector]) > 0, place, len(padded))
        until = np.minimum.accumulate(too_large[::-1])[::-1][:len(values)]
        choice[until - place[:len(values)] >= COUNTS[selector]] = selector
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        for i in range(COUNTS[selector]):
            words[own] |= padded[starts[own] + i] << np.uint64(i * BITS[selector])
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, values[starts[escaped]]


def unpack(words: np.ndarray, large: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` was given."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    starts = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    out = np.zeros(n + COUNTS[0], dtype=np.uint64)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector]):
            out[starts[own] + i] = words[own] >> np.uint64(i * BITS[selector]) & mask
    escaped = np.flatnonzero(selectors == ESCAPE)
    out[starts[escaped]] = large[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:n]


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that ``codes`` name by their place in ``starts`` and ``sizes``."""
    lengths = sizes[codes]
    after = np.cumsum(lengths)
    return flat[np.repeat(starts[codes] - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)]


class WordEncoder:
    """Encodes texts with a tokenizer file whose vocabulary marks the ends of words.

    No token reaches over white space, so each distinct word is encoded once per slice of texts.
    Plain words skip the tokenizer's slow normalising and splitting, which would not change them;
    all others pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole, self.light = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.light.normalizer = normalizers.Sequence([])
        self.light.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and each word's first position and length in them."""
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        lower = pc.utf8_lower(words.filter(pa.array(plain)))
        # A word and the punctuation behind it are encoded apart, each distinct one once.
        units = pa.concat_arrays([pc.utf8_rtrim(lower, MARKS), pc.replace_substring_regex(lower, r"^\pL+", "")]).dictionary_encode()
        filled = pc.not_equal(units.dictionary, "").to_numpy(zero_copy_only=False)
        simple, ids = units.dictionary.filter(pa.array(filled)), [np.zeros(0, dtype=np.uint32)]
        for i in range(0, len(simple), 10_000):
            [line] = self.light.encode_batch_fast([" ".join(simple.slice(i, 10_000).to_pylist())], add_special_tokens=False)
            ids.append(np.array(line.ids, dtype=np.uint32))
        ids = np.concatenate(ids)
        unit_sizes = np.zeros(len(filled), dtype=np.int64)
        unit_sizes[filled] = np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0)
        codes = units.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = _gather(ids, np.cumsum(unit_sizes) - unit_sizes, unit_sizes, codes)
        others = [np.array(e.ids, dtype=np.uint32) for e in self.whole.encode_batch_fast(
            words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        # Plain words first, then the others: bring the lengths back into the order of ``words``.
        lengths = np.concatenate([unit_sizes[codes].reshape(-1, 2).sum(axis=1),
                                  np.fromiter(map(len, others), dtype=np.int64, count=len(others))])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts, sizes = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        starts[order], sizes[order] = np.cumsum(lengths) - lengths, lengths
        return np.concatenate([ids, *others]), np.stack([starts, sizes])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``END_ID``, and each text's end."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        index = words.flatten().dictionary_encode()
        flat, (starts, sizes) = self._word_ids(index.dictionary)
        codes = index.indices.to_numpy()
        after = np.concatenate([[0], np.cumsum(sizes[codes])])
        ids = _gather(flat, starts, sizes, codes)
        ends = after[words.offsets.to_numpy()[1:] - words.offsets.to_numpy()[0]] if len(texts) else after[:0]
        return np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, which serves many tasks."""
    return WordEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, part, first = _encoder(path), TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            piece = batch.slice(at, SLICE)
            ids, ends = encoder.encode_all(piece.column("text"))
            low = 0
            while low < len(ends):
                start = int(ends[low - 1]) if low else 0
                high = max(low + 1, int(np.searchsorted(ends, start + BLOCK_IDS, side="right")))
                words, large = pack(ids[start:ends[high - 1]])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "first": [first],
                    "ids": pa.array([piece.column("doc_id").slice(low, high - low).to_pylist()], pa.list_(pa.int64())),
                    "ends": pa.array([ends[low:high] - start], pa.list_(pa.int64())),
                    "words": [words.astype("<u8").tobytes()], "large": [large.astype("<u8").tobytes()]})
                first += int(ends[high - 1]) - start
                low = high


def write_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text with the tokenizer file at ``path``; returns the stored table of blocks.

    Documents are ordered by id, null first; repeated rows are stored one by one; a null text
    counts as empty and holds only the end id.  Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return store(ordered.mapInArrow(lambda batches: _blocks(batches, path), SCHEMA), "tokens")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = row["ends"]
            ids = unpack(np.frombuffer(row["words"], dtype="<u8"), np.frombuffer(row["large"], dtype="<u8"), ends[-1])
            spans = list(zip([0, *ends], ends))
            own = ids.astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()), "doc_id": pa.array(row["ids"], pa.int64()),
                "start": [row["first"] + a for a, _ in spans], "n_tokens": [b - a for a, b in spans],
                "ids_crc32": [zlib.crc32(own[a:b].tobytes()) for a, b in spans]})


def read_documents(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per stored document, decoded from its block.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    size = F.element_at("ends", -1)
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy(F.col("part").alias("of")).agg(F.sum(size).alias("n")).select(
        "of", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(_documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(parts, found["part"] == parts["of"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tokens of all ``documents`` and read every document back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return read_documents(write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
