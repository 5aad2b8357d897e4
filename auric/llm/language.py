"""Language identification by segmentation-marginalised unigrams.

The pieces of a fixed public vocabulary get a probability per language.  A word can usually
be cut into pieces in many ways; a forward pass over its letters adds up the probability of
every cut, so no single segmentation has to be chosen.  A text's score in a language is the
product over its words and the language's share of the labelled texts.

Fitting takes a bounded sample: about ``texts_per_language`` labelled texts of each language.
Their word counts come from Spark; a few rounds of expectation maximisation then share each
word among its cuts.  Prediction reads whole texts, whatever their length, and needs one
pass without a shuffle: each batch scores its distinct words once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Letters of the longest piece used, and of the longest stretch scored at once.
PIECE, STRETCH = 8, 31
WORD_START = "▁"
#: Each letter lifts a probability by this factor, so that long words of rare letters don't sink to zero.
LIFT = 2.0**20
ROUNDS = 4
#: Words whose letters are looked up together: each takes about 8 KB while that lasts.
GROUP = 2000


@dataclass
class LanguageModel:
    languages: list[str]
    hashes: np.ndarray  # of the pieces, ascending
    chances: np.ndarray  # (pieces + 2, languages); the last rows: a letter that is no piece, no piece
    prior: np.ndarray  # log share of each language


def _vocabulary(path: str) -> np.ndarray:
    """Ascending hashes of the vocabulary's pieces of letters, lower-cased."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    pieces = sorted(p for p in pieces if len(p) <= PIECE and (p.removeprefix(WORD_START) or "a").isalpha())
    hashes = np.empty(len(pieces), dtype=np.uint64)
    for at, end, values in _hashes(pieces):
        hashes[at] = values[np.arange(len(at)), 0, end - 1]
    return np.unique(hashes)


def _hashes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By word width: (indexes, lengths, hash of the letters i to i + l as [word, i, l])."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for low, high in ((0, 8), (8, 12), (12, 16), (16, 24), (24, STRETCH + 1)):
        group = np.flatnonzero((lengths > low) & (lengths <= high))
        for at in (group[i:i + GROUP] for i in range(0, len(group), GROUP)):
            letters = np.array([words[i] for i in at], dtype=f"<U{high}").view(np.uint32).reshape(len(at), high)
            values = np.zeros((len(at), high, PIECE), dtype=np.uint64)
            values[:, :, 0] = letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            for n in range(1, min(PIECE, high)):
                values[:, :high - n, n] = (values[:, :high - n, n - 1] ^ np.uint64(n)) * np.uint64(
                    0xD6E8FEB86659FD93) + values[:, n:, 0]
            yield at, lengths[at], values


def _pieces(words: list[str], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As ``_hashes``, with each stretch's row in ``LanguageModel.chances``."""
    for at, ends, values in _hashes(words):
        found = np.minimum(np.searchsorted(vocabulary, values.ravel()), len(vocabulary) - 1).reshape(values.shape)
        rows = np.where(vocabulary[found] == values, found, len(vocabulary) + 1).astype(np.int32)
        single = rows[:, :, 0]
        single[single > len(vocabulary)] = len(vocabulary)
        over = np.arange(rows.shape[1])[None, :, None] + np.arange(1, PIECE + 1) > ends[:, None, None]
        rows[over] = len(vocabulary) + 1
        yield at, ends, rows


def _forward(rows: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """[word, letters passed, language]: total probability of all cuts up to there, lifted by letter."""
    total = np.zeros((rows.shape[0], rows.shape[1] + 1, chances.shape[1]))
    total[:, 0] = 1
    for end in range(1, total.shape[1]):
        for n in range(1, min(PIECE, end) + 1):
            total[:, end] += total[:, end - n] * (chances[rows[:, end - n, n - 1]] * LIFT**n)
    return total


def _backward(rows: np.ndarray, ends: np.ndarray, chances: np.ndarray) -> np.ndarray:
    total = np.zeros((rows.shape[0], rows.shape[1] + 1, chances.shape[1]))
    total[np.arange(len(ends)), ends] = 1
    for start in range(rows.shape[1] - 1, -1, -1):
        for n in range(1, min(PIECE, rows.shape[1] - start) + 1):
            total[:, start] += total[:, start + n] * (chances[rows[:, start, n - 1]] * LIFT**n)
    return total


def _normal(counts: np.ndarray) -> np.ndarray:
    """Counts by piece as smoothed chances; the row for no piece is zero."""
    counts = counts + 0.05
    counts[-2] = 1e-3
    counts[-1] = 0
    return counts / counts.sum(axis=0)


def _stretches(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Marked words, the long ones cut, and the index of the word that each part is from."""
    marked = [WORD_START + w for w in words]
    long = [i for i, w in enumerate(marked) if len(w) > STRETCH]
    rest = [(i, marked[i][k:k + STRETCH]) for i in long for k in range(STRETCH, len(marked[i]), STRETCH)]
    for i in long:
        marked[i] = marked[i][:STRETCH]
    return marked + [w for _, w in rest], np.array([*range(len(words)), *(i for i, _ in rest)], dtype=np.int64)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """[word, language]: log probability of each word over all its cuts."""
    parts, owner = _stretches(words)
    logs = np.zeros((len(parts), len(model.languages)))
    for at, ends, rows in _pieces(parts, model.hashes):
        logs[at] = np.log(_forward(rows, model.chances)[np.arange(len(at)), ends]) - ends[:, None] * np.log(LIFT)
    out = logs[:len(words)]
    np.add.at(out, owner[len(words):], logs[len(words):])
    return out


def _words(texts: pa.Array) -> pa.Array:
    """Each text's lower-case runs of letters; blank strings may stand at the ends."""
    return pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), r"\PL+", " "))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch.column("text"))
        language = batch.column("language").take(pc.list_parent_indices(words))
        counted = pa.table({"language": language, "word": words.flatten()}).group_by(["language", "word"]).aggregate(
            [([], "count_all")])
        yield from counted.rename_columns(["language", "word", "n"]).to_batches()


def fit_languages(labelled: DataFrame, vocabulary: str, texts_per_language: int = 1000, text: str = "text",
                  language: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn piece chances from rows with a text and a language; others are ignored.

    The sample keeps about ``texts_per_language`` rows of each language, chosen by a hash of
    their id.  Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"),
                           F.xxhash64(F.col(id_column)).alias("draw")).where("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    hashes = _vocabulary(vocabulary)
    if not languages:
        return LanguageModel([], hashes, np.zeros((len(hashes) + 2, 0)), np.zeros(0))
    limit = F.create_map(*[F.lit(x) for k in languages for x in (k, int(2**40 * min(1, texts_per_language / sizes[k])))])
    sample = rows.where(F.pmod("draw", F.lit(2**40)) < limit[F.col("language")])
    counts = sample.select("text", "language").mapInArrow(_count_words, "language string, word string, n long") \
        .where("word <> ''").groupBy("language", "word").agg(F.sum("n").alias("n")).toPandas()
    codes, words = counts["word"].factorize()
    weights = np.zeros((len(words), len(languages)))
    weights[codes, counts["language"].map(languages.index)] = counts["n"]
    parts, owner = _stretches(list(words))
    weights = weights[owner]
    chances = None
    for _ in range(ROUNDS + 1):
        seen = np.zeros((len(hashes) + 2, len(languages)))
        for at, ends, rows_ in _pieces(parts, hashes):
            if chances is not None:
                before, after = _forward(rows_, chances), _backward(rows_, ends, chances)
            for n in range(1, min(PIECE, rows_.shape[1]) + 1):
                cut = rows_[:, :rows_.shape[1] - n + 1, n - 1]
                share = np.ones((*cut.shape, len(languages)))
                if chances is not None:
                    share = before[:, :cut.shape[1]][:, :, :] * (chances[cut] * LIFT**n) * after[:, n:] / after[:, :1]
                share *= weights[at][:, None, :]
                for k in range(len(languages)):
                    seen[:, k] += np.bincount(cut.ravel(), share[:, :, k].ravel(), minlength=len(seen))
        chances = _normal(seen)
    share = np.array([sizes[k] for k in languages], dtype=float)
    return LanguageModel(languages, hashes, chances, np.log(share / share.sum()))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))],
                                          names=["lang_pred", "score"])
    words = _words(pc.fill_null(texts, ""))
    index = words.flatten().dictionary_encode()
    distinct = index.dictionary.to_pylist()
    logs = word_scores(distinct, model)
    logs[[i for i, w in enumerate(distinct) if not w]] = 0
    codes, ends = index.indices.to_numpy(), words.offsets.to_numpy()
    total = np.empty((len(texts), len(model.languages)))
    for i in range(len(texts)):
        total[i] = logs[codes[ends[i] - ends[0]:ends[i + 1] - ends[0]]].sum(axis=0)
    total += model.prior
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                                      names=["lang_pred", "score"])


def language_of(text, model: LanguageModel):
    """A column ``struct<lang_pred string, score double>`` for a column of texts.

    ``score`` is the predicted language's share of the probability of all known languages.  A
    text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _predict(texts, shared.value)

    return predict(text)


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from learning: a quarter of the ids by checksum; false for null."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Learns from the rows with an id that are not held out.  Repeated rows return one row
    each; other columns are ignored.
    """
    model = fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out()), vocabulary)
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text in ``documents``."""
    return identify_languages(spark.read.parquet(f"{root}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
