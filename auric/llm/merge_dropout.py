"""SentencePiece encoding with seeded merge-dropout, and decoding.

A word starts as single letters, and an agenda holds every neighbouring pair that forms a
piece of the vocabulary, best piece first.  Each candidate taken from the agenda is skipped if
a keyed hash of the document, the word's place in it and the candidate's number says so, which gives
other segmentations of the same text than the usual one.  All of them decode to the exact text:
letters without a piece are written as their UTF-8 bytes.

No piece reaches over the start of a word or a line, so words are merged one by one.  Every occurrence
of a word draws its own skips, and the pieces depend only on the word and the numbers of the skipped
candidates: they are kept for the next occurrence that skips the same ones.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Texts encoded together.
SLICE = 500
#: Segmentations kept per worker before those of little use are dropped.
KEPT_WORDS = 600_000
#: Longer words are merged anew each time.  A word has at most three candidates a letter, and 64 bits name the skipped ones.
KEPT_LETTERS = 20
#: Words up to the largest of these lengths are merged in step with others of their group.
WIDTHS = (8, 12, 20, 40)
WORD = re.compile(r" *[^ \n]+| +|\n")
#: A pair that forms no piece, and a place whose letter went into a part to its left.
NEVER, GONE = 1 << 30, -1
#: Odd factors that spread places, candidates and seeds over 64 bits.
PLACE, CANDIDATE, SEED = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class MergeCodec:
    """Encodes and decodes texts with a BPE model file of the sentencepiece library."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = {model.id_to_piece(i).replace("▁", " "): i for i in ids
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        ranked = sorted(pieces, key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        self.order = {p: n for n, p in enumerate(ranked)}
        self.by_rank = np.array([pieces[p] for p in ranked])
        self.pairs = {(self.order[p[:i]], self.order[p[i:]]): n for p, n in self.order.items()
                      for i in range(1, len(p)) if p[:i] in self.order and p[i:] in self.order}
        keys = np.array([a << 32 | b for a, b in self.pairs])
        self.pair_keys, self.pair_pieces = np.sort(keys), np.array(list(self.pairs.values()))[keys.argsort()]
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.output = {i: piece.encode() for piece, i in pieces.items()} | {i: bytes([b]) for b, i in self.byte.items()}
        self.seed, self.bound = seed, np.uint64(dropout * 2**53)
        #: The number of the usual segmentation of a word; 0 stands for words that are too long to keep.
        self.usual: dict[str, int] = {}
        #: The segmentations that also skip a candidate, by the number of the one that does not and the candidate's.
        self.varied_keys, self.varied = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        #: Ids are kept as bytes, which take a third of the memory of tuples.
        self.words, self.ids = [""], [b""]
        self.candidates, self.skipped = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(1, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the half of the segmentations that was used most lately.

        Every use of a segmentation also used those it was varied from, so these are kept with it.
        """
        least = max(2, int(np.partition(self.uses, -KEPT_WORDS // 2)[-KEPT_WORDS // 2]) + 1)
        kept = self.uses >= least
        kept[0] = True
        number = kept.cumsum() - 1
        self.usual = {w: int(number[n]) for w, n in self.usual.items() if n and kept[n]}
        self.words, self.ids = list(compress(self.words, kept)), list(compress(self.ids, kept))
        self.candidates, self.skipped, self.uses = self.candidates[kept], self.skipped[kept], self.uses[kept] // 2
        held = kept[self.varied]
        keys = self.varied_keys[held]
        self.varied_keys, self.varied = number[keys >> 6] << 6 | keys & 63, number[self.varied[held]]

    def _skips(self, keys: np.ndarray, candidate: int | np.ndarray) -> np.ndarray:
        """Whether the keyed hash drops the candidate of this number, for the key of each occurrence."""
        mixed = keys + np.asarray(candidate, dtype=np.uint64).reshape(-1) * np.uint64(CANDIDATE)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(PLACE)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(SEED)
        return mixed >> np.uint64(11) < self.bound

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of neighbours forms, or ``NEVER``."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_pieces[at], NEVER).astype(np.int32)

    def _merge_many(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The packed ids of words of similar length, each with the skips of its own key."""
        return self._merge_in_step(words, lambda rows, candidate: self._skips(keys[rows], candidate))[0]

    def _merge_in_step(self, words: list[str], skips: Callable[[np.ndarray, int], np.ndarray]
                       ) -> tuple[list[bytes], np.ndarray]:
        """The packed ids of words of similar length and how many candidates each had.

        One agenda entry of each word is taken at a time; ``skips`` tells for some of the words
        whether they skip the candidate of a number.

        Pieces are numbered by rank here.  ``agenda`` holds the piece that a part and its right
        neighbour would form; the last column stands for the end of a word.
        """
        width = max(map(len, words))
        letters, place = np.unique(np.array(words, dtype=f"<U{width}").view(np.uint32), return_inverse=True)
        known = np.array([self.order.get(chr(c), -2 - int(c)) if c else GONE for c in letters], dtype=np.int32)
        place = place.reshape(-1, width)
        # NUL also pads short words; a real one is put back by its word's length.
        parts = np.full((len(words), width + 1), GONE, dtype=np.int32)
        parts[:, :width] = known[place]
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        column = np.arange(width + 1)
        parts[(parts == GONE) & (column < length[:, None])] = -2
        after = np.where(column + 1 < length[:, None], column + 1, width)
        before = np.broadcast_to(column - 1, parts.shape).copy()
        agenda = np.full(parts.shape, NEVER, dtype=np.int32)
        if len(letters) ** 2 < parts.size:  # fewer pairs of different letters than places
            formed = self._pairs(known[:, None], known)
            agenda[:, :width - 1] = formed[place[:, :-1], place[:, 1:]]
        else:
            agenda[:, :width] = self._pairs(parts[:, :width], parts[:, 1:])
        rows, taken = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
        for candidate in count():
            at = agenda[rows].argmin(axis=1)
            best = agenda[rows, at]
            rows, at, best = (x[best != NEVER] for x in (rows, at, best))
            if not len(rows):
                break
            taken[rows] += 1
            skipped = skips(rows, candidate)
            agenda[rows[skipped], at[skipped]] = NEVER
            row, left, piece = (x[~skipped] for x in (rows, at, best))
            right = after[row, left]
            end = after[row, right]
            parts[row, left], parts[row, right], agenda[row, right] = piece, GONE, NEVER
            after[row, left], before[row, end] = end, left
            agenda[row, left] = self._pairs(piece, parts[row, end])
            first = before[row, left]
            inner = first >= 0
            agenda[row[inner], first[inner]] = self._pairs(parts[row[inner], first[inner]], piece[inner])
        kept = parts != GONE
        ends = kept.sum(axis=1).cumsum()
        flat = parts[kept]
        ids = np.where(flat >= 0, self.by_rank[np.maximum(flat, 0)], flat).astype(np.int32)
        held, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
        found = [held[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero((parts <= -2).any(axis=1)).tolist():
            found[i] = packed(x for part in array("i", found[i]) for x in (
                [part] if part >= 0 else [self.byte[c] for c in chr(-2 - part).encode()]))
        return found, taken

    def _merge_long(self, word: str, key: int) -> tuple[int, ...]:
        """The ids of one word of any length; a heap as the agenda keeps the time almost linear."""
        parts = [self.order.get(c, -2 - ord(c)) for c in word]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (piece := self.pairs.get((parts[left], parts[right]))) is not None:
                heappush(agenda, (piece, left, right, parts[left], parts[right]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        skips = iter(self._skips(np.array([key], dtype=np.uint64), np.arange(3 * len(parts))).tolist())
        while agenda:
            piece, left, right, *pair = heappop(agenda)
            if [parts[left], parts[right]] != pair or after[left] != right:
                continue
            if next(skips):
                continue
            parts[left], parts[right] = piece, GONE
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return tuple(x for p in parts if p != GONE for x in (
            [int(self.by_rank[p])] if p >= 0 else [self.byte[c] for c in chr(-2 - p).encode()]))

    def _learn(self, words: list[str], skipped: np.ndarray) -> np.ndarray:
        """Keep the segmentation of each word that skips the candidates of its bits; returns their numbers."""
        numbers = np.empty(len(words), dtype=np.int64)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for low, high in zip((0, *WIDTHS), WIDTHS):
            group = np.flatnonzero((length > low) & (length <= high))
            for own in (group[at:at + 50_000] for at in range(0, len(group), 50_000)):
                part, bits = [words[i] for i in own.tolist()], skipped[own]
                ids, candidates = self._merge_in_step(part, lambda rows, candidate: (bits[rows] >> candidate & 1).astype(bool))
                numbers[own] = np.arange(len(self.ids), len(self.ids) + len(own))
                self.words += part
                self.ids += ids
                self.candidates = np.concatenate([self.candidates, candidates])
                self.skipped = np.concatenate([self.skipped, bits])
        return numbers

    def _skipping(self, numbers: np.ndarray, candidate: int) -> np.ndarray:
        """The segmentations that skip one more candidate than those given."""
        wanted, place = np.unique(numbers << 6 | candidate, return_inverse=True)
        at = np.searchsorted(self.varied_keys, wanted)
        known = np.append(self.varied_keys, -1)[at] == wanted
        if not known.all():
            new = wanted[~known]
            of = new >> 6
            made = self._learn([self.words[i] for i in of.tolist()], self.skipped[of] | 1 << candidate)
            self.varied_keys, self.varied = np.insert(self.varied_keys, at[~known], new), np.insert(self.varied, at[~known], made)
            at = np.searchsorted(self.varied_keys, wanted)
        return self.varied[at][place]

    def _merge_all(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The packed ids of each occurrence of a word, with the skips of its own key."""
        if len(self.ids) > KEPT_WORDS:
            self._forget()
        new = set(words) - self.usual.keys()
        short = [w for w in new if len(w) <= KEPT_LETTERS]
        self.usual.update(dict.fromkeys(new, 0))
        self.usual.update(zip(short, self._learn(short, np.zeros(len(short), dtype=np.int64)).tolist()))
        numbers = np.fromiter(map(self.usual.__getitem__, words), dtype=np.int64, count=len(words))
        used = [numbers.copy()]
        open_, candidate = np.arange(len(words)), 0
        while len(open_ := open_[self.candidates[numbers[open_]] > candidate]):
            hit = open_[self._skips(keys[open_], candidate)]
            varied = self._skipping(numbers[hit], candidate)
            used.append(varied)
            numbers[hit] = varied
            candidate += 1
        self.uses = np.append(self.uses, np.zeros(len(self.ids) - len(self.uses), dtype=np.int64)) + np.bincount(
            np.concatenate(used), minlength=len(self.ids))
        ids = list(map(self.ids.__getitem__, numbers.tolist()))
        long = np.flatnonzero(numbers == 0).tolist()
        medium = [i for i in long if len(words[i]) <= WIDTHS[-1]]
        for own in (medium[at:at + 50_000] for at in range(0, len(medium), 50_000)):
            for i, found in zip(own, self._merge_many([words[i] for i in own], keys[own])):
                ids[i] = found
        for i in long:
            if len(words[i]) > WIDTHS[-1]:
                ids[i] = packed(self._merge_long(words[i], int(keys[i])))
        return ids

    def encode_all(self, texts: list[str], documents: np.ndarray | None = None) -> list[array]:
        """The ids of each text; an empty text has none.

        ``documents`` holds a 64-bit key per text.  Texts of equal keys and seeds share their skips; without
        keys, equal texts do.
        """
        if documents is None:
            documents = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype=np.uint64, count=len(texts))
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        ends = sizes.cumsum()
        place = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
        own = documents + np.uint64(self.seed * SEED % 2**64)
        ids = self._merge_all(list(chain.from_iterable(split)), np.repeat(own, sizes) + place.astype(np.uint64) * np.uint64(PLACE))
        return [array("i", b"".join(ids[end - size:end])) for size, end in zip(sizes.tolist(), ends.tolist())]

    def decode(self, ids) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.output.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def _codec(path: str, dropout: float, seed: int) -> MergeCodec:
    """One codec per worker process, which serves many tasks."""
    return MergeCodec(path, dropout, seed)


def encoded(text, document, path: str, dropout: float = DROPOUT, seed: int = 0):
    """A column ``struct<ids array<int>, n_ids int, decodes boolean>`` for a column of texts.

    ``document`` is a column of hashes (long); texts of equal hashes share their skips.
    ``decodes`` says whether decoding the ids gave the text back.  A null text has null ids,
    0 of them, and counts as decoded; an empty text has an empty array.
    """
    @F.arrow_udf("ids array<int>, n_ids int, decodes boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = _codec(path, dropout, seed)
        for texts, documents in batches:
            keys = documents.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            ids, ends, same = array("i"), [0], []
            for at in range(0, len(texts), SLICE):
                part = [t or "" for t in texts.slice(at, SLICE).to_pylist()]
                for text, own in zip(part, codec.encode_all(part, keys[at:at + SLICE])):
                    same.append(codec.decode(own) == text)
                    ids.extend(own)
                    ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)),
                                             mask=texts.is_null())
            yield pa.StructArray.from_arrays([lists, pa.array(np.diff(ends), pa.int32()), pa.array(same, pa.bool_())],
                                             names=["ids", "n_ids", "decodes"])

    return encode(text, document)


def encode_documents(docs: DataFrame, path: str, dropout: float = DROPOUT, seed: int = 0, copy: Column | None = None) -> DataFrame:
    """(doc_id, ids, n_ids, decodes) for every row of ``docs``; other columns are ignored.

    Rows of equal id and text get equal ids, unless ``copy`` numbers them.
    """
    document = F.xxhash64("doc_id", "text", F.lit(0) if copy is None else copy)
    return docs.select("doc_id", encoded(F.col("text"), document, path, dropout, seed).alias("e")).select(
        "doc_id", "e.ids", "e.n_ids", "e.decodes")


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` as piece ids, a tenth of the merge candidates skipped."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
