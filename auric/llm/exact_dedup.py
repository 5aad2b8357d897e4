"""Exact duplicates of documents that arrive in batches.

Every batch becomes an immutable snapshot: its distinct texts, in buckets by digest, and one static
binary-fuse filter per bucket.  A filter holds a byte for each of a little more than its number of
digests; the three bytes that a digest points to give its fingerprint if the digest is in the snapshot,
and with one chance in 256 if it isn't.

A new batch first groups its own duplicates.  The filters of all earlier snapshots then screen its
digests: most new texts are settled there, without looking at what is stored.  Only the positives are
joined with the exact buckets, and the bytes of their texts are compared.  What is left becomes the
next snapshot, so that every text lies in one snapshot only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.session import store

#: Digests per filter, so that a filter and the digests it screens fit in any task.
BUCKET = 1 << 18
#: Groups with more than this share of all rows are looked up apart; there are at most so many.
HOT_GROUPS = 4096
#: Words of 64 bits in the map of the texts to compare.
MAP_WORDS = 1 << 20
UNSEEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of 64-bit keys: the finalizer of MurmurHash3."""
    h = keys + np.uint64(seed) * UNSEEN
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class FuseFilter:
    """A binary-fuse filter: three neighbouring segments hold the three bytes of a key."""

    def __init__(self, seed: int, segment: int, table: np.ndarray):
        self.seed, self.segment, self.table = seed, segment, table

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
        slots = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(int(np.ceil(slots / segment)), 3)) * segment
        for seed in range(1000):
            made = cls(seed, segment, np.zeros(size, np.uint8))
            if made._fill(keys):
                return made
        raise RuntimeError("no seed fits the keys")

    @staticmethod
    def _prints(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ hashes >> np.uint64(32)).astype(np.uint8)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash its slots in three segments, side by side."""
        starts = len(self.table) // self.segment - 2
        first = (hashes >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)
        inner = [hashes, hashes >> np.uint64(18), hashes >> np.uint64(36) ^ hashes << np.uint64(7)]
        return np.stack([(first + np.uint64(i)) * np.uint64(self.segment) + (h & np.uint64(self.segment - 1))
                         for i, h in enumerate(inner)], axis=1).astype(np.int64)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel off keys that have a slot of their own, then set those slots in reverse order."""
        hashes = _mixed(keys, self.seed)
        slots = self._slots(hashes)
        held = np.bincount(slots.ravel(), minlength=len(self.table))
        which = np.zeros(len(self.table), np.int64)
        np.bitwise_xor.at(which, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        peeled, alone = [], np.flatnonzero(held == 1)
        while len(alone):
            found, at = np.unique(which[alone], return_index=True)
            peeled.append((found, alone[at]))
            touched = slots[found].ravel()
            np.subtract.at(held, touched, 1)
            np.bitwise_xor.at(which, touched, np.repeat(found, 3))
            alone = np.unique(touched[held[touched] == 1])
        if sum(len(found) for found, _ in peeled) < len(keys):
            return False
        for found, own in reversed(peeled):
            self.table[own] = 0
            self.table[own] = self._prints(hashes[found]) ^ np.bitwise_xor.reduce(self.table[slots[found]], axis=1)
        return True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the filter, and for about one in 256 others."""
        hashes = _mixed(keys, self.seed)
        return np.bitwise_xor.reduce(self.table[self._slots(hashes)], axis=1) == self._prints(hashes)


def _key(digest: str = "digest") -> Column:
    return F.xxhash64(digest)


def build_filters(texts: DataFrame, buckets: int) -> DataFrame:
    """(bucket, seed, segment, slots): a filter over the digests of each bucket."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.of(keys["key"].to_numpy().view(np.uint64))
        return pd.DataFrame([(keys["bucket"][0], made.seed, made.segment, made.table.tobytes())])

    return texts.select(F.pmod(_key(), F.lit(buckets)).alias("bucket"), _key().alias("key")).groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, slots binary")


def screen(texts: DataFrame, filters: DataFrame, buckets: int, slices: int = 1) -> DataFrame:
    """The digests of ``texts`` that their bucket's filter may hold, in column ``digest``.

    ``slices`` deals each bucket to so many tasks, for batches that are larger than the snapshot.
    """

    def positives(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or held.empty:
            return keys[["digest"]][:0]
        seed, segment, table = held[["seed", "segment", "slots"]].iloc[0]
        fuse = FuseFilter(int(seed), int(segment), np.frombuffer(table, np.uint8))
        return keys.loc[fuse.may_hold(keys["key"].to_numpy().view(np.uint64)), ["digest"]]

    part = F.pmod(F.shiftright(_key(), 32), F.lit(slices))
    keys = texts.select("digest", _key().alias("key"), F.pmod(_key(), F.lit(buckets)).alias("bucket"), part.alias("slice"))
    copies = filters.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return keys.groupBy("bucket", "slice").cogroup(copies.groupBy("bucket", "slice")).applyInPandas(positives, "digest binary")


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, by a bit map of bounded size."""
    word, bit = F.pmod("key", F.lit(MAP_WORDS)), F.shiftrightunsigned("key", 58).cast("int")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    marked = rows.join(F.broadcast(marks), word == marks["word"])
    return marked.where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(digest, home) of the ``pairs`` of a stored and a new row whose texts have equal bytes.

    Only texts that are likely to be compared leave the scan.
    """
    keys = F.explode(F.array(*[F.xxhash64("digest", side) for side in ("stored.doc_id", "last.doc_id")]))
    wanted = store(pairs.select("digest", "home", keys.alias("key")), "compared")
    read = docs.select(F.xxhash64(_digest(), "doc_id").alias("key"), "text")
    return _likely(read, wanted).join(wanted, "key").groupBy("digest", "home").agg(
        F.min("text").alias("least"), F.max("text").alias("most")).where("least = most").select("digest", "home")


def _known(groups: DataFrame, docs: DataFrame, snapshots: list[tuple[DataFrame, DataFrame, int]]) -> DataFrame:
    """(digest, home) of the new ``groups`` whose text lies in an earlier snapshot, number ``home``."""
    size = groups.count()
    found = []
    for home, (texts, filters, buckets) in enumerate(snapshots):
        positives = groups.join(screen(groups, filters, buckets, size // (buckets * BUCKET) + 1), "digest")
        stored = texts.select("digest", F.col("last").alias("stored"), F.lit(home).alias("home"))
        found.append(positives.join(stored, "digest").select("digest", "home", "stored", "last"))
    return _same_bytes(docs, reduce(DataFrame.unionByName, found))


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row its group; the few groups that may hold a large share of the rows go to all tasks."""
    hot = F.col("group_size") * HOT_GROUPS >= rows.count()
    few = F.broadcast(groups.where(hot))
    keys = ["digest", "batch"]
    return rows.join(few, keys).unionByName(rows.join(few, keys, "left_anti").join(groups.where(~hot), keys))


def exact_duplicates(docs: DataFrame, batch: Column, batches: int, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``batch`` tells when a row arrives, from 0 to ``batches - 1``; the result doesn't depend on it.
    Texts are equal if all their bytes are; null counts as empty.  Of equal texts the row with the
    largest id stays, null being the smallest, and only one of the rows that share that id.  An empty
    table gives no rows; other columns are ignored.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    read = docs.select(F.col(id_column).alias("doc_id"), content.alias("text"), batch.cast("int").alias("batch"))
    rows = store(read.select(F.struct("doc_id", F.monotonically_increasing_id().alias("n")).alias("row"),
                             _digest().alias("digest"), "batch"), "digests")
    snapshots, placed = [], []
    for number in range(batches):
        groups = store(rows.where(F.col("batch") == number).groupBy("digest").agg(
            F.count(F.lit(1)).alias("size"), F.max("row").alias("last")), "groups")
        if snapshots:
            known = store(_known(groups, read, snapshots), "known")
            fresh = groups.join(known, "digest", "left_anti")
            placed.append(groups.join(known, "digest").withColumn("batch", F.lit(number)))
        else:
            fresh = groups
        placed.append(fresh.withColumn("home", F.lit(number)).withColumn("batch", F.lit(number)))
        if number < batches - 1:
            texts = store(fresh, "snapshot") if snapshots else groups
            buckets = texts.count() // BUCKET + 1
            snapshots.append((texts, store(build_filters(texts, buckets), "filters"), buckets))
    every = reduce(DataFrame.unionByName, placed)
    totals = every.groupBy("digest", "home").agg(F.sum("size").alias("group_size"), F.max("last").alias("last"))
    groups = store(every.select("digest", "home", "batch").join(totals, ["digest", "home"]).drop("home"), "placed")
    return _with_groups(rows, groups).select(
        "row.doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates over all ``documents``, taken in as two batches dealt by id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return exact_duplicates(docs, F.pmod(F.xxhash64("doc_id"), F.lit(2)), 2)
