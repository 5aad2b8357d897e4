"""SimHash near-duplicate documents, found through an index of byte positions.

A document's 64-bit fingerprint holds the majority bits of its shingle hashes.  Two
fingerprints that differ in at most four bits differ in at most four of their eight bytes, so
they share at least four bytes at equal positions.  The index counts on that minimum:

* the lists of single bytes would each hold every 256th document, so a posting names three
  positions and their bytes.  ``POSTINGS`` picks 20 position triples such that any four
  positions contain one of them, so no pair that reaches the minimum is missed;
* only distinct fingerprints are indexed, so exact copies cost nothing;
* within a posting list the shared bytes of a pair are tallied, pairs below the minimum are
  dropped and the others are verified by their differing bits.  A list yields a spanning set
  of links, not all pairs: that is what the components need;
* a list longer than ``BLOCK`` fingerprints is cut into blocks, and every pair of blocks is
  compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.operators.graph import linked_components
from auric.session import store

MAX_BITS = 4
SHARED_BYTES = 8 - MAX_BITS
BLOCK = 4096


def _postings() -> list[tuple[int, int, int]]:
    """Byte-position triples of which every four positions contain at least one.

    Positions fall into three groups; a triple lies inside one group or has two positions in
    a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def kept(triple):
        a, b, c = sorted(group[i] for i in triple)
        return a == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3)

    return [t for t in combinations(range(8), 3) if kept(t)]


POSTINGS = _postings()


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned integer; zero if it has no words.

    ``text`` is UTF-8.  ASCII letters are lower-cased, words are runs between ASCII white
    space, and repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[len(words) - n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts, stops)), dtype="<u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 8192):
        part = hashes[at:at + 8192]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text",
                      into: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit integer in column ``into``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(into, prints(F.col(text).cast("string").cast("binary")))


def _near(fingerprints: np.ndarray, one: np.uint64) -> np.ndarray:
    """Which fingerprints share enough bytes with ``one`` and differ in few enough bits."""
    differing = fingerprints ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    return (shared >= SHARED_BYTES) & (np.bitwise_count(differing) <= MAX_BITS)


def spanning_links(fingerprints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect exactly what the near pairs of ``fingerprints`` connect.

    Each pivot takes the near fingerprints that no earlier pivot took.  Two such clusters are
    compared member by member only while nothing links them and only if their pivots are
    close enough for their members to be near.
    """
    rest, clusters, links = np.unique(fingerprints), [], []
    while len(rest):
        near = _near(rest, rest[0])
        clusters.append(rest[near])
        links += [(int(rest[0]), int(x)) for x in rest[near][1:]]
        rest = rest[~near]
    pivots = np.array([c[0] for c in clusters], dtype=np.uint64)
    root = np.arange(len(clusters))
    for i, members in enumerate(clusters):
        reach = np.bitwise_count(pivots[i + 1:] ^ pivots[i]) <= 3 * MAX_BITS
        for j in np.flatnonzero(reach) + i + 1:
            if root[i] == root[j]:
                continue
            few, many = sorted((members, clusters[j]), key=len)
            for x in few:
                hit = np.flatnonzero(_near(many, x))
                if len(hit):
                    links.append((int(x), int(many[hit[0]])))
                    root[root == root[j]] = root[i]
                    break
    return links


def _lists_to_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        links = [x for held in batch["held"] for x in spanning_links(np.asarray(held, dtype=np.int64).view(np.uint64))]
        yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def near_links(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """(a, b): links between distinct fingerprints that join all that are near each other."""
    byte = [F.shiftrightunsigned("f", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [F.lit(n).cast("long") * (1 << 24) + byte[i] * (1 << 16) + byte[j] * (1 << 8) + byte[k]
            for n, (i, j, k) in enumerate(POSTINGS)]
    postings = fingerprints.select(F.col(column).alias("f")).distinct().select(
        "f", F.explode(F.array(*keys)).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "posting", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int")
    placed = postings.join(shared, "posting").withColumn("own", own).select(
        "f", "posting", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    lists = placed.groupBy("posting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return lists.agg(F.collect_list("f").alias("held")).select("held").where(F.size("held") > 1).mapInPandas(
        _lists_to_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id reachable through
    fingerprints that differ in at most four bits.  Null, empty and blank texts share
    fingerprint zero and link like any other.  Repeated rows return one row each.  A null id
    is returned as it is and never names a component (a component of null ids only has a null
    name).  Other columns are ignored.
    """
    own = with_fingerprints(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), shingle_words)
    prints = store(own.select("doc_id", "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = linked_components(near_links(prints), "a", "b")
    placed = distinct.join(reached, distinct["fingerprint"] == reached["vertex"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = placed.join(names, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(by_print, prints["fingerprint"] == by_print["print"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components over all ``documents``, from four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
