"""Nearest known word for misspelled ones, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shortened(words: Column) -> Column:
    """Every word of an array without one of its characters."""
    def without_one(word: Column) -> Column:
        places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))

    return F.array_distinct(F.flatten(F.transform(words, without_one)))


def _stems(word: str) -> Column:
    once = _shortened(F.array(word))
    return F.array_distinct(F.concat(F.array(word), once, _shortened(once)))


def nearest_words(words: DataFrame, known: DataFrame, group: str, word: str) -> DataFrame:
    """(group, word, nearest, edits) for the words that are at most two edits from a known one.

    An edit inserts, deletes or replaces one character; words are compared within their ``group`` (null
    is one too).  Words as near to several known ones are left out.  Two words within two edits have a
    stem in common, which is what remains of each without up to two of its characters, so only words
    that share a stem are compared.
    """
    left = words.select(group, word).distinct().select(group, word, F.explode(_stems(word)).alias("stem"))
    right = known.select(F.col(group).alias("__group"), F.col(word).alias("nearest")).distinct().select(
        "__group", "nearest", F.explode(_stems("nearest")).alias("stem"))
    near = left.join(right, (left["stem"] == right["stem"]) & left[group].eqNullSafe(right["__group"])).select(
        group, word, "nearest").distinct().withColumn("edits", F.levenshtein(word, "nearest")).where(F.col("edits") <= MOST_EDITS)
    by_edits = near.groupBy(group, word, "edits").agg(F.min("nearest").alias("nearest"), F.count(F.lit(1)).alias("n"))
    best = by_edits.groupBy(group, word).agg(F.min(F.struct("edits", "n", "nearest")).alias("best"))
    return best.where("best.n = 1").select(group, word, "best.nearest", "best.edits")
