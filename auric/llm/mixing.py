"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words.  The blocks go to the sources by
highest quotient (a source's target over 1, 3, 5, ... for each further block), and a source's
blocks are divided over its shards in proportion to their words, so every shard has an
integer quota and can select on its own.  A shard lines up its documents in a seeded order
and takes every block as often as the quota allows in full; the remaining blocks are a
stretch from a seeded position, so almost every document is taken whole.

Weights and quotas are worked out on one small row per source; documents are only reduced to
their sizes, which are stored once.  Shards hold ``SHARD_WORDS`` words on average however
large their source is.  Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auric.session import store

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and the least number of blocks that a source gets: a small one makes all blocks smaller.
BLOCK_WORDS, SOURCE_BLOCKS = 32, 64
SHARD_WORDS = 1 << 16
WEIGHTS = (3, 1, 2)


def _everything():
    """All rows of a table that has one small row per source."""
    return Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``, the words to take from each source, to one row per source.

    Sources in code-point order, null last, get ``weights`` in turn and share ``total`` times
    all words.  No target passes ``most`` times its source; what is above goes to the others by
    weight.  Filling up in order of ``most * size / weight`` gives the common level at which
    nothing is left over.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.array(*map(F.lit, weights))[(row % len(weights)).cast("int")].cast("double"))
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(total)) * F.sum("source_size").over(_everything()) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
             ) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") <= full / F.col("weight"), F.col("level"))).over(_everything()))
    return levels.withColumn("target", F.least(full, F.coalesce(F.col("level") * F.col("weight"), full))).drop("weight", "level")


def apportion(parties: DataFrame, weight: str, seats: Column, key: str) -> DataFrame:
    """Add ``quota``: ``seats`` divided over the rows of ``parties`` by the Sainte-Laguë method.

    A row's n-th seat has the quotient ``weight / (2 n - 1)`` and the highest quotients win;
    ties go to the smaller ``key``, null last.  Each row starts from seats it is sure of and
    competes for the few around its proportional share, so the work does not depend on
    ``seats``, which is the same number on every row.
    """
    share = F.try_divide(F.col(weight), F.sum(weight).over(_everything()))
    held = parties.withColumn("seats", seats).withColumn("share", F.coalesce(share, F.lit(0.0))) \
        .withColumn("reach", (F.ceil(1.5 * F.col("share") * F.count(F.lit(1)).over(_everything())) + 1).cast("long")) \
        .withColumn("sure", F.greatest(F.lit(0), F.round(F.col("share") * F.col("seats")).cast("long") - F.col("reach")))
    open_seats = held.withColumn("open", F.col("seats") - F.sum("sure").over(_everything())).withColumn(
        "n", F.explode(F.sequence(F.col("sure"), F.col("sure") + 2 * F.col("reach"))))
    best = Window.orderBy((F.col(weight) / (2 * F.col("n") + 1)).desc(), F.col(key).asc_nulls_last(), "n")
    won = (F.row_number().over(best) <= F.col("open")) & (F.col(weight) > 0)
    columns = [F.first(c).alias(c) for c in parties.columns if c != key]
    return open_seats.withColumn("won", won.cast("long")).groupBy(key).agg(
        *columns, (F.first("sure") + F.sum("won")).alias("quota")).select(*parties.columns, "quota")


def _taken(start: Column, end: Column) -> Column:
    """Words of the span from ``start`` to ``end`` that a shard's selected blocks hold.

    Every block is taken ``part / blocks`` times in full; the rest are a stretch from block ``first``
    on, which may go on at the start of the shard.
    """
    def shared(low: Column, high: Column) -> Column:
        return F.greatest(F.least(end, high * F.col("block")) - F.greatest(start, low * F.col("block")), F.lit(0))

    last = F.col("first") + F.col("part") % F.col("blocks")
    return F.floor(F.col("part") / F.col("blocks")) * (end - start) + shared(
        F.col("first"), F.least(last, F.col("blocks"))) + shared(F.lit(0), last - F.col("blocks"))


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0), ``taken`` the words that the mix takes,
    repeats counted, at most ``most`` times rounded up.  The same rows and seed give the same
    mix.  Repeated rows are documents of their own; null sources form one source; other columns
    are ignored.
    """
    sized = store(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(_everything())
    block = F.greatest(F.least(F.floor(smallest / SOURCE_BLOCKS), F.lit(BLOCK_WORDS)), F.lit(1)).cast("long")
    targets = source_targets(sources, weights, total, most).withColumn("block", block)
    seats = F.round(F.sum("target").over(_everything()) / F.col("block")).cast("long")
    quotas = apportion(targets, "target", seats, "source").withColumnRenamed("source", "of")
    placed = sized.join(quotas, sized["source"].eqNullSafe(quotas["of"])).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn(
        "shard", F.pmod("draw", F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS)))
    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy("draw", "doc_id", "size")
    lined = placed.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("words", F.sum("size").over(shard))
    blocks = F.greatest(F.ceil(F.col("words") / F.col("block")), F.lit(1))
    quota = F.least(F.round(F.col("words") * F.col("quota") / F.greatest("source_size", F.lit(1))).cast("long"),
                    F.ceil(F.lit(most)) * blocks)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks)
    return lined.withColumn("blocks", blocks).withColumn("part", quota).withColumn(
        "first", F.pmod(-offset, F.col("blocks"))).select(
        "doc_id", "size", "source_size", "target", _taken(F.col("end") - F.col("size"), F.col("end")).cast("long").alias("taken"))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all ``documents``: one and a half times their words, sources weighted 3, 1, 2."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
