"""Repair of conversations whose turns are missing, doubled, cut off or out of role.

A sound conversation is empty or reads ``system? (user assistant)+``.  Each other one gets the
cheapest edits that make it sound: keep a turn, delete it, change its role, or insert an empty turn.

``cheapest_edits`` is a generalised LR parser over that grammar.  Every turn can be read in several
ways, so the stacks of all parses are kept at once, as a graph: a stack's top links back to what lies
under it, and stacks that share a past share its nodes.  Reading user and assistant reduces them to a
pair.  Stacks with equal tops can only go on alike, so they are merged into the one with the smallest
cost and, at equal cost, the first edits in ASCII order.

Parsing needs one letter per turn, which is all that is gathered per conversation.  The texts are
sorted, not gathered: the edits come before the turns of their conversation, which are then repaired
one by one as they pass, so a conversation of any length is held by no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auric.session import store

#: White space that does not make a turn, and what ends a sentence.
VISIBLE, ENDED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: What the top of a stack becomes when a role is read; ``P`` stands for the pairs so far.
GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "P", ("P", "u"): "u"}
ACCEPTED = {"", "P"}


def _inserted(top: str) -> Iterator[tuple[str, int]]:
    """The tops reached from ``top`` by inserting turns; a third turn only repeats the first."""
    yield top, 0
    for count in (1, 2):
        top = GRAMMAR.get((top, "u")) or GRAMMAR[top, "a"]
        yield top, count


@lru_cache(maxsize=None)
def _steps(top: str, turn: str) -> dict[str, tuple[int, str]]:
    """For each top that one turn can lead to, the cheapest edits and their cost.

    ``turn`` is the initial of its role, in capitals if it is truncated, or ``d`` if it has to go.
    """
    steps: dict[str, tuple[int, str]] = {}
    for before, count in _inserted(top):
        ways = [(DELETE, before)]
        if turn != "d":
            ways += [(KEEP, GRAMMAR.get((before, turn.lower())))] + [(REROLE, GRAMMAR.get((before, r))) for r in "ua"]
        for edit, after in ways:
            if after is not None:
                cost = count * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if turn.isupper() and edit != DELETE else 0)
                steps[after] = min(steps.get(after, (cost, "~")), (cost, INSERT * count + edit))
    return steps


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given one letter per turn (see ``_steps``).

    Edits up to a turn end with the edit of that turn, so none is the beginning of another, and the
    order of two stacks' edits never changes later: a rank stands for the edits so far.
    """
    stacks = {"": (0, 0, None)}  # top: cost, rank, (edits of the last turn, what lies before)
    for turn in turns:
        merged: dict[str, tuple] = {}
        for top, (cost, rank, node) in stacks.items():
            for after, (more, edits) in _steps(top, turn).items():
                if after not in merged or (cost + more, rank, edits) < merged[after][:3]:
                    merged[after] = (cost + more, rank, edits, node)
        order = sorted(merged, key=lambda top: merged[top][1:3])
        stacks = {top: (merged[top][0], rank, merged[top][2:]) for rank, top in enumerate(order)}
    cost, _, edits, node = min((cost + count * COSTS[INSERT], rank, INSERT * count, node)
                               for top, (cost, rank, node) in stacks.items()
                               for end, count in _inserted(top) if end in ACCEPTED)
    found = [edits]
    while node:
        found.append(node[0])
        node = node[1]
    return cost, "".join(reversed(found))


def _earlier(window, column: str) -> Column:
    return F.lag(column).over(window)


def examine_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) numbered within their conversations, with their faults.

    Turns go by ``turn``, nulls first, then by role and text.  Adds ``n`` (from 1), ``fault`` (blank,
    duplicate, truncated or null), ``new_turn`` (its number differs from the turn before) and
    ``illegal`` (its role can't follow the one before).  Null roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(order[0])
    talk = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    return rows.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text", F.row_number().over(talk).alias("n"), fault.alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(_earlier(talk, "turn"))).alias("new_turn"),
        (~F.concat(F.substring(_earlier(talk, "role"), 1, 1), initial).isin("su", "ua", "au")).alias("illegal"))


def plan_repairs(examined: DataFrame) -> DataFrame:
    """One row per conversation: gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``gaps`` counts the numbers missing between the first and the last turn.  ``audit`` holds the
    edits in order: K, R, D and I for keep, rerole, delete and insert.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    letters = F.array_sort(F.collect_list(F.struct("n", letter.alias("letter"))))["letter"]

    @F.pandas_udf("cost long, audit string")
    def repair(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "audit"])

    counted = examined.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.array_join(letters, "").alias("letters"))
    return counted.withColumn("repair", repair("letters")).select("*", "repair.*").drop("letters", "repair")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair turns that come in order, each conversation's edits before its first turn."""
    conversation, edits, last, at, place, system = None, "", 0, 0, 0, False
    for batch in batches:
        out = []

        def add(role: str, text: str, edit: str) -> None:
            nonlocal place
            expected = "user" if (place - system) % 2 == 0 else "assistant"
            out.append((conversation, place, role or expected, text, edit))
            place += 1

        for conv_id, n, role, text, audit in batch.itertuples(index=False):
            if n == 0:
                conversation, edits, last, at, place, system = conv_id, audit, len(audit.rstrip(INSERT)), 0, 0, False
                continue
            while edits[at] == INSERT:
                add("", "", INSERT)
                at += 1
            if edits[at] == KEEP:
                system = system or (place == 0 and role[0] == "s")
                add(role, text, KEEP)
            elif edits[at] == REROLE:
                add("", text, REROLE)
            at += 1
            if at == last:
                for _ in range(last, len(edits)):
                    add("", "", INSERT)
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])


def apply_repairs(examined: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text, edit.

    The turns of a conversation lie in one partition, in order.
    """
    heads = repairs.select("conv_id", F.lit(0).alias("n"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = examined.select("conv_id", "n", "role", "text", F.lit("").alias("audit"))
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "n")
    kind = examined.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(_apply, f"conv_id {kind}, place long, role string, text string, edit string")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in batch.itertuples(index=False):
            if place == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``turns`` (conv_id, turn, role, text) lacked and how it was repaired, by conversation.

    One row per distinct ``conv_id`` of ``conversations``: gaps, blank, duplicate, truncated, illegal,
    cost, audit (see ``plan_repairs``) and repaired_sha256, the digest of the repaired ``role:text``
    lines.  A conversation without turns has zeros, no edits and the digest of an empty text; a null id
    is a conversation like any other.  Null roles and texts count as empty, other columns are ignored.
    """
    examined = store(examine_turns(turns), "turns")
    repairs = store(plan_repairs(examined), "repairs")
    kind = examined.schema["conv_id"].dataType.simpleString()
    digests = apply_repairs(examined, repairs).select("conv_id", "place", "role", "text").mapInPandas(
        _digest, f"conv_id {kind}, repaired_sha256 string")
    found = repairs.unionByName(digests, allowMissingColumns=True).unionByName(
        conversations.select("conv_id").distinct(), allowMissingColumns=True)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
