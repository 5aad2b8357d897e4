import hashlib
import re
from itertools import product

import pytest

from auric.llm.conversations import cheapest_edits, repair_report


def slow_edits(turns, longest):
    """The cheapest edits by trying all of them, with at most ``longest`` turns left."""
    best = []
    for choice in product("KRD", repeat=len(turns)):
        if any(t == "d" and c != "D" for t, c in zip(turns, choice)):
            continue
        for gaps in product(range(3), repeat=len(turns) + 1):
            kept = "".join("." * g + {"K": t.lower(), "R": ".", "D": ""}[c] for g, t, c in zip(gaps, turns, choice)) + "." * gaps[-1]
            if len(kept) > longest or not (len(kept) - kept.startswith("s")) % 2 == 0:
                continue
            pattern = "s" * kept.startswith("s") + "ua" * len(kept)
            if kept != "s" and all(k in (".", p) for k, p in zip(kept, pattern)):
                audit = "".join("I" * g + c for g, c in zip(gaps, choice)) + "I" * gaps[-1]
                cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[c] for c in audit)
                cost += sum(t.isupper() and c != "D" for t, c in zip(turns, choice))
                best.append((cost, audit))
    return min(best)


@pytest.mark.parametrize("length", range(1, 5))
def test_edits_match_trying_all(length):
    for turns in product("suadxSA" if length < 4 else "sua", repeat=length):
        assert cheapest_edits("".join(turns)) == slow_edits(turns, 2 * length + 2), turns


def test_long_conversations():
    assert cheapest_edits("ua" * 50_000) == (0, "K" * 100_000)
    assert cheapest_edits("x" * 1001) == (2003, "D" + "R" * 1000)
    assert cheapest_edits("") == (0, "")


# Chat turns made up for the test: conversation, turn, role, text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!\n"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "assistant", "cut off"),
    (3, 1, "assistant", "Only an answer."),
    (4, None, "user", " \t"), (4, 3, None, "Who?"), (4, 3, "user", None),
    (None, 0, "user", "No id."), (None, 1, "assistant", "None. "),
]


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_on_hand_worked_conversations(spark):
    turns = spark.createDataFrame([(*t, 7) for t in TURNS], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns.repartition(5), ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Yes!\n")),
        2: (4, 0, 1, 1, 1, 4, "KDK", sha("user:One.", "assistant:cut off")),
        3: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Only an answer.")),
        4: (0, 2, 0, 0, 2, 9, "DDD", sha()),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 1, 0, 1, "KK", sha("user:No id.", "assistant:None. ")),
    }
    empty = repair_report(turns.limit(0), ids.limit(0))
    assert empty.collect() == []


def test_repaired_roles_follow_the_grammar():
    for turns in product("suadxU", repeat=5):
        left, at = "", 0
        for edits in re.findall("I*[KRD]|I+$", cheapest_edits("".join(turns))[1]):
            left += "." * edits.count("I")
            if edits[-1] in "KR":
                left += turns[at].lower() if edits[-1] == "K" else "."
            at += edits[-1] in "KRD"
        start = left.startswith("s")
        assert re.fullmatch("([u.][a.])*", left[start:]) and left != "s"
