"""Conversation repair against a plain search over all edits.

All turns are made up for these tests, the faulty ones on purpose.
"""

from __future__ import annotations

import random
from hashlib import sha256

from closingbook.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step int"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(turns: str) -> tuple[int, str]:
    """The least cost and the first letters, by trying every edit from the last turn back."""
    worst = (10**9, "")
    behind = {}
    for i in range(len(turns), -1, -1):
        here = dict.fromkeys(("", "s", "u", "a"), worst)
        for _ in range(5):
            for state in here:
                free = "a" if state == "u" else "u"
                tries = [(here[free][0] + 3, "I" + here[free][1])]
                if i == len(turns):
                    tries += [(0, "")] if state in ("", "a") else []
                else:
                    cut = 3 * turns[i].isupper()
                    tries.append((behind[state][0] + 4, "D" + behind[state][1]))
                    if turns[i] != "d":
                        tries.append((behind[free][0] + 3 + cut, "R" + behind[free][1]))
                        if (state, turns[i].lower()) in AFTER:
                            kept = behind[AFTER[state, turns[i].lower()]]
                            tries.append((kept[0] + cut, "K" + kept[1]))
                here[state] = min(tries)
        behind = here
    return behind[""]


def test_cheapest_edits():
    draw = random.Random(1)
    for _ in range(1500):
        turns = "".join(draw.choices("suaxSUAXd", k=draw.choice([0, 1, 2, 3, 5, 8, 15, 16, 17, 33, 50])))
        assert conversations.cheapest_edits(turns) == plain(turns)


def test_repaired_turns_and_summary(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "assistant", "Hi."),
            (2, 0, "user", "One."), (2, 1, "user", "Two is cut"), (2, 2, "assistant", " \t\n"), (2, None, "user", "First."),
            (3, 0, None, None), (4, 0, None, "Who?"), (None, 0, "user", "A?"), (None, 1, "assistant", "B. "), (6, 1, "user", "A?" * 50_000)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None, 6, 9)], "conv_id long")
    got = {r.conv_id: r for r in conversations.summarize(turns, ids).collect()}

    def digest(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    assert len(got) == 7
    assert tuple(got[1]) == (1, 2, 0, 1, 0, 1, 4, "KKKD", digest("system:Be brief.", "user:Hello?", "assistant:Hi."))
    assert tuple(got[2])[:7] == (2, 0, 1, 0, 1, 2, 11) and got[2].audit == conversations.cheapest_edits("uuUd")[1]
    assert tuple(got[3]) == (3, 0, 1, 0, 0, 0, 4, "D", sha256().hexdigest())
    assert tuple(got[4]) == (4, 0, 0, 0, 0, 0, 4, "D", sha256().hexdigest())
    assert tuple(got[None]) == (None, 0, 0, 0, 0, 0, 0, "KK", digest("user:A?", "assistant:B. "))
    assert tuple(got[6])[6:8] == (3, "KI") and tuple(got[9]) == (9, *[0] * 6, "", sha256().hexdigest())
    edits = [r for r in conversations.repair(turns).orderBy("conv_id", "step").collect() if r.edit != "D"]
    for i in (1, 2, None, 6):
        assert digest(*(f"{r.role}:{r.text}" for r in edits if r.conv_id == i)) == got[i].repaired_sha256
    assert conversations.summarize(turns.limit(0), ids.limit(0)).count() == 0
