"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import random
import re
from functools import cache

from orderlens.llm.conversations import conversation_report, repaired_turns
from orderlens.llm.edit_paths import Turn, cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, fault string"


def cheapest(turns):
    """Cost and letters of the best edits, by trying every edit at every place."""
    turns = tuple(turns)

    @cache
    def rest(at, roles, inserted):
        """From turn ``at`` on, when the roles so far end in ``roles``."""
        role = "a" if roles == "u" else "u"
        ways = [(0, "")] if at == len(turns) and roles in ("", "a") else []
        if inserted < 3:
            cost, letters = rest(at, role, inserted + 1)
            ways.append((cost + 2, "I" + letters))
        if at < len(turns):
            name, must_go, truncated, _ = turns[at]
            cost, letters = rest(at + 1, roles, 0)
            ways.append((cost + 3, "D" + letters))
            if not must_go:
                cost, letters = rest(at + 1, role, 0)
                ways.append((cost + 2 + truncated, "R" + letters))
                if name[:1] == role or (name[:1], roles) == ("s", ""):
                    cost, letters = rest(at + 1, name[:1], 0)
                    ways.append((cost + truncated, "K" + letters))
        return min(ways, default=(10**6, ""))
    return rest(0, "", 0)


def random_turns(rng):
    roles = rng.choice([("user", "assistant", "system", "", "tool"), ("user", "assistant"), ("user",), ("assistant", "system")])
    gone = rng.choice([0.0, 0.2, 0.8])
    return [Turn(rng.choice(roles), rng.random() < gone, rng.random() < 0.3) for _ in range(rng.randrange(14))]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    for _ in range(4000):
        turns = random_turns(rng)
        edits = list(cheapest_edits(turns))
        assert (sum(e.cost for e in edits), "".join(e.action for e in edits)) == cheapest(turns)
        assert [e.turn for e in edits if e.turn] == turns
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[:1] for e in edits if e.action != "D"))


def test_settled_edits_leave_before_the_conversation_ends():
    rng, read = random.Random(2), 0

    def turns():
        nonlocal read
        for read in range(1, 5001):
            yield Turn(rng.choice(["user", "assistant"]))

    done = open_turns = 0
    for edit in cheapest_edits(turns()):
        done += edit.turn is not None
        open_turns = max(open_turns, read - done)
    assert done == 5000 and open_turns < 50


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, None, "user", "a."), (2, 4, "user", "b"), (2, 7, "assistant", " \n"), (2, 7, "user", "a."),
        (3, None, None, None),
        (4, 5, "system", "s."), (4, 6, "user", "Why? \t"), (4, 6, "user", "Why? \t"),
        (None, 1, "assistant", "x" * 100_000),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(turns).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello!")),
        # b, a second user turn that is cut short, becomes the answer: 2 + 1; both others go: 3 + 3.
        2: (2, 1, 1, 1, 1, 9, "KRDD", sha("user:a.", "assistant:b")),
        3: (0, 1, 0, 0, 0, 3, "D", sha()),
        4: (0, 0, 1, 0, 1, 5, "KKDI", sha("system:s.", "user:Why? \t", "assistant:")),
        None: (0, 0, 0, 1, 0, 3, "D", sha()),
    }
    assert conversation_report(turns.limit(0)).count() == 0


def test_repaired_turns_hold_the_conversation(spark):
    turns = spark.createDataFrame([(7, 1, "user", "Q?", ""), (7, 2, "user", "More?", ""), (7, 3, "assistant", "A.", "")], TURNS)
    rows = sorted(repaired_turns(turns).collect(), key=lambda r: r.place)
    assert [(r.action, r.turn, r.role, r.text, r.fault) for r in rows] == [
        ("K", 1, "user", "Q?", None), ("I", None, "assistant", "", None), ("K", 2, "user", "More?", None), ("K", 3, "assistant", "A.", None)]
    assert repaired_turns(turns.limit(0)).count() == 0
