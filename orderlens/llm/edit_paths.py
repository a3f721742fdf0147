"""The cheapest edits that make a conversation alternate, found while its turns stream by.

A conversation is well formed when it is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  After each turn the search keeps the best path of edits to
each state.  The paths are branches of one tree; edits that all of them share are settled, go
out, and leave memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from typing import Any, NamedTuple

START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# From each state, the state after a turn that fits there, by the initial of its role.
FOLLOWING = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ALTERNATE = FOLLOWING["u"] | FOLLOWING["a"]

# Actions are letters, since equally cheap edits go by the alphabet.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# What a truncated turn costs on top, unless it is deleted.
TRUNCATED = 1
# Two insertions in a row can reach every state that more of them reach.
MOST_INSERTED = 2
# With an insertion, and a deletion where another path keeps a system turn, any path can
# go on as any other does.  A path that costs more than the cheapest by over this can't win.
MOST_BEHIND = COSTS[INSERT] + COSTS[DELETE]


class Turn(NamedTuple):
    """A turn; ``source`` is whatever the caller wants back with its edit."""

    role: str
    must_go: bool = False
    truncated: bool = False
    source: Any = None


class Edit(NamedTuple):
    """An action, its cost, the role afterwards, and its turn (none for an insertion)."""

    action: str
    cost: int
    role: str
    turn: Turn | None


class Node:
    """An action in the tree; ``uses`` counts the actions right after it and the paths that end here."""

    __slots__ = ("action", "turn", "parent", "uses")

    def __init__(self, action: str, turn: Turn | None, parent: Node | None):
        self.action, self.turn, self.parent, self.uses = action, turn, parent, 0
        if parent:
            parent.uses += 1


class Path(NamedTuple):
    """The best path to a state, and its rank among all paths in the alphabetical order of
    their complete unsettled actions."""

    cost: int
    rank: int
    end: Node


@cache
def _moves(state: int, initial: str, must_go: bool, truncated: bool) -> dict[int, tuple[int, str]]:
    """Cost and actions of the best way from ``state`` to each state over one turn."""
    best: dict[int, tuple[int, str]] = {}
    for before, cost in ((INSERT * n, COSTS[INSERT] * n) for n in range(MOST_INSERTED + 1)):
        ways = [(state, cost + COSTS[DELETE], before + DELETE)]
        if not must_go:
            left = cost + TRUNCATED * truncated
            ways.append((ALTERNATE[state], left + COSTS[REROLE], before + REROLE))
            if state in FOLLOWING.get(initial, {}):
                ways.append((FOLLOWING[initial][state], left + COSTS[KEEP], before + KEEP))
        for reached, *way in ways:
            best[reached] = min(best.get(reached, (way[0] + 1, "")), tuple(way))
        state = ALTERNATE[state]
    return best


def _endings(state: int) -> dict[int, tuple[int, str]]:
    """Cost and actions that end a conversation in ``state``."""
    return {state: (0, "")} if state in FINAL else {ALTERNATE[state]: (COSTS[INSERT], INSERT)} \
        if ALTERNATE[state] in FINAL else {ASSISTANT: (2 * COSTS[INSERT], 2 * INSERT)}


def _release(end: Node) -> None:
    """Give up the path to ``end``, and with it the actions that no other path has."""
    end.uses -= 1
    while not end.uses and end.parent:
        end = end.parent
        end.uses -= 1


def _advance(paths: dict[int, Path], moves: dict[int, dict[int, tuple[int, str]]], turn: Turn | None
             ) -> dict[int, Path]:
    """The best path to each state after ``moves``, which say how each old path can go on.

    Of two equally cheap paths over the same turns, neither's actions begin the other's: that
    would take more insertions, which cost.  So the order of the old paths decides, and the new
    actions do only between ways on from the same path.
    """
    best: dict[int, tuple[int, int, str, Node]] = {}
    for state, path in paths.items():
        for reached, (cost, actions) in moves[state].items():
            way = (path.cost + cost, path.rank, actions, path.end)
            if reached not in best or way[:3] < best[reached][:3]:
                best[reached] = way
    bound = min(way[0] for way in best.values()) + MOST_BEHIND
    ahead = sorted(((way, state) for state, way in best.items() if way[0] <= bound), key=lambda x: x[0][1:3])
    after = {}
    for rank, ((cost, _, actions, end), state) in enumerate(ahead):
        for action in actions:
            end = Node(action, None if action == INSERT else turn, end)
        end.uses += 1
        after[state] = Path(cost, rank, end)
    for path in paths.values():
        _release(path.end)
    return after


def _settled(root: Node, end: Node) -> Iterator[Node]:
    """The nodes after ``root`` that every path goes through; ``end`` is the end of any path."""
    if root.uses > 1:
        return
    line = []
    while end is not root:
        line.append(end)
        end = end.parent
    while line and end.uses == 1:
        end = line.pop()
        end.parent = None
        yield end


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits, in order, that make ``turns`` well formed at the least cost.

    Of equally cheap ones those whose letters come first in the alphabet.  Edits come as soon as
    no later turn can change them, so memory holds only the turns still open.
    """
    root, state = Node("", None, None), START
    root.uses = 1
    paths = {START: Path(0, 0, root)}
    for turn in chain(turns, [None]):
        if turn:
            moves = {s: _moves(s, turn.role[:1], turn.must_go, turn.truncated) for s in paths}
            paths = _advance(paths, moves, turn)
        else:
            paths = _advance(paths, {s: _endings(s) for s in paths}, None)
            best = min(paths.values())
            for path in paths.values():
                if path is not best:
                    _release(path.end)
            paths = {START: best}
        for root in _settled(root, next(iter(paths.values())).end):
            kept, action = root.turn, root.action
            if action == DELETE:
                role = kept.role
            elif action == KEEP:
                role, state = kept.role, FOLLOWING[kept.role[:1]][state]
            else:
                state = ALTERNATE[state]
                role = ROLES[state]
            extra = TRUNCATED * (action != DELETE and kept is not None and kept.truncated)
            yield Edit(action, COSTS[action] + extra, role, kept)
