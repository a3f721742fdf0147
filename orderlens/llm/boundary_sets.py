"""Sets of positions in a text that find their k-th member quickly and take little room."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Positions that share one container.
SPAN = 1 << 16
_WORD = 64


@dataclass(frozen=True)
class ArrayContainer:
    """Few members: each one as it is."""

    members: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.members.nbytes

    def select(self, rank: int) -> int:
        return int(self.members[rank])


@dataclass(frozen=True)
class RunContainer:
    """Members in runs of neighbours: the start of each run and the members before it."""

    starts: np.ndarray
    before: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.starts.nbytes + self.before.nbytes

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


@dataclass(frozen=True)
class BitmapContainer:
    """Many scattered members: one bit for every position, and the members before each word."""

    words: np.ndarray
    before: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.words.nbytes + self.before.nbytes

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return word * _WORD + int(np.flatnonzero(bits)[rank - int(self.before[word])])


Container = ArrayContainer | RunContainer | BitmapContainer


def container(flags: np.ndarray) -> Container:
    """The smallest container for the positions where ``flags``, one for each of at most
    ``SPAN`` positions, is true."""
    members = np.flatnonzero(flags)
    first = np.flatnonzero(np.diff(members, prepend=-2) != 1)
    sizes = {ArrayContainer: 2 * len(members), RunContainer: 4 * len(first), BitmapContainer: len(flags) * 5 // 32}
    kind = min(sizes, key=sizes.__getitem__)
    if kind is ArrayContainer:
        return ArrayContainer(members.astype(np.uint16))
    if kind is RunContainer:
        return RunContainer(members[first].astype(np.uint16), first.astype(np.uint16))
    bits = np.packbits(np.pad(flags, (0, -len(flags) % _WORD)), bitorder="little").view(np.uint64)
    counts = np.bitwise_count(bits).astype(np.int64)
    return BitmapContainer(bits, (np.cumsum(counts) - counts).astype(np.uint16))


class PositionSet:
    """Positions in containers of ``SPAN``, with the number of members up to each container."""

    def __init__(self, spans: Iterable[np.ndarray]):
        """``spans`` holds a flag for every position, in arrays of ``SPAN`` (the last may be shorter)."""
        self.containers: list[Container] = []
        counts = []
        for flags in spans:
            self.containers.append(container(flags))
            counts.append(int(np.count_nonzero(flags)))
        self.up_to = list(accumulate(counts))

    def __len__(self) -> int:
        return self.up_to[-1] if self.up_to else 0

    def select(self, rank: int) -> int:
        """The member that has ``rank`` smaller ones."""
        if not 0 <= rank < len(self):
            raise IndexError(f"no member has rank {rank}")
        at = bisect_right(self.up_to, rank)
        return at * SPAN + self.containers[at].select(rank - (self.up_to[at - 1] if at else 0))
