"""How many sequences hold which piece lengths: a plan over counts of lengths alone.

A plan has as many entries as there are different fillings, which depends on the
sequence length and not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import combinations

Filling = tuple[int, ...]


def first_fillings(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Fill one sequence after another with the longest piece that still fits.

    Equal sequences are made in one go, as many as the counts allow.
    """
    left = {n: k for n, k in sorted(counts.items(), reverse=True) if k > 0}
    plan: Counter[Filling] = Counter()
    while left:
        filling: list[int] = []
        room = capacity
        for n, k in left.items():
            take = min(room // n, k)
            filling += [n] * take
            room -= take * n
            if not room:
                break
        used = Counter(filling)
        times = min(left[n] // k for n, k in used.items())
        plan[tuple(filling)] += times
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


@lru_cache(maxsize=200_000)
def _exchange(full: Filling, thin: Filling, capacity: int) -> tuple[int, Filling, Filling] | None:
    """The exchange that moves most tokens from ``thin`` to ``full``: pieces given by
    ``thin`` (one or two) and taken back (none, one, or two for one)."""
    room = capacity - sum(full)
    some = lambda filling: [(), *[(n,) for n in sorted(set(filling))],
                            *sorted(set(combinations(sorted(filling), 2)))]
    back = some(full)
    best = None
    for given in some(thin)[1:]:
        for taken in back:
            moved = sum(given) - sum(taken)
            if len(given) + len(taken) <= 3 and 0 < moved <= room and (best is None or moved > best[0]):
                best = moved, given, taken
    return best


@lru_cache(maxsize=200_000)
def _sums(filling: Filling) -> tuple[int, int]:
    """The lengths of single pieces, and of pairs, as the set bits of two numbers."""
    one = two = 0
    for n in filling:
        one |= 1 << n
    for a, b in combinations(filling, 2):
        two |= 1 << a + b
    return one, two


@lru_cache(maxsize=200_000)
def _takes(full: Filling, capacity: int) -> tuple[int, int]:
    """Lengths, as set bits, of a piece and of a pair that ``full`` can take in an exchange."""
    one, two = _sums(full)
    back_for_one, back_for_two = 1 | one | two, 1 | one
    room = capacity - sum(full)
    for_one, for_two = back_for_one << 1, back_for_two << 1
    # Spread every bit over the next ``room`` ones, doubling the width each time.
    reach = 1
    while reach < room:
        more = min(reach, room - reach)
        for_one, for_two, reach = for_one | for_one << more, for_two | for_two << more, reach + more
    return for_one, for_two


def _helps(thin: Filling, takes: tuple[int, int]) -> bool:
    one, two = _sums(thin)
    return bool(one & takes[0] or two & takes[1])


def _times(plan: Counter[Filling], full: Filling, thin: Filling) -> int:
    """How many pairs of these sequences there are."""
    return plan[thin] // 2 if full == thin else min(plan[full], plan[thin])


def _step(plan: Counter[Filling], capacity: int) -> tuple[Filling, Filling] | None:
    """The thinnest sequence that can give, and the one that can take from it most often; the fullest of these."""
    loose = sorted((f for f in plan if sum(f) < capacity), key=lambda f: (sum(f), f))
    # What any sequence from each place on can take, so most thin ones are passed over at once.
    any_takes, rest = [], (0, 0)
    for full in reversed(loose):
        takes = _takes(full, capacity)
        rest = rest[0] | takes[0], rest[1] | takes[1]
        any_takes.append(rest)
    for i, thin in enumerate(loose):
        if _helps(thin, any_takes[-1 - i]):
            able = [full for full in reversed(loose[i:]) if _times(plan, full, thin) and _helps(thin, _takes(full, capacity))]
            if able:
                return max(able, key=lambda full: _times(plan, full, thin)), thin
    return None


def _after(filling: Filling, less: Filling, more: Filling) -> Filling:
    left = Counter(filling)
    left.subtract(less)
    return tuple(sorted([*left.elements(), *more], reverse=True))


def empty_sequences(plan: Counter[Filling], capacity: int) -> Counter[Filling]:
    """Local search: exchange pieces so that full sequences get fuller and thin ones empty.

    Each step raises the sum of squared fills, so the search ends: when no fewer sequences
    could hold the tokens, or when no exchange between any two sequences helps.
    """
    plan = Counter(plan)
    least = -(-sum(sum(f) * k for f, k in plan.items()) // capacity)
    while plan.total() > least:
        step = _step(plan, capacity)
        if step is None:
            break
        full, thin = step
        _, given, taken = _exchange(full, thin, capacity)
        times = _times(plan, full, thin)
        plan.subtract({full: times})
        plan.subtract({thin: times})
        plan[_after(full, taken, given)] += times
        if rest := _after(thin, given, taken):
            plan[rest] += times
        plan = +plan
    return plan


def slots(plan: Counter[Filling]) -> list[tuple[int, int, int, int, int]]:
    """Rows ``length, from_rank, to_rank, first_sequence, offset``: the pieces of a length
    ranked ``from_rank`` up to ``to_rank`` go to neighbouring sequences, at one offset."""
    rows, ranked, sequence = [], Counter(), 0
    for filling, times in sorted(plan.items(), reverse=True):
        offset = 0
        for n in filling:
            rows.append((n, ranked[n], ranked[n] + times, sequence, offset))
            ranked[n] += times
            offset += n
        sequence += times
    return rows
