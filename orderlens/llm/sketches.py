"""Shingle sets of texts and their SetSketch registers, in numpy."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import xxhash

# Words remembered per process; the memory is emptied when full.
REMEMBERED_WORDS = 200_000
# Shingles worked on at once, to stay within the processor's cache.
BLOCK = 1 << 17


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_known_words = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_known_words.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words, A-Z in lower case.

    Words are parted by ASCII white space.  A shorter text is one shingle; one
    without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    width = min(width, len(words))
    span = len(words) - width + 1
    out = hashes[:span].copy()
    for i in range(1, width):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + span]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return np.unique(out)


@cache
def _multipliers(registers: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_240_229)
    draw = random.integers(0, 2**63, size=(2, registers), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def registers_of(sets: Iterable[np.ndarray], registers: int, base: float, rate: float) -> np.ndarray:
    """SetSketch registers, one row of bytes per set; no set may be empty.

    Register i holds ``1 - floor(log_base(x))`` of the smallest exponential variate x
    (at ``rate``) that hash i gives the set's elements, cut to 0..255.  The register
    of a union is the larger of the two, so sketches merge.
    """
    sets = list(sets)
    out = np.empty((len(sets), registers), np.uint8)
    times, plus = _multipliers(registers)
    start = 0
    while start < len(sets):
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= BLOCK):
            total += len(sets[end])
            end += 1
        flat = np.concatenate(sets[start:end])
        starts = np.cumsum([0, *map(len, sets[start:end - 1])])
        least = np.empty((registers, end - start))
        for i in range(registers):
            least[i] = np.minimum.reduceat((flat * times[i] + plus[i]) >> np.uint64(32), starts)
        variate = -np.log1p(-(least + 0.5) / 2**32) / rate
        out[start:end] = np.clip(1 - np.floor(np.log(variate) / np.log(base)), 0, 255).T
        start = end
    return out


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                     base: float) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair of register rows.

    Uses jointly how many registers are larger, smaller and equal, and the known
    set sizes, over a grid of one hundredth.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    share = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (base - 1) / base) / np.log(base)
    more, less = share(u - (1 - u) * grid), share((1 - u) - u * grid)
    likelihood = (above * np.log(more) + below * np.log(less)
                  + (a.shape[1] - above - below) * np.log(np.clip(1 - more - less, 1e-12, 1)))
    possible = grid <= np.minimum(u / (1 - u), (1 - u) / u) + 0.01
    return grid[0][np.where(possible, likelihood, -np.inf).argmax(1)]
