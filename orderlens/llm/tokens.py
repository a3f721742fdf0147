"""Token ids of whole texts as packed little-endian 32-bit numbers."""

from __future__ import annotations

import json
from functools import cache
from itertools import islice

import numpy as np
import tiktoken

# How byte-level BPE vocabularies split a text before merging; ids never span a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[int, int]:
    """The printable stand-in that byte-level vocabularies write for each byte: itself if it is
    visible in Latin-1, else the next free code point from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """Encodes texts by a byte-level BPE vocabulary in a ``tokenizers`` JSON file, whose ids
    follow the order of merges.  The file's added tokens are found in texts, as ``tokenizers`` does."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        split = file.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only byte-level vocabularies without a leading space are supported")
        added = file.get("added_tokens") or []
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only added tokens that match anywhere as they are written are supported")
        self.special = {token["content"]: token["id"] for token in added}
        letter_bytes = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        ranks = {token.translate(letter_bytes).encode("latin-1"): rank
                 for token, rank in file["model"]["vocab"].items() if token not in self.special}
        self.merges = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(token in text for token in self.special):
            return np.array(self.merges.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()


@cache
def encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def cut(ids: bytes, size: int) -> list[tuple[int, bytes]]:
    """Start and ids of each piece: all have ``size`` ids but the first, which may be shorter."""
    n = len(ids) // 4
    first = n % size or min(n, size)
    starts = [0, *range(first, n, size)]
    return [(a, ids[4 * a:4 * b]) for a, b in zip(starts, [*islice(starts, 1, None), n], strict=True)]
