"""Words of many texts at once as arrays, for work that would be slow word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are taken together until they reach about this many bytes.
BYTES_AT_ONCE = 4 << 20
MULTIPLIER = np.uint64(0x100000001B3)


def in_blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into blocks of about ``BYTES_AT_ONCE``; each comes with
    the position of its first text.  A longer text is a block of its own."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        if block and size + len(raw) > BYTES_AT_ONCE:
            yield first, block
            first, block, size = i, [], 0
        block.append(raw)
        size += len(raw)
    if block:
        yield first, block


def hashed_words(block: list[bytes], kinds: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a block, and the number of its text.

    ``kinds`` gives each byte a number: bytes of kind 0 part words, and so does
    each change of kind.  ``fold`` names the byte that stands for each byte in
    the hash (``LOWER`` makes A-Z equal to a-z, ``SAME`` keeps all apart).
    """
    data = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
    kind = kinds[data]
    starts = np.flatnonzero((kind != 0) & (np.concatenate([[0], kind[:-1]]) != kind))
    ends = np.flatnonzero((kind != 0) & (np.concatenate([kind[1:], [0]]) != kind)) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), MULTIPLIER, np.uint64))
    inside = np.repeat(starts, sizes)
    at = np.arange(len(inside)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = (fold[data[inside + at]].astype(np.uint64) + np.uint64(1)) * powers[at]
    hashes = np.add.reduceat(values, np.cumsum(sizes) - sizes)
    borders = np.cumsum([len(b) + 1 for b in block])
    return mixed(hashes), np.searchsorted(borders, starts, side="right")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


SAME = np.arange(256, dtype=np.uint8)
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
