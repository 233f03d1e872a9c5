"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers it holds and how wide each is. A number
of more than 60 bits is an escape: its word holds its position in a list of such numbers.
Numbers are packed in chunks of a fixed count, each starting with a new word, and the words
before each chunk are counted: a reader finds any chunk at once, and all chunks are packed
and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
COUNT = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 14
CHUNK = 512
_PAD = 60
_LIMITS = np.array([1 << int(b) for b in BITS[:ESCAPE]], np.uint64)
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


def _longest_runs(narrowest: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most numbers from there on."""
    choice = np.maximum(narrowest, ESCAPE - 1)
    widest, span = {1: narrowest}, 1

    def within(n: int) -> np.ndarray:
        """Widest of the next n numbers, from two spans that cover them."""
        half = max(k for k in widest if k <= n)
        if half < n:
            out = widest[half].copy()
            np.maximum(out[:half - n], widest[half][n - half:], out=out[:half - n])
            widest[n] = out
        return widest[n]

    while 2 * span <= COUNT[0]:
        span *= 2
        within(span)
    for selector in range(ESCAPE - 2, -1, -1):
        fits = within(int(COUNT[selector])) <= selector
        choice[fits] = selector
    return choice


def encode(numbers: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, number of words before each chunk, and the escaped numbers."""
    numbers = numbers.astype(np.uint64)
    rows, width = -(-len(numbers) // chunk), chunk + _PAD
    grid = np.zeros((rows, width), np.uint64)
    whole = len(numbers) // chunk
    grid[:whole, :chunk] = numbers[:whole * chunk].reshape(whole, chunk)
    if rows > whole:
        grid[whole, :len(numbers) - whole * chunk] = numbers[whole * chunk:]
    flat = grid.ravel()
    small = len(numbers) == 0 or numbers.max() < len(_SMALL)
    choice = _longest_runs(_SMALL[flat] if small else np.searchsorted(_LIMITS, flat, "right").astype(np.uint8))
    # Step through all chunks at once, from word to word.
    ends = np.full(rows, chunk)
    if rows > whole:
        ends[whole] = len(numbers) - whole * chunk
    first = np.arange(rows) * width
    at, ends, starts = first.copy(), ends + first, np.zeros(len(flat), bool)
    while len(at):
        starts[at] = True
        at = at + COUNT[choice[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(starts)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            escaped = flat[starts[own]]
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        for k in range(COUNT[selector]):
            words[own] |= flat[starts[own] + k] << np.uint64(k * BITS[selector])
    return words, np.searchsorted(starts, first), escaped if ESCAPE in selectors else np.zeros(0, np.uint64)


def decode(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int,
           chunk: int = CHUNK) -> np.ndarray:
    """The ``n`` numbers that :func:`encode` packed."""
    rows, width = len(offsets), chunk + _PAD
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNT[selectors]
    before = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(rows), np.diff(np.append(offsets, len(words))))
    at = before[:-1] - before[offsets][row] + row * width
    grid = np.zeros(rows * width, np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            grid[at[own]] = escaped[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNT[selector]):
            grid[at[own] + k] = (words[own] >> np.uint64(k * BITS[selector])) & mask
    return grid.reshape(rows, width)[:, :chunk].ravel()[:n]
