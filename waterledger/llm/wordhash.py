"""64-bit hashes of the words of Arrow text columns, computed with numpy.

Words are runs of bytes other than the six ASCII white-space characters.  A
word's hash is a polynomial over its bytes modulo 2**64, so the hashes of all
words of a column come from one running sum over its bytes instead of a loop
over words.  Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 18  # bytes hashed at a time, so temporary arrays stay in cache
SLICE_BYTES = 1 << 20  # text handed out at a time by ``text_slices``

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_RAW = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _RAW.copy()
_FOLDED[65:91] = _RAW[97:123]  # A-Z hash as a-z
_POWERS = np.cumprod(np.full(WINDOW, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(WINDOW, pow(_BASE, -1, 1 << 64), np.uint64))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``size`` bytes of text (a longer text is
    a piece of its own), so memory follows the text, not the row count."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts
    (with the total length last).  A null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of the texts of ``text_bytes``,
    and the number of words before each text (total last).  ``fold_case``
    makes A-Z equal to a-z."""
    table = _FOLDED if fold_case else _RAW
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    open_end = -1  # end of the last word if the window's edge may have cut it
    firsts = np.unique(bounds)
    for lo in range(0, len(data), WINDOW):
        block = data[lo : lo + WINDOW]
        inside = ~_SPACE[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        here = firsts[np.searchsorted(firsts, lo) : np.searchsorted(firsts, lo + len(block))] - lo
        opens[here] = inside[here]
        first = np.flatnonzero(opens)
        if not len(first):
            continue
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        end = np.flatnonzero(closes) + 1
        sums = np.cumsum(table[block] * _POWERS[: len(block)])
        value = sums[end - 1]
        value[first > 0] -= sums[first[first > 0] - 1]
        value *= _INVERSES[first]
        first, end = first + lo, end + lo
        if open_end == lo == first[0] and not (len(here) and here[0] == 0):
            shift = pow(_BASE, int(open_end - starts[-1][-1]), 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + int(value[0]) * shift) % (1 << 64)
            ends[-1][-1] = end[0]
            value, first, end = value[1:], first[1:], end[1:]
        if len(first):
            hashes.append(value)
            starts.append(first)
            ends.append(end)
        open_end = ends[-1][-1] if ends[-1][-1] == lo + len(block) else -1
    start, end = np.concatenate(starts), np.concatenate(ends)
    found = mix(np.concatenate(hashes) + (end - start).astype(np.uint64))
    return found, start, end, np.searchsorted(start, bounds)


def shingle_hashes(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the number
    of them before each text.  A text of fewer words gives one run of all."""
    counts = np.diff(before)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_before = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(before[:-1] - out_before[:-1], runs) + np.arange(out_before[-1])
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(width):
        word = padded[first + k]
        if (counts[counts > 0] < width).any():
            word = np.where(k < length, word, np.uint64(0))
        total = mix(total * np.uint64(_BASE) + word) if k == width - 1 else total * np.uint64(_BASE) + word
    return total, out_before
