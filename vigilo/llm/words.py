"""Word and shingle hashes of whole texts, computed over the bytes of an Arrow column.

A word is a run of letters and digits of any script, lower-cased; everything else in ASCII separates words. Hashes
depend only on the word, so they agree between batches, tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 18  # bytes hashed at a time, so that the working arrays stay small however long a text is

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_MULTIPLIER, SEGMENT_BYTES)
_DOWN = _powers(pow(_MULTIPLIER, -1, 1 << 64), SEGMENT_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column, and the position of each text's first word (one more entry than texts).

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = _IS_WORD[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    first[inner] = is_word[inner]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:]
    last[inner - 1] = is_word[inner - 1]
    parts = []
    held, size = np.zeros(1, np.uint64), 0  # sum and bytes so far of a word that began in an earlier segment
    for a in range(0, len(data), SEGMENT_BYTES):
        b = min(a + SEGMENT_BYTES, len(data))
        s, e = np.flatnonzero(first[a:b]), np.flatnonzero(last[a:b])
        if size:
            s = np.concatenate([[0], s])
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * _UP[:b - a], out=total[1:])
        ends = np.concatenate([e + 1, [b - a]])[:len(s)]  # a word that goes on ends with the segment for now
        sums = (total[ends] - total[s]) * _DOWN[s]
        if size:
            sums[:1] = held + sums[:1] * np.uint64(pow(_MULTIPLIER, size, 1 << 64))
        if len(s) > len(e):
            held, size = sums[-1:], b - a - int(s[-1]) + (size if len(s) == 1 else 0)
        else:
            size = 0
        parts.append(mix(sums[:len(e)]))
    return np.concatenate(parts), np.searchsorted(np.flatnonzero(first), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and the position of each text's first one.

    A text with fewer words has one shingle of all of them; a text without words has none.
    """
    counts = np.diff(bounds)
    factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    runs = max(0, len(words) - size + 1)
    value = np.zeros(runs, np.uint64)
    for k in range(size):
        value += words[k:k + runs] * factors[k]
    inside = np.ones(runs, bool)
    for k in range(1, size):
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < runs)]] = False
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(out_counts)])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return mix(value[inside]), out_bounds
    out = np.empty(out_bounds[-1], np.uint64)
    is_short = np.zeros(len(out), bool)
    is_short[out_bounds[short]] = True
    whole = [np.sum(words[bounds[i]:bounds[i + 1]] * factors[:counts[i]], dtype=np.uint64) for i in short]
    out[is_short] = np.array(whole, np.uint64)
    out[~is_short] = value[inside]
    return mix(out), out_bounds
