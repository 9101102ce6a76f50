"""Consistent samples of sets: two sets draw the same element with the probability of their Jaccard similarity, weighted
(improved consistent weighted sampling) or plain (minwise hashing)."""

from __future__ import annotations

import numpy as np

from vigilo.llm.words import mix

CHUNK = 1 << 14  # elements at a time, so that the working arrays stay in the cache


def _gamma_table(seed: int) -> np.ndarray:
    """65,536 evenly spaced quantiles of the Gamma(2, 1) distribution in a fixed random order."""
    at = np.linspace(0, 30, 400_001)
    levels = (np.arange(1 << 16) + 0.5) / (1 << 16)
    return np.random.default_rng(seed).permutation(np.interp(levels, 1 - (1 + at) * np.exp(-at), at)).astype(np.float32)


_R = _gamma_table(1)
_LOG_C = np.log(_gamma_table(2))


def plain_samples(elements: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """`count` samples of each set of 64-bit elements that all weigh the same: sets x samples. Empty sets give zeros."""
    sets = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, count), np.uint64)
    if not len(sets):
        return out
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    drawn = np.empty(len(elements), np.uint64)
    for k, seed in enumerate(seeds):
        for a in range(0, len(elements), CHUNK):
            part = (elements[a:a + CHUNK] ^ seed) * seed
            part ^= part >> np.uint64(32)
            np.multiply(part, np.uint64(0x9E3779B97F4A7C15), out=drawn[a:a + CHUNK])
        out[sets, k] = np.minimum.reduceat(drawn, bounds[:-1][sets])
    return out


def weighted_samples(elements: np.ndarray, log_weights: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """`count` samples of each set of 64-bit elements: sets x samples. Empty sets give zeros.

    `bounds` has the position of each set's first element, and the end. A sample names its element and the level of its
    weight, so equal elements of clearly different weights differ.
    """
    sets = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, count), np.uint64)
    if not len(sets):
        return out
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    starts = bounds[:-1][sets]
    log_weights = log_weights.astype(np.float32)
    order = np.empty(len(elements), np.float32)
    level = np.empty(len(elements), np.int8)
    low = np.uint64(0xFFFF)
    for k, seed in enumerate(seeds):
        for a in range(0, len(elements), CHUNK):
            b = min(a + CHUNK, len(elements))
            drawn = (elements[a:b] ^ seed) * seed
            drawn ^= drawn >> np.uint64(32)
            drawn *= np.uint64(0xD6E8FEB86659FD93)
            r = _R.take((drawn >> np.uint64(48)).view(np.int64), mode="clip")
            log_c = _LOG_C.take(((drawn >> np.uint64(32)) & low).view(np.int64), mode="clip")
            beta = ((drawn >> np.uint64(16)) & low).astype(np.float32)
            beta *= np.float32(1 / 65536)
            steps = log_weights[a:b] / r
            steps += beta
            np.floor(steps, out=steps)
            level[a:b] = steps
            steps -= beta
            steps += np.float32(1)
            steps *= r
            np.subtract(log_c, steps, out=order[a:b])
        least = np.minimum.reduceat(order, starts)
        hits = np.flatnonzero(order == np.repeat(least, np.diff(bounds)[sets]))
        owner = np.searchsorted(starts, hits, "right") - 1
        names = elements[hits] * np.uint64(3) + level[hits].astype(np.uint64)
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        out[sets, k] = np.minimum.reduceat(mix(names ^ seed), np.flatnonzero(first))
    return out
