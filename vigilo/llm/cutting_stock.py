"""Patterns that fill bins with items of few sizes, by column generation for the cutting-stock linear program."""

from __future__ import annotations

import numpy as np


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of items that fits (a knapsack with any number of each), by dynamic programming."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        value[room], last[room] = value[room - 1], -1
        if fits:
            options = value[room - sizes[:fits]] + worth[:fits]
            k = int(options.argmax())
            if options[k] > value[room]:
                value[room], last[room] = options[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(value[capacity]), pattern


def _solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often each is used, in fractions, within `gap` of the fewest bins."""
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ demand
    for _ in range(40 * len(sizes) + 100):
        value, pattern = _best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + gap:  # no program needs fewer than sum(used) / value bins
            break
        change = inverse @ pattern
        able = change > 1e-9
        ratios = np.where(able, used / np.where(able, change, 1), np.inf)
        leaves = int(ratios.argmin())
        used = np.maximum(used - ratios[leaves] * change, 0)
        used[leaves] = ratios[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        columns[:, leaves] = pattern
    return columns, used


def _first_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Bins for the items that remain after rounding, the largest first, filled as far as they go."""
    bins, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        left -= pattern
        bins.append(pattern)
    return bins


def cutting_patterns(counts: dict[int, int], capacity: int, gap: float = 0.001) -> list[tuple[dict[int, int], int]]:
    """Patterns (items per size) and how many bins use each; together they hold exactly the counted items."""
    if not counts:
        return []
    sizes = np.array(sorted(counts))
    demand = np.array([counts[s] for s in sizes], np.int64)
    columns, used = _solve(sizes, demand.astype(float), capacity, gap)
    plan, left = [], demand.copy()
    for k in np.argsort(-used):
        pattern = columns[:, k].astype(np.int64)
        needs = pattern > 0
        times = int(min(np.floor(used[k] + 1e-6), (left[needs] // pattern[needs]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= pattern * times
    plan += [(pattern, 1) for pattern in _first_fit(sizes, left, capacity)]
    return [({int(s): int(n) for s, n in zip(sizes, p) if n}, times) for p, times in plan]
