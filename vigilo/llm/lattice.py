"""Nearest points of the E8 lattice, the densest packing of balls in eight dimensions, as cells for hashing."""

from __future__ import annotations

import itertools

import numpy as np


def _roots() -> np.ndarray:
    """The 240 shortest vectors, which lead from a point to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2)
             for a in (1, -1) for b in (1, -1)]
    halves = [np.array(signs) / 2 for signs in itertools.product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


ROOTS = _roots()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and where the sum is odd, round the worst coordinate the other way."""
    point = np.round(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of each row: of integer points and of points shifted by one half, the nearer."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def near_points(x: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest lattice point of each row and the `neighbours` next to it that lie nearest: rows x points x 8."""
    own = nearest_points(x)
    towards = (x - own) @ ROOTS.T
    chosen = np.argsort(-towards, axis=1, kind="stable")[:, :neighbours]
    return np.concatenate([own[:, None, :], own[:, None, :] + ROOTS[chosen]], axis=1)
