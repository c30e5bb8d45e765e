"""Suffix arrays by two-stage sorting.

Only suffixes that are smaller than their successors are sorted directly.  The
others follow from them: scanning the buckets of first bytes in order, each
suffix tells where its predecessor belongs.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes."""
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    turn = np.append(np.flatnonzero(data[1:] != data[:-1]), size - 1)
    rises = np.append(data[turn[:-1]] < data[turn[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(turn, prepend=-1))
    text = data.tobytes()
    direct = np.flatnonzero(smaller)
    # Buckets of the first two bytes are sorted one by one, since the sort holds ``depth`` bytes for each suffix.
    pair = data[direct].astype(np.int64) << 8 | data[direct + 1]
    in_buckets = np.argsort(pair, kind="stable")
    direct, edges = direct[in_buckets], np.flatnonzero(np.diff(pair[in_buckets])) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(direct)]):
        if b - a > 1:
            direct[a:b] = sorted(direct[a:b].tolist(), key=lambda i: text[i:i + depth])

    order = np.empty(size, np.int64)
    ends = np.cumsum(np.bincount(data, minlength=256))
    sorted_from = ends - np.bincount(data[direct], minlength=256)
    free = np.concatenate([[0], ends[:-1]])
    order[np.concatenate([np.arange(a, b) for a, b in zip(sorted_from, ends)])] = direct

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        before = before[np.argsort(data[before], kind="stable")]
        first, many = np.unique(data[before], return_counts=True)
        places = np.arange(len(before)) + np.repeat(free[first] - np.cumsum(many) + many, many)
        order[places] = before
        free[first] += many

    induce(np.array([size]))
    done = 0
    for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
        while done < free[byte]:
            wave, done = order[done:free[byte]], free[byte]
            induce(wave)
        if done < ends[byte]:
            induce(order[done:ends[byte]])
            done = ends[byte]
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the next one in ``order``, up to ``most``.

    Every suffix in ``order`` must have ``most`` bytes.  Whole eights of bytes
    are counted, and the last bytes of ``most`` together.
    """
    step = min(8, most)
    eights = np.zeros(len(data) - step + 1, np.uint64)
    for k in range(step):
        eights |= data[k:len(data) - step + 1 + k].astype(np.uint64) << np.uint64(8 * k)
    shared, alive = np.zeros(max(0, len(order) - 1), np.int64), np.arange(len(order) - 1)
    for at in [*range(0, most - step, step), most - step]:
        alive = alive[eights[order[alive] + at] == eights[order[alive + 1] + at]]
        shared[alive] = at + step
    return shared
