"""BagMinHash: signatures whose equal places estimate weighted Jaccard similarity.

An element of weight w brings the points of a Poisson process over time and
the weights 0 to w. Weights are discretised to whole numbers and split into
the intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on; each has a process of
its own, whose rate is its width, so heavy elements cost the logarithm of their
weight. A point within an interval that w cuts counts if its level is at most
w. Every point falls on one place of the signature, which keeps the earliest.
"""

from __future__ import annotations

import numpy as np

from dabbalake.llm.words import mix

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` arrival times for distinct 64-bit elements with whole weights of at least 1; infinite without elements."""
    times = np.full(size, np.inf)
    low, high = 0, 1
    while len(elements):
        rate = high - low
        keys, held = mix(elements ^ np.uint64(high)), weights
        clock = np.zeros(len(keys))
        step = max(1, int(1.5 * size / len(keys)))
        drawn = 0
        while len(keys):
            nth = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)
            drawn += step
            bits = mix(keys[:, None] + nth * _GOLDEN)
            uniform = ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            arrival = clock[:, None] - np.cumsum(np.log(uniform), axis=1) / rate
            bits = mix(bits)
            place = ((bits >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            if rate > 1:
                level = low + 1 + (bits & np.uint64(0xFFFFFFFF)).astype(np.int64) % rate
                inside = level <= held[:, None]
                np.minimum.at(times, place[inside], arrival[inside])
            else:
                np.minimum.at(times, place.ravel(), arrival.ravel())
            clock = arrival[:, -1]
            going = clock < times.max()
            keys, held, clock = keys[going], held[going], clock[going]
        more = weights > high
        elements, weights = elements[more], weights[more]
        low, high = high, 2 * high
    return times


def bands(times: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each ``rows`` successive places."""
    bits = times.view(np.uint64).reshape(-1, rows)
    key = np.zeros(len(bits), dtype=np.uint64)
    for k in range(rows):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + bits[:, k])
    return key
