"""Weighted-Jaccard signatures of multisets (BagMinHash), for many texts at once.

Every element of a multiset owns a Poisson process in the plane of time and
weight.  The weight axis is cut into the strips [0, 1), [1, 2), [2, 4), [4, 8)
and so on; a strip as wide as w emits points at rate w, each at a random weight
inside the strip and in a random register.  A text that holds the element n
times sees the points below weight n.  A register keeps its earliest point.
Two texts agree in a register with probability sum(min) / sum(max) of their
counts, the weighted Jaccard similarity.

Points are drawn in order of time, and only while some register could still
be improved: a text of n elements stops at the time by which all its registers
are filled with near certainty, so that almost all elements cost one random
number.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.words import mix

# Mean number of points a register has seen when a text stops is log(registers) + this.
_SPARE_POINTS = 6.0
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TO_UNIT = 2.0 ** -53


def _salt(number: int) -> np.uint64:
    """A constant that sets one of many random streams of an element apart."""
    return np.uint64(number * int(_GOLDEN) % (1 << 64))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits of hashes."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * _TO_UNIT


def bag_counts(owners: np.ndarray, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(owner, element)`` pairs and how often each occurs."""
    if len(owners) == 0:
        return owners, elements, np.empty(0, np.int64)
    keys = mix(elements + owners.astype(np.uint64) * _GOLDEN)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(keys)))
    chosen = order[starts]
    return owners[chosen], elements[chosen], counts


def signatures(owners: np.ndarray, elements: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """``texts x registers`` earliest arrival times; infinite where a text has no element."""
    earliest = np.full(texts * registers, np.inf)
    totals = np.bincount(owners, weights=counts, minlength=texts)
    stop = registers * (np.log(registers) + _SPARE_POINTS) / np.maximum(totals, 1)
    low, width, strip = 0, 1, 0
    while len(owners):
        _strip_points(earliest, owners, elements, counts, stop, registers, low, width, strip)
        low, width, strip = low + width, max(low + width, 1), strip + 1
        deeper = counts > low
        owners, elements, counts = owners[deeper], elements[deeper], counts[deeper]
    return earliest.reshape(texts, registers)


def _strip_points(earliest, owners, elements, counts, stop, registers, low, width, strip) -> None:
    """Draw one strip's points for all elements and keep the earliest per register."""
    seed = mix(elements + _salt(strip))
    time = np.zeros(len(owners))
    limit = stop[owners]
    step = 0
    while len(owners):
        step += 1
        draw = mix(seed + _salt(2 * step))
        time = time - np.log(_uniform(draw)) / width
        alive = time < limit
        owners, seed, time, limit, counts = (x[alive] for x in (owners, seed, time, limit, counts))
        place = mix(seed + _salt(2 * step + 1))
        register = (place % np.uint64(registers)).astype(np.int64)
        seen = low + _uniform(mix(place)) * width <= counts
        np.minimum.at(earliest, (owners * registers + register)[seen], time[seen])
