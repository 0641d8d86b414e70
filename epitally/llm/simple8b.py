"""Simple-8b: as many whole numbers in each 64-bit word as their size allows.

The top four bits of a word say how many numbers it holds and how wide they are. Numbers
of 2**60 or more do not fit; for them an escape word says that the next word is the number
itself. Encoding and decoding work on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: (numbers, bits each) by selector; a selector of 0 or 1 stands for a run of zeros.
LAYOUT = [(240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
#: An escape is a word for no number: selector 0 with a payload that runs of zeros never have.
ESCAPE = np.uint64(1)


def encode(values: np.ndarray) -> np.ndarray:
    """The words for an array of unsigned numbers."""
    values = values.astype(np.uint64)
    n = len(values)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    step = np.ones(n, np.uint8)
    choice = np.full(n, len(LAYOUT) - 1, np.uint8)
    # The widest of the next 1, 2, 4, ... numbers; two of these ranges cover any other count.
    widest = {1: bits}
    for s in range(len(LAYOUT) - 2, -1, -1):
        count, width = LAYOUT[s]
        if count > n:
            break
        half = 1 << (count.bit_length() - 1)
        while half not in widest:
            w = max(widest)
            widest[2 * w] = np.maximum(widest[w][:-w], widest[w][w:])
        whole = widest[half]
        fits = (whole if count == half else np.maximum(whole[: n - count + 1], whole[count - half :][: n - count + 1])) <= width
        np.copyto(choice[: len(fits)], s, where=fits)
        np.copyto(step[: len(fits)], count, where=fits)
    steps, starts, at = step.tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    start = np.array(starts, np.int64)
    chosen = choice[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(LAYOUT):
        own = np.flatnonzero(chosen == s) if width else ()
        if len(own):
            first, joint = start[own], words[own]
            for k in range(count):
                joint |= (values[first + k] & np.uint64((1 << 60) - 1)) << np.uint64(k * width)
            words[own] = joint
    large = np.flatnonzero(values[start] >= np.uint64(1 << 60))
    words[large] = ESCAPE
    return np.insert(words, large + 1, values[start[large]])


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers that ``encode`` was given."""
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(words == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    escaped = np.append(raw[1:], False)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.where(raw, 1, np.where(escaped, 0, np.array([c for c, _ in LAYOUT])[selector]))
    begin = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(begin[-1], np.uint64)
    out[begin[:-1][raw]] = words[raw]
    for s, (count, width) in enumerate(LAYOUT):
        own = np.flatnonzero((selector == s) & ~raw & ~escaped)
        for k in range(count if width else 0):
            out[begin[own] + k] = (words[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out
