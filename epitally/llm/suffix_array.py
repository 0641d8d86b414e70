"""Suffix arrays by two-stage sorting, on whole numpy arrays."""

from __future__ import annotations

import numpy as np

#: Characters of nine bits in one 64-bit key.
WIDTH = 7


def keys_of(text: np.ndarray) -> np.ndarray:
    """For every position the next seven characters as one number; the text is continued by zeros."""
    padded = np.concatenate([text, np.zeros(WIDTH - 1, text.dtype)]).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for k in range(WIDTH):
        keys = (keys << np.uint64(9)) | padded[k : k + len(text)]
    return keys


def _at(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.where(places < len(keys), keys[np.minimum(places, len(keys) - 1)], 0)


def suffix_array(text: np.ndarray, depth: int, keys: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` (numbers from 0 to 511) ordered by what follows, to at least ``depth`` characters.

    Only suffixes smaller than their successor are sorted. All others are induced: reading
    the finished part of the array in order meets the successors of each first character's
    suffixes in just the order that these must have.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    keys = keys_of(text) if keys is None else keys
    # A suffix compares with its successor as the first character that differs from its own does.
    differs = np.append(text[:-1] != text[1:], True)
    last = np.where(differs, np.arange(n), n)
    last = np.minimum.accumulate(last[::-1])[::-1]
    smaller = np.append(text, 0)[last + 1] > text[last]

    direct = _sorted(np.flatnonzero(smaller), keys, depth)
    firsts = np.flatnonzero(np.bincount(text))
    bounds = np.searchsorted(text[direct], np.append(firsts, firsts[-1] + 1))
    waiting: dict[int, list[np.ndarray]] = {c: [] for c in firsts.tolist()}
    # The last suffix follows the end of the text, which is smaller than everything.
    if not smaller[n - 1]:
        waiting[int(text[n - 1])].append(np.array([n - 1]))
    done = []
    for c, a, b in zip(firsts.tolist(), bounds[:-1], bounds[1:], strict=True):
        induced, new = [], np.concatenate([np.zeros(0, np.int64), *waiting.pop(c)])
        while len(new):
            induced.append(new)
            new = new[new > 0] - 1
            new = new[text[new] == c]
        bucket = np.concatenate([*induced, direct[a:b]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        char = text[before]
        order = np.argsort(char, kind="stable")
        cuts = np.flatnonzero(np.diff(char[order])) + 1
        for part in np.split(before[order], cuts) if len(order) else ():
            waiting[int(text[part[0]])].append(part)
    return np.concatenate(done)


def _sorted(places: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Orders positions by seven characters at a time, going on only where neighbours are still equal."""
    places = places[np.argsort(keys[places], kind="stable")]
    first = keys[places]
    group = np.cumsum(np.append(True, first[1:] != first[:-1])) if len(places) else places
    open_ = np.arange(len(places))
    for offset in range(WIDTH, depth, WIDTH):
        same = group[open_][1:] == group[open_][:-1]
        open_ = open_[np.append(same, False) | np.append(False, same)] if len(open_) else open_
        if not len(open_):
            break
        key, own = _at(keys, places[open_] + offset), group[open_]
        # Most groups agree on these characters too; only the others need sorting.
        number = np.cumsum(np.append(False, own[1:] != own[:-1]))
        split = np.zeros(number[-1] + 1, bool)
        split[number[1:][(own[1:] == own[:-1]) & (key[1:] != key[:-1])]] = True
        some = np.flatnonzero(split[number])
        key, own, at = key[some], number[some], open_[some]
        order = np.lexsort((key, own))
        places[at], key = places[at][order], key[order]
        # Groups are numbered by the place of their first member, so parts keep the order of the whole.
        starts = np.append(True, (own[1:] != own[:-1]) | (key[1:] != key[:-1]))[: len(at)]
        group[at] = np.maximum.accumulate(np.where(starts, at + len(places) + 1, 0))
    return places


def neighbours_agree(order: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """For each entry of the array but the last, whether it and the next share ``length`` characters."""
    agree = np.arange(len(order) - 1)
    offsets = [*range(0, length - WIDTH + 1, WIDTH), length - WIDTH]
    for offset in dict.fromkeys(offsets):
        agree = agree[_at(keys, order[agree] + offset) == _at(keys, order[agree + 1] + offset)]
    out = np.zeros(max(len(order) - 1, 0), bool)
    out[agree] = True
    return out


def repeated_starts(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Per piece of bytes, which of its strings of ``length`` bytes also start elsewhere in the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.zeros(sizes.sum(), np.uint16)
    begins = np.cumsum(sizes) - sizes
    for b, p in zip(begins.tolist(), pieces, strict=True):
        text[b : b + len(p)] = p
        text[b : b + len(p)] += 1
    keys = keys_of(text)
    order = suffix_array(text, length, keys)
    agree = neighbours_agree(order, keys, length)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][agree]] = True
    repeated[order[1:][agree]] = True
    return [repeated[b : b + max(len(p) - length + 1, 0)] for b, p in zip(begins.tolist(), pieces, strict=True)]
