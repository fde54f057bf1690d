"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np

_STEP = 8


def _order(keys: np.ndarray, largest: int) -> np.ndarray:
    """Positions that sort ``keys`` (at most ``largest``); sorting key and position as one number is much faster."""
    bits = max(1, len(keys) - 1).bit_length()
    if largest.bit_length() + bits > 63:
        return np.argsort(keys)
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    return packed & ((1 << bits) - 1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in sorted order.

    Larsson-Sadakane refinement: suffixes are grouped by their first bytes;
    then every group that still has several members is sorted by the groups of
    what follows, and the compared length doubles. ``text`` must not end with
    a zero byte.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    length = 5
    prefix = (np.ndarray((n,), ">u8", padded, 0, (1,)) >> np.uint64(64 - 8 * length)).astype(np.int64)
    suffixes = _order(prefix, (1 << 8 * length) - 1)
    ordered = prefix[suffixes]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    group = np.empty(n + 1, np.int64)
    group[n] = -1
    group[suffixes] = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_slots = ~(new & np.concatenate([new[1:], [True]]))
    slots, number = np.flatnonzero(open_slots), np.cumsum(new)[open_slots]
    while len(slots):
        members = suffixes[slots]
        number = np.cumsum(np.concatenate([[0], number[1:] != number[:-1]]))  # the open groups, numbered afresh
        key = number * (n + 1) + group[np.minimum(members + length, n)] + 1
        order = _order(key, int(number[-1] + 1) * (n + 1))
        members, key = members[order], key[order]
        suffixes[slots] = members
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group[members] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        open_slots = ~(new & np.concatenate([new[1:], [True]]))
        slots, number = slots[open_slots], np.cumsum(new)[open_slots]
        length *= 2
    return suffixes


def longest_repeats(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest string there that also starts elsewhere.

    Kasai's rule says that the common prefix with the sorted predecessor
    shrinks by at most one from a position to the next, and by exactly one
    where both are preceded by the same byte. So only the other positions are
    compared, and a running maximum fills the rest.
    """
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n)
    compare = before >= 0
    compare[1:] &= (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    left = np.flatnonzero(compare)
    right, common = before[left], np.zeros(n, np.int64)
    padded = np.concatenate([text, np.zeros(_STEP, np.uint8)])
    eight = np.ndarray((n + 1,), np.uint64, padded, 0, (1,))
    ahead = 0
    while len(left):
        end = np.maximum(left, right) + ahead
        same = (end + _STEP <= n) & (eight[np.minimum(left + ahead, n)] == eight[np.minimum(right + ahead, n)])
        a, b = left[~same], right[~same]
        size = np.full(len(a), ahead)
        going = np.ones(len(a), bool)
        for _ in range(_STEP):
            inside = np.maximum(a, b) + size < n
            going &= inside & (padded[np.minimum(a + size, n)] == padded[np.minimum(b + size, n)])
            size += going
        common[a] = size
        left, right = left[same], right[same]
        ahead += _STEP
    reach = np.where(compare | (before < 0), common + at, 0)
    with_before = np.maximum(np.maximum.accumulate(reach) - at, 0)
    with_after = np.zeros(n, np.int64)
    with_after[suffixes[:-1]] = with_before[suffixes[1:]]
    return np.maximum(with_before, with_after)
