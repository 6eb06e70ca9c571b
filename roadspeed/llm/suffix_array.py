"""Suffix arrays by induced sorting, and permuted common prefixes.

Works on whole numpy arrays: suffixes are classified as rising or falling, the short
stretches between leftmost rising positions are ranked by packed words, equal ones by a
suffix array over their ranks, and two linear passes induce the order of all others.
"""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; ``text`` ends with a lone 0."""
    step = np.flatnonzero(text[1:] != text[:-1])
    up = text[step + 1] > text[step]
    out = np.repeat(up, np.diff(step, prepend=-1))
    return np.append(out, True)


def _ranked_stretches(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Dense ranks of the stretches from each leftmost rising position to the next one.

    A value and its class make one code, and several codes one 64-bit word. No stretch is
    a proper prefix of another then, so words can be compared one after the other.
    """
    bits = int(2 * text.max(initial=0) + 1).bit_length()
    codes = (2 * text.astype(np.uint64)) + rising
    width = 63 // bits
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    words = np.zeros(len(codes), np.uint64)
    for k in range(width):
        words = (words << np.uint64(bits)) | padded[k:k + len(codes)]
    left = np.append(np.diff(starts) + 1, 1)  # codes of each stretch, both ends included
    rank, active, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), starts.copy()
    while len(active):
        cut = np.maximum(width - left[active], 0).astype(np.uint64) * np.uint64(bits)
        word = words[at[active]] >> cut << cut
        if len(active) == len(starts):
            order = np.argsort(word, kind="stable")
        else:
            order = np.lexsort((word, rank[active]))
        group, word = rank[active][order], word[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = new_group | np.r_[True, word[1:] != word[:-1]]
        place = np.arange(len(order))
        first = np.maximum.accumulate(np.where(new, place, 0))
        base = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[active[order]] = group + first - base
        alone = new & np.r_[new[1:], True]
        active = active[order[~alone]]
        left[active] -= width
        active = active[left[active] > 0]
        at[active] += width
    used = np.zeros(len(starts), np.int64)
    used[rank] = 1
    return (np.cumsum(used) - 1)[rank]


def _induce_by_bucket(text: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The two inducing passes, a whole bucket (suffixes with one first value) at a time."""
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    seed_at = np.searchsorted(text[seeds], np.arange(size + 1))
    falling, rising = np.empty(len(text), np.int64), np.empty(len(text), np.int64)

    def place(out: np.ndarray, filled: np.ndarray, found: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(values, kind="stable")
        found, values = found[order], values[order]
        number = np.bincount(values, minlength=size)
        shift = filled - (np.cumsum(number) - number)
        out[shift[values] + np.arange(len(values))] = found
        filled += number

    def scan(out: np.ndarray, filled: np.ndarray, c: int, first: int, rest: np.ndarray, later) -> None:
        """Send the predecessors of a bucket to their buckets, its own first."""
        begin = first
        while begin < filled[c]:
            before = out[begin:filled[c]] - 1
            before = before[before >= 0]
            before = before[text[before] == c]
            begin = filled[c]
            out[begin:begin + len(before)] = before
            filled[c] += len(before)
        before = np.concatenate([out[first:filled[c]], rest]) - 1
        before = before[before >= 0]
        values = text[before]
        keep = later(values, c)
        place(out, filled, before[keep], values[keep])

    low = ends - counts
    filled = low.copy()
    for c in range(size):
        if counts[c]:
            scan(falling, filled, c, low[c], seeds[seed_at[c]:seed_at[c + 1]], np.greater)
    fallen, filled = filled, low.copy()  # rising ones are collected from the greatest down
    for c in range(size - 1, -1, -1):
        if counts[c]:
            scan(rising, filled, c, low[c], falling[low[c]:fallen[c]][::-1], np.less)
    for c in np.flatnonzero(counts)[1:]:  # bucket 0 holds the end mark alone
        falling[fallen[c]:ends[c]] = rising[low[c]:filled[c]][::-1]
    falling[0] = len(text) - 1
    return falling


def _induce_one_by_one(text: np.ndarray, is_rising: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The same passes for texts of many different values, whose buckets are tiny."""
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    out = np.full(len(text), -1, np.int64)
    values = text[seeds]
    after = np.searchsorted(values, values, side="right")
    out[ends[values] - after + np.arange(len(seeds))] = seeds
    # By position: the value before it if that one falls (or rises), else -1; the last is for gaps.
    previous = np.r_[-1, text[:-1], -1]
    up = np.r_[False, is_rising[:-1], False]
    falls, rises = np.where(up, -1, previous).tolist(), np.where(up, previous, -1).tolist()
    order, head, tail = out.tolist(), (ends - counts).tolist(), (ends - 1).tolist()
    for at in order:  # sees what it places further on
        c = falls[at]
        if c >= 0:
            order[head[c]] = at - 1
            head[c] += 1
    for at in reversed(order):
        c = rises[at]
        if c >= 0:
            order[tail[c]] = at - 1
            tail[c] -= 1
    order[0] = len(order) - 1
    return np.array(order, np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (whole numbers from 1) in order."""
    text = np.append(text, 0).astype(np.int64)
    rising = _rising(text)
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(starts):
        return np.arange(len(text) - 1)[::-1]
    ranks = _ranked_stretches(text, rising, starts)
    if ranks.max() + 1 == len(starts):
        order = np.argsort(ranks)
    else:  # the last stretch is the end mark alone, the least of all
        order = np.append(len(starts) - 1, suffix_array(ranks[:-1]))
    size = int(text.max()) + 1
    if size * 200 < len(text):
        found = _induce_by_bucket(text, starts[order], size)
    else:
        found = _induce_one_by_one(text, rising, starts[order], size)
    return found[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in ``order`` (-1: none) and their common prefix.

    ``text`` holds bytes. A prefix ends before a byte ``end``. Going one position on
    shortens it by one, unless the bytes before the two suffixes differ; so only
    there it is measured, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.arange(n)
    last = np.where(own > 0, text[own - 1], end)
    anew = (before <= 0) | (last == end) | (last != text[np.maximum(before, 1) - 1])
    at = np.flatnonzero(anew & (before >= 0) & (text != end))
    other = before[at]
    marks = np.append(np.flatnonzero(text == end), n)
    stop = marks[np.searchsorted(marks, own)] - own  # bytes to the next end
    padded = np.append(text, np.full(16, end, np.uint8)).astype(np.uint64)
    words = np.zeros(n + 8, np.uint64)
    for k in range(8):
        words |= padded[k:k + n + 8] << np.uint64(8 * k)
    common, active = np.zeros(len(at), np.int64), np.arange(len(at))
    most = np.minimum(stop[at], stop[other])
    while len(active):
        a, b = at[active] + common[active], other[active] + common[active]
        differ = words[a] ^ words[b]
        low = differ & (~differ + np.uint64(1))  # the lowest differing bit
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        common[active] += same
        active = active[(same == 8) & (common[active] < most[active])]
    measured = np.zeros(n, np.int64)
    measured[at] = np.minimum(common, most)
    anchor = np.maximum.accumulate(np.where(anew, own, 0))
    return before, np.maximum(measured[anchor] - (own - anchor), 0)
