"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

The induction scans buckets of suffixes by first symbol. All suffixes that a
bucket passes on are handled at once, so a scan takes a few array operations
for each symbol instead of one step for each suffix.
"""

from __future__ import annotations

import numpy as np

#: Strings of more distinct symbols than this are sorted by doubling; buckets would be too small to gain.
MAX_BUCKETS = 600


def smaller_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end counts as smallest."""
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    # A symbol equal to the next one takes the type of the run's end.
    last = len(text) - 1
    decided = np.where(step != 0, np.arange(len(text)), last)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    return step[decided] > 0


def _hand_on(text: np.ndarray, before: np.ndarray, pending: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first symbols, keeping their order."""
    if not len(before):
        return
    symbols = text[before]
    order = np.argsort(symbols, kind="stable")
    before, symbols = before[order], symbols[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    for part, symbol in zip(np.split(before, cuts), symbols[np.concatenate(([0], cuts))]):
        pending[symbol].append(part)


def induce(text: np.ndarray, n_symbols: int, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller suffixes in (at least bucket) order."""
    none = np.zeros(0, np.int64)
    seeds: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    _hand_on(text, leftmost, seeds)
    larger: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    larger[text[-1]].append(np.array([len(text) - 1]))  # preceded by the end of the text, the smallest suffix
    for symbol in range(n_symbols):
        scan = 0
        while scan < len(larger[symbol]):  # grows while equal symbols are handed on within the bucket
            part = larger[symbol][scan]
            before = part[part > 0] - 1
            _hand_on(text, before[text[before] >= symbol], larger)
            scan += 1
        for part in seeds[symbol]:
            _hand_on(text, part[part > 0] - 1, larger)
    buckets = [np.concatenate(parts) if parts else none for parts in larger]
    smaller: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]  # from the greatest down
    for symbol in range(n_symbols - 1, -1, -1):
        scan = 0
        while scan < len(smaller[symbol]):
            part = smaller[symbol][scan]
            before = part[part > 0] - 1
            _hand_on(text, before[text[before] <= symbol], smaller)
            scan += 1
        part = buckets[symbol][::-1]
        before = part[part > 0] - 1
        _hand_on(text, before[text[before] < symbol], smaller)
    return np.concatenate([part for symbol in range(n_symbols)
                           for part in (buckets[symbol], *[p[::-1] for p in smaller[symbol][::-1]])])


def _by_doubling(ranks: np.ndarray) -> np.ndarray:
    """Suffixes in order by ranks of ever longer prefixes."""
    ranks, span, n = ranks.astype(np.int64), 1, len(ranks)
    while True:
        following = np.zeros(n, np.int64)
        following[:-span or None] = ranks[span:] + 1 if span < n else 0
        keys = ranks * (n + 2) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        ranks = np.empty(n, np.int64)
        ranks[order] = fresh
        if fresh[-1] == n - 1:
            return order
        span *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (integers from 0) in order."""
    if len(text) < 2:
        return np.arange(len(text))
    n_symbols = int(text.max()) + 1
    if n_symbols > MAX_BUCKETS:
        return _by_doubling(text)
    smaller = smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # One induction sorts the substrings between leftmost smaller suffixes; equal ones share a name.
        order = induce(text, n_symbols, leftmost)
        place = np.full(len(text), -1, np.int64)
        place[leftmost] = np.arange(len(leftmost))
        found = place[order]
        found = found[found >= 0]
        ends = np.append(leftmost[1:], len(text) - 1)
        sizes = ends - leftmost
        differs = np.ones(len(found), bool)
        differs[1:] = ~_same_substrings(text, leftmost[found[:-1]], leftmost[found[1:]], sizes[found[:-1]],
                                        sizes[found[1:]])
        names = np.empty(len(leftmost), np.int64)
        names[found] = np.cumsum(differs) - 1
        leftmost = leftmost[found if differs.all() else suffix_array(names)]
    return induce(text, n_symbols, leftmost)


def _same_substrings(text: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
                     ) -> np.ndarray:
    """Whether the substrings from ``a`` and ``b``, ends included, are equal. The last one reaches the end: unlike any."""
    last = len(text) - 1
    same = (size_a == size_b) & (a + size_a < last) & (b + size_b < last)
    active = np.flatnonzero(same)
    common = common_prefixes(text, a[active], b[active], size_a[active] + 1)
    same[active] = common > size_a[active]
    return same


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Lengths of the common prefixes of pairs of suffixes, exact up to ``limit`` (longer ones may be cut there)."""
    n, out = len(text), np.zeros(len(a), np.int64)
    most = np.minimum(n - np.maximum(a, b), limit)
    active = np.flatnonzero(most > 0)
    while len(active):
        at = out[active]
        same = text[a[active] + at] == text[b[active] + at]
        active = active[same]
        out[active] += 1
        active = active[out[active] < most[active]]
    return out


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the length its suffix shares with the one before it in ``order``.

    Only where the preceding symbols differ is a length counted out; at every
    other position it is one less than at the position before.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[0]] = -1
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    counted = (previous <= 0) | (at == 0)
    inner = ~counted
    counted[inner] = text[at[inner] - 1] != text[previous[inner] - 1]
    known = np.flatnonzero(counted)
    lengths = np.zeros(len(known), np.int64)
    real = previous[known] >= 0
    lengths[real] = common_prefixes(text, known[real], previous[known[real]], n)
    latest = np.cumsum(counted) - 1
    return lengths[latest] - (at - known[latest])
