"""Suffix sorting by induction, with queues that move to disk and common-prefix lengths.

The suffixes at local minima of a text are sorted first: their short pieces
are ranked, and the string of ranks is sorted by the same method until it fits
in memory.  Two sweeps over the alphabet then derive the order of all other
suffixes.  A queue hands out tuples (position, common prefix with the one
before) by first character and in order of arrival, and keeps them in a
temporary file beyond a memory limit.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np

from .byte_hash import prefix_sums, spans

Rows = tuple[np.ndarray, np.ndarray]
NOTHING: Rows = (np.zeros(0, np.int64), np.zeros(0, np.int16))


class BucketQueue:
    """First in, first out for each bucket; what exceeds ``limit`` bytes waits in an unnamed file."""

    def __init__(self, limit: int):
        self.limit, self.held, self.file = limit, 0, None
        self.parts: dict[int, list] = defaultdict(list)

    def push(self, bucket: int, positions: np.ndarray, common: np.ndarray) -> None:
        self.parts[bucket].append((positions, common))
        self.held += positions.nbytes + common.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    parts[i] = (self.file.tell(), (len(part[0]), part[0].dtype))
                    for column in part:
                        self.file.write(np.ascontiguousarray(column).data)
        self.held = 0

    def pop(self, bucket: int) -> Rows:
        parts = []
        for first, second in self.parts.pop(bucket, ()):
            if isinstance(first, np.ndarray):
                self.held -= first.nbytes + second.nbytes
            else:
                self.file.seek(first)
                first, second = (np.frombuffer(self.file.read(second[0] * np.dtype(kind).itemsize), kind)
                                 for kind in (second[1], np.int16))
            parts.append((first, second))
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else NOTHING


def _descends(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the next one; the last one is not."""
    step = np.append(text[:-1] > text[1:], False)
    fixed = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    return np.repeat(step[fixed], np.diff(fixed, prepend=-1))


def _through(common: np.ndarray, chosen: np.ndarray, most: int) -> np.ndarray:
    """Common prefixes of neighbours among the chosen rows, once each is one character longer."""
    out = np.ones(len(chosen), np.int16)
    if len(chosen) > 1:
        least = np.minimum.reduceat(common[:chosen[-1] + 1], chosen[:-1] + 1)
        out[1:] = np.minimum(least + 1, most)
    return out


def _sweep(text: np.ndarray, buckets: Iterable[int], queue: BucketQueue, upward: bool, most: int,
           rest: Callable[[int], tuple[np.ndarray, np.ndarray, int]], done: Callable[[int, Rows, int], None],
           full: Callable[[Rows], None] | None = None) -> None:
    """Derive suffixes bucket by bucket from those that follow them in the text.

    ``rest`` gives the suffixes of a bucket that come after the derived ones,
    and for how many characters the first of them repeats the bucket's.
    ``done`` gets the derived ones, ``full`` both.
    """
    for c in buckets:
        parts, repeats, got = [], 0, queue.pop(c)
        while len(got[0]):
            positions, common = got[0], got[1].copy()
            common[0] = min(repeats, most)
            repeats += 1
            parts.append((positions, common))
            # One more of the bucket's character in front stays in the bucket.
            again = np.flatnonzero((positions > 0) & (text[positions - 1] == c))
            got = positions[again] - 1, _through(common, again, most)
        own = tuple(np.concatenate(x) for x in zip(*parts)) if parts else NOTHING
        done(c, own, repeats)
        positions, common, other = rest(c)
        if len(positions):
            common = common.copy()
            common[0] = min(repeats, other, most)
            positions, common = np.concatenate([own[0], positions]), np.concatenate([own[1], common])
        else:
            positions, common = own
        if full:
            full((positions, common))
        if not len(positions):
            continue
        before = text[positions - 1]
        moved = np.flatnonzero((positions > 0) & (before > c if upward else before < c))
        if not len(moved):
            continue
        to = before[moved]
        order = np.argsort(to, kind="stable")
        for chosen in np.split(moved[order], np.flatnonzero(np.diff(to[order])) + 1):
            queue.push(int(before[chosen[0]]), positions[chosen] - 1, _through(common, chosen, most))


def _induce(text: np.ndarray, seeds: np.ndarray, common: np.ndarray, most: int, limit: int,
            full: Callable[[Rows], None]) -> None:
    """Give ``full`` all suffixes from the largest to the smallest, derived from the sorted ``seeds``."""
    buckets = np.unique(text).tolist()
    first = text[seeds]
    cuts = dict(zip(buckets, zip(np.searchsorted(first, buckets), np.searchsorted(first, buckets, "right"))))
    falling, repeats = BucketQueue(limit), {}

    def minima(c: int) -> tuple[np.ndarray, np.ndarray, int]:
        low, high = cuts[c]
        run = 0
        while low < high and run < most and seeds[low] + run < len(text) and text[seeds[low] + run] == c:
            run += 1
        return seeds[low:high], common[low:high], run

    def keep(c: int, rows: Rows, run: int) -> None:
        repeats[c] = run
        if len(rows[0]):
            falling.push(c, *rows)

    def back(c: int) -> tuple[np.ndarray, np.ndarray, int]:
        positions, shared = falling.pop(c)
        return positions[::-1], np.append(shared[1:], np.int16(0))[::-1][:len(positions)], repeats[c]

    _sweep(text, buckets, BucketQueue(limit), True, most, minima, keep)
    _sweep(text, buckets[::-1], BucketQueue(limit), False, most, back, lambda *_: None, full)
    full((np.array([len(text) - 1]), np.zeros(1, np.int16)))  # the end mark follows from no other suffix


def _order_in_memory(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a string of ranks, in order of their first ``depth`` ranks, by doubling."""
    order = np.argsort(ranks, kind="stable")
    place = np.empty(len(ranks), np.int64)
    held = ranks[order]
    place[order] = np.maximum.accumulate(np.where(np.append(True, held[1:] != held[:-1]), np.arange(len(held)), 0))
    reach = 1
    while reach < depth:
        tied = np.flatnonzero(np.bincount(place, minlength=len(place))[place] > 1)
        if not len(tied):
            break
        later = np.where(tied + reach < len(place), place[np.minimum(tied + reach, len(place) - 1)], -1)
        order = np.lexsort([later, place[tied]])
        tied, later = tied[order], later[order]
        group = place[tied]
        start = np.append(True, group[1:] != group[:-1])
        at = np.arange(len(tied))
        new = start | np.append(True, later[1:] != later[:-1])
        offset = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(start, at, 0))
        place[tied] = group + offset
        reach *= 2
    return np.argsort(place, kind="stable")


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Equal bytes from positions a and b on, up to ``most``, eight at a time."""
    padded = np.append(text, np.zeros(most + 16, text.dtype))
    words = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
    out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        differ = words[a[open_] + out[open_]] ^ words[b[open_] + out[open_]]
        same = differ == 0
        ended = open_[~same]
        out[ended] += (differ[~same].view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        open_ = open_[same]
        out[open_] += 8
        open_ = open_[out[open_] < most]
    return np.minimum(out, most).astype(np.int16)


def sort_suffixes(text: np.ndarray, most: int, limit: int, full: Callable[[Rows], None]) -> None:
    """Give ``full`` the suffixes from the largest down: (positions, common prefix with the one before).

    ``text`` ends in its only smallest value.  Suffixes that agree in their
    first ``most`` characters may come in any order, and common prefixes are
    counted up to ``most``.  ``full`` is called for each first character.
    """
    falls = _descends(text)
    kind = np.int32 if len(text) < 1 << 31 else np.int64
    minima = np.flatnonzero(~falls & np.append(False, falls[:-1])).astype(kind)
    if not len(minima):
        minima = np.array([len(text) - 1], kind)
    # Rank the pieces from one minimum to the next: sweeps from unsorted seeds order them.
    seeds = minima[np.argsort(text[minima], kind="stable")]
    wanted, found = np.zeros(len(text), bool), []
    wanted[minima] = True
    _induce(text, seeds, np.zeros(len(seeds), np.int16), most, limit, lambda x: found.append(x[0][wanted[x[0]]]))
    pieces = np.concatenate(found)[::-1]
    del found, wanted
    place = np.empty(len(text), kind)
    place[minima] = np.arange(len(minima))
    ends = np.append(minima[1:] + 1, len(text))[place[pieces]]
    lengths = np.minimum(ends - pieces, most)
    if text.dtype.itemsize == 1:
        same = _common_prefix(text, pieces[:-1], pieces[1:], most) >= lengths[1:]
    else:
        prints = spans(prefix_sums(text.view(np.uint8)), pieces * 8, ends * 8)
        same = prints[1:] == prints[:-1]
    new = np.append(0, ~(same & (lengths[1:] == lengths[:-1])))
    ranks = np.empty(len(minima), np.int64)
    ranks[place[pieces]] = np.cumsum(new)
    del place
    if ranks.nbytes * 6 <= limit or len(minima) < 3:
        order = _order_in_memory(ranks, -(-most // 2))
    else:
        parts = []
        # The last piece is the only one with the end mark, so its rank is the one smallest value.
        sort_suffixes(ranks, most, limit, lambda x: parts.append(x[0]))
        order = np.concatenate(parts)[::-1]
    seeds = minima[order]
    common = np.zeros(len(seeds), np.int16)
    if text.dtype.itemsize == 1:
        common[1:] = _common_prefix(text, seeds[:-1], seeds[1:], most)
    _induce(text, seeds, common, most, limit, full)


def repeated_starts(text: np.ndarray, length: int, limit: int) -> np.ndarray:
    """Whether the ``length`` characters from each position on also start elsewhere in ``text``."""
    repeated = np.zeros(len(text), bool)

    def mark(rows: Rows) -> None:
        positions, common = rows
        twin = np.flatnonzero(common >= length)
        repeated[positions[twin]] = True
        repeated[positions[twin - 1]] = True

    sort_suffixes(text, length, limit, mark)
    return repeated
