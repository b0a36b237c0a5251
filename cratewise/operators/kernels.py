"""Placement functions run inside Spark tasks.

These are the sequential parts of bin packing that no relational operator can
express.  They work on plain Python lists and NumPy arrays and know nothing
about Spark; the operators in this package decide which rows reach them and
how the work is partitioned.

* ``first_fit`` / ``FirstFitter`` - first fit over a sequence, strict or
  inclusive; the class takes items a chunk at a time.  Bins with little room are
  searched as bytes, others by a max tree over the free room of every bin.
* ``fixed_stock_fit`` / ``FixedStockFitter`` - first fit into a given list of
  bins that never grows, optionally fed a chunk of items at a time.
* ``ffd_segments`` - first fit decreasing computed from a weight histogram.
  Bins are tracked as runs of identical bins, so the cost depends on the
  number of distinct weights, not on the number of items.  The result is a
  list of segments that map (weight, rank among items of that weight) to a
  bin, a slot and the bin's final load.
* ``exact_bins`` - fewest bins by branch and bound with a node budget.
"""

from __future__ import annotations

import bisect
import itertools
import re
from array import array

import numpy as np


class _RoomBytes:
    """The free room of many bins in one byte each, for rooms of at most ``MOST``.

    Room only shrinks, so the first bin with room for a weight never moves back: the search for it goes on
    where the last one for that weight ended.  A byte holds the room plus one, or 0 for a bin loaded beyond its capacity.
    """

    MOST = 254

    def __init__(self, largest: int, rooms):
        self.largest = largest
        self.rooms = bytearray((np.maximum(rooms, -1) + 1).astype(np.uint8).tobytes())
        top = re.escape(bytes([largest + 1]))
        self.searches = [re.compile(b"[%s-%s]" % (re.escape(bytes([need + 1])), top)).search for need in range(largest + 1)]
        self.reached = [0] * (largest + 1)

    def add(self, room: int) -> None:
        self.rooms.append(max(room, -1) + 1)

    def take(self, weight: int, need: int, first: int = 0) -> int:
        """Put a weight into the first bin, from ``first`` on, that has room for ``need``; -1 if none has."""
        if need > self.largest:
            return -1
        found = self.searches[need](self.rooms, max(first, self.reached[need]))
        if found is None:
            self.reached[need] = len(self.rooms)
            return -1
        b = self.reached[need] = found.start()
        self.rooms[b] -= weight
        return b


class _RoomTree:
    """The free room of many bins in a max tree, for rooms of any size."""

    def __init__(self, largest: int, rooms):
        self.count = self.first = 0
        self._build(np.asarray(rooms, np.int64))

    def _build(self, rooms: np.ndarray) -> None:
        self.count = len(rooms)
        self.size = 16
        while self.size < 2 * self.count:
            self.size *= 2
        level = np.full(self.size, -1, np.int64)
        level[: self.count] = rooms
        level[: self.first] = -1
        levels = [level]
        while len(level) > 1:
            level = level.reshape(-1, 2).max(axis=1)
            levels.append(level)
        self.tree = array("q", np.concatenate([np.zeros(1, np.int64), *levels[::-1]]).tobytes())

    def _set(self, b: int, room: int) -> None:
        tree, pos = self.tree, self.size + b
        tree[pos] = room
        while pos > 1:
            pos >>= 1
            best = max(tree[2 * pos], tree[2 * pos + 1])
            if tree[pos] == best:
                break
            tree[pos] = best

    def add(self, room: int) -> None:
        if self.count == self.size:
            self._build(np.array(self.tree[self.size :]))
        self._set(self.count, room)
        self.count += 1

    def take(self, weight: int, need: int, first: int = 0) -> int:
        """As in ``_RoomBytes``; ``first`` never goes back."""
        while self.first < first:
            self._set(self.first, -1)
            self.first += 1
        tree, size = self.tree, self.size
        if tree[1] < need:
            return -1
        pos = 1
        while pos < size:
            pos <<= 1
            if tree[pos] < need:
                pos += 1
        self._set(pos - size, tree[pos] - weight)
        return pos - size


def _free_room(largest: int, rooms) -> _RoomBytes | _RoomTree:
    return (_RoomBytes if largest <= _RoomBytes.MOST else _RoomTree)(largest, rooms)


class FirstFitter:
    """First fit fed items a chunk at a time; state grows with the bins, not the items.

    An item joins the earliest-opened bin where ``load + w < capacity``
    (strict) or ``load + w <= capacity`` (inclusive); otherwise it opens a new
    bin.  An item that fits no empty bin still opens one, alone.
    """

    def __init__(self, capacity: int, strict: bool = True, initial_loads=None, initial_counts=None):
        self.capacity = int(capacity)
        self.extra = 1 if strict else 0
        self.loads = [int(x) for x in (initial_loads or [])]
        self.counts = [int(x) for x in (initial_counts or [0] * len(self.loads))]
        self.free = _free_room(self.capacity, self.capacity - np.array(self.loads, np.int64))

    def place(self, weights, first_open=None):
        """Bin and slot (0-based) of each weight, in order.

        ``first_open`` gives the first bin still open at each weight, if bins close in the order of their opening.
        """
        take, loads, counts, extra = self.free.take, self.loads, self.counts, self.extra
        weights = np.asarray(weights, np.int64).tolist()
        bins, slots = [], []
        for w, first in zip(weights, itertools.repeat(0) if first_open is None else first_open.tolist()):
            b = take(w, w + extra, first)
            if b < 0:
                b = len(loads)
                self.free.add(self.capacity - w)
                loads.append(w)
                counts.append(1)
                slots.append(0)
            else:
                slots.append(counts[b])
                loads[b] += w
                counts[b] += 1
            bins.append(b)
        return np.array(bins, np.int32), np.array(slots, np.int32)


def first_fit(weights, capacity: int, strict: bool = True, initial_loads=None, initial_counts=None):
    """First fit of ``weights`` in the given order (see ``FirstFitter``).

    Bins already open before the first item are given by ``initial_loads``
    (and their item counts by ``initial_counts``), in opening order.  Returns
    ``(bin_no, slot, loads)``: NumPy int arrays of bin and slot per item
    (0-based) and the final load of every bin.
    """
    fitter = FirstFitter(capacity, strict, initial_loads, initial_counts)
    bins, slots = fitter.place(weights)
    return bins, slots, fitter.loads


class FixedStockFitter:
    """First fit into a fixed list of bins, fed items a chunk at a time.

    Memory is proportional to the stock, not to the number of items placed.
    """

    def __init__(self, rooms):
        rooms = np.asarray(rooms, np.int64)
        self.free = _free_room(int(rooms.max(initial=0)), rooms)
        self.counts = array("i", bytes(4 * len(rooms)))

    def place(self, weights):
        """Bin index (-1 when unallocated) and slot of each weight, in order."""
        take, counts = self.free.take, self.counts
        bins, slots = [], []
        for w in np.asarray(weights, np.int64).tolist():
            b = take(w, w)
            bins.append(b)
            slots.append(counts[b] if b >= 0 else -1)
            if b >= 0:
                counts[b] += 1
        return np.array(bins, np.int32), np.array(slots, np.int32)


def fixed_stock_fit(weights, rooms):
    """First fit into a fixed list of bins with the given free room.

    An item goes to the lowest-numbered bin whose room is at least its weight
    and that room shrinks; otherwise the item is unallocated (bin -1).
    Returns ``(bin_index, slot)`` arrays.
    """
    return FixedStockFitter(rooms).place(weights)


def _merge_runs(runs):
    out = []
    for r in runs:
        if out and out[-1][2] == r[2] and out[-1][3] == r[3] and out[-1][0] + out[-1][1] == r[0]:
            out[-1][1] += r[1]
        else:
            out.append(list(r))
    return out


def ffd_runs(classes, capacity: int, first_bin: int = 0, with_placements: bool = True):
    """Simulate first fit decreasing (inclusive fit) over a weight histogram.

    ``classes`` is a list of ``(weight, count)`` with every weight at most
    ``capacity``, sorted by weight descending.  Items of one weight are taken
    in rank order 0..count-1.  Bins are numbered from ``first_bin``.

    Returns ``(runs, placements, next_bin)`` where ``runs`` lists the final
    bins as ``[start, count, load, n_items]`` runs of identical bins and
    ``placements`` lists ``(weight, rank_lo, n, bin_lo, n_bins, per_bin,
    slot0)``: items ``rank_lo..rank_lo+n-1`` fill bins ``bin_lo..`` with
    ``per_bin`` items each, from slot ``slot0``.
    """
    runs = []
    placements = []
    next_bin = first_bin
    for w, c in classes:
        w = int(w)
        c = int(c)
        if c <= 0:
            continue
        if w == 0:
            # Zero weights fit the earliest bin of all, or open one together.
            if runs:
                first = runs[0]
                if with_placements:
                    placements.append((0, 0, c, first[0], 1, c, first[3]))
                head = [first[0], 1, first[2], first[3] + c]
                rest = [first[0] + 1, first[1] - 1, first[2], first[3]] if first[1] > 1 else None
                runs = [head] + ([rest] if rest else []) + runs[1:]
            else:
                if with_placements:
                    placements.append((0, 0, c, next_bin, 1, c, 0))
                runs = [[next_bin, 1, 0, c]]
                next_bin += 1
            runs = _merge_runs(runs)
            continue
        rank = 0
        new_runs = []
        for run in runs:
            start, count, load, nit = run
            room = capacity - load
            if c == 0 or room < w:
                new_runs.append(run)
                continue
            m = room // w
            full = min(count, c // m)
            if full:
                if with_placements:
                    placements.append((w, rank, full * m, start, full, m, nit))
                new_runs.append([start, full, load + m * w, nit + m])
                rank += full * m
                c -= full * m
            rest_start = start + full
            rest_count = count - full
            if rest_count and c:
                if with_placements:
                    placements.append((w, rank, c, rest_start, 1, c, nit))
                new_runs.append([rest_start, 1, load + c * w, nit + c])
                rank += c
                c = 0
                rest_start += 1
                rest_count -= 1
            if rest_count:
                new_runs.append([rest_start, rest_count, load, nit])
        if c:
            m = capacity // w
            full = c // m
            if full:
                if with_placements:
                    placements.append((w, rank, full * m, next_bin, full, m, 0))
                new_runs.append([next_bin, full, m * w, m])
                next_bin += full
                rank += full * m
                c -= full * m
            if c:
                if with_placements:
                    placements.append((w, rank, c, next_bin, 1, c, 0))
                new_runs.append([next_bin, 1, c * w, c])
                next_bin += 1
        runs = _merge_runs(new_runs)
    return runs, placements, next_bin


def ffd_segments(classes, capacity: int, first_bin: int = 0):
    """First fit decreasing as lookup segments carrying each bin's final load.

    Returns ``(segments, n_bins)``; each segment is ``(weight, rank_lo,
    rank_hi, bin_lo, per_bin, slot0, load)``.  An item of that weight with
    rank r in [rank_lo, rank_hi) sits in bin ``bin_lo + (r - rank_lo) //
    per_bin`` at slot ``slot0 + (r - rank_lo) % per_bin``, in a bin whose
    final load is ``load``.
    """
    runs, placements, next_bin = ffd_runs(classes, capacity, first_bin)
    starts = [r[0] for r in runs]
    segments = []
    for w, rank_lo, n, bin_lo, n_bins, per_bin, slot0 in placements:
        b = bin_lo
        end = bin_lo + n_bins
        k = bisect.bisect_right(starts, b) - 1
        while b < end:
            run = runs[k]
            piece_end = min(end, run[0] + run[1])
            lo = rank_lo + (b - bin_lo) * per_bin
            hi = lo + (piece_end - b) * per_bin
            segments.append((w, lo, hi, b, per_bin, slot0, run[2]))
            b = piece_end
            k += 1
    return segments, next_bin - first_bin


def ffd_bin_count(classes, capacity: int) -> int:
    """Number of bins first fit decreasing opens for a histogram of fitting weights."""
    _, _, next_bin = ffd_runs(classes, capacity, 0, with_placements=False)
    return next_bin


def lower_bound_l2(weights, capacity: int) -> int:
    """Martello and Toth's L2 lower bound on bins for weights that all fit."""
    ws = sorted((int(x) for x in weights), reverse=True)
    if not ws:
        return 0
    total = sum(ws)
    best = -(-total // capacity)
    half = capacity / 2.0
    candidates = {0} | {w for w in ws if w <= half}
    for k in candidates:
        j1 = [w for w in ws if w > capacity - k]
        j2 = [w for w in ws if capacity - k >= w > half]
        j3 = [w for w in ws if half >= w >= k]
        free_j2 = len(j2) * capacity - sum(j2)
        extra = sum(j3) - free_j2
        value = len(j1) + len(j2) + (max(0, -(-extra // capacity)) if extra > 0 else 0)
        if value > best:
            best = value
    return best


def lower_bound_l2_histogram(classes, capacity: int) -> int:
    """Martello and Toth's L2 bound from (weight, count) pairs of fitting weights."""
    classes = [(int(w), int(c)) for w, c in classes if c > 0]
    if not classes:
        return 0
    total = sum(w * c for w, c in classes)
    best = -(-total // capacity)
    half = capacity / 2.0
    for k in {0} | {w for w, _ in classes if w <= half}:
        j1 = sum(c for w, c in classes if w > capacity - k)
        j2n = sum(c for w, c in classes if capacity - k >= w > half)
        j2w = sum(w * c for w, c in classes if capacity - k >= w > half)
        j3w = sum(w * c for w, c in classes if half >= w >= k)
        extra = j3w - (j2n * capacity - j2w)
        value = j1 + j2n + (-(-extra // capacity) if extra > 0 else 0)
        best = max(best, value)
    return best


ALWAYS_EXACT_ITEMS = 20


class _OutOfNodes(Exception):
    """The search was given a node budget and used it up."""


def _pack_into(ws, capacity: int, n_bins: int, nodes):
    """Place descending weights into ``n_bins`` bins; return the bin of each, or None if impossible.

    A bin that an item fills exactly is taken without trying others: whatever else could fill that
    room may as well go where the item would have gone.  Bins of equal room count as one, states that failed
    before are not entered again, and room too small for the smallest item is waste that must
    not exceed the total slack.
    """
    n, smallest = len(ws), ws[-1]
    slack = n_bins * capacity - sum(ws)
    if slack < 0:
        return None
    at = {capacity: list(range(n_bins))}  # the bins of each room, in order
    bins, taken = [0] * n, [0] * n
    failed = set()

    def move(b, old, new):
        same = at[old]
        del same[bisect.bisect_left(same, b)]
        if not same:
            del at[old]
        bisect.insort(at.setdefault(new, []), b)

    path = []  # per item: the state before it, the rooms still to try and the waste so far
    waste = 0
    while len(path) < n:
        w = ws[len(path)]
        state = (len(path), *sorted((free, len(same)) for free, same in at.items()))
        choices = []
        if state not in failed:
            next(nodes)
            choices = [w] if w in at else sorted(free for free in at if free > w)
        path.append((state, iter(choices), waste))
        while True:
            i = len(path) - 1
            state, choices, before = path[i]
            for free in choices:
                left = free - ws[i]
                waste = before + (left if left < smallest else 0)
                if waste <= slack:
                    break
            else:
                failed.add(state)
                path.pop()
                if not path:
                    return None
                move(bins[i - 1], taken[i - 1] - ws[i - 1], taken[i - 1])
                continue
            bins[i], taken[i] = at[free][0], free
            move(bins[i], free, left)
            break
    return bins


def _nodes(budget):
    yield from range(budget) if budget is not None else itertools.count()
    raise _OutOfNodes


def exact_bins(weights, capacity: int, node_budget: int | None = None):
    """Fewest bins for ``weights`` (all at most ``capacity``), inclusive fit.

    Starts from the L2 lower bound and tries one more bin at a time until the items fit or first
    fit decreasing is met.  Returns ``(n_bins, bin_of_item, proven)`` with ``bin_of_item`` aligned with the
    input order.  A ``node_budget`` limits the search for groups of more than ``ALWAYS_EXACT_ITEMS``
    items only; when it runs out, first fit decreasing is returned with ``proven`` false.
    """
    order = sorted(range(len(weights)), key=lambda i: (-int(weights[i]), i))
    ws = [int(weights[i]) for i in order]
    best, _, loads = first_fit(np.asarray(ws, dtype=np.int64), capacity, strict=False)
    nodes = _nodes(None if len(ws) <= ALWAYS_EXACT_ITEMS else node_budget)
    proven = True
    positive = [w for w in ws if w > 0]
    try:
        for n_bins in range(lower_bound_l2(ws, capacity), len(loads)):
            found = _pack_into(positive, capacity, n_bins, nodes) if positive else None
            if found is not None:
                best = found + [0] * (len(ws) - len(positive))
                break
    except _OutOfNodes:
        proven = False
    # Number bins by first appearance in descending-weight order.
    numbers, result = {}, [0] * len(ws)
    for i, b in zip(order, best):
        result[i] = numbers.setdefault(b, len(numbers))
    return len(numbers), result, proven
