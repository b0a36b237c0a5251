"""Placement kernels against brute force on random small inputs."""

import itertools
import random
from collections import Counter

from cratewise.operators.kernels import (
    exact_bins,
    ffd_bin_count,
    ffd_segments,
    first_fit,
    fixed_stock_fit,
    lower_bound_l2,
)


def naive_first_fit(ws, cap, strict, loads=None):
    loads = list(loads or [])
    out = []
    for w in ws:
        for b, load in enumerate(loads):
            if (load + w < cap) if strict else (load + w <= cap):
                loads[b] += w
                out.append(b)
                break
        else:
            loads.append(w)
            out.append(len(loads) - 1)
    return out, loads


def test_first_fit_matches_naive():
    rng = random.Random(1)
    for _ in range(1500):
        cap = rng.choice([10, 100, 130])
        ws = [rng.choice([0, rng.randint(0, cap + 20), rng.randint(1, cap // 3 + 1)]) for _ in range(rng.randint(0, 40))]
        strict = rng.random() < 0.5
        start = [rng.randint(0, cap) for _ in range(rng.randint(0, 4))]
        bins, _, loads = first_fit(ws, cap, strict, initial_loads=start, initial_counts=[1] * len(start))
        want, want_loads = naive_first_fit(ws, cap, strict, start)
        assert bins.tolist() == want and loads == want_loads


def test_ffd_segments_match_naive():
    rng = random.Random(2)
    for _ in range(1500):
        cap = rng.choice([10, 100, 130])
        ws = [rng.choice([0, rng.randint(0, cap), rng.randint(1, cap // 3 + 1)]) for _ in range(rng.randint(0, 50))]
        order = sorted(range(len(ws)), key=lambda i: (-ws[i], i))
        want, want_loads = naive_first_fit([ws[i] for i in order], cap, False)
        classes = sorted(Counter(ws).items(), reverse=True)
        segments, n_bins = ffd_segments(classes, cap, first_bin=3)
        assert n_bins == len(want_loads) == ffd_bin_count(classes, cap)
        rank = Counter()
        for pos, i in enumerate(order):
            w = ws[i]
            r = rank[w]
            rank[w] += 1
            (seg,) = [s for s in segments if s[0] == w and s[1] <= r < s[2]]
            _, lo, _, bin_lo, per_bin, _, load = seg
            assert bin_lo + (r - lo) // per_bin - 3 == want[pos]
            assert load == want_loads[want[pos]]


def test_fixed_stock_matches_naive():
    rng = random.Random(3)
    for _ in range(500):
        rooms = [rng.randint(0, 150) for _ in range(rng.randint(0, 6))]
        ws = [rng.randint(0, 120) for _ in range(rng.randint(0, 30))]
        bins, _ = fixed_stock_fit(ws, rooms)
        left = list(rooms)
        for w, b in zip(ws, bins.tolist()):
            j = next((k for k, r in enumerate(left) if r >= w), -1)
            assert b == j
            if j >= 0:
                left[j] -= w


def _feasible(ws, cap, k):
    loads = [0] * k
    ordered = sorted(ws, reverse=True)

    def place(i):
        if i == len(ordered):
            return True
        seen = set()
        for b in range(k):
            if loads[b] + ordered[i] <= cap and loads[b] not in seen:
                seen.add(loads[b])
                loads[b] += ordered[i]
                if place(i + 1):
                    return True
                loads[b] -= ordered[i]
        return False

    return place(0)


def test_exact_bins_is_optimal_and_valid():
    rng = random.Random(4)
    for _ in range(300):
        cap = 100
        ws = [rng.randint(1, 70) for _ in range(rng.randint(1, 12))]
        n_bins, assign, proven = exact_bins(ws, cap)
        loads = Counter()
        for w, b in zip(ws, assign):
            loads[b] += w
        assert proven and len(loads) == n_bins and max(loads.values()) <= cap
        k = next(k for k in itertools.count(1) if _feasible(ws, cap, k))
        assert n_bins == k
        assert lower_bound_l2(ws, cap) <= n_bins


def test_hand_cases():
    assert exact_bins([40, 40, 30, 30, 30, 30], 100)[0] == 2
    assert lower_bound_l2([60, 60, 60], 100) == 3


def _fewest_by_subsets(ws, cap):
    """Independent minimum: the best (bins, load of the last bin) for every subset of the items."""
    best = [(1, 0)] + [(len(ws) + 1, 0)] * ((1 << len(ws)) - 1)
    for mask in range(1 << len(ws)):
        bins, load = best[mask]
        for i, w in enumerate(ws):
            if not mask >> i & 1:
                step = (bins, load + w) if load + w <= cap else (bins + 1, w)
                best[mask | 1 << i] = min(best[mask | 1 << i], step)
    return best[-1][0]


def test_exact_bins_where_first_fit_decreasing_is_not_minimal():
    ws = [62, 60, 56, 52, 50, 50, 49, 42, 39, 36, 35, 31, 31, 30, 30, 30, 27, 24, 21, 20]
    assert exact_bins(ws, 130)[::2] == (6, True)
    ws = [50, 41, 41, 39, 38, 34, 30, 29, 28, 22, 22, 20, 19, 17, 17, 14, 13, 10, 10, 3]
    assert exact_bins(ws, 100)[::2] == (5, True)


def test_exact_bins_against_subset_search():
    rng = random.Random(9)
    for n in (13, 14, 15, 16):
        ws = [rng.randint(10, 60) for _ in range(n)]
        assert exact_bins(ws, 100)[0] == _fewest_by_subsets(ws, 100)


def test_exact_bins_finishes_for_twenty_items():
    rng = random.Random(11)
    for _ in range(200):
        cap = rng.choice([100, 130])
        ws = [rng.randint(1, cap // 2) for _ in range(20)]
        n_bins, assign, proven = exact_bins(ws, cap, node_budget=1)
        loads = Counter()
        for w, b in zip(ws, assign):
            loads[b] += w
        assert proven and len(loads) == n_bins and max(loads.values()) <= cap


def test_sql_packer_places_rows_together():
    """Rows wait until many can be placed at once; the last ones are placed when their partition ends."""
    from pyspark.sql import Row

    from cratewise.functions.packers import FirstFit

    packer = FirstFit()
    assert [out for w in (60, 80, 60, 40) for out in packer.eval(Row(weight=w), "weight", 130)] == []
    assert list(packer.terminate()) == [(60, 0, 0), (80, 1, 0), (60, 0, 1), (40, 1, 1)]
    assert list(packer.terminate()) == []
