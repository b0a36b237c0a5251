"""Source divergences against sums over every term, one pair at a time."""

import collections
import random
import re

import pytest

from cratewise.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, n long, total long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(word):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def _expected(rows, top):
    docs, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for row in rows:
        lang, source, text = (v or "" for v in row[1:4])
        found = [_lower(t) for t in TERM.findall(text)]
        docs.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
    result = []
    for lang in {g[0] for g in counts}:
        terms = [t for (of, t), n in docs.items() if of == lang and n >= 3]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), collections.Counter())
        share = {}
        for source, found in groups.items():
            total = sum(found[t] for t in terms) + len(terms)
            share[source] = {t: 1 + 10**9 * (found[t] + 1) // total for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // q

        for source in groups.keys() - {None}:
            pairs = [(-sum(apart(share[source][t], share[o][t]) for t in terms), o.encode(), o) for o in groups.keys() - {None, source}]
            words = [
                (-apart(share[source][t], share[None][t]), t.encode(), t)
                for t in terms if groups[source][t] and share[source][t] > share[None][t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(words)[:top]):
                result += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(result)


@pytest.fixture
def rows():
    """Texts made up for the test: skewed sources, words of all frequencies, nulls and repeated rows."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"] + ["Über", "ÜBER", "ÉA", "日本", "it's", "x1y", "[A_b]"]
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randint(0, 80)))
        rows.append((i, rng.choice(["en", "de"]), f"s{min(rng.randint(0, 5), rng.randint(0, 5))}", text, "x", 1, None))
    rows += [(200, None, None, None, None, None, None), (201, "en", "none", "123 !", None, None, None), (202, "xx", "only", "rare words", None, None, None)]
    rows += [(203, "xx", "é", None, None, None, None), (204, "en", None, "ak " * 40_000, None, None, None)]
    return rows + [rows[0]] * 5


@pytest.mark.parametrize("cells", [100, 1 << 21])
def test_divergences_equal_plain_sums(spark, rows, cells, monkeypatch):
    monkeypatch.setattr(divergence, "SEGMENT_CELLS", cells)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=7)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 7)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
