"""N-gram scores against the smoothing formula applied token by token."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from cratewise.llm import ngrams

SCHEMA = "doc_id long, text string, block long, learned boolean"


def _tokens(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        low = low.replace(blank, " ")
    return [w for w in low.split(" ") if w] + [None]


def _expected(rows, order):
    counts, single = collections.Counter(), collections.Counter()
    for _, text, _, learned in rows:
        if learned:
            words = _tokens(text)
            single.update(words)
            padded = ["<start>", *words]
            counts.update(tuple(padded[i : i + n]) for n in range(1, order + 1) for i in range(len(padded) - n + 1))
    total = sum(single.values()) + 0.1 * (len(single) + 1)

    def chance(history, word):
        if not history:
            return (single[word] + 0.1) / total
        return (counts[*history, word] + 100 * chance(history[1:], word)) / (counts[history] + 100)

    result = []
    for doc_id, text, _, _ in rows:
        words = _tokens(text)
        padded = ["<start>", *words]
        score = sum(math.log10(chance(tuple(padded[max(0, i + 2 - order) : i + 1]), w)) for i, w in enumerate(words))
        base = sum(math.log10(chance((), w)) for w in words)
        result.append((str(doc_id), len(words), sum(single[w] > 0 for w in words), sum(single.values()), base, score))
    return sorted(result)


@pytest.fixture
def rows():
    """Texts made up for the test: common and rare words, nulls, blanks, a long text and repeated rows."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)] + ["Ünï", "UPPER", "a\x1cb", "x\x00"]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " \n\t", "never seen words\r\nhere", " ".join(rng.choices(words, k=5000))]
    rows = [(i, t, 1, i % 5 > 0 and t != "never seen words\r\nhere") for i, t in enumerate(texts)]
    return rows + [rows[4]] * 3 + [(None, "w1 w2", None, True), (None, "w1 w2", None, None), (4, "w1 other text", 0, True)]


@pytest.mark.parametrize("order, block_bytes", [(1, 6 << 20), (2, 2000), (2, 6 << 20), (3, 5000)])
def test_scores_equal_the_formula(spark, rows, order, block_bytes, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", block_bytes)
    found = ngrams.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learned"), order=order).collect()
    got = sorted((str(r[0]), *r[1:]) for r in found)
    want = _expected(rows, order)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        assert g[4:] == pytest.approx(w[4:], rel=1e-9)


def test_nothing_to_learn_from_and_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["n_known"] for r in ngrams.score_texts(docs, F.lit(False)).collect()} == {0}
    assert ngrams.score_texts(docs.limit(0), F.col("learned")).count() == 0
