"""Merkle manifests against a manifest built level by level in one process."""

import hashlib
import random

import pytest

from cratewise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, digest string, tree int"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of a list of nodes and the siblings of each leaf, from the leaf upwards."""
    groups, siblings, level = [[i] for i in range(len(leaves))], [[] for _ in leaves], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    siblings[leaf] += [level[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        level = [_sha(*(level[i] for i in run)) for run in runs]
    return level[0], siblings


def _leaf(*values):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted((r[0] is not None, r[0] or 0, _leaf(*r[:5]), r) for r in rows if r[1] == source)
        trees.append(([x[3] for x in leaves], [x[2] for x in leaves], *_tree([x[2] for x in leaves])))
    root, above = _tree([t[2] for t in trees])
    return sorted(
        (str(row[0]), leaf, subroot, root, _sha(*siblings, *above[n]), _leaf(*row[:4], row[5]) == leaf)
        for n, (docs, leaves, subroot, below) in enumerate(trees)
        for row, leaf, siblings in zip(docs, leaves, below))


@pytest.fixture
def rows():
    """Texts made up for the test, one source far larger than the others, with nulls and repeated rows."""
    rng = random.Random(5)
    rows = [(i, "big", "en", i, f"text {i}\nend", f"text {i}\nend" if i % 3 else f"text {i}end", "x", 1) for i in range(100)]
    rows += [(1000 + i, f"s{rng.randint(0, 9)}", None, None, None if i % 7 else "", None if i % 7 else "", None, None) for i in range(40)]
    rows += [(None, "big", "en", 1, "no id", "no id", None, 0), (None, None, None, None, None, None, None, 0)]
    rows += [(5000, None, "é", 2, "long " * 50_000, "long " * 50_000, None, 0), (1, "big", "en", 1, "same id", "", "x", 1), (2**60 + 1, "é", "", 0, "", "", "", 0)]
    rows += [rows[3]] * 2
    return rows


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    found = manifest.document_proofs(spark.createDataFrame(rows, SCHEMA), received={"text": "arrived"})
    got = manifest.proof_digests(found).collect()
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "verified"]
    assert sorted((str(r[names[0]]), *(r[n] for n in names[1:])) for r in got) == _expected(rows)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_one_document_is_the_root_and_none_has_no_rows(spark, rows):
    one = manifest.document_proofs(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof"] == ""
    assert manifest.document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
