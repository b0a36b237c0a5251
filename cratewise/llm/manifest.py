"""A Merkle manifest of a dataset: one root for all documents and a proof for each.

A document's leaf is the SHA-256 of its columns.  The leaves of a source, in the order of their
ids, form a tree in which up to three consecutive nodes share a parent; the roots of the
sources, in the order of their names, form another one above them.

Trees are worked on in superblocks of ``BLOCK`` consecutive nodes.  On the way up only the root
of each superblock travels.  On the way down the nodes of a superblock are cogrouped with the
path that leads from its root to the top: one function then repeats the small reduction inside,
joins the proofs and folds them.  No task holds more than one superblock, whatever the
size of a source.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.llm.tables import stored
from cratewise.operators.scans import positions_within

FANOUT = 3
BLOCK_LEVELS = 8
BLOCK = FANOUT**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, pos bigint, digest string"


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of columns: each value as its length in bytes, a colon and its text; null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parent(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], first: bool) -> list[list[str]]:
    """The nodes of a superblock and all levels above them, up to its root.

    The first superblock of a tree may be all of it, and then ends where one node is left.
    """
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS and not (first and len(levels[-1]) == 1):
        last = levels[-1]
        levels.append([_parent(*last[i : i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return levels


def _local_proofs(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of every node of the lowest level; ``outer`` is that of the root.

    A proof lists, from the node upwards, the siblings before and after it, as ``before|after;``.
    """
    proofs = [outer]
    for level in reversed(levels[:-1]):
        below = []
        for i in range(len(level)):
            start = i - i % FANOUT
            siblings = "".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])
            below.append("{}|{};".format(*siblings) + proofs[i // FANOUT])
        proofs = below
    return proofs


def fold_proof(digest: str, proof: str) -> str:
    """The root that follows from a node and its proof."""
    for level in proof.split(";")[:-1]:
        before, after = level.split("|")
        digest = _parent(before, digest, after)
    return digest


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).cast("bigint").alias("block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    def reduce(key, part: pd.DataFrame) -> pd.DataFrame:
        levels = _levels(part.sort_values("pos")["digest"].tolist(), key[1] == 0)
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "digest": levels[-1]})

    return nodes.select("tree", "pos", "digest").groupBy("tree", _block()).applyInPandas(reduce, NODES)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Layers of nodes: the given ones, their superblocks' roots and so on, until each tree has one node."""
    layers = [nodes]
    while not layers[-1].where("pos > 0").isEmpty():
        layers.append(stored(_block_roots(layers[-1]), "manifest-nodes"))
    return layers


def _descend(layers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The lowest of ``layers`` with each node's ``proof`` and the ``subroot`` of its tree.

    ``outer (tree, proof, subroot)`` continues the proofs above the roots of the trees.  If the
    nodes have a column ``received``, the proof is also folded with that digest, to ``folded_root``.
    """

    def join(key, part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pos").drop(columns="block")
        proofs = _local_proofs(_levels(part["digest"].tolist(), key[1] == 0), above["proof"].iloc[0])
        part = part.assign(proof=proofs, subroot=above["subroot"].iloc[0])
        if "received" in part:
            part["folded_root"] = [fold_proof(d, p) for d, p in zip(part["received"], proofs)]
        return part

    found = outer.withColumn("pos", F.lit(0).cast("bigint"))
    for nodes in reversed(layers):
        schema = T.StructType(nodes.schema.fields).add("proof", "string").add("subroot", "string")
        if "received" in nodes.columns:
            schema.add("folded_root", "string")
        above = found.select("tree", F.col("pos").alias("block"), "proof", "subroot").groupBy("tree", "block")
        found = nodes.select("*", _block()).groupBy("tree", "block").cogroup(above).applyInPandas(join, schema)
    return found


def document_proofs(
    docs: DataFrame, received: dict[str, str] | None = None, fields=FIELDS,
    id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """Build the manifest of ``docs`` and check what was received of them against it.

    ``received`` names, for each column that may have changed on the way, the column that holds
    what arrived; without it the documents are checked against themselves.  Returns one row per
    document: its id, ``leaf``, the ``subroot`` of its source, the ``root`` of the manifest, the
    ``proof`` (see ``_local_proofs``), the ``folded_root`` that follows from what arrived and
    whether that is the root, ``verified``.

    A null id comes first in its source and a null source before all others.  Rows that repeat an
    id are ordered by their leaves; equal rows are leaves of their own.  An empty
    table has no rows and no root.
    """
    arrived = [(received or {}).get(f, f) for f in fields]
    leaves = docs.select(
        F.col(source_col).cast("string").alias("tree"), F.col(id_col).alias("id"),
        leaf_digest(*fields).alias("digest"), leaf_digest(*arrived).alias("received"))
    # Ids travel as text: pandas would turn whole numbers beside nulls into floating-point ones.
    leaves = positions_within(leaves, ["tree"], ["id", "digest"]).withColumn("id", F.col("id").cast("string"))
    layers = _climb(leaves)
    subroots = layers[-1].select(F.lit("sources").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _climb(positions_within(subroots, [], ["source"]))
    root = sources[-1].first()
    top = sources[-1].select(F.lit("sources").alias("tree"), F.lit("").alias("proof"), F.lit("").alias("subroot"))
    outer = _descend(sources, top).select(F.col("source").alias("tree"), "proof", F.col("digest").alias("subroot"))
    return _descend(layers, outer).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["digest"]).alias("root"), "proof", "folded_root",
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digests(proofs: DataFrame) -> DataFrame:
    """``document_proofs`` with each proof replaced by the SHA-256 of its siblings, ``proof_sha256``."""
    digest = F.sha2(F.translate("proof", "|;", ""), 256)
    return proofs.withColumn("proof", digest).withColumnRenamed("proof", "proof_sha256")
