"""Near-duplicate documents by SimHash fingerprints within a few bits.

The 64 bits of a fingerprint form a ring of four segments.  If two fingerprints
differ in at most three bits, some segment starts a chain in which every run of
1, 2, 3 and 4 consecutive segments differs in at most 0, 1, 2 and 3 bits: the
budget grows in proportion to the length.  ``_chain_keys`` turns the first three
budgets into join keys of 32 equal bits, so fingerprints that share no key are never
compared; those that do must keep the budget of every longer run before all
64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.components import connected_components
from cratewise.llm.places import in_files, listed, place
from cratewise.llm.tables import read, stored, whole_groups

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
SEGMENTS = 4
SEGMENT_BITS = 16
BLOCK = 2048


def fingerprint_of(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one UTF-8 text; 0 for null and for a text without words.

    Only A-Z are lower-cased.  Every shingle of ``width`` words counts as often as
    it occurs, and a shorter text is one shingle.  A bit is set when it is set
    in more than half of the shingle hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts.tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """Column expression of ``fingerprint_of`` as a signed bigint."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        found = np.fromiter(
            (fingerprint_of(t.as_py(), width) for t in texts), np.uint64, len(texts)
        )
        return pa.array(found.view(np.int64))

    return run((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _chain_keys(fingerprint: str) -> Column:
    """The join keys of a fingerprint, five for each segment that may start a chain.

    In a chain the first segment is equal.  Then either the second is equal too, or
    it differs in one bit and the third in at most one, so that one half of each
    is equal.  Each key names its start, its kind and 32 bits.
    """

    def bits(start: int, length: int) -> Column:
        shifted = F.shiftrightunsigned(F.col(fingerprint), start % 64)
        return shifted.bitwiseAND(F.lit((1 << length) - 1))

    half = SEGMENT_BITS // 2
    keys = []
    for s in range(SEGMENTS):
        a, b, c = (SEGMENT_BITS * (s + i) for i in range(3))
        rests = [bits(b, SEGMENT_BITS)] + [
            F.shiftleft(bits(b + half * i, half), half).bitwiseOR(bits(c + half * j, half))
            for i in range(2) for j in range(2)
        ]
        for kind, rest in enumerate(rests):
            named = F.shiftleft(bits(a, SEGMENT_BITS), SEGMENT_BITS).bitwiseOR(rest)
            keys.append(named.bitwiseOR(F.lit((s * len(rests) + kind) << 32)))
    return F.array(*keys)


def _budgets(max_bits: int) -> list[tuple[int, int]]:
    """Masks of every run of consecutive segments from segment 0, with their budgets."""
    return [
        ((1 << SEGMENT_BITS * n) - 1, n * max_bits // SEGMENTS) for n in range(2, SEGMENTS + 1)
    ]


def _rotated(values: np.ndarray, start: int) -> np.ndarray:
    """Fingerprints with segment ``start`` moved to the lowest bits."""
    by = np.uint64(SEGMENT_BITS * start)
    return values if start == 0 else (values >> by) | (values << np.uint64(64 - SEGMENT_BITS * start))


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def link_bucket(fingerprints: np.ndarray, start: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """For distinct fingerprints that share a key: the index of the group each belongs to.

    Blocks of at most ``BLOCK`` by ``BLOCK`` are compared at a time, and links are
    merged at once, so memory stays bounded however many links there are.
    """
    turned = _rotated(fingerprints, start)
    parent = np.arange(len(turned))
    for i in range(0, len(turned), BLOCK):
        for j in range(i, len(turned), BLOCK):
            left, right = np.arange(i, min(i + BLOCK, len(turned))), np.arange(j, min(j + BLOCK, len(turned)))
            apart = turned[left][:, None] ^ turned[right][None, :]
            near = np.ones(apart.shape, bool)
            for mask, budget in _budgets(max_bits):
                near &= np.bitwise_count(apart & np.uint64(mask)) <= budget
            a, b = near.nonzero()
            a, b = left[a], right[b]
            while len(a):
                ra, rb = parent[a], parent[b]
                open_ = ra != rb
                a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
                np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
                parent = _roots(parent)
    return parent


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``MAX_BITS`` bits of each other.

    ``fingerprints`` holds distinct values in the column ``fingerprint``.  A bucket
    yields fewer links than it has members, whatever the number of close pairs.
    """
    keyed = fingerprints.select(F.explode(_chain_keys("fingerprint")).alias("key"), "fingerprint")

    def run(batches):
        for keys, values in whole_groups(batches):
            yield from linked(keys, values)

    def linked(keys, values):
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        a, b = [], []
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            group = values[s:e]
            parent = link_bucket(group.view(np.uint64), int(keys[s] >> 32) // 5)
            moved = parent != np.arange(len(group))
            a.append(group[moved])
            b.append(group[parent[moved]])
        if a:
            yield pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b)], names=["a", "b"])

    return (
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint")
    )


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_col).alias("doc_id"), simhash(text_col).alias("fingerprint"), F.xxhash64(text_col).alias("text_hash")),
        "fingerprints",
    )


def _fingerprint_groups(rows: DataFrame) -> DataFrame:
    """Per fingerprint its ``group``, the smallest fingerprint linked to it, and ``component_id``, the group's smallest id."""
    values = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(values.select("fingerprint")))
    grouped = stored(
        values.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first_id"),
        "fingerprint-groups",
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "group_id")
    return values.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), F.coalesce("group_id", "first_id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint``, ``component_id`` and ``text_hash``.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null and wordless texts share fingerprint 0 and are linked like any
    others.  Null ids take part but never name a component unless it has no other id.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    rows = _fingerprints(docs, id_col, text_col)
    return rows.join(_fingerprint_groups(rows), "fingerprint").select(
        F.col("doc_id").alias(id_col), "fingerprint", "component_id", "text_hash"
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group one row stays, that of the smallest id.

    Rows without an id come after all others.  The rest of a group is dropped where it lies.
    """
    docs = in_files(docs)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), simhash(text_col).alias("fingerprint"), *place()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "row").alias("order")
    found = rows.join(_fingerprint_groups(rows), "fingerprint").select("group", "file", "row", order)
    first = found.groupBy("group").agg(F.min("order").alias("first"))
    return docs.where(~listed(found.join(first, "group").where(~F.col("order").eqNullSafe(F.col("first"))), "near-duplicates"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
