"""Exact duplicate documents, found by exchanging compressed fingerprints.

Texts stay where they are while fingerprints travel.  Every sender (a
slice of an input partition) sorts the fingerprints of its rows and sends each
owner of a hash range one Golomb-coded list.  Owners answer with a bitmap that
marks the fingerprints sent by more than one sender.  Only the texts of those
suspects are then grouped and compared byte for byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.places import in_files, listed, place
from cratewise.llm.tables import read, stored

SENDER_ROWS_LOG2 = 17  # a sender holds at most this many rows
OWNER_VALUES_LOG2 = 18  # an owner receives about this many values from all senders
SPARE_BITS = 10  # one text in 2**10 becomes a suspect by chance


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct values below ``2**width`` as Golomb-Rice coded differences.

    Four bytes hold the number of values and one the number of remainder bits; then all
    quotients follow in unary and all remainders in binary.
    """
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.int64(0))
    k = max(0, width - max(1, math.ceil(math.log2(len(values) + 1))))
    ends = np.cumsum((gaps >> k) + 1)
    bits = np.zeros(ends[-1] + len(gaps) * k, np.uint8)
    bits[ends - 1] = 1
    if k:
        bits[ends[-1] :] = ((gaps[:, None] >> np.arange(k)) & 1).ravel()
    return len(values).to_bytes(4, "little") + bytes([k]) + np.packbits(bits).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    if not code:
        return np.zeros(0, np.int64)
    n, k = int.from_bytes(code[:4], "little"), code[4]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=5))
    ends = np.flatnonzero(bits)[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    low = bits[ends[-1] + 1 : ends[-1] + 1 + n * k].reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + (low << np.arange(k)).sum(axis=1))


def _suspects(rows: DataFrame) -> DataFrame:
    """Hashes of ``rows (sender, hash)`` that another row may share, as column ``hash``."""
    total = max(2, rows.count())
    width = min(62, math.ceil(math.log2(total)) + SPARE_BITS)
    owner_bits = max(6, math.ceil(math.log2(total)) - OWNER_VALUES_LOG2)
    rest = width - owner_bits
    rows = rows.select("sender", "hash", F.shiftrightunsigned("hash", 64 - width).alias("short"))

    def by_owner(short: np.ndarray):
        """The sorted distinct fingerprints of a sender, cut by owner."""
        values = np.unique(short)
        owners, starts = np.unique(values >> rest, return_index=True)
        return values, list(zip(owners.tolist(), np.split(values & ((1 << rest) - 1), starts[1:])))

    def send(part: pd.DataFrame) -> pd.DataFrame:
        _, lists = by_owner(part["short"].to_numpy())
        return pd.DataFrame({
            "owner": [o for o, _ in lists], "sender": part["sender"].iloc[0],
            "code": [golomb_encode(v, rest) for _, v in lists],
        })

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(code) for code in part["code"]]
        values, times = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[times > 1]
        return pd.DataFrame({
            "sender": part["sender"], "owner": part["owner"],
            "bitmap": [np.packbits(np.isin(v, shared)).tobytes() for v in lists],
        })

    def mark(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        short = part["short"].to_numpy()
        values, lists = by_owner(short)
        bitmaps = dict(zip(answers["owner"], answers["bitmap"]))
        shared = np.concatenate([
            np.unpackbits(np.frombuffer(bitmaps[o], np.uint8))[: len(v)] for o, v in lists
        ]).astype(bool)
        place, times = np.searchsorted(values, short), np.bincount(np.searchsorted(values, short))
        return pd.DataFrame({"hash": part["hash"][shared[place] | (times[place] > 1)].unique()})

    codes = rows.groupBy("sender").applyInPandas(send, "owner bigint, sender bigint, code binary")
    answers = codes.groupBy("owner").applyInPandas(answer, "sender bigint, owner bigint, bitmap binary")
    marked = rows.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(mark, "hash bigint")
    return marked.distinct()


def _equal_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The documents as narrow rows with their places, and the texts that occur more than once by ``digest``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest"),
            F.shiftright(F.monotonically_increasing_id(), SENDER_ROWS_LOG2).alias("sender"), *place(),
        ),
        "text-hashes",
    )
    suspects = _suspects(rows.select("sender", "hash"))
    suspected = listed(rows.join(suspects, "hash", "left_semi"), "suspects")
    texts = docs.where(suspected).select(F.col(id_col).alias("doc_id"), text.alias("text"))
    groups = stored(
        texts.groupBy(F.xxhash64("text"), "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size", F.lit(True).alias("copied")),
        "equal-texts",
    )
    return rows, groups


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.  Of
    equal texts the document with the largest id is kept.  Rows that repeat an id
    together with its text are one document: they count in ``group_size`` and
    are kept or dropped together.  A null id is below all others.
    """
    rows, groups = _equal_texts(in_files(docs), id_col, text_col)
    found = rows.select("doc_id", "digest").join(groups, "digest", "left")
    keep = F.when(F.col("copied"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return found.select(
        F.col("doc_id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each different text, with all its columns: that of the largest id.

    Of rows that repeat both id and text, any one stays.  The others are dropped where they lie.
    """
    docs = in_files(docs)
    rows, groups = _equal_texts(docs, id_col, text_col)
    copies = rows.join(groups.select("digest"), "digest").select("digest", "file", "row", F.struct("doc_id", "file", "row").alias("order"))
    first = copies.groupBy("digest").agg(F.max("order").alias("first"))
    return docs.where(~listed(copies.join(first, "digest").where(~F.col("order").eqNullSafe(F.col("first"))), "exact-duplicates"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
