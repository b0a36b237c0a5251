"""Language of a text by the nearest of several centroids for each language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length 1.
Each language is described by a few centroids, since its texts may form several groups.  A text
gets the language of the centroid with the largest cosine; if that is further away than nearly
all texts the centroid was made from, the answer is marked as rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import held_out, read, stored

DIMENSIONS_LOG2 = 13
TEXTS_PER_LANGUAGE = 800  # about this many are drawn to learn a language
CENTROIDS = 4
REJECTED_SHARE = 0.01  # of a centroid's own texts
PART_BYTES = 1 << 20
UNKNOWN = "und"

# ASCII letters in lower case, bytes of other characters as they are, all else blank.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)


class Languages(NamedTuple):
    """One row of ``centroids`` and one ``farthest`` accepted cosine for each entry of ``names``."""

    names: list[str]
    centroids: np.ndarray
    farthest: np.ndarray
    idf: np.ndarray


def trigram_counts(text: bytes | None) -> np.ndarray:
    """Counts of a text's letter trigrams by hash; runs of other characters count as one blank."""
    counts = np.zeros(1 << DIMENSIONS_LOG2, np.int64)
    text = text or b""
    for i in range(0, len(text), PART_BYTES):
        codes = _LETTERS[np.frombuffer(text[i : i + PART_BYTES + 2], np.uint8)]
        codes = codes[np.insert((codes[1:] != 32) | (codes[:-1] != 32), 0, True)]
        grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS_LOG2), minlength=len(counts))
    return counts


def text_vector(text: bytes | None, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of a text, of length 1, or 0 for a text without trigrams."""
    vector = np.sqrt(trigram_counts(text)) * idf
    return (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of unit vectors and, for each, the cosine that nearly all its members reach."""
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(1, min(k, len(vectors))):  # next comes the vector farthest from all so far
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = np.stack([vectors[nearest == c].mean(axis=0) for c in used])
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    reach = [np.quantile(cosines[nearest == c, c], REJECTED_SHARE) if (nearest == c).any() else 1.0 for c in range(len(centroids))]
    return centroids, np.array(reach)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Learn every language named in ``docs`` from a sample of its texts that aren't held out.

    A language with few texts is learned from all of them.  Texts without a letter are left out.
    """
    usable = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.regexp_like(text_col, F.lit(r"\p{L}")))
    usable = usable.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    sample = stored(usable.join(stored(sizes, "language-sizes"), "lang").where(draw * F.col("n") < TEXTS_PER_LANGUAGE), "language-sample")

    def occurrences(batches):
        for batch in batches:
            seen = sum(((trigram_counts(t.as_py()) > 0).astype(np.int64) for t in batch.column(0)), np.zeros(1 << DIMENSIONS_LOG2, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([seen.tobytes()])], names=["n", "seen"])

    parts = sample.select("text").mapInArrow(occurrences, "n bigint, seen binary").collect()
    total = sum(p.n for p in parts)
    seen = sum((np.frombuffer(p.seen, np.int64) for p in parts), np.zeros(1 << DIMENSIONS_LOG2))
    idf = np.log((1 + total) / (1 + seen)) + 0.1

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([text_vector(t, idf) for t in part.sort_values("doc_id")["text"]])
        centroids, reach = cluster(vectors)
        return pd.DataFrame({"lang": part["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids], "reach": reach})

    rows = sample.groupBy("lang").applyInPandas(learn, "lang string, centroid binary, reach double").orderBy("lang", "centroid").collect()
    centroids = np.array([np.frombuffer(r.centroid, np.float32) for r in rows]).reshape(len(rows), len(idf))
    return Languages([r.lang for r in rows], centroids, np.array([r.reach for r in rows]), idf)


def identify(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``lang_pred``, ``score`` (the cosine) and ``rejected``.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if no language
    was learned.  A rejected text keeps its nearest language, so that the caller may choose.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for text in texts:
            cosines = languages.centroids @ text_vector(text.as_py(), languages.idf)
            best = int(cosines.argmax()) if len(cosines) else -1
            names.append(languages.names[best] if best >= 0 else UNKNOWN)
            scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            rejected.append(best < 0 or bool(cosines[best] < languages.farthest[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    found = docs.select(
        F.col(id_col), held_out(id_col).alias("held_out"), nearest(F.col(text_col).cast("binary")).alias("found"),
        F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False)).alias("has_letter"))
    return found.select(
        id_col, "held_out", F.when(F.col("has_letter"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("found.score")).otherwise(0.0).alias("score"),
        (~F.col("has_letter") | F.col("found.rejected")).alias("rejected"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from those that name one."""
    docs = read(spark, tables_dir, "documents")
    return identify(docs, learn_languages(docs))
