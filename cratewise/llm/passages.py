"""Passages that repeat across documents, found by MinHash bands of paragraphs and followed over edits.

Line breaks say little about where a copied passage begins, so short paragraphs are cut by
content: one of ``PARAGRAPH_WORDS`` words starts at the smallest hash in every run of
``SPACING_WORDS`` word positions.  Two texts that agree in ``SPACING_WORDS + PARAGRAPH_WORDS - 1``
words in a row therefore share a paragraph wherever the words stand.

1. Each paragraph gets a MinHash signature of its shingles, cut into bands.  Only paragraphs that share
   a band with one of another document are looked at further.
2. Around those, similar passages are aligned by the words they have in common: shorter steps of
   ``RUN_SPACING_WORDS`` cut runs of ``RUN_WORDS`` words, and all places of one run belong together.  Scattered
   edits that leave a passage of 51 words or more a Jaccard similarity of 0.8 always leave 25 equal words in a row, and
   with them both a shared band and a shared run.
3. The first place of a run is kept.  At every other place the repeated text is followed in both directions, word by
   word and over edits, as long as the whole passage keeps that similarity to the kept one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratewise.llm.tables import read, stored, whole_groups

PARAGRAPH_WORDS = 13
SPACING_WORDS = 13
RUN_WORDS = 20
RUN_SPACING_WORDS = 6
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.95
ROWS = 2
REACH_WORDS = 48  # how far a passage is followed beyond its runs
EDIT_WORDS = 8  # the longest edit that a passage is followed over

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def tune_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """The fewest bands of ``rows`` values that join pairs of a given similarity with a given chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z in lower case."""
    codes = np.frombuffer(text, np.uint8)
    blank = np.concatenate(([True], _BLANK[codes], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = _LOWER[codes[~blank[1:-1]]].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(_mixed(letters + (offset >> 6).astype(np.uint64)) * _POWERS[offset & 63], np.cumsum(lengths) - lengths)
    return _mixed(sums)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        total = _mixed(total + words[i : i + len(total)])
    return total


def content_starts(words: np.ndarray, length: int, spacing: int) -> np.ndarray:
    """Word positions, chosen by content, at which the pieces of ``length`` words of a text start.

    There is one in every run of ``spacing`` positions; a text of fewer than ``length`` words has none.  Within a
    run of one phrase said again and again only the first place counts.
    """
    grams = shingle_hashes(words, 3)[: len(words) - length + 1].copy() if len(words) >= length else words[:0]
    if not len(grams):
        return np.zeros(0, np.int64)
    again = np.zeros(len(grams), bool)
    for back in range(1, 5):
        again[back:] |= grams[back:] == grams[:-back]
    grams[again] = np.iinfo(np.uint64).max
    runs = np.lib.stride_tricks.sliding_window_view(grams, min(spacing, len(grams)))
    found = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return found[~again[found]]


def paragraph_shingles(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of all shingles of each paragraph, one column per paragraph."""
    return shingle_hashes(words, SHINGLE_WORDS)[np.arange(PARAGRAPH_WORDS - SHINGLE_WORDS + 1)[:, None] + starts]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of each column of shingles, cut into bands: one row of keys per band.

    A value of the signature is the smallest of the shingles under a hash function of its own, so two paragraphs agree in it
    with a chance equal to their Jaccard similarity.  ``ROWS`` values make a band.
    """
    bands = tune_bands()
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], shingles.shape[1], axis=1)
    for i, seed in enumerate(_mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64))):
        keys[i // ROWS] = _mixed(keys[i // ROWS] + _mixed(shingles ^ seed).min(axis=0))
    return keys


def run_contents(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the words of each run of ``RUN_WORDS`` words."""
    parts = shingle_hashes(words, SHINGLE_WORDS)[starts[:, None] + np.arange(0, RUN_WORDS, SHINGLE_WORDS)]
    return shingle_hashes(parts.T, parts.shape[1])[0]


_PLACES = "key bigint, doc_id bigint, start int, last_id bigint, twins array<struct<doc_id: bigint, start: int>>"


def _places(ids: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row ``(key, doc_id, start, last_id, twins)`` for each key among the places of one batch of documents.

    Only the first place of a key has its own columns.  The others are in ``twins`` and the largest id is in ``last_id``; that
    keeps a passage found in a large share of all documents from flooding the task that gets its key.
    """
    order = np.lexsort((starts, ids, keys))
    ids, starts, keys = ids[order], starts[order].astype(np.int32), keys[order].view(np.int64)
    new = np.concatenate(([True], np.diff(keys) != 0))
    firsts = np.append(np.flatnonzero(new), len(order))
    offsets = (firsts - np.arange(len(firsts))).astype(np.int32)
    twins = pa.StructArray.from_arrays(
        [pa.array(ids[~new]), pa.array(starts[~new])], fields=[pa.field("doc_id", pa.int64()), pa.field("start", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[new]), pa.array(ids[new]), pa.array(starts[new]), pa.array(ids[firsts[1:] - 1]),
         pa.ListArray.from_arrays(pa.array(offsets), twins)],
        names=["key", "doc_id", "start", "last_id", "twins"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs that share a MinHash band with one of another document: ``doc_id`` and the list of their ``starts``."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                ids, starts, shingles = [], [], []
                for doc_id, text in zip(*(c[i : i + 1024] for c in batch.columns)):
                    words = word_hashes(text.as_py())
                    found = content_starts(words, PARAGRAPH_WORDS, SPACING_WORDS)
                    if len(found):
                        ids.append(np.full(len(found), doc_id.as_py()))
                        starts.append(found)
                        shingles.append(paragraph_shingles(words, found))
                if ids:
                    keys = band_keys(np.concatenate(shingles, axis=1))
                    yield _places(np.tile(np.concatenate(ids), len(keys)), np.tile(np.concatenate(starts), len(keys)), keys.ravel())

    # Most keys have one place only, and a null takes less room in their rows than an empty list.
    twins = F.when(F.size("twins") > 0, F.col("twins")).alias("twins")
    banded = _texts(docs).mapInArrow(run, _PLACES).select("key", "doc_id", "start", twins)
    same = Window.partitionBy("key")
    last_id = F.coalesce(F.element_at("twins", -1)["doc_id"], "doc_id")
    shared = banded.select("*", F.min("doc_id").over(same).alias("low"), F.max(last_id).over(same).alias("high")).where("low < high")
    places = F.concat(F.array(F.struct("doc_id", "start")), F.coalesce("twins", F.array()))
    return shared.select(F.inline(places)).groupBy("doc_id").agg(F.collect_set("start").alias("starts"))  # of one document


def candidate_runs(docs: DataFrame) -> DataFrame:
    """The runs of ``RUN_WORDS`` words that overlap a paragraph similar to one elsewhere, as rows of ``_places``."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                ids, starts, contents = [], [], []
                for doc_id, text, near in zip(*(c[i : i + 2048] for c in batch.columns)):
                    words = word_hashes(text.as_py())
                    found = content_starts(words, RUN_WORDS, RUN_SPACING_WORDS)
                    near = np.sort(near.values.to_numpy())
                    found = found[np.searchsorted(near, found + RUN_WORDS) > np.searchsorted(near, found - PARAGRAPH_WORDS, "right")]
                    if len(found):
                        ids.append(np.full(len(found), doc_id.as_py()))
                        starts.append(found)
                        contents.append(run_contents(words, found))
                if ids:
                    yield _places(np.concatenate(ids), np.concatenate(starts), np.concatenate(contents))

    near = stored(similar_paragraphs(docs), "similar-paragraphs")
    return _texts(docs).join(near, "doc_id").select("doc_id", "text", "starts").mapInArrow(run, _PLACES)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words equal to those of a kept place: ``doc_id``, ``start``, ``end``, ``kept_id``, ``kept_start``, ``kept_end``.

    They are sought around the paragraphs that share a MinHash band.  The kept place of a run is the first one in the
    order of ids.  Runs that touch or overlap and have their kept places at the same distance form one.
    """
    same = Window.partitionBy("key")
    places = F.concat(F.array(F.struct("doc_id", "start")), "twins")
    found = candidate_runs(docs).select(
        places.alias("places"), F.min(F.struct("doc_id", "start")).over(same).alias("kept"), F.max("last_id").over(same).alias("last_id"))
    found = found.where("last_id > kept.doc_id").select(F.inline("places"), "kept").where("doc_id <> kept.doc_id or start <> kept.start")
    found = found.select("doc_id", "start", F.col("kept.doc_id").alias("kept_id"), (F.col("kept.start") - F.col("start")).alias("shift"))
    order = Window.partitionBy("doc_id", "kept_id", "shift").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(order) + RUN_WORDS, F.lit(True))
    runs = found.withColumn("run", F.sum(apart.cast("int")).over(order)).groupBy("doc_id", "kept_id", "shift", "run").agg(
        F.min("start").alias("start"), (F.max("start") + RUN_WORDS).alias("end"))
    return runs.select("doc_id", "start", "end", "kept_id", (F.col("start") + F.col("shift")).alias("kept_start"), (F.col("end") + F.col("shift")).alias("kept_end"))


def _surroundings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The words before and after each run and its kept place: ``(doc_id, start, end, around)``.

    ``around`` holds ``REACH_WORDS`` 32-bit hashes going back from the start, then as many going on from the end.
    """
    wanted = runs.select("doc_id", "start", "end").union(runs.select("kept_id", "kept_start", "kept_end")).distinct()
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("places"))  # of one document
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("around", pa.binary())])

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text, places in zip(*(c[i : i + 256].to_pylist() for c in batch.columns)):
                    words = word_hashes(text).astype(np.uint32) | np.uint32(1)
                    edge = np.zeros(REACH_WORDS, np.uint32)  # no word
                    words = np.concatenate((edge, words, edge))
                    for place in places:
                        start, end = place["start"], place["end"]
                        if end + 2 * REACH_WORDS <= len(words):
                            around = words[start : start + REACH_WORDS][::-1], words[end + REACH_WORDS : end + 2 * REACH_WORDS]
                            rows.append({"doc_id": doc_id, "start": start, "end": end, "around": np.concatenate(around).tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    return texts.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(run, "doc_id bigint, start int, end int, around binary")


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per row, how many words agree before the first that differs."""
    width = min(a.shape[1], b.shape[1])
    differ = np.ones((len(a), width + 1), bool)
    differ[:, :width] = (a[:, :width] != b[:, :width]) | (a[:, :width] == 0)
    return differ.argmax(axis=1)


def _onward(words: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each row without its first ``by`` words."""
    at = by[:, None] + np.arange(words.shape[1])
    return np.where(at < words.shape[1], np.take_along_axis(words, np.minimum(at, words.shape[1] - 1), axis=1), 0)


def extend(length: np.ndarray, here: list[np.ndarray], kept: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """How many words each equal run of ``length`` words goes on, before and after, here and at the kept place.

    ``here`` and ``kept`` hold the words going away from the run on either side.  An edit is passed when at least
    a shingle of equal words follows and the whole passage keeps a Jaccard similarity of ``SIMILARITY``.
    """
    here, kept, edge = list(here), list(kept), SHINGLE_WORDS - 1
    more, kept_more = [], []
    for side in range(2):
        equal = _equal_words(here[side], kept[side])
        here[side], kept[side] = _onward(here[side], equal), _onward(kept[side], equal)
        more.append(equal)
        kept_more.append(equal.copy())
    common = length + more[0] + more[1] - edge
    skips = [(i, j) for i in range(EDIT_WORDS + 1) for j in range(EDIT_WORDS + 1) if 0 < i + j and abs(i - j) <= 3]
    for side in (0, 1) * 2:
        best, i_best, j_best = (np.zeros(len(length), np.int64) for _ in range(3))
        for i, j in skips:
            equal = _equal_words(here[side][:, i:], kept[side][:, j:])
            better = (equal > edge) & (equal - i - j > best - i_best - j_best)
            best[better], i_best[better], j_best[better] = equal[better], i, j
        shared = common + best - edge
        size = length + more[0] + more[1] + i_best + best - edge
        kept_size = length + kept_more[0] + kept_more[1] + j_best + best - edge
        passed = (best > edge) & (shared >= SIMILARITY * (size + kept_size - shared))
        i_step, j_step = np.where(passed, i_best + best, 0), np.where(passed, j_best + best, 0)
        common = np.where(passed, shared, common)
        more[side], kept_more[side] = more[side] + i_step, kept_more[side] + j_step
        here[side], kept[side] = _onward(here[side], i_step), _onward(kept[side], j_step)
    return more, kept_more


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Extended runs and their kept places: ``doc_id``, ``start``, ``end``, ``removed`` (1 or 0) and ``kept_id``."""
    runs = stored(repeated_runs(docs), "repeated-runs")
    around = stored(_surroundings(docs, runs), "surroundings")
    both = runs.join(around.withColumnRenamed("around", "here"), ["doc_id", "start", "end"]).join(
        around.toDF("kept_id", "kept_start", "kept_end", "there"), ["kept_id", "kept_start", "kept_end"])

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                doc_id, start, end, kept_id, kept_start, kept_end = (c.to_numpy().astype(np.int64) for c in part.columns[:6])
                here, there = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, 2, REACH_WORDS) for c in part.columns[6:])
                more, kept_more = extend(end - start, [here[:, 0], here[:, 1]], [there[:, 0], there[:, 1]])
                for side in range(2):  # within one document a copy must not grow over the place that is kept
                    more[side][doc_id == kept_id] = kept_more[side][doc_id == kept_id] = 0
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate((doc_id, kept_id)), np.concatenate((start - more[0], kept_start - kept_more[0])),
                     np.concatenate((end + more[1], kept_end + kept_more[1])), np.repeat([1, 0], len(doc_id)), np.tile(kept_id, 2)],
                    names=["doc_id", "start", "end", "removed", "kept_id"])

    both = both.select("doc_id", "start", "end", "kept_id", "kept_start", "kept_end", "here", "there")
    return both.mapInArrow(run, "doc_id bigint, start bigint, end bigint, removed bigint, kept_id bigint").distinct()


def _merged(doc_id, start, end, removed, kept_id) -> pa.RecordBatch:
    """Passages of whole documents, whose rows lie together, from overlapping spans; what is removed is not kept."""
    ids = doc_id[np.concatenate(([True], np.diff(doc_id) != 0))]
    base = np.searchsorted(ids, doc_id) << 32
    start, end, removed = base + start, base + end, removed == 1
    points = np.unique(np.concatenate((start, end)))

    def covered(which):
        opened, closed = (np.bincount(np.searchsorted(points, x[which]), minlength=len(points)) for x in (start, end))
        return np.cumsum(opened - closed) > 0

    gone = covered(removed)
    state = np.where(gone, 2, covered(~removed))
    turns = np.flatnonzero(np.diff(state, prepend=0))
    firsts = turns[state[turns] > 0]
    lasts = turns[np.searchsorted(turns, firsts) + 1]
    passage = np.searchsorted(points[firsts], start[removed], "right") - 1
    own = np.flatnonzero(state[firsts] == 1)
    keepers = np.unique(np.stack((np.concatenate((passage, own)), np.concatenate((kept_id[removed], ids[points[firsts[own]] >> 32])))), axis=1)
    offsets = np.searchsorted(keepers[0], np.arange(len(firsts) + 1)).astype(np.int32)
    low = (1 << 32) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[points[firsts] >> 32]), pa.array((points[firsts] & low).astype(np.int32)), pa.array((points[lasts] & low).astype(np.int32)),
         pa.array(state[firsts] == 2), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keepers[1]))],
        names=["doc_id", "start_word", "end_word", "removed", "kept_ids"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated passages, one row each: id, ``start_word``, ``end_word``, ``removed`` and ``kept_ids``.

    Passages that touch or overlap in a document are merged.  ``removed`` is false where this document keeps the
    passage, else ``kept_ids`` lists the documents with the first places of its parts; of an edited passage, such a
    document may hold a variant that is itself removed for an earlier one.  Documents without a repeated
    passage have no row, nor have those with a null id or text.  Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        for columns in whole_groups(batches):
            yield _merged(*columns)

    spans = repeated_spans(docs).repartition("doc_id").sortWithinPartitions("doc_id")
    found = spans.mapInArrow(run, "doc_id bigint, start_word int, end_word int, removed boolean, kept_ids array<bigint>")
    return found.withColumnRenamed("doc_id", id_col)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(read(spark, tables_dir, "documents"))
