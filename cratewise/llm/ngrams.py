"""Scores of texts by an n-gram language model that is learned from them.

The model is a backoff automaton.  Every n-gram that the training texts hold is a state's arc:
from the state of its context, reading its last word, with the smoothed probability of that word.  A
state without an arc for a word has a failure arc to the state of the next shorter context, which costs
the probability that the context leaves to words never seen after it.  One pass from left
to right carries the state and adds up the logarithms.

No machine could hold the whole model, as its n-grams grow with the corpus.  Documents are dealt into
blocks of bounded size.  Each block sends its distinct n-grams with their counts to the owners
of hash ranges, owners add them up over all blocks and answer in the order in which they were asked, and each
block builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import read, stored

ORDER = 2
ADDED = 0.1  # count added to every word, and to one word that stands for all unknown ones
PRIOR = 100.0  # how many observations the shorter context is worth in a longer one
BLOCK_BYTES = 6 << 20
OWNER_BYTES = 12 << 20  # of text for each owner of a hash range
KEY_BITS = 48  # of an n-gram's hash, beside those that name its owner
START, END = b"\n", b" "  # no word holds these


def _words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, named by its 64-bit hash, occurs in the only column of ``texts``; every text has an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(_words(text.as_py()))
            hashes = np.fromiter(map(_hash, found), np.uint64, len(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(found.values(), pa.int64())], names=["word", "n"])

    parts = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "word bigint, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Grams(NamedTuple):
    """The distinct n-grams of one length in a block, by index."""

    context: np.ndarray  # the n-gram without its last word, an index among the shorter ones
    word: np.ndarray  # its last word, an index among the single words
    shorter: np.ndarray  # the n-gram without its first word, an index among the shorter ones
    hash: np.ndarray
    count: np.ndarray  # in the training texts of this block


def read_block(texts: list, times: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, list[Grams]]:
    """The texts of a block as word indices in a row, where each text begins, and its n-grams up to ``order`` words.

    Index 0 is the start of a text, which is a context only.  ``times`` says how often each
    text counts, 0 for texts that are not learned from.
    """
    index = {START: 0}
    coded = [np.array([0, *(index.setdefault(w, len(index)) for w in _words(t))]) for t in texts]
    tokens = np.concatenate(coded)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    begins = np.cumsum(lengths) - lengths
    times = np.repeat(times, lengths)
    place = np.arange(len(tokens)) - np.repeat(begins, lengths)
    none = np.zeros(len(index), np.int64)
    hashes = np.fromiter(map(_hash, index), np.uint64, len(index))
    levels = [Grams(none, np.arange(len(index)), none, hashes, np.bincount(tokens, times))]
    last = tokens  # at each place, the index of the n-gram that ends there
    for n in range(2, order + 1):
        ends = np.flatnonzero(place >= n - 1)
        pairs = last[ends - 1] << 32 | tokens[ends]
        keys, first, inverse = np.unique(pairs, return_index=True, return_inverse=True)
        context, word = keys >> 32, keys & 0xFFFFFFFF
        mixed = (levels[-1].hash[context] ^ (levels[-1].hash[context] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed + hashes[word]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        levels.append(Grams(context, word, last[ends][first], mixed, np.bincount(inverse, times[ends])))
        last = np.zeros_like(tokens)
        last[ends] = inverse
    return tokens, begins, levels


class Automaton:
    """The states and arcs that the n-grams of one block reach, with their counts in the whole corpus.

    ``total`` is what the counts of all words add up to, including ``ADDED`` for each.
    """

    def __init__(self, levels: list[Grams], total: float):
        # State 0 is the empty context; then follow the n-grams below the highest order.
        sizes = [len(g.word) for g in levels]
        first = np.concatenate(([0], np.cumsum(sizes))) + 1
        self.words = sizes[0]
        self.chance = (levels[0].count + ADDED) / total
        arcs, gains, following, failures, costs = [], [], [], [[0]], [[0.0]]
        chance = self.chance
        for n, grams in enumerate(levels):
            context = np.zeros(sizes[0], np.int64) if n == 0 else grams.context + first[n - 1]
            shorter = np.zeros(sizes[0], np.int64) if n == 0 else grams.shorter + first[n - 1]
            if n:
                prior = PRIOR * chance[grams.shorter]
                chance = (grams.count + prior) / (levels[n - 1].count[grams.context] + PRIOR)
            known = grams.count > 0
            after = shorter
            if n < len(levels) - 1:
                after = np.where(known, np.arange(sizes[n]) + first[n], 0)
                failures.append(shorter)
                costs.append(np.log10(PRIOR / (grams.count + PRIOR)))
            # Every word has an arc from the empty context, known or not.
            kept = known if n else np.ones(sizes[0], bool)
            arcs.append((context * self.words + grams.word)[kept])
            gains.append(np.log10(chance[kept]))
            following.append(after[kept])
        # States are kept as multiples of the number of words, so that adding a word names an arc.
        self.start = self.words if len(levels) > 1 else 0
        self.gains, self.following = np.concatenate(gains).tolist(), (np.concatenate(following) * self.words).tolist()
        self.costs, self.failures = np.concatenate(costs).tolist(), (np.concatenate(failures) * self.words).tolist()
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(len(self.gains))))

    def score(self, text: list[int]) -> float:
        """The log10 probability of a text given as word indices."""
        find, gains, following = self.arcs.get, self.gains, self.following
        total, state = 0.0, self.start
        for word in text:
            arc = find(state + word)
            while arc is None:
                place = state // self.words
                total += self.costs[place]
                state = self.failures[place]
                arc = find(state + word)
            total += gains[arc]
            state = following[arc]
        return total


def _pack(values: np.ndarray, width: int) -> bytes:
    """Whole numbers below ``2**(8 * width)``: first the lowest byte of each, then the next, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(code: bytes, width: int) -> np.ndarray:
    found = np.zeros((len(code) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(code, np.uint8).reshape(width, -1).T
    return found.view("<i8").ravel()


def _by_owner(levels: list[Grams], owner_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a block in the order of their keys: their places, the owners' numbers and first places, and the keys."""
    width = min(64, KEY_BITS + owner_bits)
    keys = np.concatenate([g.hash for g in levels]) >> np.uint64(64 - width)
    order = np.argsort(keys, kind="stable")
    owners, starts = np.unique(keys[order] >> np.uint64(width - owner_bits), return_index=True)
    return order, owners.astype(np.int64), starts, keys[order] & np.uint64((1 << (width - owner_bits)) - 1)


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER
) -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` holds.

    Returns one row per document: its id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in the training texts), ``train_tokens`` (tokens of those texts), ``base_score`` (by single words alone) and ``score``, both as log10 probabilities.

    Null counts as the empty text, which is an end only.  Rows that repeat an id and text
    count as often as they occur.  Without training texts every token is equally unknown.  N-grams are told
    apart by hashes of 48 bits and more within an owner's range, so one in some hundred million counts may be too high.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("string").alias("id"), text.cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    words = stored(word_counts(rows.where("learn").select("text")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + ADDED * (distinct + 1)
    owner_bits = max(3, (size // OWNER_BYTES).bit_length())
    # Rows meet in their block first and are grouped there, so texts travel once.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    rows = rows.repartition("block").groupBy("block", "id", "text", "learn").agg(F.count("*").alias("times"))

    def ask(part: pd.DataFrame) -> pd.DataFrame:
        *_, levels = read_block(part["text"].tolist(), (part["times"] * part["learn"]).to_numpy(), order)
        places, owners, starts, keys = _by_owner(levels, owner_bits)
        counts = np.concatenate([g.count for g in levels])[places]
        return pd.DataFrame({
            "block": part["block"].iloc[0], "owner": owners,
            "keys": [_pack(k, KEY_BITS // 8) for k in np.split(keys, starts[1:])],
            "counts": [_pack(c, 8) for c in np.split(counts, starts[1:])],
        })

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack(k, KEY_BITS // 8) for k in part["keys"]]
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([_unpack(c, 8) for c in part["counts"]]))[inverse]
        ends = np.cumsum([len(k) for k in keys])
        return pd.DataFrame({
            "block": part["block"], "owner": part["owner"], "counts": [_pack(c, 8) for c in np.split(counts, ends[:-1])]})

    def traverse(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens, begins, levels = read_block(part["text"].tolist(), np.zeros(len(part), np.int64), order)
        places, *_ = _by_owner(levels, owner_bits)
        counts = np.empty(len(places))
        counts[places] = np.concatenate([_unpack(c, 8) for c in answers.sort_values("owner")["counts"]])
        levels = [g._replace(count=c) for g, c in zip(levels, np.split(counts, np.cumsum([len(g.word) for g in levels])[:-1]))]
        automaton = Automaton(levels, total)
        single, known = np.log10(automaton.chance), levels[0].count > 0
        single[0] = known[0] = 0  # the start of a text is no token
        ends = np.append(begins[1:], len(tokens))
        return pd.DataFrame({
            "id": part["id"], "n_tokens": ends - begins - 1, "n_known": np.add.reduceat(known[tokens], begins, dtype=np.int64),
            "base_score": np.add.reduceat(single[tokens], begins),
            "score": [automaton.score(tokens[a + 1 : b].tolist()) for a, b in zip(begins, ends)], "times": part["times"],
        })

    asked = rows.groupBy("block").applyInPandas(ask, "block bigint, owner bigint, keys binary, counts binary")
    answers = asked.groupBy("owner").applyInPandas(answer, "block bigint, owner bigint, counts binary")
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        traverse, "id string, n_tokens bigint, n_known bigint, base_score double, score double, times bigint")
    return scored.withColumn("_", F.explode(F.sequence(F.lit(1), "times"))).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scores = score_texts(read(spark, tables_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)
