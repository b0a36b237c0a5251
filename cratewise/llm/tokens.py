"""Byte-level BPE: texts to token ids and back, with a public rank file.

The rank file is read once through Spark and shipped to the workers, so it may lie
on any file system Spark can read.  A long text is cut where a blank or line end follows a
character that is none: no match of the split pattern spans such a place, so the parts
give the same ids as the whole.  Very long runs of white space are encoded on their own, as the
split pattern would overflow the stack on them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
LONG_BLANK = 10_000
# White space as the split pattern sees it, which leaves out the separators \x1c to \x1f.
_LONG_BLANKS = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_BLANK},}}")


def parts_of(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of ``size`` characters or a little more, at safe places only."""
    start, gap = 0, re.compile(r"\S(?=[ \n])")
    while len(text) - start > size:
        found = gap.search(text, start + size - 1)
        if not found:
            break
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def without_long_blanks(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text into ``(part, is_blank)``, where blank parts are very long matches of white space.

    The split pattern leaves the last blank before a word to that word.
    """
    start = 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield text[start : run.start()], False
        yield text[run.start() : end], True
        start = end
    yield text[start:], False


class Codec:
    """A tokenizer that builds itself from its rank lines in each worker that uses it."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern}

    def _build(self, pattern: str) -> tiktoken.Encoding:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return self._build(self.pattern)

    @cached_property
    def blank_encoding(self) -> tiktoken.Encoding:
        """Encodes any run of white space as one piece."""
        return self._build(r"\s+")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; null is empty."""
        ids = []
        for part, is_blank in without_long_blanks(text or ""):
            if is_blank:
                ids.append(self.blank_encoding.encode_ordinary(part))
            else:
                ids.extend(map(self.encoding.encode_ordinary, parts_of(part)))
        return b"".join(np.array(i, "<u4").tobytes() for i in ids)

    def decode(self, ids: bytes | None) -> bytes:
        """The raw bytes that the ids stand for, whether or not they are valid UTF-8."""
        return self.encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def load_codec(spark: SparkSession, path: str) -> Codec:
    """Read a rank file; a path without a scheme is a file on this machine."""
    if "://" not in path and not path.startswith("file:"):
        with open(path, "rb") as lines:
            return Codec(lines.read())
    return Codec(bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))


def encode_text(codec: Codec, text: str | Column) -> Column:
    """Token ids of a text column as binary, four little-endian bytes for each id."""
    run = F.arrow_udf(lambda a: pa.array([codec.encode(t.as_py()) for t in a], pa.binary()), "binary")
    return run(text)


def decode_ids(codec: Codec, ids: str | Column) -> Column:
    """Raw bytes of a column of token ids as ``encode_text`` writes them."""
    run = F.arrow_udf(lambda a: pa.array([codec.decode(t.as_py()) for t in a], pa.binary()), "binary")
    return run(ids)


def tokenize(docs: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``token_ids`` (binary) and ``n_tokens`` added or replaced.

    Special tokens are never produced: their names in a text are ordinary text.  Null
    and empty texts have no tokens.
    """
    coded = docs.withColumn("token_ids", encode_text(codec, text_col))
    return coded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4).cast("bigint"))


def token_digests(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of their decoding."""
    coded = tokenize(docs.select(id_col, text_col), codec, text_col)
    return coded.select(
        id_col, "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(codec, "token_ids"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; ``rank_file`` defaults to the one in ``TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(read(spark, tables_dir, "documents"), load_codec(spark, path))
