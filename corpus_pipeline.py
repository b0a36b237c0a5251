"""From raw documents to token ids, in stages that each read what the one before has written.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cratewise.llm import exact_dedup, mixing, simhash, tokens, toxicity
from cratewise.llm.tables import read, stored


# Documents that travel to a Python worker at a time.  Texts are long, and a worker keeps the memory of its largest batch.
BATCH_ROWS = 1000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop those predicted toxic."""
    _in_small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.train_scorer(docs, read(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    _in_small_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source in proportion to its weight."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the number of tokens."""
    _in_small_batches(spark)
    codec = tokens.load_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    return tokens.tokenize(docs.select("doc_id", "source", "text"), codec).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
