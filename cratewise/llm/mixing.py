"""Mix sources to target weights, better documents first.

Each source gets a share of all words by its weight, but never more than
``MAX_EPOCHS`` times its own.  It is first taken whole as often as the target allows; the
rest is a weighted sample without replacement: every document draws an
exponential key divided by its quality weight, and documents are taken in the
order of their keys until the rest is spent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratewise.llm.tables import read, stored, word_count

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 42
SLOTS = 1 << 16
BLOCK_BITS = 8  # slots are first summed in blocks of 2**BLOCK_BITS


class MixPlan(NamedTuple):
    """What a mix decides: one row per source, and the documents of each source's last slot."""

    sources: DataFrame
    last_slot: DataFrame


def quality_weight(text: Column) -> Column:
    """A weight from 0.5 to 1 that grows with the share of letters among a text's characters."""
    letters = F.regexp_count(text, F.lit(r"\p{L}")) / F.greatest(F.char_length(text), F.lit(1))
    return F.coalesce(0.5 + 0.5 * letters, F.lit(0.5))


def _key(id_col: Column, weight: Column) -> Column:
    """Exponential key of a document: small keys are taken first.  It depends on the id and seed only."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), id_col), 11) + 0.5) / float(1 << 53)
    return -F.ln(draw) / weight


def _slot(key: Column) -> Column:
    """The place of a key among ``SLOTS`` ranges in the order of keys."""
    return F.least(F.floor((1 - F.exp(-key)) * SLOTS), F.lit(SLOTS - 1)).cast("int")


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Where a share
    exceeds ``max_epochs`` times the source, the excess goes to the others by weight.  In the order of
    limit to weight the sources that reach their limit come first, so one pass of running
    sums finds them.
    """
    whole = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, len(weights)) + 1))
    ranked = ranked.withColumn("most", F.col("source_size") * max_epochs)
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = ranked.withColumn("full", F.col("most") * open_weight <= F.col("weight") * left)
    rest = F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(whole)
    shared = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(whole)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * rest / F.greatest(shared, F.lit(1)))
    return ranked.select("source", "source_size", target.alias("target"))


def keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The columns a mix is planned from: id, source, size in words, key and slot."""
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        _key(F.col(id_col), quality_weight(F.col(text_col))).alias("key"),
    )
    return narrow.withColumn("slot", _slot(F.col("key")))


def _crossing(sums: DataFrame) -> DataFrame:
    """Per source ``of``, the slot in which its running total exceeds ``rest``, and the total before it."""
    in_order = Window.partitionBy("of").orderBy("slot")
    sums = sums.withColumn("so_far", F.col("before") + F.sum("size").over(in_order)).where("so_far > rest")
    return sums.groupBy("of").agg(
        F.min("slot").alias("end_slot"), F.min_by(F.col("so_far") - F.col("size"), "slot").alias("before"),
        F.first("rest").alias("rest"))


def plan_mix(rows: DataFrame) -> MixPlan:
    """Decide how often each document of ``keyed`` rows is taken.

    A source's running total, first over blocks of slots and then over the slots of one block,
    finds the slot in which its sample ends.  Only the
    documents of that slot are put in order, so no source is ever sorted as a whole.
    """
    slots = stored(rows.groupBy("source", "slot").agg(F.sum("size").alias("size")), "slot-sizes")
    targets = source_targets(slots.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(
        targets.withColumn("epochs", epochs.cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source-targets")
    block = F.shiftright("slot", BLOCK_BITS)
    blocks = slots.groupBy("source", block.alias("slot")).agg(F.sum("size").alias("size"))
    limits = targets.select(F.col("source").alias("of"), "rest", F.lit(0).alias("before"))
    last_block = _crossing(blocks.join(limits, F.col("source").eqNullSafe(F.col("of"))))
    ends = _crossing(slots.join(last_block, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("end_slot"))))
    ends = ends.select("of", "end_slot", "before")
    sources = stored(
        targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumn("end_slot", F.coalesce("end_slot", F.lit(SLOTS))), "source-plan")
    ends = sources.select(F.col("source").alias("of"), "end_slot", "before", "rest")
    last = rows.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("end_slot")))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    # The document on the border is taken if more than half of it fits.
    last = last.select("doc_id", (so_far - F.col("size") / 2 <= F.col("rest")).alias("fits"))
    return MixPlan(sources, stored(last.where("fits").select("doc_id").distinct(), "last-slot"))


def with_copies(rows: DataFrame, plan: MixPlan) -> DataFrame:
    """Add a source's figures and ``copies``, how often the mix takes the row, to ``keyed`` rows."""
    sources = plan.sources.withColumnRenamed("source", "of")
    last = plan.last_slot.select(F.col("doc_id").alias("last_id"))
    found = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).join(
        last, (F.col("doc_id") == F.col("last_id")) & (F.col("slot") == F.col("end_slot")), "left")
    taken = (F.col("slot") < F.col("end_slot")) | F.col("last_id").isNotNull()
    return found.withColumn("copies", F.col("epochs") + taken.cast("int")).drop("of", "last_id")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Null texts have size 0, documents without a source form a source of their own, and reruns over
    the same rows agree.  Rows that repeat an id are drawn alike.
    """
    rows = stored(keyed(docs, id_col, text_col, source_col), "mix-keys")
    found = with_copies(rows, plan_mix(rows))
    return found.select(
        F.col("doc_id").alias(id_col), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as the mix takes it, with its columns."""
    rows = stored(keyed(docs, id_col, text_col, source_col), "mix-keys")
    whole = docs.select(F.struct(*docs.columns).alias("doc")).select(
        "doc", F.col("doc")[id_col].alias("doc_id"), F.col("doc")[source_col].alias("source"),
        _slot(_key(F.col("doc")[id_col], quality_weight(F.col("doc")[text_col]))).alias("slot"))
    found = with_copies(whole, plan_mix(rows)).where("copies > 0")
    return found.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and with how many words each document enters the mix."""
    return mix_sources(read(spark, tables_dir, "documents"))
