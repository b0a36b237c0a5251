"""Partition-stream helpers used where a relational operator cannot express the work.

``grouped_scan`` hash-partitions rows by a group key, sorts each partition by
(key, order) and hands every complete group, in order, to a Python function.
It is what ``groupBy().applyInPandas`` does, but groups are cut from Arrow
batches so that many small groups cost one conversion per batch instead of
one per group.

``positions_within`` numbers rows 0, 1, 2, ... within a key in a total order
without putting a key in one task: rows are range-partitioned on
(key, order) - Spark samples the bounds, so a key holding a third of the data
is split over many tasks - each task numbers its rows locally, the numbered
rows are checkpointed to the shared checkpoint folder, and a carry of at most
one row per partition (the count of its first key in earlier partitions) is
broadcast back.  The broadcast side is bounded by the number of
partitions, not by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.session import ensure_checkpoint_dir


def _same_as_previous(kdf: pd.DataFrame) -> np.ndarray:
    """Row-wise: do all key columns equal those of the previous row (nulls equal)?"""
    if kdf.shape[1] == 0:
        out = np.ones(len(kdf), dtype=bool)
        return out
    sh = kdf.shift(1)
    eq = (kdf == sh) | (kdf.isna() & sh.isna())
    return eq.all(axis=1).to_numpy()


def _key_equal(a, b) -> bool:
    if a is None or b is None:
        return False
    for x, y in zip(a, b):
        xna = x is None or (isinstance(x, float) and x != x) or x is pd.NA or x is pd.NaT
        yna = y is None or (isinstance(y, float) and y != y) or y is pd.NA or y is pd.NaT
        if xna or yna:
            if not (xna and yna):
                return False
        elif x != y:
            return False
    return True


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def grouped_scan(
    df: DataFrame,
    keys,
    order,
    func,
    schema: T.StructType,
    num_partitions: int | None = None,
    batched: bool = False,
) -> DataFrame:
    """Apply a Python function to every group of ``keys``, rows sorted by ``order``.

    ``order`` holds column names or sort columns such as ``F.col("w").desc()``.
    By default ``func(group_pdf)`` receives one group as a pandas DataFrame and
    returns a pandas DataFrame with the columns of ``schema`` (or None).  With
    ``batched=True`` it receives ``(pdf, bounds)`` - many complete groups and
    the list of their ``(start, end)`` row ranges - and returns one DataFrame
    for all of them, which keeps the per-group cost of tiny groups low.
    With no keys all rows form one group in one task; callers use that only
    for inputs whose size they have bounded.
    """
    keys = list(keys)
    if keys:
        # Without a fixed count, adaptive execution may merge small partitions;
        # it never splits one, so every group stays in one task.
        parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
        staged = parted.sortWithinPartitions(*keys, *order)
    else:
        staged = df.repartition(1).sortWithinPartitions(*order)
    arrow_schema = _arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches):
        import pyarrow as pa

        pending = None

        def convert(out):
            if out is None or len(out) == 0:
                return None
            return pa.RecordBatch.from_pandas(out[names], schema=arrow_schema, preserve_index=False)

        def emit(pdf, bounds):
            if not bounds:
                return None
            if batched:
                return convert(func(pdf, bounds))
            outs = [func(pdf.iloc[lo:hi].reset_index(drop=True)) for lo, hi in bounds]
            outs = [o for o in outs if o is not None and len(o)]
            if not outs:
                return None
            return convert(outs[0] if len(outs) == 1 else pd.concat(outs, ignore_index=True))

        for batch in batches:
            if batch.num_rows == 0:
                continue
            # Integers beside nulls stay Python integers; as floats, ids above 2**53 would change.
            pdf = batch.to_pandas(integer_object_nulls=True)
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
                pending = None
            if keys:
                same = _same_as_previous(pdf[keys])
                same[0] = True
                starts = np.flatnonzero(~same).tolist()
            else:
                starts = []
            cuts = [0, *starts]
            # The last group may continue in the next batch; keep it pending.
            bounds = list(zip(cuts[:-1], cuts[1:]))
            rb = emit(pdf.iloc[: cuts[-1]].reset_index(drop=True) if batched else pdf, bounds)
            if rb is not None:
                yield rb
            pending = pdf.iloc[cuts[-1]:].reset_index(drop=True)
        if pending is not None and len(pending):
            rb = emit(pending, [(0, len(pending))])
            if rb is not None:
                yield rb

    return staged.mapInArrow(run, schema)


def _in_blocks(df: DataFrame, keys, order, only_order=()) -> DataFrame:
    """Rows of ``df`` sorted by many tasks and packed, up to an Arrow batch of them into each row of the result.

    Only the first and last group of a batch can go on in other batches.  They have blocks of their own, and complete
    groups between them share one, named by its first group.
    """
    sort = [*keys, *order]
    schema = T.StructType([df.schema[k] for k in keys])
    schema.add("_part", T.IntegerType()).add("_block", T.IntegerType()).add("_rows", T.BinaryType())

    def packed(rows):
        import pyarrow as pa

        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
            writer.write_batch(rows)
        return sink.getvalue().to_pybytes()

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            starts = np.flatnonzero(~_same_as_previous(batch.select(keys).to_pandas(integer_object_nulls=True)))
            cuts = np.unique([0, *starts[starts > 0][[0, -1] if (starts > 0).any() else []], batch.num_rows])
            blocks = [packed(batch.slice(lo, hi - lo)) for lo, hi in zip(cuts, cuts[1:])]
            numbers = np.arange(written, written + len(blocks), dtype=np.int32)
            written += len(blocks)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(cuts[:-1])) for k in keys),
                 pa.array(np.full(len(blocks), part, np.int32)), pa.array(numbers), pa.array(blocks, pa.binary())],
                names=schema.names)

    return df.repartitionByRange(*sort).sortWithinPartitions(*sort).drop(*only_order).mapInArrow(run, schema)


def grouped_stream(df: DataFrame, keys, order, start_group, schema: T.StructType, only_order=()) -> DataFrame:
    """Feed every group of ``keys``, in ``order``, to a stateful consumer chunk by chunk.

    ``start_group()`` returns an object with ``feed(pdf)``, which returns a pandas DataFrame with the columns of
    ``schema`` (or None), and ``finish()``, which returns any number of them.  Rows of one group arrive in one
    or more chunks, in order.  Columns named in ``only_order`` sort the rows and are then left behind.

    One task takes a group from its first row to its last.  So that this is all it has to do, rows are sorted before, over
    as many tasks as the data needs, and reach it in packed blocks; it holds these, the consumer's state and one chunk.
    """
    keys = list(keys)
    staged = _in_blocks(df, keys, order, only_order).repartition(*keys).sortWithinPartitions(*keys, "_part", "_block").select("_rows")
    arrow_schema = _arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches):
        import pyarrow as pa

        state = None
        last_key = None

        def converted(outs):
            for out in outs:
                if out is not None and len(out):
                    yield from pa.Table.from_pandas(out[names], schema=arrow_schema, preserve_index=False).to_batches()

        for block in (block for batch in batches for block in batch.column(0)):
            # Integers beside nulls stay Python integers; as floats, ids above 2**53 would change.
            pdf = pa.ipc.open_stream(block.as_buffer()).read_all().to_pandas(integer_object_nulls=True)
            starts = ~_same_as_previous(pdf[keys])
            first_key = tuple(pdf[keys].iloc[0].tolist())
            starts[0] = not _key_equal(first_key, last_key)
            cuts = [*np.flatnonzero(starts).tolist(), len(pdf)]
            if cuts[0] != 0:
                cuts = [0, *cuts]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if starts[lo]:
                    if state is not None:
                        yield from converted(state.finish())
                    state = start_group()
                yield from converted([state.feed(pdf.iloc[lo:hi].reset_index(drop=True))])
            last_key = tuple(pdf[keys].iloc[-1].tolist())
        if state is not None:
            yield from converted(state.finish())

    return staged.mapInArrow(run, schema)


def positions_within(
    df: DataFrame,
    keys,
    order,
    out_col: str = "pos",
    num_partitions: int | None = None,
    small_group_rows: int | None = None,
    rows_per_partition: int = 5_000_000,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its key by ``order``.

    ``order`` must make rows of a key totally ordered (end it with a unique
    id).  Key columns may hold nulls; null is a key of its own.

    With ``small_group_rows``, keys whose row count (checked by a grouped
    count) is at most that number are numbered by a window partitioned by the
    key, which is cheaper; only larger keys take the range-partitioned path.

    Unless ``num_partitions`` is given, the range path uses at least
    ``spark.sql.shuffle.partitions`` partitions and enough of them to keep
    about ``rows_per_partition`` rows in each (one count of the input).
    """
    spark = df.sparkSession
    keys = list(keys)
    if keys and small_group_rows:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pos_n"))
        renamed = sizes.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_pos_n")
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
            cond = c if cond is None else cond & c
        routed = df.join(renamed, cond, "inner").drop(*[f"_s_{k}" for k in keys])
        sort = [o if isinstance(o, Column) else F.col(o) for o in order]
        window = Window.partitionBy(*keys).orderBy(*sort)
        small = (
            routed.filter(F.col("_pos_n") <= small_group_rows)
            .withColumn(out_col, (F.row_number().over(window) - 1).cast("long"))
            .drop("_pos_n")
        )
        if sizes.filter(F.col("_pos_n") > small_group_rows).isEmpty():
            return small
        large = positions_within(
            routed.filter(F.col("_pos_n") > small_group_rows).drop("_pos_n"),
            keys,
            order,
            out_col,
            num_partitions,
        )
        return small.unionByName(large)
    if num_partitions:
        n = num_partitions
    else:
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_partition))
    sort_cols = [*[F.col(k) for k in keys], *[o if isinstance(o, Column) else F.col(o) for o in order]]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    out_schema = T.StructType(
        df.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_local", T.LongType())]
    )

    def number(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        prev = None
        run = 0
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            idx = np.arange(m, dtype=np.int64)
            if keys:
                kdf = batch.select(keys).to_pandas(integer_object_nulls=True)
                starts = ~_same_as_previous(kdf)
                first = tuple(kdf.iloc[0].tolist())
                starts[0] = not _key_equal(first, prev)
                last = tuple(kdf.iloc[-1].tolist())
            else:
                starts = np.zeros(m, dtype=bool)
                starts[0] = prev is None
                last = ()
            start_idx = np.maximum.accumulate(np.where(starts, idx, -1))
            local = np.where(start_idx < 0, run + idx, idx - start_idx)
            run = int(local[-1]) + 1
            prev = last
            yield batch.append_column("_part", pa.array(np.full(m, part, dtype=np.int32))).append_column(
                "_local", pa.array(local)
            )

    # Range bounds come from sampling; materialise the numbered rows once so
    # the counts and the join below see the very same partitions.
    ensure_checkpoint_dir(spark)
    local = ranged.mapInArrow(number, out_schema).checkpoint(eager=True)
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        counts.withColumn("_carry", F.sum("_n").over(earlier))
        .filter(F.col("_carry") > 0)
        .select(
            F.col("_part").alias("_c_part"),
            *[F.col(k).alias(f"_c_{k}") for k in keys],
            "_carry",
        )
    )
    cond = F.col("_part") == F.col("_c_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = local.join(F.broadcast(carry), cond, "left")
    return joined.withColumn(out_col, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).drop(
        "_part", "_local", "_c_part", "_carry", *[f"_c_{k}" for k in keys]
    )
