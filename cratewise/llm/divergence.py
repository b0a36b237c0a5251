"""How far the sources of a language differ from each other in the words they use.

Most words of a vocabulary are rare, so a source's column of counts holds few different values.  Words
with the same counts in all sources are merged first, with their number.  The rest is sorted so
that equal counts lie together and each source's column is run-length encoded.  Two sources are
compared by cutting their runs at the boundaries of both and multiplying the divergence of each piece by its
length, so the work follows the number of runs, not of words.  Columns are cut into
segments of bounded size, whose sums are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratewise.llm.tables import read, stored

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200
SEGMENT_CELLS = 1 << 21  # words times sources in one segment
# A term is a run of letters and of characters beyond ASCII; A-Z become lower case, all else a blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and term of the texts: occurrences ``n`` and documents ``docs``."""
    schema = "lang string, source string, term string, n bigint, docs bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, seen = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = Counter(text.translate(_TERM_BYTES).split())
                total[lang, source].update(found)
                seen[lang, source].update(found.keys())
            for (lang, source), terms in total.items():
                rows = len(terms)
                names = pa.array(terms.keys(), pa.binary()).cast(pa.string())
                docs_of = seen[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * rows, pa.string()), pa.array([source] * rows, pa.string()), names,
                     pa.array(terms.values(), pa.int64()), pa.array([docs_of[t] for t in terms], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])

    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, schema)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> str:
    """SQL for a term's smoothed share of its group's words, in billionths and at least 1; decimals keep it exact."""
    return f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 1 as decimal(19,0)) div cast({total} + terms as decimal(19,0))"


def _runs(column: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a column of counts: where runs start, and the share that each stands for."""
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    counts, place = np.unique(column[starts], return_inverse=True)
    shares = np.array([1 + SCALE * (n + 1) // total for n in counts.tolist()], np.int64)
    return starts, shares[place]


def _compare(part: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The divergence of each source from each other one over the words of one segment."""
    if part.empty:
        return pd.DataFrame(columns=["lang", "source", "item", "value"])
    sources = sources.sort_values(["total", "source"], ignore_index=True)
    names = sources["source"]
    columns = np.zeros((len(names), len(part)), np.int64)
    words = np.repeat(np.arange(len(part)), part["sources"].map(len))
    columns[pd.Index(names).get_indexer(np.concatenate(part["sources"].to_numpy())), words] = np.concatenate(part["counts"].to_numpy())
    # The column of the largest source is sorted first, as it has the most different counts.
    order = np.lexsort(columns)
    ends = np.concatenate(([0], np.cumsum(part["words"].to_numpy()[order])))
    runs = [_runs(c[order], int(n) + int(v)) for c, n, v in zip(columns, sources["total"], sources["terms"])]
    found = []
    for i, (starts, shares) in enumerate(runs):
        for j in range(i):
            others, other_shares = runs[j]
            pieces = np.union1d(starts, others)
            length = np.diff(ends[np.append(pieces, len(part))])
            p = shares[np.searchsorted(starts, pieces, "right") - 1]
            q = other_shares[np.searchsorted(others, pieces, "right") - 1]
            apart = (p - q) ** 2
            found += [(names[i], names[j], int((apart // q * length).sum())), (names[j], names[i], int((apart // p * length).sum()))]
    return pd.DataFrame(found, columns=["source", "item", "value"]).assign(lang=part["lang"].iloc[0])


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Compare the sources of each language, and list the words that set each source apart.

    A language's vocabulary is the terms found in at least ``min_docs`` of its documents.  With p and q
    the smoothed shares of a term in two groups, in billionths, it adds ``(p - q)**2 div q`` to the
    divergence of the first from the second.  Returns ``lang, source, part, item, value, rank``: for
    part ``pair`` each other source of the language with the sum over all terms, for part ``term``
    the ``top_terms`` terms that are more frequent in the source than in the language, with their own value.

    Null texts, languages and sources count as empty ones.  A source without terms is compared
    like any other, a language without a vocabulary has divergences of 0, and an empty table has no rows.
    Every row is a document, repeated ones too.
    """
    docs = docs.select(*(
        F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("found"))
    terms = stored(
        counted.where(F.col("docs") >= min_docs).select("lang", "term", "n", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")),
        "vocabulary")
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    uses = uses.select("lang", "term", "lang_n", F.col("use.sources").alias("source"), F.col("use.counts").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]))
    groups = stored(groups, "source-totals")

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q"))
    apart = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    sizes = groups.groupBy("lang").agg(F.ceil(F.max("terms") * F.count("*") / SEGMENT_CELLS).alias("segments"))
    merged = terms.groupBy("lang", "sources", "counts").agg(F.count("*").alias("words")).join(sizes, "lang")
    merged = merged.withColumn("segment", F.pmod(F.xxhash64("sources", "counts"), "segments"))
    wanted = groups.join(sizes.where("segments > 0"), "lang").select(
        "lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"))
    sums = merged.groupBy("lang", "segment").cogroup(wanted.groupBy("lang", "segment")).applyInPandas(
        _compare, "lang string, source string, item string, value bigint")
    others = groups.select("lang", F.col("source").alias("item"))
    all_pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = sums.unionByName(all_pairs).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), rank).select(*columns).union(
        apart.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(*columns))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(read(spark, tables_dir, "documents"))
