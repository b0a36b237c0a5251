"""Quality rules: a table of thresholds compiled into one projection.

Everything here is a built-in Spark expression, so a text is judged inside the scan
that reads it, without a shuffle and without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import WORD, read, word_count

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are as with his they be at this have from or by not but",
    "der die das und ist von zu den mit ein eine für auf nicht im dem des sich auch als es an",
    "le la les de des et un une est que qui dans pour par sur au avec ne pas ce du en",
    "el los las y un una es que por con para del se su no al lo como más o",
)

# Rule: name of the measure, smallest and largest value that a kept text may have.
THRESHOLDS = (
    ("n_words", MIN_WORDS, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.3),
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(text: Column, width: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    The first occurrence counts as well, and a word in several such windows counts once.
    Windows are compared by a 64-bit hash of their word hashes.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - width
        return F.when(
            last > 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(hashes, i, width)))
        ).otherwise(F.array().cast("array<bigint>"))

    def starts(found: Column) -> Column:
        """Positions of windows equal to another one, in order: equal ones are neighbours once sorted."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _bound(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce((F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"]),
                                       F.get(p, i - 1)["h"] == x["h"], F.get(p, i + 1)["h"] == x["h"])))
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    def covered(found: Column) -> Column:
        steps = _bound(starts(found), lambda s: F.transform(
            s, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - p, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return _bound(_bound(words, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text by name; null counts as no text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    stop = "|".join(dict.fromkeys(" ".join(STOP_WORDS).split()))
    counts = {
        "n_words": word_count(text),
        "word_chars": F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(text),
        "n_stop_words": F.regexp_count(F.lower(text), F.lit(rf"(?<![^\x20\x09-\x0D])(?:{stop})(?![^\x20\x09-\x0D,.])")),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def passes(thresholds=THRESHOLDS) -> Column:
    """The verdict of a threshold table over the columns it names, as one expression."""
    verdict = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            verdict = verdict & (F.col(name) >= least)
        if most is not None:
            verdict = verdict & (F.col(name) <= most)
    return F.coalesce(verdict, F.lit(False))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """One row per document: id, counts, ratios, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves; they
    are never kept.  Others are kept if every row of ``thresholds`` holds.  A null
    or empty text has zero counts and fails.  Repeated rows are judged one by one.
    """
    counted = docs.select(id_col, *(c.alias(name) for name, c in measures(F.col(text_col)).items()))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    rated = counted.select(
        "*", (F.col("word_chars") / words).alias("mean_word_chars"), (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_stop_words") / words).alias("stop_word_share"), (F.col("n_dup_lines") / lines).alias("duplicate_line_share"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    return rated.withColumn("kept", ~F.col("base_failed") & passes(thresholds))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return apply_rules(read(spark, tables_dir, "documents"))
