"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are known for certain; the other texts may hold either kind.  The
classifiers therefore minimise a positive-unlabelled risk: the share of toxic texts (the
class prior) corrects what the unlabelled texts seem to say, and the part of the risk that
stands for clean texts is kept from falling below zero, which would be overfitting.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import held_out, read, stored

MODELS = 3
POSITIVES = 2000  # texts that a model learns from, at most
UNLABELLED = 6000
MIN_DOCS = 3
FEATURES = 2000
STEMS = (5,)
PREDICT_FROM = 0.3
_WORD = re.compile(r"[^\W\d_]+")


class Scorer(NamedTuple):
    """Weights of known features for each model, and the models' intercepts."""

    weights: list[dict[str, tuple[float, ...]]]
    intercepts: tuple[float, ...]

    def score(self, text: str | None) -> float:
        """The mean of the models' probabilities; a text without known features gets the intercepts'."""
        total = np.array(self.intercepts)
        for found, weights in zip(features(text), self.weights):
            for feature in weights.keys() & found:
                total = total + weights[feature]
        return float(np.mean(1 / (1 + np.exp(-np.clip(total, -30, 30)))))


def features(text: str | None) -> list[set[str]]:
    """The distinct words of a text in lower case, then the first letters of those that go on after them."""
    words = set(_WORD.findall((text or "").lower()))
    return [words, *({w[:n] for w in words if len(w) > n} for n in STEMS)]


def fit_positive_unlabelled(
    texts: list[str | None], positive: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, shrink: float = 0.004
) -> tuple[list[tuple[int, str, float]], float]:
    """Fit a sparse logistic model; return ``(kind, feature, weight)`` rows and its intercept.

    ``positive`` marks confirmed toxic texts, all others are unlabelled, and ``prior`` is the
    share of toxic texts among those.  The model uses the ``FEATURES`` features whose rates differ
    most between the two groups.
    """
    index: dict[tuple[int, str], int] = {}
    docs, columns = [], []
    for i, text in enumerate(texts):
        found = [index.setdefault((kind, t), len(index)) for kind, part in enumerate(features(text)) for t in part]
        docs.append(np.full(len(found), i, np.int32))
        columns.append(np.array(found, np.int32))
    doc, column = np.concatenate(docs), np.concatenate(columns)
    in_positive = np.bincount(column[positive[doc]], minlength=len(index))
    in_all = np.bincount(column, minlength=len(index))
    expected = in_all * positive.mean()
    telling = np.abs(in_positive - expected) / np.sqrt(expected + 1)
    telling[in_all < MIN_DOCS] = 0
    chosen = np.argsort(-telling, kind="stable")[:FEATURES]
    place = np.full(len(index), -1)
    place[chosen] = np.arange(len(chosen))
    known = place[column] >= 0
    doc, column, n_features = doc[known], place[column[known]], len(chosen)
    shrink /= np.sqrt(max(1, positive.sum()))  # fewer examples, more caution
    # Each text's part in the mean over its group.
    of_positive = positive / max(1, positive.sum())
    of_unlabelled = ~positive / max(1, (~positive).sum())
    weights, intercept = np.zeros(n_features), float(np.log(prior / (1 - prior)))
    first, second, first_b, second_b = np.zeros(n_features), np.zeros(n_features), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = intercept + np.bincount(doc, weights[column], minlength=len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_if_clean = np.logaddexp(0, margin)
        clean_risk = of_unlabelled @ loss_if_clean - prior * (of_positive @ loss_if_clean)
        clean_slope = (of_unlabelled - prior * of_positive) * chance
        toxic_slope = prior * of_positive * (chance - 1)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        grad, grad_b = np.bincount(column, slope[doc], minlength=n_features), slope.sum()
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        first_b, second_b = 0.9 * first_b + 0.1 * grad_b, 0.99 * second_b + 0.01 * grad_b**2
        pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-3)
        weights -= pace * first / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * shrink, 0)
        intercept -= rate * first_b / (1 - 0.9**step) / (np.sqrt(second_b / (1 - 0.99**step)) + 1e-3)
    names = list(index)
    return [(*names[chosen[i]], float(weights[i])) for i in weights.nonzero()[0]], float(intercept)


def _draw(ids: DataFrame, n: int, role: str) -> DataFrame:
    """A repeatable sample of ``n`` ids, drawn by hash, with the hash that deals them to models."""
    order = F.xxhash64(F.lit(role), "doc_id")
    return ids.select("doc_id", order.alias("draw")).distinct().orderBy("draw", "doc_id").limit(n)


def train_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """Train ``MODELS`` classifiers side by side on samples of bounded size.

    All learn from the same toxic examples, each with unlabelled texts of its own.
    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Held-out documents are left out on both sides.  The class
    prior is the toxic share of all usable labels, which should cover texts as they come.  Without any toxic example every text gets a score of 0.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(~held_out("doc_id"))
    labels = labels.where(~held_out("doc_id") & F.col("doc_id").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    if not prior:
        return Scorer([{} for _ in range(1 + len(STEMS))], (-30.0,))
    prior = min(float(prior), 0.5)
    models = F.sequence(F.lit(0), F.lit(MODELS - 1))
    toxic = _draw(labels.where("toxic = 1"), POSITIVES, "toxic").select(
        "doc_id", F.lit(True).alias("positive"), F.explode(models).alias("model"))
    others = _draw(docs.where("doc_id is not null"), UNLABELLED * MODELS, "unlabelled").select(
        "doc_id", F.lit(False).alias("positive"), F.pmod("draw", F.lit(MODELS)).cast("int").alias("model"))
    drawn = stored(toxic.union(others), "training-ids")
    sample = docs.join(drawn, "doc_id")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["positive", "doc_id"])
        rows, intercept = fit_positive_unlabelled(part["text"].tolist(), part["positive"].to_numpy(bool), prior)
        rows.append((-1, "", intercept))
        return pd.DataFrame(rows, columns=["kind", "feature", "weight"]).assign(model=part["model"].iloc[0])

    fitted = sample.groupBy("model").applyInPandas(fit, "kind int, feature string, weight double, model int").toPandas()
    table = fitted.pivot_table(index=["kind", "feature"], columns="model", values="weight", fill_value=0.0)
    weights: list[dict] = [{} for _ in range(1 + len(STEMS))]
    for (kind, feature), row in table.iterrows():
        if kind >= 0:
            weights[kind][feature] = tuple(row)
    return Scorer(weights, tuple(table.loc[(-1, "")]))


def toxicity(scorer: Scorer, text: str | Column) -> Column:
    """Probability from 0 to 1 that a text is toxic."""
    run = F.arrow_udf(lambda a: pa.array([scorer.score(t.as_py()) for t in a], pa.float64()), "double")
    return run(text)


def score_toxicity(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3).

    Null and empty texts are scored like a text without any known word.  Repeated rows score alike.
    """
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), toxicity(scorer, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def drop_toxic(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """The documents that aren't predicted toxic, with all their columns."""
    return docs.where(toxicity(scorer, text_col) < PREDICT_FROM)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    return score_toxicity(docs, train_scorer(docs, read(spark, tables_dir, "labels")))
