"""Toxicity scores learned from labelled documents, on deobfuscated text.

Words and word beginnings that stand far more often in toxic documents carry a
weight.  A document's score follows from the weights of its restored words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.deobfuscation import Restorer, letter_counts, word_counts
from dimstack.llm.tables import small_batches, stored
from dimstack.operators.dedup import mark_possible

#: The features kept: those with the largest weights.
FEATURES = 20_000
#: Toxic documents in which a feature must stand, its least weight, and how
#: many words of a document count.
SEEN, WEIGHT, COUNTED = 5, 1.5, 8
BEGINNINGS = (3, 4, 5, 6)
#: Distinct features that a task counts before it passes them on.
_HELD = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    return [word + "$", *(word[:k] for k in BEGINNINGS if k < len(word))]


class Weights(dict):
    """Weight of each word: that of its heaviest feature."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = weight = max(self.known.get(f, 0.0) for f in features(word))
        return weight

    def total(self, text: str) -> float:
        found = sorted(filter(None, map(self.__getitem__, set(_WORD.findall(text.lower())))), reverse=True)
        return sum(found[:COUNTED])


def _count(restorer: Restorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def held() -> pa.RecordBatch:
            names = ["feature", "toxic", "n"]
            columns = [[k[0] for k in counts], [k[1] for k in counts], list(counts.values())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], names)

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(_WORD.findall(restorer.restore(text).lower()))
                counts.update((f, toxic) for f in {f for w in words for f in features(w)})
                if len(counts) > _HELD:
                    yield held()
                    counts.clear()
        yield held()

    return run


def _total(restorer: Restorer, known: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(known)
        for batch in batches:
            totals = [weights.total(restorer.restore(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.float64())], ["doc_id", "total"])

    return run


def fit_curve(totals: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``toxic`` on ``totals``, with ``n`` documents of
    each kind: slope and intercept, by Newton's method with a small penalty."""
    x, w = np.stack([totals, np.ones(len(totals))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (n * (toxic - p)) - 0.1 * w
        w += np.linalg.solve((x * n * p * (1 - p)) @ x.T + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) for toxicity
    as ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks it.

    Other columns are ignored.  Weights, frequent words and the curve are learned
    from all labelled documents; the character model sees all texts.  Returns one row per
    document: ``doc_id``, ``score`` (0 to 1).  A null or empty text scores like
    one without any toxic word; without labels of both kinds all scores are 0.
    An empty table gives no rows."""
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known_labels = labels.where("toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    # Texts without a label are not shuffled.
    possible = mark_possible(texts, "doc_id", known_labels, "labelled").where("labelled").drop("labelled")
    labelled = stored(possible.join(known_labels, "doc_id"), "labelled-texts")

    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    restorer = Restorer(letter_counts(texts), word_counts(labelled))
    counts = labelled.select("text", "toxic").mapInArrow(_count(restorer), "feature string, toxic int, n long")
    bad, good = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0))
    counts = counts.groupBy("feature").agg(bad.alias("bad"), good.alias("good")).where(F.col("bad") >= SEEN)
    # Log-ratio of the two shares, less one standard error.
    ratio = F.log(F.col("bad") / sizes[1]) - F.log((F.col("good") + 0.5) / sizes[0])
    counts = counts.withColumn("weight", ratio - F.sqrt(1 / F.col("bad") + 1 / (F.col("good") + 1)))
    heavy = counts.where(F.col("weight") >= WEIGHT).orderBy(F.desc("weight"), "feature").limit(FEATURES)
    run = _total(restorer, {row["feature"]: row["weight"] for row in heavy.collect()})

    totals = labelled.select("doc_id", "text").mapInArrow(run, "doc_id long, total double").join(labelled.select("doc_id", "toxic"), "doc_id")
    points = totals.groupBy(F.round("total", 1).alias("total"), "toxic").count().collect()  # one for each tenth of a weight
    slope, level = fit_curve(*(np.array([float(row[k]) for row in points]) for k in range(3)))
    score = 1 / (1 + F.exp(-(F.col("total") * slope + level)))
    return texts.mapInArrow(run, "doc_id long, total double").select("doc_id", score.alias("score"))
