"""Quality scores learned from labelled documents by naive Bayes support vectors.

A text becomes the set of its n-grams: runs of three bytes, and runs of four
answers to "is this word the one before it?", which show stuttering in any
language.  Each n-gram counts with the log-ratio of how often documents of either
kind hold it, and a linear model with hinge loss is fitted on these by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.tables import small_batches, stored
from dimstack.llm.words import scramble, text_blocks, word_hashes

#: Labelled documents to fit on at most (chosen by a hash of their id), and
#: n-grams in them: a sample of huge texts holds fewer.
SAMPLE, SAMPLE_NGRAMS = 20_000, 40_000_000
#: Slots that n-grams are hashed to; the last 16 are for repetition.
SLOTS = 1 << 18
#: Upper bound of a document's dual variable, passes over the sample at most,
#: and the change under which a pass is the last.
COST, PASSES, STILL = 1.0, 40, 1e-3
#: One document in so many is kept from the fit, to turn margins into chances.
CALIBRATE = 4


def ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The slots of each text's n-grams, sorted.  ``texts`` end in white space."""
    for _, data, starts in text_blocks(texts):
        codes = data.astype(np.uint64)
        codes[:-2] += (codes[1:-1] << np.uint64(8)) + (codes[2:] << np.uint64(16))
        slots = (scramble(codes) % np.uint64(SLOTS - 16)).astype(np.int32)
        words, first = word_hashes(data, starts, fold=False)
        same = np.zeros(len(words), np.int32)
        same[1:] = words[1:] == words[:-1]
        for k in range(len(starts) - 1):
            again = same[first[k] + 1 : first[k + 1]]
            runs = again[:-3] * 8 + again[1:-2] * 4 + again[2:-1] * 2 + again[3:] if len(again) > 3 else again[:0]
            yield np.unique(np.concatenate([slots[starts[k] : max(starts[k], starts[k + 1] - 2)], SLOTS - 16 + runs]))


def log_count_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot: how much more of the good documents hold it than of the bad
    ones, as a logarithm; each kind counts one document more than seen."""
    held = [np.bincount(np.concatenate([s for s, g in zip(sets, good) if g == kind]), minlength=SLOTS) + 1.0 for kind in (0, 1)]
    return np.log(held[1] / held[1].sum()) - np.log(held[0] / held[0].sum())


def scaled(slots: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """A document as a vector of length 1: its slots' ratios, and the constant."""
    values = ratios[slots]
    size = float(np.sqrt(values @ values + 1))
    return values / size, 1 / size


def fit_hinge(vectors: list[tuple[np.ndarray, np.ndarray, float]], sides: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and level of the linear model with the least hinge loss, by dual
    coordinate descent.  ``vectors`` are slots, values and constant of a
    document, ``sides`` 1 or -1."""
    weights, level = np.zeros(SLOTS), 0.0
    dual = np.zeros(len(vectors))
    sizes = [values @ values + constant**2 for _, values, constant in vectors]
    order = np.random.default_rng(1)
    for _ in range(PASSES):
        most = 0.0
        for k in order.permutation(len(vectors)):
            slots, values, constant = vectors[k]
            slope = sides[k] * (weights[slots] @ values + level * constant) - 1
            step = min(COST, max(0.0, dual[k] - slope / sizes[k])) - dual[k]
            if step:
                dual[k] += step
                weights[slots] += step * sides[k] * values
                level += step * sides[k] * constant
                most = max(most, abs(step))
        if most < STILL:
            break
    return weights, level


def fit_chances(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``good`` on ``margins`` by Newton's method with a
    small penalty: slope and intercept."""
    x, w = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        w += np.linalg.solve((x * p * (1 - p)) @ x.T + 0.1 * np.eye(2), x @ (good - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets, good, held = [], [], 0
    for batch in batches:
        for slots, label in zip(batch.column("slots"), batch.column("good").to_pylist()):
            if held <= SAMPLE_NGRAMS:
                sets.append(slots.values.to_numpy())
                good.append(label)
                held += len(sets[-1])
    good = np.array(good, np.int64)
    if len(np.unique(good)) < 2:
        return
    ratios = log_count_ratios(sets, good)
    vectors = [(s, *scaled(s, ratios)) for s in sets]
    aside = np.arange(len(sets)) % CALIBRATE == 0
    if len(np.unique(good[aside])) < 2 or len(np.unique(good[~aside])) < 2:
        aside = np.ones(len(sets), bool)  # too few documents to keep any from the fit
        fitted = np.arange(len(sets))
    else:
        fitted = np.flatnonzero(~aside)
    weights, level = fit_hinge([vectors[k] for k in fitted], 2 * good[fitted] - 1)
    margins = np.array([weights[s] @ v + level * c for s, v, c in (vectors[k] for k in np.flatnonzero(aside))])
    slope, base = fit_chances(margins, good[aside])
    model = {"ratios": [ratios], "weights": [weights], "rest": [np.array([level, slope, base])]}
    yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.list_(pa.float64())) for k, v in model.items()})


def _slot_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = pa.array(list(ngrams(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("good"), slots], ["place", "good", "slots"])


def _score(ratios: np.ndarray, weights: np.ndarray, level: float, slope: float, base: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.zeros(batch.num_rows)
            for k, slots in enumerate(ngrams(batch.column("text"))):
                values, constant = scaled(slots, ratios)
                margins[k] = weights[slots] @ values + level * constant
            scores = 1 / (1 + np.exp(-np.clip(slope * margins + base, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) for quality as
    ``labels`` (``doc_id``, ``quality`` 0 or 1) marks it.

    Other columns are ignored.  A ``doc_id`` with both labels counts as good, and
    labels that are null or anything else are ignored.  At most :data:`SAMPLE`
    labelled documents are learned from.  Returns one row per row, also where a
    ``doc_id`` is null or repeated: ``doc_id``, ``score`` (0 to 1, higher is
    better).  A null or empty text has a score too: that of a text without any
    n-gram.  Without labels of both kinds all scores are 1: nothing speaks
    against a text.  An empty table gives no rows."""
    text = F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text")
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), text)
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("good"))
    place = F.xxhash64("doc_id").alias("place")
    chosen = known.select("doc_id", F.col("good").cast("int").alias("good"), place).orderBy("place", "doc_id").limit(SAMPLE)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("place", "good", "text")
    sample = stored(sample.mapInArrow(_slot_lists, "place long, good int, slots array<int>"), "labelled-ngrams")
    # One task holds the sample, whose size is bounded.
    fitted = sample.repartition(1).sortWithinPartitions("place").mapInArrow(_fit, "ratios array<double>, weights array<double>, rest array<double>")
    model = fitted.toArrow().to_pydict()
    if not model["rest"]:
        return texts.select("doc_id", F.lit(1.0).alias("score"))
    ratios, weights = (np.array(model[k][0], np.float32) for k in ("ratios", "weights"))
    return texts.mapInArrow(_score(ratios, weights, *model["rest"][0]), "doc_id long, score double")
