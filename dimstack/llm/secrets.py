"""Credentials in texts: known forms, and strings that look random.

Two first-order Markov models over the characters of keys give the likelihood
of a string: one learned from random strings, one from ordinary identifiers.
A string is a secret when the first explains it clearly better.

Random strings are the values of known forms.  Ordinary identifiers are the words
of the same texts, joined as names, constants and paths are: what follows what
inside words, at their ends and at their starts is counted, and gives the model of
each style without writing any identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.tables import rewrite_texts, small_batches

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
ASSIGNED, ACCESS_LENGTH = 8, 16
KINDS = ("assign", "access", "hex", "random")

#: Candidates for the models, and the least mean log-likelihood ratio per
#: character (natural logarithm) of one that counts.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
RATIO = 0.5
#: Share of each style among identifiers (small words with separators between,
#: words with a capital each, capitals throughout), of numbers between words, and of
#: steps that no style explains.
SMALL, CAMEL, CONSTANT, NUMBERS, UNSEEN = 0.4, 0.35, 0.15, 0.05, 0.05

_KEY_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(_KEY_CHARS) + 1
#: Bytes as states; whatever is not in a key is the last state.
_STATE = np.full(256, _STATES - 1, np.int64)
_STATE[list(_KEY_CHARS.encode())] = np.arange(_STATES - 1)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms: start, index of the kind, end."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def pair_counts(data: bytes) -> np.ndarray:
    """How often each state follows each other one."""
    state = _STATE[np.frombuffer(data, np.uint8)]
    return np.bincount(state[:-1] * _STATES + state[1:], minlength=_STATES**2)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples from the corpus itself: pairs of characters, ``random`` true for the
    values of known forms, false for the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _STATES**2), np.int64)
        for batch in batches:
            values, rest = [], []
            for text in batch.column("text").to_pylist():
                end = 0
                for start, kind, stop in known_spans(text):
                    if start >= end:
                        value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:stop]
                        values.append(value)
                        rest.append(text[end:start])
                        end = stop
                rest.append(text[end:])
            totals[1] += pair_counts("\n".join(values).encode("utf-8", "replace"))
            for text in rest:
                totals[0] += pair_counts(text.encode("utf-8", "replace")) if len(text) > 1 << 20 else 0
            totals[0] += pair_counts("\n".join(t for t in rest if len(t) <= 1 << 20).encode("utf-8", "replace"))
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label == 1), pa.array(pair), pa.array(totals[label, pair])], ["random", "pair", "n"])

    return docs.mapInArrow(run, "random boolean, pair long, n long")


def identifier_steps(words: np.ndarray) -> np.ndarray:
    """How often identifiers made of words step from one key character to another,
    from the steps in running text, whose last state stands for all other
    characters."""
    upper, lower, digit = (np.array([_KEY_CHARS.index(c) for c in chars]) for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"))
    marks = [_KEY_CHARS.index(c) for c in "_-/"]
    inside = words[np.ix_(lower, lower)] + words[np.ix_(upper, lower)] + words[np.ix_(upper, upper)] + 1
    starts = words[-1, lower] + words[-1, upper] + 1
    ends = words[lower, -1] + words[upper, -1] + 1
    joints, starts, ends = starts.sum(), starts / starts.sum(), ends / ends.sum()
    first = starts[:, None] * inside / inside.sum(axis=1, keepdims=True)  # the first letter and the second

    steps = np.zeros((_STATES - 1, _STATES - 1))
    for letters, share in ((lower, SMALL), (upper, CONSTANT)):
        steps[np.ix_(letters, letters)] += share * inside
        for mark in marks:
            steps[letters, mark] += share * joints * ends / len(marks)
            steps[mark, letters] += share * joints * starts / len(marks)
    steps[np.ix_(lower, lower)] += CAMEL * inside
    steps[np.ix_(upper, lower)] += CAMEL * joints * first
    steps[np.ix_(lower, upper)] += CAMEL * joints * np.outer(ends, starts)
    for letters in (lower, upper):
        for mark in marks:
            steps[mark, upper] += CAMEL * joints * starts / len(marks) / 2
        steps[np.ix_(letters, digit)] += NUMBERS * joints * ends[:, None] / 10
        steps[np.ix_(digit, letters)] += NUMBERS * joints * starts / 10
    steps[np.ix_(digit, digit)] += NUMBERS * joints / 100
    for mark in marks:
        steps[digit, mark] += NUMBERS * joints / 10 / len(marks)
        steps[mark, digit] += NUMBERS * joints / 10 / len(marks)
    return steps


def train(samples: DataFrame) -> np.ndarray | None:
    """Log-likelihood ratio of each step between two key characters, from counts of
    ``pair`` (``n``) in ``random`` strings and in running text.  None without random
    strings to learn from."""
    counts = np.zeros((2, _STATES, _STATES))
    for row in samples.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():  # two rows for a pair of characters at most
        counts[int(row["random"]), row["pair"] // _STATES, row["pair"] % _STATES] += row["n"]
    known = counts[1, :-1, :-1]
    if not known.any():
        return None
    ordinary = identifier_steps(counts[0])
    ordinary /= ordinary.sum(axis=1, keepdims=True) + (ordinary.sum(axis=1, keepdims=True) == 0)
    known = (known + 1) / (known + 1).sum(axis=1, keepdims=True)
    return np.log(known) - np.log((1 - UNSEEN) * ordinary + UNSEEN / (_STATES - 1))


def random_spans(text: str, model: np.ndarray | None, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates outside known spans that the model takes for random."""
    found = []
    for m in CANDIDATE.finditer(text) if model is not None else ():
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        state = _STATE[np.frombuffer(m[0].encode(), np.uint8)]
        if model[state[:-1], state[1:]].mean() >= RATIO:
            found.append((m.start(), 3, m.end()))
    return found


def redact(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """Put ``mask`` in place of each span; overlapping ones share it."""
    out, end = [], 0
    for start, _, stop in sorted(spans):
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def all_spans(text: str, model: np.ndarray | None) -> list[tuple[int, int, int]]:
    known = known_spans(text)
    return sorted(known + random_spans(text, model, known))


def _texts(docs: DataFrame) -> DataFrame:
    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of credentials in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  Returns one row per document: ``doc_id`` and
    ``spans``, an array of (``kind``, ``start``, ``end``) in characters, end
    exclusive, by start and then kind as listed in :data:`KINDS`.  An empty
    table gives no rows."""
    texts = _texts(docs)
    model = train(labelled_samples(texts))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t, model)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all credentials masked.  All rows and columns stay."""
    model = train(labelled_samples(_texts(docs)))
    return rewrite_texts(docs, lambda texts: [redact(t, all_spans(t, model)) for t in texts.to_pylist()])
