"""Words hidden by look-alike characters, spacing or repetition, restored by a
noisy channel: a lattice of the letters that each character may stand for, and
the path through it that a character model of the corpus finds likeliest.  Where
characters stand apart, the lattice also says where words end, and frequent
words of the corpus help to choose."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a character is written for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Log-probability of writing a look-alike, and of repeating a letter.
SUBSTITUTED, REPEATED = -2.0, -1.0
#: Log-probability that a word is none of the frequent ones, and how many of
#: those are known.
RARE, KNOWN_WORDS = -2.5, 50_000

#: A look-alike between letters or before them, one letter three times in a
#: row, or single characters set apart.
_HINT = re.compile(
    r"[^\W\d_][0134578@$!|+€]+[^\W\d_]|(?<!\S)[0134578@$!|+€]+[^\W\d_]{2}|([^\W\d_])\1\1|"
    r"(?=.[ .\-_*/])(?<![^\s\"“(\[])(?:[a-z0-9@$!|+€][ .\-_*/]){2,}[a-z0-9@$!|+€](?=[.,;:?!\"”)\]]*(?:\s|$))",
    re.IGNORECASE,
)
_SPACED = re.compile(r"(?:\S[ .\-_*/])+\S")
_ORDINAL = re.compile(r"\d+(st|nd|rd|th)")
_WORD = re.compile(r"[^\W\d_]+")
_MARKS = re.compile(r"[^\w@$!|+€]+|_")

#: States of the model: word boundary, a-z, any other letter.
STATES = 28
_STATE = np.full(256, 0, np.int64)
for _k in range(26):
    _STATE[[65 + _k, 97 + _k]] = _k + 1
_STATE[128:] = 27


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each three states follow one another in ``text``, everywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(STATES**3, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                s = _STATE[np.frombuffer(f"  {text} ".encode("utf-8", "replace"), np.uint8)]
                counts += np.bincount((s[:-2] * STATES + s[1:-1]) * STATES + s[2:], minlength=STATES**3)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    counts = np.zeros(STATES**3)
    for row in texts.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():  # 28^3 rows at most
        counts[row["at"]] = row["n"]
    return counts.reshape(STATES, STATES, STATES)


def word_counts(texts: DataFrame) -> dict[str, int]:
    """The most frequent words of ``text``, in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(w for text in batch.column("text").to_pylist() for w in _WORD.findall(text.lower()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()}


class Restorer:
    """Restores texts under a character model and, for characters that stand
    apart, the counts of frequent words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        pairs = counts.sum(axis=0) + 0.1
        pairs /= pairs.sum(axis=1, keepdims=True)
        self.odds = np.log((counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5))
        self.decoded: dict[str, str] = {}
        total = sum((words or {}).values())
        self.words = {word: float(np.log(n / total)) for word, n in (words or {}).items()}
        self.beginnings: set[str] = set()

    def decode(self, written: str) -> str:
        """The likeliest word behind ``written``: a Viterbi search whose states
        are the last two letters."""
        best = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", written):
            char, n = run[1], len(run[0])
            letters = LOOKALIKES.get(char, char)
            cost = SUBSTITUTED * n if char in LOOKALIKES else 0.0
            lengths = (1, 2) if n > 2 else (n,)  # no word has a letter three times in a row
            options = [(x * k, cost + REPEATED * (n - k)) for x in letters for k in lengths]
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for state, (score, word) in best.items():
                for text, price in options:
                    (a, b), total = state, score + price
                    for x in text:
                        c = int(_STATE[ord(x)]) if ord(x) < 128 else 27
                        total += self.odds[a, b, c]
                        a, b = b, c
                    if (a, b) not in new or total > new[a, b][0]:
                        new[a, b] = total, word + text
            best = new
        return max((score + self.odds[a, b, 0], word) for (a, b), (score, word) in best.items())[1]

    def split(self, written: str) -> str:
        """The likeliest words behind characters that stood apart: a Viterbi
        search in which each character goes on with a word or begins one.  Its
        states are the beginning of a frequent word, or the last two letters of
        any other."""
        if not self.beginnings:
            self.beginnings = {word[:k] for word in self.words for k in range(1, len(word) + 1)}
        odds, never = self.odds, float("-inf")
        # A path is the one before it and its last part.
        best: dict[str | tuple[int, int], tuple[float, tuple]] = {}
        start: tuple[float, tuple] = (0.0, ())
        for run in re.finditer(r"(.)\1*", written):
            char, n = run[1], len(run[0])
            cost = SUBSTITUTED if char in LOOKALIKES else 0.0
            letters = [(x, int(_STATE[ord(x)]) if ord(x) < 128 else 27) for x in LOOKALIKES.get(char, char)]
            for k in range(n):
                new: dict[str | tuple[int, int], tuple[float, tuple]] = {}

                def reach(state: str | tuple[int, int], score: float, path: tuple) -> None:
                    if state not in new or score > new[state][0]:
                        new[state] = score, path

                for x, c in letters:
                    score, path = start[0] + cost, (start[1], x)
                    if x in self.beginnings:
                        reach(x, score, path)
                    reach((0, c), score + RARE + odds[0, 0, c], path)
                    for state, (score, path) in best.items():
                        if isinstance(state, tuple):
                            reach((state[1], c), score + cost + odds[state[0], state[1], c], (path, x))
                        elif state + x in self.beginnings:
                            reach(state + x, score + cost, (path, x))
                if k and n > 2:  # no word has a letter three times in a row
                    for state, (score, path) in best.items():
                        reach(state, score + cost + REPEATED, path)
                best = new
                ends = ((s + (odds[at[0], at[1], 0] if isinstance(at, tuple) else self.words.get(at, never)), path) for at, (s, path) in best.items())
                score, path = max(ends, key=lambda end: end[0])
                start = score, (path, " ")
        parts, path = [], start[1]
        while path:
            path, part = path
            parts.append(part)
        return "".join(reversed(parts)).strip()

    def restore(self, text: str) -> str:
        """``text`` with its disguised words restored, in lower case; the rest
        stays as it is.  Numbers and what is mostly made of digits are no words."""
        out, end = [], 0
        for hint in _HINT.finditer(text):
            if hint.start() < end:
                continue
            start, stop = hint.span()
            apart = _SPACED.fullmatch(hint[0])
            if not apart:
                while start > end and not text[start - 1].isspace():
                    start -= 1
                while stop < len(text) and not text[stop].isspace():
                    stop += 1
            written = _MARKS.sub("", text[start:stop]).rstrip("!|+$").lower()
            if len(written) < 3 or _ORDINAL.fullmatch(written) or 5 * sum(map(str.isalpha, written)) < 2 * len(written):
                continue
            if apart:
                out += [text[end:start], self.split(written)]
                end = stop
            else:
                if written not in self.decoded:
                    if len(self.decoded) >= 100_000:
                        self.decoded.clear()
                    self.decoded[written] = self.decode(written)
                out += [text[end:start], self.decoded[written]]
                end = stop
        return "".join([*out, text[end:]])
