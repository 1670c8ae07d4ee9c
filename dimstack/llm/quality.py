"""Line-first quality rules.

Each line is judged on its own: marks instead of punctuation, menus, shouting
and site boilerplate fail.  Failed lines are taken out, and a document that
loses too much of its text that way is rejected.  So are very short documents
and those that mostly repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.tables import rewrite_texts, small_batches
from dimstack.llm.words import text_blocks, windows, word_hashes

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>»•·"
BOILERPLATE = re.compile(
    r"\b(all rights reserved|terms of (use|services?)|privacy policy|cookies?|enable javascript|click here|"
    r"sign (in|into|up)|log ?in(to)?|logins?|(un)?subscribe[drs]?|newsletters?|share (this|on)|read more|skip to (main )?content)\b",
    re.IGNORECASE,
)
#: Words in a line of boilerplate at most; marks, separators and shouted words
#: per word from which a line fails; share of a text's words that may go.
BOILERPLATE_WORDS, MARKED, SEPARATED, SHOUTED, LOSS = 12, 0.5, 0.25, 0.7, 0.3
MIN_WORDS, REPEATED_PERCENT = 50, 50


def line_fault(line: str) -> str | None:
    """The rule that a line with words fails, or None.  Lines of fewer than
    three words can only be boilerplate."""
    n = len(line.split())
    if n <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if n < 3:
        return None
    if sum(map(line.count, SEPARATORS)) >= max(2, SEPARATED * n):
        return "navigation"
    if sum(map(line.count, SYMBOLS)) >= MARKED * n:
        return "punctuation"
    if line.count("!") >= SHOUTED * n and line.upper() == line:
        return "shouting"
    return None


def repeated_words(words: np.ndarray) -> int:
    """Words inside a window of three that the text holds twice or more."""
    if len(words) < 4:
        return 0
    _, which, count = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    twice = count[which] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(twice)] |= twice
    return int(inside.sum())


def _judge(text: str, words: np.ndarray) -> tuple:
    """The measures of a text, the verdict, and the text without failed lines."""
    n = len(words)
    seen, doubled, lost, good = set(), 0, 0, []
    for line in text.split("\n"):
        held = line.strip(" \t\n\v\f\r") != ""
        doubled += held and line in seen
        seen.add(line)
        fault = line_fault(line) if held else None
        if fault:
            lost += len(line.split())
        else:
            good.append(line)
    repeated = repeated_words(words)
    base_failed = n < MIN_WORDS or 100 * repeated > REPEATED_PERCENT * n
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    loss = lost / n if n else 0.0
    kept = not base_failed and loss <= LOSS
    return n, len(text) - spaces, sum(map(text.count, SYMBOLS)), doubled, repeated, base_failed, kept, loss, "\n".join(good)


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double"
)


def _judge_all(texts: pa.Array) -> Iterator[tuple]:
    ended = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type))
    for _, data, starts in text_blocks(ended):
        words, first = word_hashes(data, starts, fold=False)
        for k in range(len(starts) - 1):
            text = data[starts[k] : starts[k + 1] - 1].tobytes().decode("utf-8", "replace")
            yield _judge(text, words[first[k] : first[k + 1]])


def rate_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by its lines.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text has no words.  A word is a run of characters other than ASCII
    white space.  Returns one row per document: ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that repeat an earlier one), ``n_repeat_words`` (words inside a
    three-word window that occurs again), ``base_failed`` (too short or too
    repetitive), ``kept``, ``lost_share`` (share of words in failed lines).  An
    empty table gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in COLUMNS.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
        for batch in batches:
            columns = list(zip(*(x[:-1] for x in _judge_all(batch.column("text"))))) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], ["doc_id", *names])

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, " + COLUMNS)


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`rate_quality` rejects, and
    without the failed lines of the others.  All columns stay."""
    return rewrite_texts(docs, lambda texts: [x[-1] if x[6] else None for x in _judge_all(texts)])
