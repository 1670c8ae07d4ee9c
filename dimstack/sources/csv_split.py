"""Per-file CSV splitting run inside tasks (``mapInPandas``).

This module is shipped to the Python workers by value, so executors need
no installed copy of the library."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd

#: Records passed on at a time.
RECORDS = 5000


class MalformedFileError(ValueError):
    """A landing file whose records do not match its header."""


def _reader(text: str):
    return csv.reader(io.StringIO(text, newline=""), strict=True)


def _records(path: str, text: str) -> Iterator[tuple[str, int, list[str], list[str | None]]]:
    try:
        rows = _reader(text)
        header = next(rows, None)
        for number, record in enumerate(filter(None, rows)):
            if len(record) != len(header):
                raise MalformedFileError(f"{path}: record {number + 1} has {len(record)} fields, header has {len(header)}")
            yield path, number, header, [v if v != "" else None for v in record]
    except csv.Error as e:
        raise MalformedFileError(f"{path}: {e}") from e


def split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(path, content)`` batches to one row per record: ``(path,
    record_no, header, fields)``; a blank field becomes NULL, blank lines
    are skipped, and a record whose field count differs from the header's
    fails the task.  No more than :data:`RECORDS` are held at a time."""
    for pdf in batches:
        records = chain.from_iterable(_records(path, content or "") for path, content in zip(pdf["path"], pdf["content"]))
        while some := list(islice(records, RECORDS)):
            yield pd.DataFrame(some, columns=["path", "record_no", "header", "fields"])


def split_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(path, content)`` batches to ``(path, header)``."""
    for pdf in batches:
        paths, headers = [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                header = next(_reader(content or ""), None)
            except csv.Error as e:
                raise MalformedFileError(f"{path}: {e}") from e
            if header is not None:
                paths.append(path)
                headers.append(header)
        if paths:
            yield pd.DataFrame({"path": paths, "header": headers})
