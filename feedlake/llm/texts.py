"""Running a function over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handled at once, so that a task holds few texts as Python objects.
ROWS = 256

#: Bytes that part words, as blanks, and A-Z in lower case; all bytes of non-ASCII characters belong to words.
_WORD_BYTES = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in bytes(range(256)).lower())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def map_column(docs: DataFrame, column: str, function: Callable[[list[Any]], list[pa.Array]], added: str) -> DataFrame:
    """Replace ``column`` by the columns ``added`` ("name type, ..."), which ``function`` makes from a list of its values.

    All other columns of ``docs`` pass through; ``added`` must not clash with them.
    """
    kept = [c for c in docs.columns if c != column]
    fields = docs.select(*(f"`{c}`" for c in kept)).schema
    empty = docs.sparkSession.createDataFrame([], added).schema
    names = empty.names
    schema = type(fields)([*fields.fields, *empty.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                made = function(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], [*kept, *names])

    return docs.mapInArrow(run, schema)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()
