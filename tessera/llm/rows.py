"""Plain Python rows in and out of Arrow batches, for tasks that read sorted rows one after the other.

Whole numbers stay exact and missing values stay None, which pandas does not
promise for columns that hold both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

BATCH_ROWS = 8192
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches`` as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], ddl: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches with the columns of ``ddl``, a list like "a long, b string"."""
    names, types = zip(*(field.split() for field in ddl.split(",")))
    for some in batched(rows, BATCH_ROWS):
        yield pa.record_batch([pa.array(column, _TYPES[t]) for column, t in zip(zip(*some), types)], list(names))
