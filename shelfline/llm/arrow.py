"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows and bytes that one call of a batch function sees, so that its memory stays small whatever Spark's own batch
#: size. A single longer row is passed on alone.
ROWS_AT_A_TIME = 512
BYTES_AT_A_TIME = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in small parts, never an empty one."""
    for batch in batches:
        left = [batch] if batch.num_rows else []
        while left:
            part = left.pop()
            n = part.num_rows
            if n > rows:
                left += [part.slice(rows), part.slice(0, rows)]
            elif n > 1 and part.nbytes > BYTES_AT_A_TIME:
                left += [part.slice(n // 2), part.slice(0, n // 2)]
            else:
                yield part


def map_rows(df: DataFrame, columns: list[str], function: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``function`` to the values of ``columns`` in slices and return the columns it names.

    ``function`` gets one Python list per column and returns a dict of equally
    long columns in the order of ``schema``.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = function(*(part.column(i).to_pylist() for i in range(len(columns))))
            yield pa.RecordBatch.from_arrays([pa.array(out[n]) for n in names], names)

    return df.select(*columns).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold all rows of one or more keys, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))  # where the last key, which may go on, begins
        if held and held[-1].column(key)[-1].as_py() != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif not held and cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        elif cut:
            raise ValueError(f"rows are not sorted by {key}")
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
