"""Rows in and out of the Arrow batches that Spark hands to Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: StructType, weight: Callable[[tuple], int] = lambda row: 1,
               limit: int = 2000) -> Iterator[pa.RecordBatch]:
    """Batches that end with the row that brings their weight to the limit, or after 2,000 rows."""
    arrow, part, size = to_arrow_schema(schema), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind.type) for values, kind in zip(zip(*part), arrow)], schema=arrow)

    for row in rows:
        part.append(row)
        size += weight(row)
        if size >= limit or len(part) == 2000:
            yield batch()
            part, size = [], 0
    if part:
        yield batch()
