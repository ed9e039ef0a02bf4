"""Deriving columns from whole Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quire.session import ship_package

Derive = Callable[[pa.RecordBatch], list[pa.Array]]


def with_derived(df: DataFrame, fields: list[T.StructField], start: Callable[[], Derive]) -> DataFrame:
    """``df`` with the columns ``fields``, computed batch by batch.

    ``start`` runs once per task and returns the function that turns a batch
    into one array per field; what it loads is kept for the whole task. A
    column of ``df`` that has the name of a new column is replaced.
    """
    ship_package(df.sparkSession)
    names = {field.name.lower() for field in fields}
    kept = [field for field in df.schema.fields if field.name.lower() not in names]
    schema = T.StructType(kept + fields)
    keep = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + derive(batch), names=schema.names)

    return df.mapInArrow(run, schema)


def texts(column: pa.Array, rows: int = 1000) -> Iterator[list[str]]:
    """The strings of a column in lists of at most ``rows``, null as the empty string."""
    for first in range(0, len(column), rows):
        yield [text or "" for text in column.slice(first, rows).to_pylist()]
