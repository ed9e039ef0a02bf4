"""Applying user functions: independent column functions and row generators.

Built-in column functions run inside Spark's generated code. Opaque Python
functions run as Arrow-batched UDFs, and generators run in ``mapInPandas``,
one Arrow batch at a time; neither moves data to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from quire.session import ship_package


@dataclass(frozen=True)
class PythonFunction:
    """An opaque Python function of one value, with its Spark return type."""
    fn: Callable
    return_type: str


def apply_functions(df: DataFrame, column: str,
                    fns: Mapping[str, Callable[[Column], Column] | PythonFunction],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Apply each function to ``column`` independently, one output column each.

    The functions are not chained: every one sees the original value.
    """
    outputs = []
    if any(isinstance(fn, PythonFunction) for fn in fns.values()):
        ship_package(df.sparkSession)
    for name, fn in fns.items():
        if isinstance(fn, PythonFunction):
            udf = F.udf(fn.fn, fn.return_type, useArrow=True)
            outputs.append(udf(F.col(column)).alias(name))
        else:
            outputs.append(fn(F.col(column)).alias(name))
    return df.select(*keep, *outputs)


# Most generated rows held in memory before they are passed on as one frame.
GENERATED_FRAME_ROWS = 50_000


def expand_with_generator(df: DataFrame, keys: Sequence[str], column: str,
                          generator: Callable[[object], Iterable[tuple]],
                          fields: str, pos: str = "pos") -> DataFrame:
    """Expand each row into the rows ``generator(value)`` yields, numbered from 0.

    ``fields`` is the DDL of the generated tuples, for example
    ``"item string, start int"``. The output holds ``keys``, ``pos`` and the
    generated fields. Rows run in Arrow batches on the executors, and the
    output is passed on in frames of at most ``GENERATED_FRAME_ROWS`` rows, so
    a value that yields very many rows never sits in memory whole.
    """
    ship_package(df.sparkSession)
    in_schema = df.select(*keys).schema
    gen_schema = StructType.fromDDL(fields)
    out_schema = StructType(list(in_schema.fields) + [StructType.fromDDL(f"{pos} int").fields[0]]
                            + list(gen_schema.fields))
    key_names = list(keys)
    gen_names = [f.name for f in gen_schema.fields]

    names = key_names + [pos] + gen_names

    def run(batches):
        for pdf in batches:
            rows = []
            for record in pdf.itertuples(index=False):
                values = record._asdict()
                head = tuple(values[k] for k in key_names)
                for i, item in enumerate(generator(values[column])):
                    rows.append(head + (i,) + tuple(item))
                    if len(rows) >= GENERATED_FRAME_ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return df.select(*keys, column).mapInPandas(run, out_schema)


def expand_groups(df: DataFrame, by: Sequence[str], order: Sequence[str], handler: type, fields: str) -> DataFrame:
    """The rows that ``handler`` makes of each group of ``df``, which it sees row by row in ``order``.

    Each group gets a new ``handler()``. Its ``eval(row)`` yields tuples of
    ``fields`` and may keep what it needs for later rows; ``terminate()`` yields
    the last ones. A group is read by one task, as a stream, so choose groups of
    a bounded size.
    """
    ship_package(df.sparkSession)
    table = df.asTable().partitionBy(*by).orderBy(*order)
    return F.udtf(handler, returnType=fields)(table)
