"""Row-level operators: repeated deliveries, latest entries, defaults, flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quire.functions import col


def distinct_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for feeds where rows with equal keys are identical copies.

    Because the copies are identical, a plain ``distinct`` over the projected
    columns is exact. It runs as a hash aggregate with map-side partial
    deduplication, and since no column can be pruned through it, every branch
    of a job that reads the deduplicated rows shares one scan and one shuffle.
    (``dropDuplicates(key)`` keeps ``first()`` of the other columns, a
    sort-based aggregate over strings, and lets each branch prune differently.)
    Project first so only the needed columns move.
    """
    return df.distinct()


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row with the greatest ``order``.

    ``max(struct(order..., values...))`` is an ordinary partial aggregate: each
    task reduces its rows to one per key before the shuffle, so a key holding a
    third of the table costs no more than any other. Null fields sort lowest.
    Remaining ties are broken by the values themselves, which keeps the result
    deterministic.
    """
    order_cols = [col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.max(F.struct(*order_cols, *[F.col(v) for v in values])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values]))


def fill_default(c: Column | str, default: str) -> Column:
    """The given value when it is neither null nor empty, else ``default``."""
    v = col(c)
    return F.when(v.isNull() | (v == F.lit("")), F.lit(default)).otherwise(v)


def flatten_positions(df: DataFrame, keys: Sequence[str], nested: str,
                      pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per inner element of an ``array<array<T>>`` column, numbered from 0.

    Null outer arrays give no rows; null inner arrays are dropped before
    numbering (``flatten`` would otherwise turn the whole row null); null
    elements stay as rows. Narrow: no shuffle.
    """
    inner = F.filter(F.col(nested), lambda a: a.isNotNull())
    return (df.where(F.col(nested).isNotNull())
            .select(*keys, F.posexplode(F.flatten(inner)).alias(pos, value))
            .withColumn(pos, F.col(pos).cast("int")))


def unpack_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Spread the fields of a struct column over top-level columns."""
    return df.select(*keep, f"{column}.*")


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Supply defaults for missing fields: null or empty values, or absent columns.

    Given values win and are kept exactly, white space included.
    """
    out = df
    for name, value in defaults.items():
        out = out.withColumn(name, fill_default(name, value) if name in df.columns else F.lit(value))
    return out


def filter_divisible(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows whose integer ``column`` is a multiple of ``k``; nulls are dropped."""
    from quire.functions.numeric import multiple_of
    return df.where(multiple_of(column, k))


def square_multiples(df: DataFrame, column: str, k: int, name: str = "sq") -> DataFrame:
    """Multiples of ``k`` with their exact squares as ``decimal(38,0)``."""
    from quire.functions.numeric import exact_square
    return filter_divisible(df, column, k).withColumn(name, exact_square(column))


def filter_by_occurrences(df: DataFrame, column: str, needle: str, n: int) -> DataFrame:
    """Rows whose text holds exactly ``n`` non-overlapping occurrences of ``needle``."""
    from quire.functions.text import count_occurrences
    return df.where(count_occurrences(column, needle) == n)


def project_template(df: DataFrame, column: str, template: str, name: str,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Map each value to a label from a ``%s`` template; null values give null."""
    from quire.functions.text import format_record
    return df.select(*keep, format_record(template, column).alias(name))


def sum_values(df: DataFrame, column: str, by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Exact total of an integer column per group (or overall); 0 when no values.

    A partial aggregate: every task sums its rows before the shuffle.
    """
    total = F.coalesce(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    return df.groupBy(*by).agg(total.alias(name))
