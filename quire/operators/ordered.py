"""Order-sensitive operators over unordered, distributed data.

DataFrames have no row order, so every operator here takes an explicit order
key, which must be a total order where the result depends on it. In the
gathering operators nulls in an order column sort last.

Skew: a single group (a session, a file, a user) may hold a large share of all
rows. ``ordered_collect`` therefore sorts in two levels: first within chunks of
the order key, which spread over many tasks, then it only stitches the sorted
chunks of a group together. The group's result is still one value, so it must
fit in one row, but no task sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quire.functions import col
from quire.session import shared_dir


def _order_struct(order: Sequence[Column | str]) -> Column:
    """A sortable struct of the order key; nulls sort after every value, per field."""
    fields = []
    for i, c in enumerate(order):
        fields += [col(c).isNull().alias(f"_n{i}"), col(c).alias(f"_o{i}")]
    return F.struct(*fields)


def join_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-chunk carries to the rows they were derived from, null-safely.

    ``carry`` holds one row per key combination of ``rows``. Null keys are
    matched like values, so no row is lost to a null group or chunk. The
    null-safe form also keeps Catalyst from inferring not-null filters for
    one branch only, which would make the two scans of the same rows differ
    and so defeat the reuse of their shuffle.
    """
    renamed = carry.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           *[c for c in carry.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = rows[k].eqNullSafe(renamed[f"_key{i}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond).drop(*[f"_key{i}" for i in range(len(keys))])


def _sorted_values() -> Column:
    """Aggregate: the ``_v`` values of a group sorted by ``_o``."""
    return F.transform(F.array_sort(F.collect_list(F.struct("_o", "_v"))), lambda x: x["_v"])


def ordered_collect(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                    value: Column | str, chunk: Column | None = None,
                    name: str = "items") -> DataFrame:
    """Gather ``value`` of each group into an array sorted by ``order``.

    Nulls are kept as elements. ``chunk`` must be non-decreasing in ``order``
    (for example a time bucket of the leading order column); when given, each
    (group, chunk) is sorted on its own task and the group's chunks are then
    concatenated in chunk order.
    """
    rows = df.select(*by, _order_struct(order).alias("_o"), col(value).alias("_v"),
                     (chunk if chunk is not None else F.lit(0)).alias("_c"))
    if chunk is None:
        return rows.groupBy(*by).agg(_sorted_values().alias(name))
    parts = rows.groupBy(*by, "_c").agg(_sorted_values().alias("_vals"))
    whole = parts.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_c").isNull(), "_c", "_vals"))).alias("_parts"))
    return whole.select(*by, F.flatten(F.transform("_parts", lambda p: p["_vals"])).alias(name))


def ordered_concat(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   value: Column | str, chunk: Column | None = None,
                   name: str = "body", sep: str = "") -> DataFrame:
    """Join the non-null ``value`` strings of each group in ``order`` with ``sep``.

    A group whose values are all null gives ''. With ``chunk``, each chunk is
    joined on its own task first (string concatenation is associative), and
    the group then joins its non-empty chunk texts in chunk order.
    """
    rows = df.select(*by, _order_struct(order).alias("_o"), col(value).alias("_v"),
                     (chunk if chunk is not None else F.lit(0)).alias("_c"))
    if chunk is None:
        return rows.groupBy(*by).agg(F.array_join(_sorted_values(), sep).alias(name))
    parts = rows.groupBy(*by, "_c").agg(_sorted_values().alias("_vals"))
    parts = parts.select(*by, "_c", F.when(F.exists("_vals", lambda v: v.isNotNull()),
                                          F.array_join("_vals", sep)).alias("_text"))
    whole = parts.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_c").isNull(), "_c", "_text"))).alias("_parts"))
    return whole.select(*by, F.array_join(F.transform("_parts", lambda p: p["_text"]), sep).alias(name))


def sequential_index(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order`` with no gaps, without one-task windows.

    A global ``row_number()`` moves every row to one task. Instead the rows are
    range-partitioned on the order key (sampled boundaries, so hot values are
    split too), sorted within each partition and numbered locally. The only
    data gathered is one count per partition, whose running total is broadcast
    as each partition's offset; its size is bounded by the partition count.
    The numbered partitions are checkpointed so that counts and local numbers
    always describe the same partitioning, also after a lost executor.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[col(c) for c in order])
              .sortWithinPartitions(*[col(c) for c in order])
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("bigint"))
            .drop("_part", "_row", "_offset"))


def take_ordered(df: DataFrame, order: Sequence[Column | str], n: int, offset: int = 0,
                 name: str = "row_pos") -> DataFrame:
    """The ``n`` rows after ``offset`` in ``order``, like successive cursor reads.

    Fewer rows, or none, come back at the end of the data. Each task keeps only
    its best ``offset + n`` rows, so nothing but that many rows is gathered.
    """
    order_cols = [col(c) for c in order]
    window = df.orderBy(*order_cols).offset(offset).limit(n)
    return window.withColumn(name, (F.row_number().over(Window.orderBy(*order_cols))
                                    + F.lit(offset - 1)).cast("bigint"))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str], name: str = "pos") -> DataFrame:
    """Pair the i-th left row with the i-th right row, each side in its own order.

    Surplus right rows are ignored. A right side with fewer rows than the left
    raises a ``ValueError`` before anything is returned, whatever columns the
    caller goes on to read.
    """
    lnum = sequential_index(left, left_order, name)
    rnum = sequential_index(right, right_order, name)
    if rnum.count() < lnum.count():
        raise ValueError("zip_by_position: the right side has fewer rows than the left")
    return lnum.join(rnum, name).select(name, *left.columns, *right.columns)


def number_in_chunks(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], chunk: Column,
                     name: str = "position", next_cols: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order`` and attach next-row values.

    Adds ``name``, ``next_<c>`` for each ``c`` in ``next_cols`` (null on the
    last row) and ``has_next``. A window over a whole group would put a hot
    group on one task, so the numbering is a distributed prefix sum: rows are
    counted per (group, chunk), the few chunk rows of a group carry the counts
    and the first row of the following chunk, and each row adds its rank
    within its own chunk. ``chunk`` must be non-decreasing in ``order``;
    ``order`` sorts ascending with nulls first, as Spark's ``min`` of a struct
    does.
    """
    order_cols = [col(c) for c in order]
    first_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                            *[F.col(c).alias(f"_x_{c}") for c in next_cols])
    rows = df.withColumn("_chunk", chunk)
    per_chunk = rows.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.min(first_struct).alias("_first"))
    chunks = Window.partitionBy(*by).orderBy("_chunk")
    carry = per_chunk.select(
        *by, "_chunk",
        F.coalesce(F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(chunks).alias("_after"))
    within = Window.partitionBy(*by, "_chunk").orderBy(*order_cols)
    has_next_here = F.lead(F.lit(1)).over(within).isNotNull()
    out = (join_carry(rows, carry, [*by, "_chunk"])
           .withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("bigint"))
           .withColumn("_here", has_next_here))
    for c in next_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("_here"), F.lead(c).over(within))
                             .otherwise(F.col("_after")[f"_x_{c}"]))
    return (out.withColumn("has_next", F.col("_here") | F.col("_after").isNotNull())
            .drop("_chunk", "_before", "_after", "_here"))


def _chunk_windows(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy(F.col("_chunk").asc_nulls_last())


def _reset_or_add(field: str):
    """Fold step over sorted items: a reset item starts over at its value, others add."""
    return lambda acc, x: F.when(x["_reset"], x[field]).otherwise(acc + x[field])


def reset_running_sums(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                       reset: Column | str, values: dict[str, Column | str], chunk: Column,
                       position: str = "version") -> DataFrame:
    """Per group, in ``order``: running totals that start over at every reset row.

    Adds ``position`` (1, 2, ... per group) and one column per entry of
    ``values``: the total of that value (nulls count as 0) from the group's
    latest reset row up to and including the row, or from the group's start
    when no reset precedes it. A reset row's own value is included.

    Like ``number_in_chunks``, no window spans more than one ``chunk`` of a
    group: each (group, chunk) is summed on its own, the chunk rows of a group
    (one per chunk, however many rows) carry each chunk's total at its end,
    and every row adds its own chunk's running total to the carry, or not when
    a reset in its chunk precedes it. A chunk's total is a fold over its rows
    sorted by ``order`` (an associative fold: a reset starts over, any other
    row adds), computed from the rows themselves, so both branches share one
    scan and shuffle. ``chunk`` must be non-decreasing in ``order``, which
    must be a total order without nulls.
    """
    order_cols = [col(c) for c in order]
    names = list(values)
    rows = df.withColumn("_chunk", chunk).withColumn("_reset", F.coalesce(col(reset), F.lit(False)))
    for n in names:
        rows = rows.withColumn(f"_v_{n}", F.coalesce(col(values[n]).cast("bigint"), F.lit(0).cast("bigint")))
    items = F.array_sort(F.collect_list(F.struct(
        F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)]).alias("_o"), "_reset",
        *[f"_v_{n}" for n in names])))
    per_chunk = rows.groupBy(*by, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_reset").alias("_r"), items.alias("_items"))
    for n in names:
        per_chunk = per_chunk.withColumn(f"_t_{n}", F.aggregate(
            "_items", F.lit(0).cast("bigint"), _reset_or_add(f"_v_{n}")))
    chunks = _chunk_windows(by)
    per_chunk = per_chunk.withColumn("_seg", F.sum(F.col("_r").cast("int")).over(
        chunks.rowsBetween(Window.unboundedPreceding, 0)))
    seg_running = (Window.partitionBy(*by, "_seg").orderBy(F.col("_chunk").asc_nulls_last())
                   .rowsBetween(Window.unboundedPreceding, 0))
    for n in names:
        per_chunk = per_chunk.withColumn(f"_e_{n}", F.sum(f"_t_{n}").over(seg_running))
    carry = per_chunk.select(
        *by, "_chunk",
        F.coalesce(F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_n0"),
        *[F.coalesce(F.lag(f"_e_{n}").over(chunks), F.lit(0)).alias(f"_in_{n}") for n in names])
    within = Window.partitionBy(*by, "_chunk").orderBy(*order_cols)
    local = Window.partitionBy(*by, "_chunk", "_lseg").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    out = (join_carry(rows, carry, [*by, "_chunk"])
           .withColumn("_rn", F.row_number().over(within))
           .withColumn("_lseg", F.sum(F.col("_reset").cast("int")).over(
               within.rowsBetween(Window.unboundedPreceding, 0))))
    out = out.withColumn(position, (F.col("_n0") + F.col("_rn")).cast("bigint"))
    for n in names:
        out = out.withColumn(f"_l_{n}", F.sum(f"_v_{n}").over(local))
    for n in names:
        out = out.withColumn(n, F.when(F.col("_lseg") > 0, F.col(f"_l_{n}"))
                             .otherwise(F.col(f"_in_{n}") + F.col(f"_l_{n}")).cast("bigint"))
    helpers = ["_chunk", "_reset", "_rn", "_lseg", "_n0"] + [
        f"{p}_{n}" for n in names for p in ("_v", "_l", "_in")]
    return out.drop(*helpers)


def following_min(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                  value: Column | str, chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the least ``value`` over the rows after each row in its group.

    Null on a group's last row (and where all later values are null). A hot
    group is never windowed whole: the minimum of every (group, chunk) is taken
    by a partial aggregate, a window over the group's few chunk rows gives the
    minimum of all later chunks, and a window within the row's own chunk gives
    the rest. ``chunk`` must be non-decreasing in ``order``, which must be a
    total order.
    """
    order_cols = [col(c) for c in order]
    rows = df.withColumn("_chunk", chunk)
    per_chunk = rows.groupBy(*by, "_chunk").agg(F.min(value).alias("_m"))
    later = per_chunk.select(*by, "_chunk", F.min("_m").over(
        _chunk_windows(by).rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    after = Window.partitionBy(*by, "_chunk").orderBy(*order_cols).rowsBetween(1, Window.unboundedFollowing)
    here = F.min(value).over(after)
    return (join_carry(rows, later, [*by, "_chunk"])
            .withColumn(name, F.least(here, F.col("_later")))
            .drop("_chunk", "_later"))


def carry_forward(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], value: Column | str,
                  chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` up to and including each row in its group.

    Null before the first one. A hot group is never windowed whole: a partial
    aggregate finds the last value of every (group, chunk), a window over the
    group's few chunk rows hands each chunk the latest one before it, and a
    window within the row's own chunk does the rest. Pass a key as ``value``
    and join what is large afterwards. ``chunk`` must be non-decreasing in
    ``order``, which must be a total order.
    """
    order_cols = [col(c) for c in order]
    rows = df.withColumns({"_chunk": chunk, "_value": col(value)})
    last = F.max(F.when(F.col("_value").isNotNull(), F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col("_value").alias("_last"))))
    before = _chunk_windows(by).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*by, "_chunk").agg(last.alias("_of_chunk"))
               .select(*by, "_chunk", F.last("_of_chunk._last", ignorenulls=True).over(before).alias("_earlier")))
    here = F.last("_value", ignorenulls=True).over(
        Window.partitionBy(*by, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0))
    return (join_carry(rows, earlier, [*by, "_chunk"])
            .withColumn(name, F.coalesce(here, F.col("_earlier")))
            .drop("_chunk", "_value", "_earlier"))
