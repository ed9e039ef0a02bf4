"""Replaying write logs into file contents.

A write log holds one row per write to a named file: ``replace`` writes start
the file over, ``append`` writes add to its end with no separator. Writes apply
in a total order (a timestamp, ties broken by the write id), not in arrival
order, so late rows land where they belong.

Only the writes from a file's last replace onward shape its final content.
Replaying is an associative fold, so runs of writes (a file's writes within one
chunk of time) are folded on many tasks and then combined per file; a file
receiving a large share of all writes is never sorted on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quire.functions import col
from quire.operators.ordered import join_carry
from quire.session import work_path
from quire.sources.tables import materialize


def hour_chunk(ts: Column | str) -> Column:
    """Hour of a zone-free timestamp: non-decreasing in time, so usable as a sort chunk.

    Built from the wall-clock fields, so it is zone-free too and the session's
    time zone has no part in it.
    """
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def write_problem(mode: Column | str, body: Column | str,
                  replace: str, append: str) -> Column:
    """Why a write cannot be applied: 'bad_mode', 'null_body', or null when valid.

    Modes compare exactly; case and white space matter.
    """
    m, b = col(mode), col(body)
    return (F.when(m.isNull() | ~m.isin(replace, append), F.lit("bad_mode"))
            .when(b.isNull(), F.lit("null_body")))


def _fold_tail(items: Column, is_replace: str, text: str) -> Column:
    """Join the ``text`` of the items from the last replace on (all items if none)."""
    flags = F.transform(items, lambda x: x[is_replace])
    from_end = F.array_position(F.reverse(flags), True)
    first = F.when(from_end > 0, F.size(items) - from_end + 1).otherwise(F.lit(1))
    live = F.slice(items, first, F.size(items) - first + 1)
    return F.array_join(F.transform(live, lambda x: x[text]), "")


def mark_live(writes: DataFrame, file: str, mode: str, order: Sequence[str], replace: str, name: str) -> DataFrame:
    """Add ``name``: whether a write still shapes its file.

    These are the file's last replace and all after it, or all if none
    replaces. Each task reduces its rows to one cut per file before the shuffle.
    """
    key = F.struct(*[F.col(c) for c in order])
    cuts = writes.groupBy(file).agg(F.max(F.when(F.col(mode) == replace, key)).alias("_cut"))
    return (join_carry(writes, cuts, [file])
            .withColumn(name, F.col("_cut").isNull() | (key >= F.col("_cut"))).drop("_cut"))


def live_writes(writes: DataFrame, file: str, mode: str, order: Sequence[str], replace: str) -> DataFrame:
    """The writes that still shape each file.

    Replaying them gives the same contents as replaying ``writes``, also after
    the same further writes are added to both, however late. Repeated
    deliveries may be dropped before or after.
    """
    return mark_live(writes, file, mode, order, replace, "_live").where("_live").drop("_live")


def replay_runs(writes: DataFrame, file: str, mode: str, body: str,
                order: Sequence[str], replace: str, time_col: str,
                chunk: Column | None = None) -> DataFrame:
    """Fold each (file, chunk) run of writes into one summary row.

    Columns: ``file, _c`` (chunk), ``_r`` (the run replaces), ``_b`` (its text
    from its last replace on), ``_n`` (writes) and ``_last`` (latest time).
    Summaries of disjoint runs combine with ``fold_runs``, so a stored table of
    them lets a stream recompute only the runs new writes land in.
    """
    key = F.struct(*[F.col(c) for c in order])
    rows = writes.select(file, key.alias("_k"), (F.col(mode) == F.lit(replace)).alias("_r"),
                         F.col(body).alias("_b"), F.col(time_col).alias("_t"),
                         (chunk if chunk is not None else F.lit(0)).alias("_c"))
    runs = rows.groupBy(file, "_c").agg(
        F.array_sort(F.collect_list(F.struct("_k", "_r", "_b"))).alias("_items"),
        F.count(F.lit(1)).alias("_n"), F.max("_t").alias("_last"))
    return runs.select(file, "_c", F.array_contains(F.transform("_items", lambda x: x["_r"]), True).alias("_r"),
                       _fold_tail(F.col("_items"), "_r", "_b").alias("_b"), "_n", "_last")


def fold_runs(runs: DataFrame, file: str, content: str = "content") -> DataFrame:
    """Combine run summaries per file in chunk order into the final content."""
    files = runs.groupBy(file).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_c").isNull().alias("_cn"), "_c", "_r", "_b"))).alias("_runs"),
        F.sum("_n").cast("bigint").alias("n_writes"), F.max("_last").alias("last_written_at"))
    return files.select(file, _fold_tail(F.col("_runs"), "_r", "_b").alias(content),
                        "n_writes", "last_written_at")


def replay_final(writes: DataFrame, file: str, mode: str, body: str,
                 order: Sequence[str], replace: str, time_col: str,
                 chunk: Column | None = None, content: str = "content") -> DataFrame:
    """Final content per file from valid, deduplicated writes.

    Returns ``file, content, n_writes, last_written_at``. Replaying is an
    associative fold: a run of writes reduces to (did it replace?, text from
    its last replace on), and two runs combine by taking the later one if it
    replaced, else concatenating. So each (file, chunk) run is folded on its
    own task and each file then folds its few chunk results in chunk order:
    one scan, no join, and no task sorts a whole hot file. ``chunk`` must be
    non-decreasing in ``order``. ``body`` must be a string column; byte logs
    are replayed on their raw bytes cast to string and cast back by the caller.
    """
    runs = replay_runs(writes, file, mode, body, order, replace, time_col, chunk)
    return fold_runs(runs, file, content)


def _in_segments(writes: DataFrame, file: str, is_replace: Column, order: Sequence[str], chunk: Column) -> DataFrame:
    """Add each write's ``version`` and its ``_segment``: the file and the version of the replace that it builds on.

    The file's name is in ``_segment`` only. Windows over a whole file see one
    row per chunk. Chunks and segments are keyed by structs, which are never
    null, so that a join finds the rows where a window left them.
    """
    rows = writes.withColumn("_run", F.struct(F.col(file).alias("file"), chunk.alias("chunk"))).drop(file)
    ordered = Window.partitionBy("_run").orderBy(*order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    ranked = (rows.withColumn("_rank", F.row_number().over(so_far))
              .withColumn("_replaced", F.max(F.when(is_replace, F.col("_rank"))).over(so_far)))
    # The last write of a chunk knows how many there are and which one replaced last.
    chunks = (ranked.withColumn("_next", F.lead("_rank").over(ordered)).where(F.col("_next").isNull())
              .select("_run", "_run.*", F.col("_rank").alias("_writes"), F.col("_replaced").alias("_last")))
    earlier = (Window.partitionBy("file").orderBy(F.col("chunk").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (chunks.withColumn("_n0", F.coalesce(F.sum("_writes").over(earlier), F.lit(0)))
             .withColumn("_open", F.coalesce(F.max(F.col("_n0") + F.col("_last")).over(earlier), F.lit(1))))
    start = F.coalesce(F.col("_n0") + F.col("_replaced"), F.col("_open"))
    return (ranked.join(carry.select("_run", "_n0", "_open"), "_run")
            .withColumn("version", (F.col("_n0") + F.col("_rank")).cast("bigint"))
            .withColumn("_segment", F.struct("_run.file", start.alias("start")))
            .drop("_run", "_rank", "_replaced", "_n0", "_open"))


def _texts_before(placed: DataFrame, mode: str, body: str, order: Sequence[str], replace: str) -> DataFrame:
    """The text that each ``_block`` of a ``_segment`` starts from, except for the first one.

    Every block sends its own text to all later ones, so a long history is
    spread over as many tasks as it has blocks.
    """
    # Stored, since its size is known then: few long histories are broadcast, and all other writes stay where they are.
    ends = materialize(placed.where("_block > 0").groupBy("_segment").agg(F.max("_block").alias("_end")),
                       work_path(placed.sparkSession, "long-segments"))
    followed = join_carry(placed, ends, ["_segment"]).where("_block < _end")
    runs = replay_runs(followed, "_segment", mode, body, order, replace, order[0], chunk=F.struct("_block", "_end"))
    sent = runs.select("_segment", F.col("_c._block").alias("_from"), "_b",
                       F.explode(F.sequence(F.col("_c._block") + 1, F.col("_c._end"))).alias("_block"))
    return sent.groupBy("_segment", "_block").agg(F.array_join(
        F.array_sort(F.collect_list(F.struct("_from", "_b")))["_b"], "").alias("_before"))


def replay_versions(writes: DataFrame, file: str, mode: str, body: str,
                    order: Sequence[str], replace: str, chunk: Column,
                    content: str = "content", block_runs: int = 64) -> DataFrame:
    """The content of each file right after every write, numbered from 1.

    A replace and the writes up to the next one are a segment, which is cut into
    blocks of ``block_runs`` writes. A write's content is the text before its
    block and that of the block up to itself. So texts are sent on once per
    block, not per write, and no task holds more of a file's history than that.
    The output is inherently quadratic in the length of an append-only stretch
    of writes.
    """
    placed = _in_segments(writes, file, F.col(mode) == F.lit(replace), order, chunk)
    # Stored, since both the blocks and the texts before them come from here.
    placed = materialize(placed.withColumn("_block", F.floor((F.col("version") - F.col("_segment.start")) / block_runs)),
                         work_path(writes.sparkSession, "placed-writes"))
    so_far = Window.partitionBy("_segment", "_block").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    texts = placed.withColumn("_text", F.array_join(F.collect_list(body).over(so_far), ""))
    before = _texts_before(placed, mode, body, order, replace)
    columns = [F.col("_segment.file").alias(file) if c == file else c for c in writes.columns]
    return (texts.join(before, ["_segment", "_block"], "left")
            .select(*columns, "version", F.concat(F.coalesce("_before", F.lit("")), "_text").alias(content)))
