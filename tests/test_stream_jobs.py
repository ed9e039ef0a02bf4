"""Stream jobs fed in several batches, in arrival order, with a restart in between.

The odd tables are cut into files by arrival time; the first half of the files
is streamed, the job stops, the rest arrives and the job runs again on the same
checkpoint. The final stored table must equal the batch answer.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quire.plans import dictionaries, fragments, streams
from quire.sources.tables import read_table
from tests.oracle import assert_matches


def cut_into_files(spark, df, order_col, folder, n_files=4):
    """Write ``df`` as ``n_files`` Parquet files by quantile of ``order_col``; return their names."""
    bounds = df.approxQuantile(order_col, [i / n_files for i in range(1, n_files)], 0.0)
    names = []
    lo = None
    for i in range(n_files):
        hi = bounds[i] if i < len(bounds) else None
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        tmp = os.path.join(folder, f"_tmp{i}")
        part.drop(order_col).coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        names.append((os.path.join(tmp, src), os.path.join(folder, f"part{i}.parquet")))
        lo = hi
    return names


def release(names, upto):
    for src, dst in names[:upto]:
        if not os.path.exists(dst):
            os.rename(src, dst)


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def run_twice(spark, names, run):
    release(names, 2)
    run()
    release(names, len(names))
    return run()


def test_file_contents_upsert_in_arrival_batches(spark, odd, scratch_dir):
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    os.makedirs(feed_dir)
    frags = read_table(spark, odd, "fragments").withColumn("_t", F.unix_micros(F.col("landed_at").cast("timestamp")))
    names = cut_into_files(spark, frags, "_t", feed_dir)
    result = run_twice(spark, names, lambda: streams.file_contents_upsert_from(
        spark, feed_dir, "*.parquet", root, max_files_per_trigger=1))
    assert_matches(result, fragments.FILE_CONTENTS_SQL, odd)


def test_dictionary_upsert_in_batches(spark, odd, scratch_dir):
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    os.makedirs(feed_dir)
    log = read_table(spark, odd, "dict_entries")
    names = cut_into_files(spark, log.withColumn("_t", F.rand(3)), "_t", feed_dir)
    result = run_twice(spark, names, lambda: streams.dictionary_upsert_from(
        spark, feed_dir, "*.parquet", root, max_files_per_trigger=1))
    assert_matches(result, dictionaries.FINAL_ENTRIES_SQL, odd)


def test_student_upsert_with_older_entries_arriving_late(spark, odd, scratch_dir):
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    os.makedirs(feed_dir)
    entries = read_table(spark, odd, "students").withColumn("_t", -F.unix_micros(F.col("entered_at").cast("timestamp")))
    names = cut_into_files(spark, entries, "_t", feed_dir)
    result = run_twice(spark, names, lambda: streams.student_upsert_from(
        spark, feed_dir, "*.parquet", root, max_files_per_trigger=1))
    assert_matches(result, streams.STUDENT_UPSERT_SQL, odd)


def test_dialogue_replay_in_arrival_order(spark, odd, scratch_dir):
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    os.makedirs(feed_dir)
    replies = read_table(spark, odd, "replies").withColumn("_t", F.unix_micros(F.col("arrived_at").cast("timestamp")))
    names = cut_into_files(spark, replies, "_t", feed_dir)
    scripts = read_table(spark, odd, "scripts")
    result = run_twice(spark, names, lambda: streams.dialogue_replay_from(
        spark, feed_dir, "*.parquet", scripts, root, max_files_per_trigger=1))
    assert_matches(result, streams.DIALOGUE_REPLAY_SQL, odd)


def test_fragment_ingest_in_batches_delivers_each_write_once(spark, odd, scratch_dir):
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "job")
    os.makedirs(feed_dir)
    frags = read_table(spark, odd, "fragments").withColumn("_t", F.rand(5))
    names = cut_into_files(spark, frags, "_t", feed_dir)
    result = run_twice(spark, names, lambda: streams.fragment_ingest(
        spark, feed_dir, "*.parquet", root, max_files_per_trigger=1))
    assert_matches(result, streams.FRAGMENT_INGEST_SQL, odd)


def test_event_ingest_reads_a_table_stored_as_a_folder(spark, data_root, scratch_dir):
    events = read_table(spark, os.path.join(data_root, "sf0.001"), "events")
    events.repartition(3).write.parquet(os.path.join(scratch_dir, "events.parquet"))
    assert streams.event_ingest_once(spark, scratch_dir).exceptAll(events).isEmpty()


def test_file_contents_merge_by_hour_in_another_time_zone(spark, scratch_dir):
    import datetime as dt
    # Three made-up writes of one hour that arrive apart.
    rows = [(i, "a.txt", "a", body, dt.datetime(2026, 3, 8, 2, i), dt.datetime(2026, 3, 8 + i, 0, 0))
            for i, body in enumerate("abc")]
    (spark.createDataFrame(rows, "frag_id bigint, file_name string, mode string, body string, "
                                 "written_at timestamp_ntz, landed_at timestamp_ntz")
     .write.parquet(os.path.join(scratch_dir, "fragments.parquet")))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored = [(r.content, r.n_writes) for r in streams.file_contents_upsert(spark, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stored == [("abc", 3)]
