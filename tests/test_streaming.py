"""Streams: exactly-once delivery, idempotent merges and scripted dialogues across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quire.streaming.dialogue import scripted_dialogue
from quire.streaming.ingest import feed, ingest_once
from quire.streaming.merge import of_latest_batch, read_batches, upsert_stream, write_batch

SCHEMA = StructType([StructField("id", LongType()), StructField("v", StringType())])


def drop_file(spark, folder, name, rows, schema=SCHEMA):
    tmp = os.path.join(folder, "_staging_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def test_ingest_once_survives_reruns_and_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    drop_file(spark, src, "f1", [(1, "a"), (2, "b"), (2, "b")])
    first = ingest_once(spark, src, SCHEMA, sink, cp).count()
    drop_file(spark, src, "f2", [(3, "c")])
    second = ingest_once(spark, src, SCHEMA, sink, cp).count()
    third = ingest_once(spark, src, SCHEMA, sink, cp).count()
    assert (first, second, third) == (3, 4, 4)


def test_ingest_dedupes_across_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    drop_file(spark, src, "f1", [(1, "a"), (1, "a")])
    drop_file(spark, src, "f2", [(1, "a"), (2, "b")])
    got = ingest_once(spark, src, SCHEMA, sink, cp, dedupe_keys=["id"], max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "b")]


def test_a_batch_run_again_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    merge = of_latest_batch(["id"])
    assert read_batches(spark, path, SCHEMA).isEmpty()
    write_batch(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA), path, 0)
    for _ in range(2):
        write_batch(spark.createDataFrame([(1, "e"), (None, "f")], SCHEMA), path, 1)
        assert sorted(r.v for r in merge(read_batches(spark, path, SCHEMA)).collect()) == ["c", "e", "f"]


def test_a_batch_stores_only_its_own_keys(spark, scratch_dir):
    src, path = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "t")
    os.makedirs(src)
    drop_file(spark, src, "f1", [(i, "old") for i in range(500)])
    drop_file(spark, src, "f2", [(7, "new")])
    table = upsert_stream(feed(spark, src, SCHEMA, max_files_per_trigger=1), path, os.path.join(scratch_dir, "cp"),
                          of_latest_batch(["id"]))
    assert {r.id: r.v for r in table.collect()} == {i: "new" if i == 7 else "old" for i in range(500)}
    assert {r.batch: r["count"] for r in read_batches(spark, path, SCHEMA).groupBy("batch").count().collect()} == {0: 500, 1: 1}


def test_upsert_stream_keeps_the_newest_per_key(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    schema = StructType([StructField("k", LongType()), StructField("v", StringType()),
                         StructField("seq", LongType())])
    drop_file(spark, src, "f1", [(1, "new", 5), (2, "x", 1)], schema)
    drop_file(spark, src, "f2", [(1, "old", 3), (2, "y", 2)], schema)

    def newest(rows):
        best = rows.groupBy("k").agg(F.max(F.struct("seq", "v")).alias("m"))
        return best.select("k", "m.v", "m.seq")

    got = upsert_stream(feed(spark, src, schema, max_files_per_trigger=1), os.path.join(scratch_dir, "t"),
                        os.path.join(scratch_dir, "cp"), newest)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "new", 5), (2, "y", 2)]


def test_updated_results_are_computed_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    drop_file(spark, src, "f1", [(1, "a"), (1, "b"), (None, "c")])
    drop_file(spark, src, "f2", [(1, "d"), (None, None)])
    computed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    stream = feed(spark, src, SCHEMA, max_files_per_trigger=1).mapInPandas(count, SCHEMA)
    got = upsert_stream(stream, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "cp"),
                        of_latest_batch(["id"]), "update")
    assert {tuple(r) for r in got.collect()} == {(1, "d"), (None, None)}
    assert computed.value == 5


DIALOGUE = StructType([StructField("key", LongType()), StructField("seq", LongType()),
                       StructField("reply", StringType()), StructField("rid", LongType()),
                       StructField("prompts", ArrayType(StringType()))])


def run_dialogue(spark, src, root):
    stream = feed(spark, src, DIALOGUE, max_files_per_trigger=1)
    answers = scripted_dialogue(stream, "key", ["seq", "rid"], "reply", "prompts", "seq", distinct_id="rid")
    return upsert_stream(answers, os.path.join(root, "t"), os.path.join(root, "cp"), of_latest_batch(["key"]), "update")


def test_short_and_full_scripts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    short, full = ["q1", "q2", "q3"], ["q1", "q2", "q3", "END"]
    # Replies r1..r3 are made up for the test.
    rows = [(1, i, f"r{i}", 10 + i, short) for i in (1, 2, 3)] + [(2, i, f"r{i}", 20 + i, full) for i in (1, 2, 3)]
    drop_file(spark, src, "f1", rows, DIALOGUE)
    got = sorted(tuple(r) for r in run_dialogue(spark, src, scratch_dir).collect())
    assert got == [(1, 1, "r1", "q1", "q2"), (1, 2, "r2", "q2", "q3"),
                   (2, 1, "r1", "q1", "q2"), (2, 2, "r2", "q2", "q3"), (2, 3, "r3", "q3", "END")]


def test_late_replies_and_restarts_give_the_in_order_answer(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    script = ["p0", "p1", "p2", "p3"]
    # Made-up replies, delivered late, twice and past the end of the script.
    drop_file(spark, src, "f1", [(7, 5, "e", 5, script), (7, 2, "b", 2, script)], DIALOGUE)
    first = run_dialogue(spark, src, scratch_dir)
    assert sorted((r.seq, r.asked) for r in first.collect()) == [(2, "p0"), (5, "p1")]
    drop_file(spark, src, "f2", [(7, 1, "a", 1, script), (7, 2, "b", 2, script)], DIALOGUE)
    drop_file(spark, src, "f3", [(7, 9, "z", 9, script), (7, 3, None, 3, script)], DIALOGUE)
    final = sorted(tuple(r) for r in run_dialogue(spark, src, scratch_dir).collect())
    assert final == [(7, 1, "a", "p0", "p1"), (7, 2, "b", "p1", "p2"), (7, 3, None, "p2", "p3")]
    again = sorted(tuple(r) for r in run_dialogue(spark, src, scratch_dir).collect())
    assert again == final


def test_reply_prefilter_keeps_every_answerable_reply():
    import random

    import pandas as pd

    from quire.streaming import dialogue

    rng = random.Random(7)
    script = ["q1", "q2", "q3", "END"]
    # Made-up replies: one hot key, many one-reply keys, repeated ids and null orders.
    rows = [(0, rng.randint(0, 50), rid, script) for rid in range(3000)]
    rows += [(k, rng.randint(0, 5), 10_000 + k, script) for k in range(1, 2000)]
    rows += [(0, None, 99_999, script), (5, 1, 10_005, script)]
    rng.shuffle(rows)
    pdf = pd.DataFrame(rows, columns=["key", "seq", "rid", "prompts"])

    def first_per_key(frame):
        frame = frame.drop_duplicates(subset=["key", "rid"])
        frame = frame.sort_values(["key", "seq", "rid"], na_position="last", kind="stable")
        return {k: list(g["rid"])[:3] for k, g in frame.groupby("key")}

    run = dialogue._first_replies("key", ["seq", "rid"], "prompts", "rid")
    out = list(run(pdf.iloc[i:i + 97] for i in range(0, len(pdf), 97)))
    passed = pd.concat(out, ignore_index=True)
    assert first_per_key(passed) == first_per_key(pdf)
    assert (passed["key"] == 0).sum() < 300
