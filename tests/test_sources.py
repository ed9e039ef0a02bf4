"""Round trips and failure safety of the dataset readers and writers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quire.plans.documents import document_files_round_trip
from quire.sources import files
from quire.sources.binary import binary_scan, binary_write, read_from_byte, spread_name, write_raw_files
from quire.sources.positions import count_stored, read_positions, store_in_order
from quire.sources.published import publish, read_published, rewrite_dataset
from quire.sources.raw_files import RangeReader, safe_relative_path
from quire.sources.text import (snapshot_then_append, text_scan_lines, text_scan_whole, text_write_append,
                                text_write_overwrite)


def test_line_scan_splits_every_terminator(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "wb") as f:
        f.write(b"a\r\nb\rc\n\nd")
    assert [r.line for r in text_scan_lines(spark, path).collect()] == ["a", "b", "c", "", "d"]


def test_whole_scan_keeps_crlf_and_skips_empty_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "whole")
    os.makedirs(path)
    with open(os.path.join(path, "one.txt"), "wb") as f:
        f.write("甲\r\n乙\n".encode())
    open(os.path.join(path, "empty.txt"), "wb").close()
    assert [r.body for r in text_scan_whole(spark, path).collect()] == ["甲\r\n乙\n"]


def test_many_files_are_spread_over_folders_and_read_by_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "many")
    texts = {f"{i}.txt": f"\ufeff甲\r\n{i}\r" if i % 9 else "" for i in range(300)}
    rows = spark.createDataFrame([(name, text.encode()) for name, text in texts.items()], "name string, data binary")
    write_raw_files(rows.select(spread_name(F.col("name")).alias("name"), "data"), "name", "data", path)
    with open(os.path.join(path, "beside.txt"), "w") as f:
        f.write("beside")
    with open(os.path.join(path, ".hidden"), "w") as f:
        f.write("hidden")
    assert max(len(names) for _, _, names in os.walk(path)) < 30
    found = text_scan_whole(spark, path, many=True)
    assert found.rdd.getNumPartitions() <= 65
    assert sorted((os.path.basename(r.path), r.body) for r in found.collect()) == sorted(
        [(name, text) for name, text in texts.items() if text] + [("beside.txt", "beside")])
    scanned = binary_scan(spark, path, many=True).where("name != 'beside.txt'").collect()
    assert {r.name: (r.n_bytes, bytes(r.content)) for r in scanned} == {
        name: (len(text.encode()), text.encode()) for name, text in texts.items() if text}


def test_documents_come_back_from_their_files(spark, scratch_dir):
    rows = [(i - 20, f"甲\r\n{i}" if i % 9 else "") for i in range(40)]
    spark.createDataFrame([*rows, (99, None)], "doc_id long, text string").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    found = document_files_round_trip(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == [(i, text + "\n") for i, text in rows]


def test_raw_files_round_trip_exact_bytes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    # Deliberately malformed and empty payloads, made up for the test.
    rows = [("a/b.bin", bytearray(b"\xe4\xb8")), ("c.bin", bytearray("甲乙".encode())), ("e.bin", bytearray())]
    df = spark.createDataFrame(rows, "name string, data binary")
    write_raw_files(df, "name", "data", path)
    for name, data in (("a%2F/b.bin", b"\xe4\xb8"), ("c.bin", "甲乙".encode()), ("e.bin", b"")):
        with open(os.path.join(path, name), "rb") as file:
            assert file.read() == data
    scanned = sorted((r.name, bytes(r.content)) for r in binary_scan(spark, path + "/*").collect())
    assert ("c.bin", "甲乙".encode()) in scanned and all(n != "e.bin" for n, _ in scanned)


def test_safe_relative_path_never_escapes():
    assert safe_relative_path("../../etc/x") == "%2E.%2F/%2E.%2F/etc%2F/x"
    names = ("a:b", "a*b", "a_b", "a%3Ab", "a//b", "a/b", "a", "_a", ".a", "%5Fa", "a%2F/b", "..", ".", "_current", "/", "a/")
    assert len({safe_relative_path(name) for name in names}) == len(names)
    assert safe_relative_path("shared/notes.txt") == "shared%2F/notes.txt"
    with pytest.raises(ValueError):
        safe_relative_path("")


def test_files_may_have_the_name_of_a_folder_or_of_the_manifest(spark, scratch_dir):
    names = ["a", "a/b", "a/b/c", "_manifest", "_manifest/x", ".hidden"]
    df = spark.createDataFrame([(name, bytearray(name.encode())) for name in names], "name string, data binary")
    write_raw_files(df, "name", "data", os.path.join(scratch_dir, "raw"))
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(scratch_dir, "raw"))
    assert {bytes(row.content).decode() for row in found.collect()} == set(names)


def test_a_failed_job_leaves_no_raw_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    rows = spark.range(20).repartition(4).select(F.col("id").cast("string").alias("name"), F.col("id").cast("string").cast("binary").alias("data"))
    failing = F.when(F.col("name") == "13", F.raise_error(F.lit("boom")).cast("binary")).otherwise(F.col("data"))
    with pytest.raises(PySparkException):
        write_raw_files(rows.withColumn("data", failing), "name", "data", path)
    assert os.listdir(scratch_dir) == []
    write_raw_files(rows, "name", "data", path)
    with pytest.raises(PySparkException):
        write_raw_files(rows.limit(1), "name", "data", path)
    assert os.listdir(scratch_dir) == ["raw"] and len(os.listdir(path)) == 20


def test_a_file_above_two_gib_is_read_from_an_offset_by_many_tasks(spark, scratch_dir):
    path, size = os.path.join(scratch_dir, "large.bin"), 5 << 30
    with open(path, "wb") as file:  # takes no space but for its end
        file.truncate(size - 3)
        file.seek(size - 3)
        file.write(b"end")
    rows = read_from_byte(spark, path, size - (20 << 20)).collect()
    assert [row.start for row in sorted(rows)] == [size - (20 << 20), size - (12 << 20), size - (4 << 20)]
    assert bytes(sorted(rows)[-1].data) == bytes((4 << 20) - 3) + b"end"
    assert len(RangeReader({"path": path}).partitions()) == 40


def test_binary_write_keeps_bytes(spark, scratch_dir):
    rows = [(1, bytearray(b"\xff\x00")), (2, bytearray())]
    got = binary_write(spark.createDataFrame(rows, "id int, b binary"), os.path.join(scratch_dir, "b"))
    assert sorted((r.id, bytes(r.b)) for r in got.collect()) == [(1, b"\xff\x00"), (2, b"")]


def test_overwrite_replaces_and_append_keeps(spark, scratch_dir):
    path = os.path.join(scratch_dir, "names")
    first = spark.createDataFrame([("a",), ("b",)], "v string")
    second = spark.createDataFrame([("c",), ("c",)], "v string")
    text_write_overwrite(first, "v", path)
    assert sorted(r.line for r in text_write_overwrite(second, "v", path).collect()) == ["c", "c"]
    assert sorted(r.line for r in text_write_append(first, "v", path).collect()) == ["a", "b", "c", "c"]


def test_overwrite_refuses_its_own_input_and_keeps_it(spark, scratch_dir):
    path = os.path.join(scratch_dir, "own")
    text_write_overwrite(spark.createDataFrame([("a",)], "v string"), "v", path)
    own = text_scan_lines(spark, path)
    with pytest.raises(ValueError):
        text_write_overwrite(own, "line", path)
    assert [r.line for r in text_scan_lines(spark, path).collect()] == ["a"]


def test_overwrite_refuses_nulls_and_keeps_old_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nulls")
    text_write_overwrite(spark.createDataFrame([("keep",)], "v string"), "v", path)
    with pytest.raises(PySparkException):
        text_write_overwrite(spark.createDataFrame([("x",), (None,)], "v string"), "v", path)
    assert [r.line for r in text_scan_lines(spark, path).collect()] == ["keep"]


def test_rewrite_publishes_in_place_and_keeps_old_data_on_failure(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    publish(spark.createDataFrame([("肉和肉",)], "s string"), path)
    done = rewrite_dataset(spark, path, lambda df: df.select(F.replace("s", F.lit("肉"), F.lit("菜")).alias("s")))
    assert [r.s for r in done.collect()] == ["菜和菜"]
    with pytest.raises(PySparkException):
        rewrite_dataset(spark, path, lambda df: df.select(F.raise_error(F.lit("boom")).alias("s")))
    assert [r.s for r in read_published(spark, path).collect()] == ["菜和菜"]


def test_a_stop_at_any_point_of_any_rewrite_leaves_a_readable_dataset(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "store")
    publish(spark.range(1), path)

    def stop(*args):
        raise KeyboardInterrupt

    for size in range(2, 5):
        reader = read_published(spark, path)
        with monkeypatch.context() as stopped:
            stopped.setattr(files, "replace_small", stop)
            with pytest.raises(KeyboardInterrupt):
                rewrite_dataset(spark, path, lambda df: df.unionByName(spark.range(1)))
        assert read_published(spark, path).count() == size - 1
        assert rewrite_dataset(spark, path, lambda df: df.unionByName(spark.range(1))).count() == size
        assert reader.count() == size - 1


def test_publishing_refuses_its_own_input_and_lost_updates(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    stored = publish(spark.range(3), path)
    with pytest.raises(ValueError):
        publish(stored.where("id > 0"), path)

    def meanwhile(df):
        publish(spark.range(7), path)
        return df

    with pytest.raises(RuntimeError):
        rewrite_dataset(spark, path, meanwhile)
    assert read_published(spark, path).count() == 7
    with pytest.raises(ValueError):
        rewrite_dataset(spark, os.path.join(scratch_dir, "none"), lambda df: df)


def test_snapshot_before_append_does_not_see_new_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records")
    spark.createDataFrame([("甲乙",)], "value string").write.parquet(path)
    snapshot, after = snapshot_then_append(spark.createDataFrame([("丙",), ("丁\n戊",)], "value string"), path)
    assert [r.value for r in snapshot.collect()] == ["甲乙"]
    assert sorted(r.value for r in after.collect()) == ["丁\n戊", "丙", "甲乙"]


def test_reads_at_a_position_open_their_own_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ordered")
    rows = spark.range(1000).select((999 - F.col("id")).alias("id"), (F.col("id") % 3).alias("_o"), F.lit(None).alias("x"))
    store_in_order(rows, ["id"], path, block_rows=70)
    assert count_stored(spark, path) == 1000
    for start, n in [(0, 1), (69, 2), (345, 200), (990, 50), (1000, 5), (5000, 5), (3, 0)]:
        found = read_positions(spark, path, start, n)
        assert found.columns == ["id", "_o", "x", "row_pos"]
        assert sorted((r.row_pos, r.id) for r in found.collect()) == [(i, i) for i in range(start, min(start + n, 1000))]
    opened = {os.path.basename(os.path.dirname(file)) for file in read_positions(spark, path, 695, 10).inputFiles()}
    assert opened == {"_block=9", "_block=10"}
    with pytest.raises(ValueError):
        read_positions(spark, path, -1, 5)


def test_empty_tables_have_no_positions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nothing")
    store_in_order(spark.range(0), ["id"], path)
    assert count_stored(spark, path) == 0 and read_positions(spark, path, 0, 5).collect() == []
