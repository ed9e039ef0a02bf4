"""Operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quire.operators.ordered import (following_min, ordered_collect, ordered_concat, reset_running_sums,
                                     sequential_index, take_ordered, zip_by_position)
from quire.operators.replay import hour_chunk, replay_final, replay_versions, write_problem
from quire.operators.rows import distinct_by, flatten_positions, latest_by
from quire.operators.udf import PythonFunction, apply_functions, expand_with_generator


def groups_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice([1, 1, 1, 1, 2, 3])  # group 1 is hot
        order = rnd.choice([None] + list(range(50)))
        rows.append((g, order, i, rnd.choice(["a", "b", None, "", "é"])))
    return rows


@pytest.mark.parametrize("chunk", [None, "bucket"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_collect_and_concat_match_a_sort(spark, chunk, partitions):
    rows = groups_rows()
    df = spark.createDataFrame(rows, "g int, o int, i int, v string").repartition(partitions)
    chunk_col = F.floor(F.col("o") / 8) if chunk else None
    got = {r.g: r.items for r in ordered_collect(df, ["g"], ["o", "i"], "v", chunk=chunk_col).collect()}
    text = {r.g: r.body for r in ordered_concat(df, ["g"], ["o", "i"], "v", chunk=chunk_col).collect()}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        assert got[g] == [r[3] for r in mine]
        assert text[g] == "".join(r[3] for r in mine if r[3] is not None)


def test_ordered_concat_of_all_null_group_is_empty(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None)], "g int, o int, v string")
    assert ordered_concat(df, ["g"], ["o"], "v").first().body == ""


def test_sequential_index_is_consecutive_in_order(spark):
    rnd = random.Random(3)
    keys = [(rnd.randint(0, 50), i) for i in range(997)]  # repeated leading values
    df = spark.createDataFrame(keys, "a int, b int")
    got = sequential_index(df, ["a", "b"], "pos", num_partitions=5).collect()
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(len(keys)))
    assert [(r.a, r.b) for r in by_pos] == sorted(keys)


def test_take_ordered_reads_like_a_cursor(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(5)], "id int, o int")
    got = [(r.row_pos, r.id) for r in take_ordered(df, ["o", "id"], 3, offset=1).collect()]
    assert got == [(1, 3), (2, 2), (3, 1)]
    assert [(r.row_pos, r.id) for r in take_ordered(df, ["o"], 4, offset=3).collect()] == [(3, 1), (4, 0)]
    assert take_ordered(df, ["o"], 3, offset=9).count() == 0


def test_zip_by_position_pairs_and_ignores_surplus(spark):
    left = spark.createDataFrame([(30, "s3"), (10, "s1"), (20, "s2")], "lk int, ln string")
    right = spark.createDataFrame([(5, "c5"), (1, "c1"), (9, "c9"), (7, "c7")], "rk int, rn string")
    got = sorted((r.pos, r.ln, r.rn) for r in zip_by_position(left, right, ["lk"], ["rk"]).collect())
    assert got == [(0, "s1", "c1"), (1, "s2", "c5"), (2, "s3", "c7")]


def test_zip_by_position_fails_when_right_is_short(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "lk int, ln string")
    right = spark.createDataFrame([(1, "x")], "rk int, rn string")
    with pytest.raises(ValueError, match="fewer rows"):
        zip_by_position(left, right, ["lk"], ["rk"])


def brute_replay(writes):
    """Final content, write count and last time per file, by plain iteration."""
    out = {}
    for w in sorted(writes, key=lambda w: (w[1], w[4], w[0])):
        fid, name, mode, body, ts = w
        content, n, last = out.get(name, ("", 0, None))
        content = body if mode == "w" else content + body
        out[name] = (content, n + 1, ts if last is None or ts > last else last)
    return out


def write_log(seed=11, n=300):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        name = rnd.choice(["hot.txt"] * 5 + ["b.txt", "目录/c.txt"])
        ts = t0 + dt.timedelta(minutes=rnd.randint(0, 600))  # ties happen
        rows.append((i, name, rnd.choice(["w", "a", "a", "a"]), rnd.choice(["x", "甲\n", "", "😀"]), ts))
    return rows


def test_replay_final_matches_iteration(spark):
    rows = write_log()
    df = spark.createDataFrame(rows, "frag_id bigint, file_name string, mode string, body string, "
                                     "written_at timestamp_ntz").repartition(5)
    got = replay_final(df, "file_name", "mode", "body", ("written_at", "frag_id"), "w", "written_at",
                       chunk=hour_chunk("written_at")).collect()
    expected = brute_replay(rows)
    assert {r.file_name: (r.content, r.n_writes, r.last_written_at) for r in got} == expected


def test_replay_versions_end_in_the_final_content(spark):
    rows = write_log(seed=5, n=120)
    df = spark.createDataFrame(rows, "frag_id bigint, file_name string, mode string, body string, "
                                     "written_at timestamp_ntz")
    got = replay_versions(df, "file_name", "mode", "body", ("written_at", "frag_id"), "w",
                          chunk=hour_chunk("written_at")).collect()
    for name in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == name), key=lambda r: (r[4], r[0]))
        content, expected = "", []
        for i, r in enumerate(mine, start=1):
            content = r[3] if r[2] == "w" else content + r[3]
            expected.append((i, r[0], content))
        assert sorted((v.version, v.frag_id, v.content) for v in got if v.file_name == name) == expected


def test_write_problem_reasons(spark):
    df = spark.createDataFrame([("w", "x"), ("W", "x"), ("a ", "x"), (None, "x"), ("a", None), ("a", "")],
                               "mode string, body string")
    got = [r[0] for r in df.select(write_problem("mode", "body", "w", "a")).collect()]
    assert got == [None, "bad_mode", "bad_mode", "bad_mode", "null_body", None]


def test_latest_by_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, None), (1, 3, "z"), (2, None, "q"), (2, 1, None)],
                               "k int, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_by(df, ["k"], ["t", "v"], ["t", "v"]).collect()}
    assert got == {1: (5, "b"), 2: (1, None)}


def test_distinct_by_drops_repeated_deliveries(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "id int, v string")
    assert sorted(distinct_by(df, "id").collect()) == [(1, "a"), (2, None)]


def test_flatten_positions_skips_null_groups(spark):
    df = spark.createDataFrame([(1, [["a"], None, [], ["b", None]]), (2, None), (3, [])],
                               "id int, n array<array<string>>")
    got = sorted((r.id, r.pos, r.value) for r in flatten_positions(df, ["id"], "n").collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, None)]


def test_apply_functions_are_independent(spark):
    df = spark.createDataFrame([(1, "abc")], "id int, s string")
    out = apply_functions(df, "s", {
        "up": F.upper,
        "rev": F.reverse,
        "py": PythonFunction(lambda s: s + "!", "string"),
    }, keep=["id"]).first()
    assert (out.id, out.up, out.rev, out.py) == (1, "ABC", "cba", "abc!")


def test_expand_with_generator_numbers_each_rows_output(spark):
    def pieces(text):
        if text is None:
            return
        for part in text.split(","):
            yield part, len(part)

    df = spark.createDataFrame([(1, "a,bb"), (2, None), (3, "")], "id int, s string")
    got = sorted(tuple(r) for r in expand_with_generator(df, ["id"], "s", pieces, "part string, n int").collect())
    assert got == [(1, 0, "a", 1), (1, 1, "bb", 2), (3, 0, "", 0)]


def test_expand_with_generator_splits_a_long_output_into_frames(spark):
    from quire.operators.udf import GENERATED_FRAME_ROWS
    n = 2 * GENERATED_FRAME_ROWS + 7

    def counter(k):
        for i in range(k):
            yield (i * 2,)

    df = spark.createDataFrame([(1, n), (2, 3)], "id int, k int")
    out = expand_with_generator(df, ["id"], "k", counter, "v int")
    got = out.groupBy("id").agg(F.count("*").alias("c"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                F.sum(F.col("v") - 2 * F.col("pos")).alias("off"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, n, 0, n - 1, 0), (2, 3, 0, 2, 0)]


def test_number_in_chunks_matches_a_whole_group_window(spark):
    from quire.operators.ordered import number_in_chunks
    rnd = random.Random(9)
    rows = [(rnd.choice([1, 1, 1, 2]), rnd.randint(0, 40), rnd.choice([None, "a", "b"])) for _ in range(300)]
    rows = sorted(set(rows), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    df = spark.createDataFrame(rows, "g int, t int, s string")
    got = number_in_chunks(df, ["g"], ["t", "s"], F.floor(F.col("t") / 7), name="n", next_cols=["t"]).collect()
    by_group = {}
    for g, t, s in rows:
        by_group.setdefault(g, []).append((t, s))
    expected = set()
    for g, items in by_group.items():
        for i, (t, s) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            expected.add((g, t, s, i + 1, nxt, i + 1 < len(items)))
    assert {(r.g, r.t, r.s, r.n, r.next_t, r.has_next) for r in got} == expected


def test_row_operators_on_small_tables(spark):
    from quire.operators import rows as r
    from quire.sources.ranges import range_source
    ids = range_source(spark, 1, 101)
    mult = r.square_multiples(ids, "id", 3)
    assert mult.count() == 33
    agg = mult.agg(F.sum("id"), F.sum("sq")).first()
    assert (agg[0], int(agg[1])) == (1683, 112761)
    assert int(r.sum_values(range_source(spark, 1, 6), "id").first().total) == 15
    assert int(r.sum_values(range_source(spark, 1, 1), "id").first().total) == 0
    labels = r.project_template(range_source(spark, 1, 15), "id", "item%s", "tag", keep=["id"])
    assert [x.tag for x in labels.orderBy("id").collect()] == [f"item{i}" for i in range(1, 15)]
    people = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, "c", "F")], "id int, name string, sex string")
    assert [x.sex for x in r.fill_defaults(people, {"sex": "M"}).orderBy("id").collect()] == ["M", "M", "F"]
    assert r.fill_defaults(people.drop("sex"), {"sex": "M"}).first().sex == "M"
    names = spark.createDataFrame([("Jefferson",), ("Steven",), ("Tom",), ("Eve",)], "n string")
    assert sorted(x.n for x in r.filter_by_occurrences(names, "n", "e", 2).collect()) == ["Jefferson", "Steven"]
    pair = spark.createDataFrame([(("x", "y"),)], "p struct<a:string,b:string>")
    assert tuple(r.unpack_struct(pair, "p").first()) == ("x", "y")


def test_ordered_concat_with_separator_skips_null_chunks(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 20, None), (1, 40, "c"), (1, 41, None)], "g int, o int, v string")
    chunked = ordered_concat(df, ["g"], ["o"], "v", chunk=F.floor(F.col("o") / 10), sep=",").first().body
    plain = ordered_concat(df, ["g"], ["o"], "v", sep=",").first().body
    assert chunked == plain == "a,c"


def reset_rows(seed=11, n=300):
    """Made-up rows: group 1 is hot, resets are rare, values may be null or zero."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice([1, 1, 1, 2, 3])
        rows.append((g, rnd.randrange(40), i, rnd.random() < 0.15, rnd.choice([None, 0, 1, 5, 17]),
                     rnd.choice([None, 3, 9, 30, 31])))
    rows.append((4, 7, n, True, 2, None))  # a group with one row, a reset
    return rows


RESET_SCHEMA = "g int, t int, id int, reset boolean, v int, landed int"


@pytest.mark.parametrize("chunk_width", [1, 8, 1000])
def test_reset_running_sums_match_a_loop(spark, chunk_width):
    rows = reset_rows()
    df = spark.createDataFrame(rows, RESET_SCHEMA).repartition(5)
    got = reset_running_sums(df, ["g"], ["t", "id"], "reset", {"total": "v"},
                             F.floor(F.col("t") / chunk_width), position="version")
    got = {r.id: (r.version, r.total) for r in got.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for version, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            total = (r[4] or 0) if r[3] else total + (r[4] or 0)
            expected[r[2]] = (version, total)
    assert got == expected


@pytest.mark.parametrize("chunk_width", [1, 8, 1000])
def test_following_min_matches_a_loop(spark, chunk_width):
    rows = reset_rows()
    df = spark.createDataFrame(rows, RESET_SCHEMA).repartition(5)
    got = following_min(df, ["g"], ["t", "id"], "landed", F.floor(F.col("t") / chunk_width), "later_min")
    got = {r.id: r.later_min for r in got.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            later = [x[5] for x in ordered[i + 1:] if x[5] is not None]
            expected[r[2]] = min(later) if later else None
    assert got == expected


@pytest.mark.parametrize("block_runs", [1, 3, 64])
def test_versions_of_a_long_history_join_its_blocks(spark, block_runs):
    # Made-up writes: one file with two replaces far apart, null and rare names, and gaps in time.
    rows = [("long", "w" if i in (0, 40) else "a", f"{i},", i // 2 * 3, i) for i in range(70)]
    rows += [(None, "a", "x", 5, 100), (None, "a", "y", None, 101), ("one", "w", "", 7, 102)]
    writes = spark.createDataFrame(rows, "name string, mode string, body string, at long, id long")
    got = replay_versions(writes, "name", "mode", "body", ("at", "id"), "w", F.col("at"), block_runs=block_runs)
    found = {row.id: (row.version, row.content) for row in got.collect()}
    expected = {i: (i + 1, "".join(f"{j}," for j in range(40 if i >= 40 else 0, i + 1))) for i in range(70)}
    assert found == expected | {100: (1, "x"), 101: (2, "xy"), 102: (1, "")}


@pytest.mark.parametrize("block_runs", [1, 2, 64])
def test_versions_of_odd_writes_move_each_text_once(spark, block_runs):
    # Made-up writes without a text or a mode, and one that comes twice.
    rows = [("f", "a", "x", 1, 1), ("f", "a", None, 1, 2), ("f", None, "y", 2, 3), ("f", "w", None, 9, 4),
            ("f", "a", "z", 9, 5), ("f", "a", "z", 9, 5), (None, "w", "n", 1, 6), (None, None, None, None, 7)]
    writes = spark.createDataFrame(rows, "name string, mode string, body string, at long, id long")
    args = ("name", "mode", "body", ("at", "id"), "w", F.col("at"))
    got = replay_versions(writes, *args, block_runs=block_runs)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert got.columns == ["name", "mode", "body", "at", "id", "version", "content"]
    assert {(r.name, r.version, r.id, r.content) for r in got.collect()} == {
        ("f", 1, 1, "x"), ("f", 2, 2, "x"), ("f", 3, 3, "xy"), ("f", 4, 4, ""), ("f", 5, 5, "z"), ("f", 6, 5, "zz"),
        (None, 1, 6, "n"), (None, 2, 7, "n")}
    assert plan.index("Join") < plan.index("Exchange"), "writes are shuffled again with the texts joined to them"
    assert replay_versions(writes.limit(0), *args, block_runs=block_runs).isEmpty()
