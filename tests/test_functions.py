"""Column functions on small hand-built rows, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions import binary, nested, numeric, text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_count_occurrences_is_non_overlapping_and_case_sensitive(spark):
    df = spark.createDataFrame([("aaaa",), ("The thin the",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(text.count_occurrences("s", "aa")).collect()]
    assert got == [2, 0, None, 0]
    got = [r[0] for r in df.select(text.count_occurrences("s", "th")).collect()]
    assert got == [0, 2, None, 0]
    with pytest.raises(ValueError):
        text.count_occurrences("s", "")


def test_replace_literal_keeps_other_dots(spark):
    assert one(spark, text.replace_literal("s", ".", "。"), "a.b…c.", "s string") == "a。b…c。"
    with pytest.raises(ValueError):
        text.replace_literal("s", "", "x")


def test_format_record_never_prints_null(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "F")], "id bigint, name string, sex string")
    got = [r[0] for r in df.select(text.format_record("%s/%s/%s", "id", "name", "sex")).collect()]
    assert got == [None, "2/b/F"]


def test_char_prefix_counts_code_points(spark):
    df = spark.createDataFrame([("😀ab🙂",), ("甲",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(text.char_prefix("s", 3)).collect()] == ["😀ab", "甲", "", None]


def test_split_lines_handles_every_terminator(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\nd",), ("x\n",), ("",), ("\n\n",)], "s string")
    got = [r[0] for r in df.select(text.split_lines("s")).collect()]
    assert got == [["a", "b", "c", "", "d"], ["x"], [], ["", ""]]


def test_split_words_uses_unicode_white_space(spark):
    s = " a\tb　c d\n\ne "
    assert one(spark, text.split_words("s"), s, "s string") == ["a", "b", "c", "d", "e"]
    assert one(spark, text.split_words("s"), " \t ", "s string") == []


def test_split_first_space(spark):
    df = spark.createDataFrame([("  Tom  Lee ",), ("Solo",), (None,)], "s string")
    got = [tuple(r[0]) if r[0] else None for r in df.select(text.split_first_space("s")).collect()]
    assert got == [("Tom", " Lee"), ("Solo", None), (None, None)]


def test_split_on_spaces_keeps_empty_words(spark):
    assert one(spark, text.split_on_spaces("s"), "a  b\nc ", "s string") == ["a", "", "b", "c", ""]


def test_bytes_round_trip_and_strict_decoding(spark):
    # Deliberately malformed byte strings, made up for the test.
    samples = ["甲乙".encode(), b"\xed\xa0\x80", b"\xc0\xaf", b"\xe4\xb8", b"\xef\xbb\xbfx", b""]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "b binary")
    rows = df.select(binary.is_valid_utf8("b").alias("v"), binary.decode_utf8("b").alias("t")).collect()
    assert [r.v for r in rows] == [True, False, False, False, True, True]
    assert [r.t for r in rows] == ["甲乙", None, None, None, "﻿x", ""]
    enc = spark.createDataFrame([("甲乙",)], "s string").select(
        binary.hex_upper(binary.encode_utf8("s")).alias("h")).first().h
    assert enc == "甲乙".encode().hex().upper()


def test_byte_offsets(spark):
    df = spark.createDataFrame([(bytearray("甲乙丙".encode()),), (bytearray(b"ab"),), (None,)], "b binary")
    tails = [r[0] for r in df.select(binary.byte_suffix("b", 3)).collect()]
    assert tails == ["乙丙".encode(), b"", None]
    patched = [r[0] for r in df.select(binary.overwrite_prefix("b", b"abc")).collect()]
    assert patched == ["abc乙丙".encode(), b"abc", None]
    cut = df.select(binary.decode_utf8(binary.byte_suffix("b", 1))).first()[0]
    assert cut is None


def test_range_sum_is_exact(spark):
    values = [2, 100, -3, 0, 1, 4294967295, 4294967296, 2 ** 62, None]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r[0] for r in df.select(numeric.range_sum("n")).collect()]
    expected = [None if v is None else (v * (v + 1) // 2 if v >= 1 else 0) for v in values]
    assert [None if g is None else int(g) for g in got] == expected
    assert expected[6] == 9223372039002259456
    assert df.select(numeric.range_sum("n")).schema[0].dataType.simpleString() == "decimal(38,0)"


def test_exact_square_never_wraps(spark):
    values = [46341, 3037000500, -(2 ** 63), 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [int(r[0]) for r in df.select(numeric.exact_square("n")).collect()]
    assert got == [v * v for v in values]


def test_multiple_of(spark):
    df = spark.createDataFrame([(v,) for v in [9, -9, 0, 10, None]], "n bigint")
    assert [r[0] for r in df.select(numeric.multiple_of("n", 3)).collect()] == [True, True, True, False, None]
    with pytest.raises(ValueError):
        numeric.multiple_of("n", 0)


def test_parity_of_any_length(spark):
    values = ["8", "70415926" * 5 + "3", "-7", "0012", "", " 12", "+7", "1e5", "0x1f", "٣", "--3", "12\n", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(numeric.parity_of_digits("d")).collect()]
    assert got == ["even", "odd", "odd", "even"] + [None] * 9


def test_array_sums(spark):
    df = spark.createDataFrame([([],), ([1, None],), (None,), ([2 ** 62, 2 ** 62, 2 ** 62],)], "a array<bigint>")
    rows = df.select(nested.array_sum("a").alias("s"), nested.array_sum_present("a").alias("p"),
                     nested.count_present("a").alias("n")).collect()
    assert [None if r.s is None else int(r.s) for r in rows] == [0, None, None, 3 * 2 ** 62]
    assert [int(r.p) for r in rows] == [0, 1, 0, 3 * 2 ** 62]
    assert [r.n for r in rows] == [0, 1, 0, 3]


def test_invert_map_last_duplicate_wins(spark):
    df = spark.createDataFrame([([("a", "x"), ("c", "x"), ("d", None), ("e", "y")],)],
                               "e array<struct<k:string,v:string>>")
    got = df.select(nested.invert_map(F.map_from_entries("e"))).first()[0]
    assert got == {"x": "c", "y": "e"}


def test_invert_twice_restores_a_one_to_one_map(spark):
    df = spark.createDataFrame([({"a": "b", "c": "d"},)], "m map<string,string>")
    assert df.select(nested.invert_map(nested.invert_map("m"))).first()[0] == {"a": "b", "c": "d"}


def test_last_position_per_key(spark):
    got = one(spark, nested.last_position_per_key("ks"), ["x", "y", None, "x"], "ks array<string>")
    assert [(r.k, r.pos) for r in got] == [("x", 3), ("y", 1)]


def test_lookups(spark):
    df = spark.createDataFrame([({"drink": None}, [7]), ({"Drink": "tea"}, []), (None, None)],
                               "m map<string,string>, a array<bigint>")
    rows = df.select(nested.has_key("m", "drink").alias("h"), nested.element_at0("a", 0).alias("f")).collect()
    assert [(r.h, r.f) for r in rows] == [(True, 7), (False, None), (False, None)]


def test_pack_map_keeps_null_values(spark):
    df = spark.createDataFrame([(1, "a", None)], "id bigint, name string, sex string")
    got = df.select(nested.pack_map(id="id", name="name", sex="sex")).first()[0]
    assert got == {"id": "1", "name": "a", "sex": None}


def test_zip_to_map_last_duplicate_wins_and_short_values_fail(spark):
    df = spark.createDataFrame([(["x", "y", "x"], ["1", "2", "3"]), (["x"], ["1", "2"]), (None, None)],
                               "ks array<string>, vs array<string>")
    got = [r[0] for r in df.select(nested.zip_to_map("ks", "vs")).collect()]
    assert got == [{"x": "3", "y": "2"}, {"x": "1"}, None]
    short = spark.createDataFrame([(["x", "y"], ["1"])], "ks array<string>, vs array<string>")
    with pytest.raises(Exception):
        short.select(nested.zip_to_map("ks", "vs")).collect()


def test_split_head_rest_binds_fields(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6, 7],), ([1, 2, 3],)], "a array<bigint>")
    got = [tuple(r[0]) for r in df.select(nested.split_head_rest("a", ["a1", "b1", "c1"])).collect()]
    assert got == [(1, 2, 3, [4, 5, 6, 7]), (1, 2, 3, [])]
    with pytest.raises(Exception):
        spark.createDataFrame([([1],)], "a array<bigint>").select(
            nested.split_head_rest("a", ["a1", "b1", "c1"])).collect()


def test_lookup_or_fail(spark):
    df = spark.createDataFrame([({"a": "b"}, ["w", "x"])], "m map<string,string>, l array<string>")
    row = df.select(nested.lookup_or_fail("m", "a").alias("v"), nested.lookup_or_fail("l", 1).alias("i")).first()
    assert (row.v, row.i) == ("b", "x")
    with pytest.raises(Exception):
        df.select(nested.lookup_or_fail("m", "z")).collect()
    with pytest.raises(Exception):
        df.select(nested.lookup_or_fail("l", 2)).collect()


def test_last_positions_of_a_long_list_take_one_sort(spark):
    keys = [f"k{i % 3000}" for i in range(9000)]
    found = one(spark, nested.last_position_per_key("ks"), keys, "ks array<string>")
    assert {row["k"]: row["pos"] for row in found} == {key: i for i, key in enumerate(keys)}
