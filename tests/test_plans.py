"""Each job against its SQL statement on the smallest tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quire.functions.nested import invert_map
from quire.plans import (activity, calls, dictionaries, documents, fragments, names, numbers, pages,
                         payloads, people, streams, students)
from tests.oracle import assert_matches

CASES = [
    (dictionaries.dictionary_build, dictionaries.FINAL_ENTRIES_SQL),
    (dictionaries.dictionary_invert, dictionaries.INVERTED_SQL),
    (dictionaries.dictionary_lookup, dictionaries.LOOKUP_SQL),
    (dictionaries.parallel_lists_to_map, dictionaries.PARALLEL_LISTS_SQL),
    (streams.dictionary_upsert, dictionaries.FINAL_ENTRIES_SQL),
    (calls.drink_lookup, calls.DRINK_LOOKUP_SQL),
    (calls.num_bindings, calls.NUM_BINDINGS_SQL),
    (calls.he_totals, calls.HE_TOTALS_SQL),
    (calls.totals_per_function, calls.TOTALS_PER_FUNCTION_SQL),
    (calls.open_messages, calls.OPEN_MESSAGES_SQL),
    (names.flatten_nested, names.FLATTENED_SQL),
    (names.names_with_two_e, names.NAMES_WITH_TWO_E_SQL),
    (fragments.file_version_history, fragments.FILE_VERSIONS_SQL),
    (fragments.file_head_chars, fragments.FILE_HEADS_SQL),
    (fragments.file_tail_from_byte, fragments.FILE_TAILS_SQL),
    (fragments.file_patch_prefix, fragments.FILE_PATCH_SQL),
    (fragments.file_contents_replay, fragments.FILE_CONTENTS_SQL),
    (streams.file_contents_upsert, fragments.FILE_CONTENTS_SQL),
    (fragments.file_rewrite_replace, fragments.FILE_REWRITE_SQL),
    (fragments.file_lines, fragments.FILE_LINES_SQL),
    (fragments.snapshot_then_append_counts, fragments.SNAPSHOT_COUNTS_SQL),
    (fragments.invalid_writes, fragments.INVALID_WRITES_SQL),
    (fragments.file_write_stats, fragments.FILE_WRITE_STATS_SQL),
    (fragments.file_size_history, fragments.FILE_SIZES_SQL),
    (fragments.late_writes, fragments.LATE_WRITES_SQL),
    (fragments.fragment_heads, fragments.FRAGMENT_HEADS_SQL),
    (fragments.fragment_utf8, fragments.FRAGMENT_UTF8_SQL),
    (fragments.fragment_words, fragments.FRAGMENT_WORDS_SQL),
    (streams.fragment_ingest_once, streams.FRAGMENT_INGEST_SQL),
    (streams.event_ingest_once, streams.EVENT_INGEST_SQL),
    (students.student_history, students.STUDENT_HISTORY_SQL),
    (students.student_intake, students.STUDENT_INTAKE_SQL),
    (streams.student_upsert, streams.STUDENT_UPSERT_SQL),
    (students.students_with_defaults, students.STUDENTS_WITH_DEFAULTS_SQL),
    (students.intake_lines, students.INTAKE_LINES_SQL),
    (students.student_fields, students.STUDENT_FIELDS_SQL),
    (students.student_name_parts, students.STUDENT_NAME_PARTS_SQL),
    (payloads.binary_file_replay, payloads.BINARY_FILE_REPLAY_SQL),
    (payloads.payload_files, payloads.PAYLOAD_FILES_SQL),
    (payloads.stored_payloads, payloads.STORED_PAYLOADS_SQL),
    (payloads.decoded_payloads, payloads.DECODED_PAYLOADS_SQL),
    (payloads.payload_tails, payloads.PAYLOAD_TAILS_SQL),
    (payloads.payload_quality, payloads.PAYLOAD_QUALITY_SQL),
    (calls.kwargs_key_variants, calls.KWARGS_KEY_VARIANTS_SQL),
    (payloads.patched_payloads, payloads.PATCHED_PAYLOADS_SQL),
    (pages.page_snapshot, pages.PAGE_SNAPSHOT_SQL),
    (pages.next_fetches, pages.NEXT_FETCHES_SQL),
    (pages.cursor_pages, pages.CURSOR_PAGES_SQL),
    (pages.page_changes, pages.PAGE_CHANGES_SQL),
    (pages.url_functions, pages.URL_FUNCTIONS_SQL),
    (documents.document_lines_round_trip, documents.DOCUMENT_LINES_SQL),
    (documents.document_files_round_trip, documents.DOCUMENT_FILES_SQL),
    (documents.replace_full_stops, documents.FULL_STOPS_REPLACED_SQL),
    (documents.count_th, documents.TH_COUNTS_SQL),
    (documents.document_word_filter, documents.WORDS_WITH_TWO_E_SQL),
    (people.names_overwritten, people.NAMES_OVERWRITTEN_SQL),
    (people.names_appended, people.NAMES_APPENDED_SQL),
    (people.suppliers_with_customers, people.ZIP_SQL),
    (activity.conversation_transcripts, activity.CONVERSATION_TRANSCRIPTS_SQL),
    (activity.conversation_role_last_text, activity.ROLE_LAST_TEXT_SQL),
    (activity.event_type_sequences, activity.EVENT_SEQUENCES_SQL),
    (activity.session_progress, activity.SESSION_PROGRESS_SQL),
    (activity.session_replies, activity.SESSION_REPLIES_SQL),
    (activity.session_transcripts, activity.SESSION_TRANSCRIPTS_SQL),
    (streams.dialogue_replay, streams.DIALOGUE_REPLAY_SQL),
    (streams.conversation_dialogue, streams.CONVERSATION_DIALOGUE_SQL),
    (numbers.triangular_numbers, numbers.TRIANGULAR_SQL),
    (numbers.parity_labels, numbers.PARITY_SQL),
    (numbers.multiples_of_three, numbers.MULTIPLES_SQL),
    (numbers.squares_of_multiples, numbers.SQUARES_SQL),
    (numbers.item_tags, numbers.ITEM_TAGS_SQL),
    (activity.session_gaps, activity.SESSION_GAPS_SQL),
    (dictionaries.dictionary_stats, dictionaries.DICTIONARY_STATS_SQL),
    (dictionaries.dictionary_changes, dictionaries.DICTIONARY_CHANGES_SQL),
    (names.name_frequencies, names.NAME_FREQUENCIES_SQL),
    (fragments.write_log_compact, fragments.COMPACTED_WRITES_SQL),
    (fragments.file_word_index, fragments.FILE_WORD_INDEX_SQL),
    (fragments.published_file_corrections, fragments.FILE_CORRECTIONS_SQL),
    (pages.page_serve_stored, pages.SERVED_PAGES_SQL),
    (pages.page_outages, pages.PAGE_OUTAGES_SQL),
    (pages.fetches_by_tenths, pages.FETCHES_BY_TENTHS_SQL),
    (activity.script_dropoff, activity.SCRIPT_DROPOFF_SQL),
    (activity.prompt_answers, activity.PROMPT_ANSWERS_SQL),
]


def table_sets(data_root):
    return [os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_statement(spark, data_root, job, sql):
    for tables in table_sets(data_root):
        if os.path.isdir(tables):
            assert_matches(job(spark, tables), sql, tables)


def test_flagship_row_counts(spark, data_root):
    assert documents.document_word_filter(spark, os.path.join(data_root, "sf0.001")).count() == 10233
    assert documents.document_word_filter(spark, os.path.join(data_root, "sf0.01")).count() == 51595


def test_inverted_kwargs_match_a_dictionary_comprehension(spark, data_root):
    for tables in table_sets(data_root):
        got = {r.call_id: r.inverted for r in calls.inverted_kwargs(spark, tables).collect()}
        src = pd.read_parquet(os.path.join(tables, "call_args.parquet"))
        for call_id, kwargs in zip(src.call_id, src.kwargs):
            if kwargs is None:
                assert got[call_id] is None
                continue
            items = list(kwargs.items()) if isinstance(kwargs, dict) else [tuple(kv) for kv in kwargs]
            assert got[call_id] == {v: k for k, v in items if v is not None}


def test_inverting_twice_restores_one_to_one_maps(spark, data_root):
    df = calls.calls(spark, os.path.join(data_root, "odd"))
    twice = df.select("kwargs", invert_map(invert_map("kwargs")).alias("back")).collect()
    for r in twice:
        if r.kwargs and None not in r.kwargs.values() and len(set(r.kwargs.values())) == len(r.kwargs):
            assert r.back == r.kwargs


def test_fragment_sentences_match_the_generator(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in fragments.fragment_sentences(spark, tables).collect())
    src = pd.read_parquet(os.path.join(tables, "fragments.parquet")).drop_duplicates("frag_id")
    expected = sorted((int(f), i, s, st) for f, body in zip(src.frag_id, src.body)
                      for i, (s, st) in enumerate(fragments.sentences(body)))
    assert got == expected


def test_zip_by_position_fails_without_enough_customers(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    few = os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(tables, "supplier.parquet")).write.parquet(os.path.join(few, "supplier.parquet"))
    (spark.read.parquet(os.path.join(tables, "customer.parquet")).limit(3)
     .write.parquet(os.path.join(few, "customer.parquet")))
    with pytest.raises(Exception):
        people.suppliers_with_customers(spark, few).collect()


def test_write_lag_ignores_the_session_time_zone(spark, scratch_dir):
    import datetime as dt
    tables = os.path.join(scratch_dir, "tables")
    # Written inside the hour that New York skips on that day.
    written, landed = dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 4, 0, 0, 999999)
    rows = [(1, "a.txt", "w", "x", written, landed), (1, "a.txt", "w", "x", written, landed)]
    spark.createDataFrame(rows, "frag_id bigint, file_name string, mode string, body string, "
                                "written_at timestamp_ntz, landed_at timestamp_ntz"
                          ).write.parquet(os.path.join(tables, "fragments.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = fragments.file_write_stats(spark, tables).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.n_replace, row.max_lag_seconds) == (1, 5400)


def test_page_changes_on_built_fetches(spark, scratch_dir):
    import datetime as dt
    tables = os.path.join(scratch_dir, "tables")
    t = [dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(hours=h) for h in range(6)]
    # Made-up fetches: a repeat, a change back, a failed and a null fetch in
    # between, two fetches at the same time and a URL that differs only in case.
    rows = [(1, "https://a.example/", t[0], 200, "A"), (2, "https://a.example/", t[1], 200, "A"),
            (3, "https://a.example/", t[2], 404, "B"), (4, "https://a.example/", t[2], 200, None),
            (6, "https://a.example/", t[3], 200, "B"), (5, "https://a.example/", t[3], 200, "A"),
            (7, "https://a.example/", t[5], 200, "A"), (8, "https://A.example/", t[4], 200, "A")]
    spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
                          ).write.parquet(os.path.join(tables, "page_fetches.parquet"))
    got = sorted((r.url, r.fetch_id, r.prev_fetch_id) for r in pages.page_changes(spark, tables).collect())
    assert got == [("https://A.example/", 8, None), ("https://a.example/", 1, None),
                   ("https://a.example/", 6, 5), ("https://a.example/", 7, 6)]


def test_dictionary_changes_on_built_log(spark, scratch_dir):
    import datetime as dt
    tables = os.path.join(scratch_dir, "tables")
    at = dt.datetime(2026, 1, 1)
    # Made-up assignments: a repeated value, a null, a repeated null, a change
    # back, a seq tie broken by entry id, chunks far apart and keys that differ
    # only in case.
    rows = [(1, 1, 1, "a", "x"), (2, 1, 2, "a", "x"), (3, 1, 3, "a", None), (4, 1, 4, "a", None),
            (5, 1, 5, "a", "x"), (7, 1, 6, "a", "y"), (6, 1, 6, "a", "z"), (8, 1, 9000, "a", "y"),
            (9, 1, 20000, "a", "w"), (10, 1, 1, "A", "x"), (11, 2, 1, "a", None)]
    spark.createDataFrame([(e, d, s, k, v, at) for e, d, s, k, v in rows],
                          "entry_id bigint, dict_id bigint, seq bigint, k string, v string, assigned_at timestamp_ntz"
                          ).write.parquet(os.path.join(tables, "dict_entries.parquet"))
    got = sorted((r.dict_id, r.k, r.entry_id, r.prev_entry_id, r.prev_v)
                 for r in dictionaries.dictionary_changes(spark, tables).collect())
    assert got == [(1, "A", 10, None, None), (1, "a", 1, None, None), (1, "a", 3, 2, "x"),
                   (1, "a", 5, 4, None), (1, "a", 6, 5, "x"), (1, "a", 7, 6, "z"),
                   (1, "a", 9, 8, "y"), (2, "a", 11, None, None)]


def test_payload_quality_counts_odd_writes(spark, tmp_path):
    # Made-up byte writes: a null file name, a null and a padded mode, null and
    # empty contents, a surrogate, an overlong encoding and a cut character.
    at = [datetime(2026, 3, 1, h) for h in range(9)]
    rows = [
        (1, "a.bin", "wb", "héllo".encode(), at[0]),
        (2, "a.bin", "ab", b"\xed\xa0\x80", at[3]),
        (3, "a.bin", "ab", b"\xc0\x80", at[1]),
        (4, "a.bin", None, b"", at[2]),
        (5, "b.bin", "wb ", None, at[4]),
        (6, "b.bin", "ab", "中".encode()[:2], at[5]),
        (7, None, "wb", b"ok", at[6]),
        (8, None, "ab", b"", at[7]),
        (9, "c.bin", "wb", None, at[8]),
    ]
    table = pa.table({
        "payload_id": pa.array([r[0] for r in rows], pa.int64()),
        "file_name": pa.array([r[1] for r in rows], pa.string()),
        "mode": pa.array([r[2] for r in rows], pa.string()),
        "content": pa.array([r[3] for r in rows], pa.binary()),
        "written_at": pa.array([r[4] for r in rows], pa.timestamp("us")),
    })
    pq.write_table(table, str(tmp_path / "payloads.parquet"))

    def malformed(b):
        try:
            b.decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    want = {}
    for _, name, mode, content, written in rows:
        w = want.setdefault(name, [0] * 9 + [None])
        bad = content is not None and malformed(content)
        w[0] += 1
        w[1] += mode == "wb"
        w[2] += mode == "ab"
        w[3] += mode not in ("wb", "ab")
        w[4] += content is None
        w[5] += content == b""
        w[6] += bad
        w[7] += len(content or b"")
        w[8] += len(content) if bad else 0
        if bad and (w[9] is None or written < w[9]):
            w[9] = written
    got = {r["file_name"]: list(r)[1:] for r in payloads.payload_quality(spark, str(tmp_path)).collect()}
    assert got == want
    assert got["a.bin"][6] == 2 and got["a.bin"][9] == at[1]
    assert_matches(payloads.payload_quality(spark, str(tmp_path)), payloads.PAYLOAD_QUALITY_SQL, str(tmp_path))


def test_kwargs_key_variants_against_brute_force(spark, tmp_path):
    # Made-up calls: padded and empty names, a call holding two spellings,
    # a repeated call row, a null and an empty keyword map, a tie in counts.
    rows = [
        (1, {"drink": "tea", "Drink": "milk"}),
        (1, {"drink": "tea", "Drink": "milk"}),
        (2, {" drink ": "water"}),
        (3, {"Note": "a", "note": "b", "NOTE": None}),
        (4, {"": "x", " ": "y"}),
        (5, None),
        (6, {}),
        (7, {"Sex": "f"}),
        (8, {"sex": "m"}),
    ]
    table = pa.table({
        "call_id": pa.array([r[0] for r in rows], pa.int64()),
        "fn_name": pa.array(["func"] * len(rows), pa.string()),
        "args": pa.array([[1]] * len(rows), pa.list_(pa.int64())),
        "kwargs": pa.array([None if r[1] is None else list(r[1].items()) for r in rows],
                           pa.map_(pa.string(), pa.string())),
        "called_at": pa.array([datetime(2026, 2, 1)] * len(rows), pa.timestamp("us")),
    })
    pq.write_table(table, str(tmp_path / "call_args.parquet"))

    uses, per_call = {}, {}
    for call_id, kwargs in rows:
        for name in kwargs or {}:
            key = name.strip(" ").lower()
            uses.setdefault(key, []).append(name)
            per_call.setdefault((call_id, key), set()).add(name)
    want = {}
    for key, names in uses.items():
        counts = {n: names.count(n) for n in names}
        top = sorted(counts, key=lambda n: (-counts[n], n))[0]
        colliding = sum(1 for (_, k), s in per_call.items() if k == key and len(s) > 1)
        want[key] = (len(names), len(counts), top, colliding)
    got = {r["key"]: tuple(r)[1:] for r in calls.kwargs_key_variants(spark, str(tmp_path)).collect()}
    assert got == want
    assert got["drink"] == (5, 3, "Drink", 1) and got["sex"] == (2, 2, "Sex", 0)
    assert_matches(calls.kwargs_key_variants(spark, str(tmp_path)), calls.KWARGS_KEY_VARIANTS_SQL, str(tmp_path))


def stored_table(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


WRITE_LOG = "frag_id long, file_name string, mode string, body string, written_at timestamp_ntz, landed_at timestamp_ntz"


def test_compacted_log_replays_alike_also_with_late_writes(spark, scratch_dir):
    # Made-up writes: one file replaced twice, one never, one write delivered twice, and two that cannot be applied.
    day = [datetime(2026, 1, d) for d in range(1, 9)]
    rows = [(1, "a", "w", "old", day[1], day[1]), (2, "a", "a", "er", day[2], day[2]), (3, "a", "w", "new", day[3], day[3]),
            (4, "a", "a", "er", day[3], day[4]), (4, "a", "a", "er", day[3], day[4]), (5, "b", "a", "x", day[1], day[1]),
            (6, "b", "a", "", day[2], day[2]), (7, "b", "W", "no", day[3], day[3]), (8, "c", "w", None, day[3], day[3])]
    log = spark.createDataFrame(rows, WRITE_LOG)
    compacted = fragments.compacted_writes(log)
    assert sorted(row.frag_id for row in compacted.collect()) == [3, 4, 5, 6]
    assert compacted.exceptAll(fragments.compacted_writes(compacted)).isEmpty()
    late = spark.createDataFrame([(9, "a", "a", "lost", day[2], day[7]), (10, "b", "w", "start ", day[0], day[7])], WRITE_LOG)

    def contents(writes):
        return {row.file_name: row.content for row in fragments.file_contents(writes.unionByName(late)).collect()}

    assert contents(log) == contents(compacted) == {"a": "newer", "b": "start x"}


def test_fetches_are_served_from_earlier_bodies_only(spark, scratch_dir):
    # Made-up fetches of two pages, hours apart, that fail before and after bodies came.
    hour = [datetime(2026, 3, 1, h) for h in range(8)]
    rows = [(1, "u", hour[0], 500, None), (2, "u", hour[1], 200, "one"), (3, "u", hour[1], 304, None),
            (4, "u", hour[5], 200, None), (5, "u", hour[6], 200, ""), (6, "u", hour[7], None, "no"), (7, "U", hour[7], 404, "x")]
    stored_table(spark, scratch_dir, "page_fetches",
                 "fetch_id long, url string, fetched_at timestamp_ntz, status int, html string", rows)
    served = {row.fetch_id: (row.source_id, row.html) for row in pages.page_serve_stored(spark, scratch_dir).collect()}
    assert served == {1: (None, None), 2: (2, "one"), 3: (2, "one"), 4: (2, "one"), 5: (5, ""), 6: (5, ""), 7: (None, None)}
    outages = {row.first_fetch_id: (row.n_failed, row.recovered_at) for row in pages.page_outages(spark, scratch_dir).collect()}
    assert outages == {1: (1, hour[1]), 6: (1, None), 7: (1, None)}


def test_answered_sessions_are_those_asked_the_next_prompt(spark, data_root):
    for tables in table_sets(data_root):
        rows = {(row.script_id, row.step): row for row in activity.script_dropoff(spark, tables).collect()}
        for (script_id, step), row in rows.items():
            following = rows.get((script_id, step + 1))
            assert row.n_answered == (following.n_asked if following else 0)


def test_binary_files_are_restored_to_their_latest_readable_state(spark, data_root):
    for tables in table_sets(data_root):
        writes = pq.read_table(os.path.join(tables, "payloads.parquet")).to_pylist()
        states, expected = {}, {}
        for row in sorted(writes, key=lambda row: (row["written_at"], row["payload_id"])):
            if row["mode"] not in ("wb", "ab") or row["content"] is None:
                continue
            name = row["file_name"]
            states[name] = (states.get(name, b"") if row["mode"] == "ab" else b"") + row["content"]
            try:
                expected[name] = (row["payload_id"], row["written_at"], states[name].decode(), 0)
            except UnicodeDecodeError:
                *latest, undone = expected.get(name, (None, None, None, 0))
                expected[name] = (*latest, undone + 1)
        found = payloads.binary_file_restore(spark, tables).collect()
        assert {row.file_name: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)
