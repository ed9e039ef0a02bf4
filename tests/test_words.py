"""Word positions across pieces of a text, and the stored index."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from quire.operators.words import word_positions
from quire.plans import fragments


def test_words_that_span_pieces_are_joined_and_numbered_once(spark):
    # Made-up texts cut at any place, also inside words and into pieces without white space or without anything.
    order, texts, rows = random.Random(7), {}, []
    for text_id in range(40):
        text = "".join(order.choice(["a", "b", "é", "　", " ", "\n", "cd", ""]) for _ in range(order.choice([0, 1, 5, 60])))
        texts[text_id], at, place = text, 0, 0
        while at < len(text) or place == 0:
            size = order.choice([0, 1, 2, 9])
            rows.append((text_id, place, text[at:at + size], "x"))
            at, place = at + size, place + 1
    pieces = spark.createDataFrame([*rows, (0, 10_000, None, "x")], "id int, place int, text string, word string")
    found = defaultdict(dict)
    for row in word_positions(pieces, "id", "place", "text").collect():
        assert row.position not in found[row.id]
        found[row.id][row.position] = row.word
    assert {i: [words[k] for k in range(len(words))] for i, words in found.items()} == {
        i: text.split() for i, text in texts.items() if text.split()}


def test_stored_index_gives_back_the_words_of_every_file(spark, data_root):
    tables = os.path.join(data_root, "odd")
    index = fragments.file_word_index(spark, tables)
    back = (index.select("file_name", "word", F.explode("positions").alias("at")).groupBy("file_name")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word).alias("words"),
                 F.max("at").alias("last")))
    contents = fragments.file_contents(fragments.fragments(spark, tables))
    expected = {row.file_name: row.content.split() for row in contents.collect() if row.content.split()}
    found = {row.file_name: row for row in back.collect()}
    assert {name: row.words for name, row in found.items()} == expected
    assert all(row["last"] == len(row.words) - 1 for row in found.values())


def test_sentences_of_every_file_name_the_writes_they_came_from(spark, data_root):
    tables, ends = os.path.join(data_root, "odd"), ".!?。！？"
    writes = fragments.compacted_writes(fragments.fragments(spark, tables)).collect()
    by_file, expected = defaultdict(list), set()
    for row in sorted(writes, key=lambda row: (row.written_at, row.frag_id)):
        by_file[row.file_name] += [(letter, row.frag_id) for letter in row.body]
    for name, letters in by_file.items():
        text, number = "".join(letter for letter, _ in letters), 0
        for piece in re.finditer(f"[^{ends}]*[{ends}]+|[^{ends}]+", text):
            sentence = piece[0].strip()
            if sentence:
                start = piece.start() + len(piece[0]) - len(piece[0].lstrip())
                sources = dict.fromkeys(frag_id for _, frag_id in letters[start:start + len(sentence)])
                expected.add((name, number, start, sentence, tuple(sources)))
                number += 1
    found = [(*row[:4], tuple(row.frag_ids)) for row in fragments.file_sentences(spark, tables).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(len(row[4]) > 1 for row in found)
