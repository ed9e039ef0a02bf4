"""Periodic runs of words against a search that tries every lag at every place."""

from __future__ import annotations

import random

from quire.llm.periodic_runs import find_runs, runs_of_texts


def all_runs(words: list, copies: int, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // copies + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            length = end + lag - start
            if end > start and length >= max(least, copies * lag):
                found.setdefault((start, length), lag)
            start = max(end, start + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def test_runs_equal_those_of_an_exhaustive_search():
    order = random.Random(5)
    for _ in range(1500):
        texts = []
        for _ in range(order.randint(1, 4)):
            words = [b"%d" % order.randrange(order.choice([1, 2, 3, 6])) for _ in range(order.choice([0, 1, 5, 6, 30, 90]))]
            if len(words) > 8 and order.random() < 0.6:
                first = order.randrange(len(words))
                period = 1 + (len(words) - first) // order.randint(3, 9)
                words = [words[i if i < first else first + (i - first) % period] for i in range(len(words))]
            texts.append(words)
        for copies, least in ((4, 6), (2, 2), (3, 5)):
            assert runs_of_texts(texts, copies, least) == [all_runs(words, copies, least) for words in texts]


def test_collapsed_texts_of_odd_rows(spark):
    # Made-up texts: null, empty, blanks, a stuck word, a repeated phrase between others, and one long repetition.
    texts = {1: None, 2: "", 3: " \t\n ", 4: "a a a a a", 5: "a\x0ba a\na a  a", 6: "go x y x y x y x y x stop",
             7: "the end " * 50_000, 8: "　 is no blank here"}
    docs = spark.createDataFrame([(i, text, "old") for i, text in texts.items()], "doc_id long, text string, runs string")
    found = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in find_runs(docs).collect()}
    assert found == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a a a a a"), 5: ([(0, 6, 1)], "a"),
                     6: ([(1, 9, 2)], "go x y stop"), 7: ([(0, 100_000, 2)], "the end"), 8: ([], "　 is no blank here")}
    assert find_runs(docs.where("false")).isEmpty()
