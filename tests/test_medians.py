"""Exact medians against Python's."""

from __future__ import annotations

import random
from statistics import median

import pytest

from quire.operators.medians import exact_medians


def test_medians_of_all_kinds_of_groups(spark):
    order = random.Random(1)
    groups = {"one": [5], "two": [-3, 4], "even": [1, 2, 2, 9], "same": [7] * 501, "negative": [-9, -1, -(2**40)],
              "wide": [order.randrange(-(2**50), 2**50) for _ in range(2000)],
              "close": [10**12 + order.randrange(100) for _ in range(999)], None: [1, 3]}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("empty", None), ("one", None)]
    found = exact_medians(spark.createDataFrame(rows, "name string, v long").repartition(5), ["name"], "v")
    assert {row.name_: row.median for row in found.withColumnRenamed("name", "name_").collect()} == {
        name: pytest.approx(median(values), abs=0) for name, values in groups.items()}
