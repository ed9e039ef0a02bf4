"""Array and map expressions: sums, binding, packing, lookups and inversions.

Map construction never relies on ``spark.sql.mapKeyDedupPolicy``: the winner
among duplicate keys is chosen explicitly, in ``O(n log n)`` per row, by
sorting ``(key, position)`` pairs and keeping the last pair of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quire.functions import col
from quire.functions.numeric import EXACT


def array_sum(c: Column | str) -> Column:
    """Exact sum of an integer array as ``decimal(38,0)``.

    [] gives 0; a null array or any null element gives null.
    """
    return F.aggregate(col(c), F.lit(0).cast(EXACT), lambda acc, x: (acc + x.cast(EXACT)).cast(EXACT))


def array_sum_present(c: Column | str) -> Column:
    """Exact sum of the non-null elements; 0 for null or empty arrays."""
    present = F.filter(F.coalesce(col(c), F.array()), lambda x: x.isNotNull())
    return F.aggregate(present, F.lit(0).cast(EXACT), lambda acc, x: (acc + x.cast(EXACT)).cast(EXACT))


def count_present(c: Column | str) -> Column:
    """Number of non-null elements; 0 for null arrays."""
    return F.size(F.filter(F.coalesce(col(c), F.array()), lambda x: x.isNotNull())).cast("bigint")


def pack_map(**fields: Column | str) -> Column:
    """Pack named fields into a ``map<string,string>``; null fields give null values."""
    parts: list[Column] = []
    for name, value in fields.items():
        parts += [F.lit(name), col(value).cast("string")]
    return F.create_map(*parts)


def has_key(m: Column | str, key: str) -> Column:
    """True when a non-null map holds ``key`` exactly (its value may be null)."""
    return F.coalesce(F.map_contains_key(col(m), F.lit(key)), F.lit(False))


def element_at0(arr: Column | str, index: int) -> Column:
    """Zero-based array access; null when out of range instead of failing."""
    return F.try_element_at(col(arr), F.lit(index + 1))


def last_position_per_key(keys: Column | str) -> Column:
    """For each distinct non-null key, the greatest zero-based position it holds.

    Returns ``array<struct<k, pos>>`` sorted by key: the pairs are sorted by
    (key, position) and the last pair of each run of equal keys wins.
    """
    ks = col(keys)
    pairs = F.transform(ks, lambda k, i: F.struct(k.alias("k"), i.alias("pos")))
    pairs = F.array_sort(F.filter(pairs, lambda p: p["k"].isNotNull()))
    # As the argument of a lambda the sorted array is computed once per row, not once per element.
    return F.transform(F.array(pairs), lambda a: F.filter(
        a, lambda p, i: (i == F.size(a) - 1) | (F.try_element_at(a, i + 2)["k"] != p["k"])))[0]


def invert_map(m: Column | str) -> Column:
    """Swap keys and values; among keys sharing a value the last entry wins.

    Entries with a null value are left out, since a map key cannot be null.
    """
    mp = col(m)
    keys, values = F.map_keys(mp), F.map_values(mp)
    winners = last_position_per_key(values)
    return F.map_from_entries(F.transform(
        winners, lambda w: F.struct(w["k"], F.element_at(keys, w["pos"] + 1))))


def zip_to_map(keys: Column | str, values: Column | str) -> Column:
    """Build a map from parallel arrays; the last duplicate key wins.

    Surplus values are ignored, null keys are skipped, and fewer values than
    keys fails the job rather than inventing nulls.
    """
    ks, vs = col(keys), col(values)
    winners = last_position_per_key(ks)
    built = F.map_from_entries(F.transform(
        winners, lambda w: F.struct(w["k"], F.element_at(vs, w["pos"] + 1))))
    return F.when(ks.isNull(), F.lit(None)).when(
        vs.isNull() | (F.size(vs) < F.size(ks)),
        F.raise_error(F.lit("zip_to_map: fewer values than keys"))).otherwise(built)


def split_head_rest(arr: Column | str, names: list[str], rest: str = "rest") -> Column:
    """Bind leading elements to named fields and the remainder to ``rest``.

    Returns ``struct<names..., rest>``; an array shorter than ``names`` fails
    the job (filter such rows out first to set them aside instead).
    """
    a = col(arr)
    n = len(names)
    fields = [F.element_at(a, i + 1).alias(name) for i, name in enumerate(names)]
    bound = F.struct(*fields, F.slice(a, n + 1, F.greatest(F.size(a) - n, F.lit(0))).alias(rest))
    return F.when(a.isNull(), F.lit(None)).when(
        F.size(a) < n, F.raise_error(F.lit(f"split_head_rest: fewer than {n} elements"))).otherwise(bound)


def lookup_or_fail(c: Column | str, key) -> Column:
    """``m[key]`` for a map (value may be null) or zero-based ``a[key]`` for an array.

    A missing key or an index out of range fails the job, as a dictionary or
    list lookup would, instead of quietly giving null.
    """
    v = col(c)
    if isinstance(key, int):
        ok = (F.lit(key) >= 0) & (F.lit(key) < F.size(v))
        return F.when(ok, F.try_element_at(v, F.lit(key + 1))).otherwise(
            F.raise_error(F.lit(f"lookup_or_fail: index {key} out of range")))
    return F.when(F.map_contains_key(v, F.lit(key)), F.element_at(v, F.lit(key))).otherwise(
        F.raise_error(F.lit(f"lookup_or_fail: key {key!r} missing")))
