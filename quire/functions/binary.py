"""Byte expressions: UTF-8 encoding, strict decoding and byte-offset edits.

Byte offsets and character offsets differ for non-ASCII text, so the byte
operations work on ``binary`` columns and leave decoding to ``decode_utf8``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quire.functions import col


def encode_utf8(c: Column | str) -> Column:
    """The UTF-8 bytes of a text (Spark strings already hold UTF-8)."""
    return col(c).cast("binary")


def hex_upper(c: Column | str) -> Column:
    """Upper-case hexadecimal spelling, two digits per byte."""
    return F.hex(col(c))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8: no truncated or overlong
    sequences and no surrogates. Null stays null."""
    return F.is_valid_utf8(col(c).cast("string"))


def decode_utf8(c: Column | str) -> Column:
    """Decode strictly; malformed bytes give null rather than replacement
    characters, so callers can set such rows aside."""
    return F.try_validate_utf8(col(c).cast("string"))


def byte_suffix(c: Column | str, offset: int) -> Column:
    """The bytes from zero-based ``offset`` on; empty when shorter."""
    if offset < 0:
        raise ValueError("offset must be >= 0")
    return F.substr(col(c), F.lit(offset + 1))


def overwrite_prefix(c: Column | str, patch: bytes) -> Column:
    """Overwrite the leading bytes with ``patch`` and keep the rest.

    A value shorter than the patch becomes the patch alone; null stays null.
    """
    data = col(c)
    return F.when(data.isNull(), F.lit(None).cast("binary")).otherwise(
        F.concat(F.lit(bytearray(patch)), F.substr(data, F.lit(len(patch) + 1))))
