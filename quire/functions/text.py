"""Text expressions: literal replacement, counting, formatting and splitting.

Positions and lengths count Unicode code points, as Spark strings do; a
character outside the Basic Multilingual Plane counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quire.functions import col

# Unicode White_Space, as Java regular expressions name the property.
WHITE_SPACE = r"\p{IsWhite_Space}"
# Line terminators: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def replace_literal(c: Column | str, old: str, new: str) -> Column:
    """Replace every non-overlapping occurrence of ``old``, scanned left to right."""
    if not old:
        raise ValueError("old must be non-empty")
    return F.replace(col(c), F.lit(old), F.lit(new))


def count_occurrences(c: Column | str, needle: str) -> Column:
    """Count case-sensitive, non-overlapping occurrences of a literal text.

    Removing every occurrence shortens the text by ``len(needle)`` per match,
    so the count needs no split or regular expression. Null stays null.
    """
    if not needle:
        raise ValueError("needle must be non-empty")
    text = col(c)
    removed = F.char_length(text) - F.char_length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")


def concat_text(*cols: Column | str) -> Column:
    """Cast each value to text and join them with no separator; null if any is null."""
    return F.concat(*[col(c).cast("string") for c in cols])


def format_record(template: str, *cols: Column | str) -> Column:
    """Fill a ``%s`` template; null when any field is null, never the word ``null``."""
    values = [col(c) for c in cols]
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    return F.when(any_null, F.lit(None).cast("string")).otherwise(
        F.format_string(template, *[v.cast("string") for v in values]))


def char_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` code points (all of the text when shorter)."""
    return F.substring(col(c), 1, n)


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def split_words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order; [] for blank text."""
    parts = F.split(col(c), f"[{WHITE_SPACE}]+")
    return F.filter(parts, lambda w: w != F.lit(""))


def split_on_spaces(c: Column | str) -> Column:
    """Split at every single space after turning newlines into spaces.

    Consecutive spaces give empty words, as a plain ``str.split(' ')`` does.
    """
    return F.split(F.replace(col(c), F.lit("\n"), F.lit(" ")), " ", -1)


def split_lines(c: Column | str) -> Column:
    """Lines of a text; a terminator at the very end starts no further line.

    Empty text gives an empty array; two terminators in a row give an empty line.
    """
    parts = F.split(col(c), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def split_first_space(c: Column | str) -> Column:
    """Split trimmed text at its first space into ``struct(family, given)``.

    Without a space the whole text is ``family`` and ``given`` is null.
    """
    t = trim_white_space(c)
    has_space = F.instr(t, " ") > 0
    family = F.when(has_space, F.substring_index(t, " ", 1)).otherwise(t)
    given = F.when(has_space, F.substr(t, F.instr(t, " ") + 1))
    return F.struct(family.alias("family"), given.alias("given"))
