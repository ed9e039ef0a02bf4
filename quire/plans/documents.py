"""Jobs over the document corpus: word filters, literal edits and text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.text import count_occurrences, replace_literal, split_on_spaces
from quire.session import work_path
from quire.sources.binary import spread_name, write_raw_files
from quire.sources.tables import read_table
from quire.sources.text import text_scan_lines, text_scan_whole


def document_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document holding exactly two 'e' characters, with their position.

    Newlines become spaces and the text is split at every single space, so
    consecutive spaces give empty words; positions count over the whole
    document. Narrow plan: scan, generate, filter, no shuffle.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = docs.select("doc_id", F.posexplode(split_on_spaces("text")).alias("pos", "word"))
    return (words.where(count_occurrences("word", "e") == 2)
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "word"))


WORDS_WITH_TWO_E_SQL = """
SELECT doc_id, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT doc_id, generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word
  FROM (SELECT doc_id, string_split(replace(text, chr(10), ' '), ' ') AS a FROM documents)
) WHERE length(word) - length(replace(word, 'e', '')) = 2
"""


def replace_full_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with every '.' replaced by the ideographic full stop '。'."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", replace_literal("text", ".", "。").alias("body"))


FULL_STOPS_REPLACED_SQL = """
SELECT doc_id, replace(text, '.', '。') AS body FROM documents
"""


def count_th(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-overlapping, case-sensitive occurrences of 'th' in each document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", count_occurrences("text", "th").alias("n"))


TH_COUNTS_SQL = """
SELECT doc_id, CAST((length(text) - length(replace(text, 'th', ''))) // 2 AS BIGINT) AS n
FROM documents
"""


def document_lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each document's text as one text record, then read the dataset by line.

    Documents without text are not written: the text writer would turn them
    into blank lines.
    """
    path = work_path(spark, "document-lines")
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    docs.select(F.col("text").alias("value")).write.text(path)
    return text_scan_lines(spark, path)


DOCUMENT_LINES_SQL = """
SELECT unnest(list_slice(a, 1, len(a) - 1)) AS line
FROM (SELECT string_split_regex(text || chr(10), '\\r\\n|\\r|\\n') AS a
      FROM documents WHERE text IS NOT NULL)
"""


def document_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one text file per document (its text and a newline), then read each whole.

    The files are named by document id and spread over a few folders: one for all
    would make tasks wait for each other, and one per document would make
    listing the dataset cost one directory per document.
    """
    path = work_path(spark, "document-files")
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    write_raw_files(docs.select(spread_name(F.format_string("doc-%d.txt", "doc_id")).alias("name"),
                                F.concat("text", F.lit("\n")).cast("binary").alias("content")),
                    "name", "content", path)
    return text_scan_whole(spark, path, many=True).select(
        F.regexp_extract("path", r"/doc-(-?\d+)\.txt$", 1).cast("bigint").alias("doc_id"), "body")


DOCUMENT_FILES_SQL = """
SELECT doc_id, text || chr(10) AS body FROM documents WHERE text IS NOT NULL
"""
