"""Jobs over the payload log: byte writes into binary files, meant to be UTF-8.

Contents may be cut inside a character, hold stray bytes, be empty or null.
Nothing is ever repaired: strict decoding sets malformed bytes aside.
"""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.binary import byte_suffix, decode_utf8, encode_utf8, is_valid_utf8, overwrite_prefix
from quire.operators.ordered import reset_running_sums
from quire.operators.quarantine import quarantine
from quire.operators.replay import hour_chunk, replay_final
from quire.operators.rows import latest_by
from quire.operators.udf import expand_groups
from quire.session import work_path
from quire.sources.binary import binary_scan, binary_write, spread_name, write_raw_files
from quire.sources.tables import materialize, read_table

REPLACE, APPEND = "wb", "ab"


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def decoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload decoded as strict UTF-8; malformed ones are stored aside.

    Null content stays null and empty content gives ''.
    """
    p = payloads(spark, tables_dir).select("payload_id", "file_name", "content")
    ok = p.where(F.col("content").isNull() | is_valid_utf8("content"))
    bad = p.where(F.col("content").isNotNull() & ~is_valid_utf8("content"))
    bad.withColumn("reason", F.lit("invalid_utf8")).write.parquet(work_path(spark, "payloads-rejected"))
    return ok.select("payload_id", decode_utf8("content").alias("text"))


DECODED_PAYLOADS_SQL = """
SELECT payload_id, try(decode(content)) AS text FROM payloads
WHERE content IS NULL OR try(decode(content)) IS NOT NULL
"""


def payload_tails(spark: SparkSession, tables_dir: str, offset: int = 3) -> DataFrame:
    """Each payload without its first ``offset`` bytes, even inside a character."""
    p = payloads(spark, tables_dir)
    return p.select("payload_id", byte_suffix("content", offset).alias("tail"))


PAYLOAD_TAILS_SQL = """
SELECT payload_id, unhex(substring(hex(content), 7)) AS tail FROM payloads
"""

PATCH = b"abc"


def patched_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload with its leading bytes overwritten by ``abc``."""
    p = payloads(spark, tables_dir)
    return p.select("payload_id", overwrite_prefix("content", PATCH).alias("patched"))


PATCHED_PAYLOADS_SQL = """
SELECT payload_id, unhex('616263' || substring(hex(content), 7)) AS patched FROM payloads
"""


def stored_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every non-null payload as bytes and read the store back."""
    p = payloads(spark, tables_dir).where(F.col("content").isNotNull())
    return binary_write(p.select("payload_id", "content"), work_path(spark, "payload-store"))


STORED_PAYLOADS_SQL = """
SELECT payload_id, content FROM payloads WHERE content IS NOT NULL
"""


def payload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each non-null payload to its own raw file, then scan the files as bytes.

    Empty files give no row, as Spark's binary file source reports them.
    """
    path = work_path(spark, "payload-files")
    p = payloads(spark, tables_dir).where(F.col("content").isNotNull())
    write_raw_files(p.select(spread_name(F.format_string("payload-%d.bin", "payload_id")).alias("name"), "content"),
                    "name", "content", path)
    files = binary_scan(spark, path, many=True)
    return files.select(
        F.regexp_extract("name", r"^payload-(-?\d+)\.bin$", 1).cast("bigint").alias("payload_id"),
        "n_bytes", "content")


PAYLOAD_FILES_SQL = """
SELECT payload_id, CAST(octet_length(content) AS BIGINT) AS n_bytes, content FROM payloads
WHERE content IS NOT NULL AND octet_length(content) > 0
"""


def binary_file_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay byte writes per file ('wb' replaces, 'ab' appends) and decode strictly.

    The final bytes of every file are stored; files that are not well-formed
    UTF-8 are also stored aside. Bytes are concatenated as raw strings, which
    Spark never re-encodes, and turned back into bytes unchanged.
    """
    root = work_path(spark, "binary-files")
    p = payloads(spark, tables_dir)
    writes = p.where(F.col("content").isNotNull() & F.col("mode").isin(REPLACE, APPEND)).select(
        "payload_id", "file_name", "mode", F.col("content").cast("string").alias("raw"), "written_at")
    final = replay_final(writes, "file_name", "mode", "raw", ("written_at", "payload_id"),
                         REPLACE, "written_at", chunk=hour_chunk("written_at"), content="raw")
    final.select("file_name", F.col("raw").cast("binary").alias("content")).write.parquet(f"{root}/files")
    stored = spark.read.parquet(f"{root}/files")
    valid = quarantine(stored, is_valid_utf8("content"), f"{root}/rejected", "invalid_utf8")
    invalid = stored.where(~is_valid_utf8("content"))
    return valid.unionByName(invalid).select(
        "file_name", F.octet_length("content").cast("bigint").alias("n_bytes"),
        is_valid_utf8("content").alias("valid"), decode_utf8("content").alias("text"))


BINARY_FILE_REPLAY_SQL = """
WITH w AS (SELECT * FROM payloads WHERE content IS NOT NULL AND mode IN ('wb', 'ab')),
r AS (
  SELECT *,
    sum(CASE WHEN mode = 'wb' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name ORDER BY written_at, payload_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
    sum(CASE WHEN mode = 'wb' THEN 1 ELSE 0 END) OVER (PARTITION BY file_name) AS last_seg
  FROM w),
f AS (
  SELECT file_name,
    unhex(coalesce(string_agg(CASE WHEN seg = last_seg THEN hex(content) END, ''
                              ORDER BY written_at, payload_id), '')) AS content
  FROM r GROUP BY file_name)
SELECT file_name, CAST(octet_length(content) AS BIGINT) AS n_bytes,
  try(decode(content)) IS NOT NULL AS valid, try(decode(content)) AS text
FROM f
"""


def payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per binary file, how its delivered byte writes break down, to choose a decode policy.

    Counts replaces, appends and writes of any other or missing mode; null,
    empty and not well-formed UTF-8 contents; and the bytes written in all and
    in malformed contents, with the earliest malformed write. Rows are counted
    as delivered. A single aggregation: Spark combines each file's rows inside
    every task before the one shuffle, so a file holding a large share of the
    writes sends one partial row per task.
    """
    p = payloads(spark, tables_dir).select("file_name", "mode", "content", "written_at")
    size = F.octet_length("content")
    invalid = F.col("content").isNotNull() & ~is_valid_utf8("content")
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_if(F.col("mode") == REPLACE).alias("n_replace"),
        F.count_if(F.col("mode") == APPEND).alias("n_append"),
        F.count_if(F.col("mode").isNull() | ~F.col("mode").isin(REPLACE, APPEND)).alias("n_other_mode"),
        F.count_if(F.col("content").isNull()).alias("n_null"),
        F.count_if(size == 0).alias("n_empty"),
        F.count_if(invalid).alias("n_invalid"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(invalid, size)), F.lit(0)).cast("bigint").alias("invalid_bytes"),
        F.min(F.when(invalid, F.col("written_at"))).alias("first_invalid_at"))


PAYLOAD_QUALITY_SQL = """
SELECT file_name,
  count(*) AS n_writes,
  count(*) FILTER (WHERE mode = 'wb') AS n_replace,
  count(*) FILTER (WHERE mode = 'ab') AS n_append,
  count(*) FILTER (WHERE mode IS NULL OR mode NOT IN ('wb', 'ab')) AS n_other_mode,
  count(*) FILTER (WHERE content IS NULL) AS n_null,
  count(*) FILTER (WHERE octet_length(content) = 0) AS n_empty,
  count(*) FILTER (WHERE content IS NOT NULL AND try(decode(content)) IS NULL) AS n_invalid,
  CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS total_bytes,
  CAST(coalesce(sum(octet_length(content)) FILTER (
    WHERE content IS NOT NULL AND try(decode(content)) IS NULL), 0) AS BIGINT) AS invalid_bytes,
  min(written_at) FILTER (WHERE content IS NOT NULL AND try(decode(content)) IS NULL) AS first_invalid_at
FROM payloads
GROUP BY file_name
"""


class ReadableState:
    """Follows a file from one replace to the next and keeps the latest state that is well-formed UTF-8."""

    def __init__(self):
        self.decoder, self.texts, self.broken, self.latest = codecs.getincrementaldecoder("utf-8")(), [], False, None

    def eval(self, row):
        if self.broken:
            return
        try:
            self.texts.append(self.decoder.decode(bytes(row["content"])))
        except UnicodeDecodeError:
            self.broken = True
            return
        # A character that was cut may be completed by the next append.
        if not self.decoder.getstate()[0]:
            self.latest = (row["file_name"], row["place"], row["payload_id"], row["written_at"]), len(self.texts)

    def terminate(self):
        if self.latest:
            yield *self.latest[0], "".join(self.texts[:self.latest[1]])


def binary_file_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every binary file at its latest state that reads as UTF-8, and how many writes that undoes.

    A replace starts a file over, so what lies between two of them is read on its
    own. The restored bytes are also stored as files under their names.
    """
    writes = payloads(spark, tables_dir).where(F.col("mode").isin(REPLACE, APPEND) & F.col("content").isNotNull())
    numbered = reset_running_sums(writes, ["file_name"], ["written_at", "payload_id"], F.lit(False),
                                  {"segment": (F.col("mode") == REPLACE).cast("int")}, hour_chunk("written_at"), position="place")
    states = expand_groups(numbered.select("file_name", "segment", "place", "payload_id", "written_at", "content"),
                           ["file_name", "segment"], ["place"], ReadableState,
                           "file_name string, place bigint, payload_id bigint, written_at timestamp_ntz, text string")
    latest = latest_by(states, ["file_name"], ["place"], ["place", "payload_id", "written_at", "text"])
    applied = writes.groupBy("file_name").agg(F.count("*").alias("n_applied"))
    root = work_path(spark, "restored-files")
    restored = materialize(
        applied.join(latest, "file_name", "left")
        .select("file_name", "payload_id", "written_at", "text",
                (F.col("n_applied") - F.coalesce("place", F.lit(0))).alias("n_undone")), f"{root}/table")
    write_raw_files(restored.select("file_name", encode_utf8("text").alias("data")), "file_name", "data", f"{root}/files")
    return restored
