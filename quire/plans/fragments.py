"""Jobs over the fragment write log: one text write into a named file per row.

Rows delivered twice are identical copies with the same ``frag_id``. A valid
write has mode exactly 'w' (replace the file) or 'a' (append) and a non-null
body. Writes apply in order of ``written_at``, ties by ``frag_id``; arrival
time (``landed_at``) never changes a result.

Files are skewed: one shared file may take a large share of all writes, so the
replays sort writes in hourly chunks (see ``quire.operators.replay``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.binary import (byte_suffix, decode_utf8, encode_utf8, hex_upper,
                                    is_valid_utf8, overwrite_prefix)
from quire.functions.numeric import seconds_between
from quire.functions.text import char_prefix, replace_literal, split_lines, split_words
from quire.operators.ordered import following_min, number_in_chunks, ordered_collect, reset_running_sums
from quire.operators.quarantine import store_rejected
from quire.operators.replay import (hour_chunk, live_writes, replay_final, replay_runs, replay_versions,
                                    write_problem)
from quire.operators.rows import distinct_by
from quire.operators.udf import expand_groups, expand_with_generator
from quire.operators.words import word_positions
from quire.session import work_path
from quire.sources.binary import write_raw_files
from quire.sources.published import publish, rewrite_dataset
from quire.sources.tables import materialize, read_table
from quire.sources.text import snapshot_then_append

REPLACE, APPEND = "w", "a"
WRITE_ORDER = ("written_at", "frag_id")


def fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fragments")


def distinct_writes(frags: DataFrame) -> DataFrame:
    """One row per ``frag_id``; repeated deliveries are identical copies."""
    return distinct_by(frags, "frag_id")


def valid_writes(frags: DataFrame, *cols: Column | str) -> DataFrame:
    """Distinct writes that can be applied, with ``cols`` (default: every write column).

    Copies of a write are identical rows, so projecting before the
    deduplication gives the same rows and shuffles only what the caller needs.
    """
    cols = cols or ("frag_id", "file_name", "mode", "body", "written_at", "landed_at")
    # The same test as ``write_problem(...).isNull()``, spelled so that both
    # parts reach the Parquet scan as pushed filters.
    applicable = F.col("mode").isin(REPLACE, APPEND) & F.col("body").isNotNull()
    writes = frags.where(applicable).select(*cols)
    return distinct_writes(writes)


def invalid_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct writes that cannot be applied, with 'bad_mode' or 'null_body'."""
    frags = fragments(spark, tables_dir)
    problems = frags.select("frag_id", "file_name", "mode",
                            write_problem("mode", "body", REPLACE, APPEND).alias("reason"))
    return distinct_writes(problems.where(F.col("reason").isNotNull()))


INVALID_WRITES_SQL = """
SELECT DISTINCT frag_id, file_name, mode,
  CASE WHEN mode IS NULL OR mode NOT IN ('w', 'a') THEN 'bad_mode' ELSE 'null_body' END AS reason
FROM fragments
WHERE mode IS NULL OR mode NOT IN ('w', 'a') OR body IS NULL
"""


def file_write_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: writes by mode, characters written, first and last write, worst lag.

    One partial aggregate per file after the deduplication shuffle, so a hot
    file is reduced on every task before it is shuffled.
    """
    w = valid_writes(fragments(spark, tables_dir), "frag_id", "file_name", "mode", "written_at",
                     "landed_at", F.char_length("body").alias("chars"))
    return w.groupBy("file_name").agg(
        F.sum(F.when(F.col("mode") == REPLACE, 1).otherwise(0)).cast("bigint").alias("n_replace"),
        F.sum(F.when(F.col("mode") == APPEND, 1).otherwise(0)).cast("bigint").alias("n_append"),
        F.sum("chars").cast("bigint").alias("n_chars"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.max(seconds_between("written_at", "landed_at")).alias("max_lag_seconds"))


VALID_WRITES_SQL = """
(SELECT DISTINCT frag_id, file_name, mode, body, written_at, landed_at FROM fragments
 WHERE mode IN ('w', 'a') AND body IS NOT NULL)
"""

FILE_WRITE_STATS_SQL = f"""
SELECT file_name,
  CAST(sum(CASE WHEN mode = 'w' THEN 1 ELSE 0 END) AS BIGINT) AS n_replace,
  CAST(sum(CASE WHEN mode = 'a' THEN 1 ELSE 0 END) AS BIGINT) AS n_append,
  CAST(sum(length(body)) AS BIGINT) AS n_chars,
  min(written_at) AS first_written_at, max(written_at) AS last_written_at,
  CAST(max(floor((epoch_us(landed_at) - epoch_us(written_at)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM {VALID_WRITES_SQL} w GROUP BY file_name
"""


def file_contents(frags: DataFrame) -> DataFrame:
    """Final content of every file with at least one valid write (not stored)."""
    writes = valid_writes(frags, "frag_id", "file_name", "mode", "body", "written_at")
    return replay_final(writes, "file_name", "mode", "body", WRITE_ORDER,
                        REPLACE, "written_at", chunk=hour_chunk("written_at"))


def file_contents_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the write log into final file contents and publish them.

    Invalid writes are stored aside with their reason; the contents table is
    stored once, and each file's content is then published from it, exactly,
    as a text file at its own name under ``files/`` (names with '/' become
    sub-folders). Writing the files from the tasks avoids one partition
    folder and one committed output per file.
    """
    frags = fragments(spark, tables_dir)
    root = work_path(spark, "file-contents")
    problems = frags.select("frag_id", "file_name", "mode",
                            write_problem("mode", "body", REPLACE, APPEND).alias("why"))
    store_rejected(distinct_writes(problems.where(F.col("why").isNotNull())),
                   f"{root}/rejected", F.col("why"))
    file_contents(frags).write.parquet(f"{root}/table")
    table = spark.read.parquet(f"{root}/table")
    write_raw_files(table.select(F.col("file_name").alias("name"), encode_utf8("content").alias("data")),
                    "name", "data", f"{root}/files")
    return table


FILE_CONTENTS_SQL = f"""
WITH w AS {VALID_WRITES_SQL},
r AS (
  SELECT *,
    sum(CASE WHEN mode = 'w' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name ORDER BY written_at, frag_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
    sum(CASE WHEN mode = 'w' THEN 1 ELSE 0 END) OVER (PARTITION BY file_name) AS last_seg
  FROM w)
SELECT file_name,
  coalesce(string_agg(CASE WHEN seg = last_seg THEN body END, '' ORDER BY written_at, frag_id), '') AS content,
  count(*) AS n_writes, max(written_at) AS last_written_at
FROM r GROUP BY file_name
"""


def compacted_writes(frags: DataFrame, *cols: Column | str) -> DataFrame:
    """The distinct valid writes that still shape their file, with ``cols``.

    The cut is made first: most repeated deliveries and all overwritten bodies
    are gone before whole rows are compared.
    """
    cols = cols or ("frag_id", "file_name", "mode", "body", "written_at", "landed_at")
    applicable = F.col("mode").isin(REPLACE, APPEND) & F.col("body").isNotNull()
    return distinct_writes(live_writes(frags.where(applicable), "file_name", "mode", WRITE_ORDER, REPLACE).select(*cols))


def write_log_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log without the writes that no longer shape a file, stored as a log of the same form."""
    return materialize(compacted_writes(fragments(spark, tables_dir)), work_path(spark, "compacted-log"))


COMPACTED_WRITES_SQL = f"""
SELECT frag_id, file_name, mode, body, written_at, landed_at FROM {VALID_WRITES_SQL} w
QUALIFY coalesce((written_at, frag_id) >= max(CASE WHEN mode = 'w' THEN (written_at, frag_id) END)
  OVER (PARTITION BY file_name), true)
"""


def file_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each word stands in the replayed files: ``positions`` per word and file, stored in order of words.

    No file is put together for it: words are numbered through hourly runs of
    its writes, and a word that several runs share is joined from their edges.
    A search for a word reads only the parts of the stored index that it falls into.
    """
    writes = compacted_writes(fragments(spark, tables_dir), "frag_id", "file_name", "mode", "body", "written_at")
    runs = materialize(replay_runs(writes, "file_name", "mode", "body", WRITE_ORDER, REPLACE, "written_at",
                                   chunk=hour_chunk("written_at")).select("file_name", F.col("_c").alias("hour"),
                                                                          F.col("_b").alias("body")),
                       work_path(spark, "write-runs"))
    words = word_positions(runs, "file_name", "hour", "body")
    index = ordered_collect(words, ["word", "file_name"], ["position"], "position",
                            chunk=F.shiftright("position", 16), name="positions")
    by_word = index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
    return materialize(by_word, work_path(spark, "word-index"))


MONTH_ENDS = tuple(f"2026-{month:02d}-01 00:00:00" for month in range(2, 8))


def published_file_corrections(spark: SparkSession, tables_dir: str, cutoffs: Sequence[str] = MONTH_ENDS) -> DataFrame:
    """The files that had other contents at a cut-off than were published then, since writes landed late.

    Only files with a late write can differ, so only those are replayed: once
    from what had landed, once from all that had been written.
    """
    writes = fragments(spark, tables_dir).where(F.col("mode").isin(REPLACE, APPEND) & F.col("body").isNotNull())
    times = F.array(*[F.lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs])
    missed = F.filter(times, lambda at: (F.col("written_at") < at) & (F.col("landed_at") >= at))
    late = materialize(
        writes.select("frag_id", "file_name", F.explode(missed).alias("cutoff")).distinct()
        .groupBy("cutoff", "file_name").agg(F.count("*").alias("n_late")), work_path(spark, "late-files"))
    known = writes.join(late.select("cutoff", "file_name"), "file_name").where("written_at < cutoff")
    punctual = F.when(F.col("landed_at") < F.col("cutoff"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    keyed = known.withColumn("published", F.explode(punctual)).withColumn("state", F.struct("cutoff", "file_name", "published"))
    live = live_writes(keyed, "state", "mode", WRITE_ORDER, REPLACE).select("state", "frag_id", "mode", "body", "written_at")
    states = replay_final(live.distinct(), "state", "mode", "body", WRITE_ORDER, REPLACE, "written_at",
                          chunk=hour_chunk("written_at"))
    both = states.groupBy("state.cutoff", "state.file_name").agg(
        F.max(F.when(F.col("state.published"), F.col("content"))).alias("published"),
        F.max(F.when(~F.col("state.published"), F.col("content"))).alias("corrected"))
    return (both.where(~F.col("published").eqNullSafe(F.col("corrected"))).join(late, ["cutoff", "file_name"])
            .select("cutoff", "file_name", "published", "corrected", "n_late"))


_CONTENTS_AT_SQL = f"""
SELECT cutoff, file_name, string_agg(body, '' ORDER BY written_at, frag_id) AS content
FROM (SELECT *, max(CASE WHEN mode = 'w' THEN (written_at, frag_id) END) OVER (PARTITION BY cutoff, file_name) AS cut
      FROM (SELECT unnest({list(MONTH_ENDS)})::TIMESTAMP AS cutoff) c, {VALID_WRITES_SQL} w WHERE written_at < cutoff AND %s)
WHERE coalesce((written_at, frag_id) >= cut, true) GROUP BY ALL
"""

FILE_CORRECTIONS_SQL = f"""
SELECT a.cutoff, a.file_name, p.content AS published, a.content AS corrected,
  (SELECT count(*) FROM {VALID_WRITES_SQL} w
   WHERE w.file_name = a.file_name AND w.written_at < a.cutoff AND w.landed_at >= a.cutoff) AS n_late
FROM ({_CONTENTS_AT_SQL % "true"}) a LEFT JOIN ({_CONTENTS_AT_SQL % "landed_at < cutoff"}) p
  ON p.cutoff = a.cutoff AND p.file_name = a.file_name
WHERE p.content IS DISTINCT FROM a.content
"""


def file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content of every file right after each valid write, as numbered versions."""
    writes = valid_writes(fragments(spark, tables_dir), "frag_id", "file_name", "mode", "body", "written_at")
    versions = replay_versions(writes, "file_name", "mode", "body", WRITE_ORDER, REPLACE,
                               chunk=hour_chunk("written_at"))
    return versions.select("file_name", "version", "frag_id", "written_at", "content")


FILE_VERSIONS_SQL = f"""
WITH w AS {VALID_WRITES_SQL},
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY file_name ORDER BY written_at, frag_id) AS version,
    sum(CASE WHEN mode = 'w' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name ORDER BY written_at, frag_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM w)
SELECT file_name, CAST(version AS BIGINT) AS version, frag_id, written_at,
  string_agg(body, '') OVER (PARTITION BY file_name, seg ORDER BY written_at, frag_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS content
FROM r
"""


def file_size_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every file right after each valid write, in characters and bytes.

    The numbers of ``file_version_history`` without carrying any content:
    sizes add up along appends and start over at each replace, so they are
    running sums per file that restart at replaces, computed per hour chunk
    with carried totals (no window over a whole file).
    """
    writes = valid_writes(fragments(spark, tables_dir), "frag_id", "file_name", "written_at",
                          (F.col("mode") == REPLACE).alias("replaces"),
                          F.char_length("body").alias("chars"),
                          F.octet_length(encode_utf8("body")).alias("bytes"))
    sized = reset_running_sums(writes, ["file_name"], WRITE_ORDER, "replaces",
                               {"n_chars": "chars", "n_bytes": "bytes"}, chunk=hour_chunk("written_at"))
    return sized.select("file_name", "version", "frag_id", "written_at", "n_chars", "n_bytes")


FILE_SIZES_SQL = f"""
WITH w AS {VALID_WRITES_SQL},
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY file_name ORDER BY written_at, frag_id) AS version,
    sum(CASE WHEN mode = 'w' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name ORDER BY written_at, frag_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM w)
SELECT file_name, CAST(version AS BIGINT) AS version, frag_id, written_at,
  CAST(sum(length(body)) OVER (PARTITION BY file_name, seg ORDER BY written_at, frag_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_chars,
  CAST(sum(octet_length(encode(body))) OVER (PARTITION BY file_name, seg ORDER BY written_at, frag_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_bytes
FROM r
"""


def late_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid writes that landed after a later-written write to the same file.

    Such a write reaches a consumer that applies writes in arrival order only
    after the file has moved past it. ``overtaken_at`` is when the first
    later-written write landed and ``delay_seconds`` (whole seconds) how long
    this one came after it: the lateness a stream must wait for to replay
    files in write order. The minimum over later writes is taken per hour
    chunk plus a carry over later chunks, so a hot file is never windowed
    whole.
    """
    writes = valid_writes(fragments(spark, tables_dir), "frag_id", "file_name", "written_at", "landed_at")
    marked = following_min(writes, ["file_name"], WRITE_ORDER, "landed_at",
                           hour_chunk("written_at"), "overtaken_at")
    late = marked.where(F.col("overtaken_at") < F.col("landed_at"))
    return late.select("frag_id", "file_name", "written_at", "landed_at", "overtaken_at",
                       seconds_between("overtaken_at", "landed_at").alias("delay_seconds"))


LATE_WRITES_SQL = f"""
WITH w AS {VALID_WRITES_SQL},
r AS (
  SELECT frag_id, file_name, written_at, landed_at,
    min(landed_at) OVER (PARTITION BY file_name ORDER BY written_at, frag_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
  FROM w)
SELECT frag_id, file_name, written_at, landed_at, overtaken_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(overtaken_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM r WHERE overtaken_at < landed_at
"""


def file_head_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three characters of every replayed file ('' when empty).

    Only the first three characters of each write can be among them, so longer
    bodies are cut before anything is shuffled.
    """
    contents = file_contents(fragments(spark, tables_dir).withColumn("body", char_prefix("body", 3)))
    return contents.select("file_name", char_prefix("content", 3).alias("head"))


FILE_HEADS_SQL = f"""
SELECT file_name, substring(content, 1, 3) AS head FROM ({FILE_CONTENTS_SQL})
"""


def file_tail_from_byte(spark: SparkSession, tables_dir: str, offset: int = 3) -> DataFrame:
    """Every replayed file from a byte offset on, decoded strictly.

    An offset inside a multi-byte character makes the tail invalid UTF-8: then
    ``valid`` is false and ``text`` null, never a repaired string.
    """
    contents = file_contents(fragments(spark, tables_dir))
    tail = byte_suffix(encode_utf8("content"), offset)
    return contents.select("file_name", tail.alias("_tail")).select(
        "file_name", F.octet_length("_tail").cast("bigint").alias("n_bytes"),
        is_valid_utf8("_tail").alias("valid"), decode_utf8("_tail").alias("text"))


FILE_TAILS_SQL = f"""
SELECT file_name, CAST(octet_length(tail) AS BIGINT) AS n_bytes,
  try(decode(tail)) IS NOT NULL AS valid, try(decode(tail)) AS text
FROM (SELECT file_name, unhex(substring(hex(encode(content)), 7)) AS tail FROM ({FILE_CONTENTS_SQL}))
"""

PATCH = "马虎他"


def file_patch_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the leading bytes of every stored file with a patch, in place.

    The replayed files are stored as bytes; the patch is applied by
    ``rewrite_dataset``, which puts the new files in force in one step once they
    are complete, so a failure leaves the old ones intact.
    """
    patch = PATCH.encode("utf-8")
    root = work_path(spark, "file-patch")
    contents = file_contents(fragments(spark, tables_dir))
    publish(contents.select("file_name", encode_utf8("content").alias("data")), root)
    patched = rewrite_dataset(
        spark, root, lambda df: df.select("file_name", overwrite_prefix("data", patch).alias("data")))
    return patched.select("file_name", F.octet_length("data").cast("bigint").alias("n_bytes"),
                          is_valid_utf8("data").alias("valid"), decode_utf8("data").alias("text"))


FILE_PATCH_SQL = f"""
SELECT file_name, CAST(octet_length(data) AS BIGINT) AS n_bytes,
  try(decode(data)) IS NOT NULL AS valid, try(decode(data)) AS text
FROM (SELECT file_name, unhex(hex(encode('马虎他')) || substring(hex(encode(content)), 19)) AS data
      FROM ({FILE_CONTENTS_SQL}))
"""


def file_rewrite_replace(spark: SparkSession, tables_dir: str, old: str = "肉",
                         new: str = "菜") -> DataFrame:
    """Replace a literal text in every stored file and publish under the same names.

    The rewritten files are put in force in one step once they are complete; the
    number of files never changes.
    """
    root = work_path(spark, "file-rewrite")
    publish(file_contents(fragments(spark, tables_dir)).select("file_name", "content"), root)
    rewritten = rewrite_dataset(
        spark, root, lambda df: df.select("file_name", replace_literal("content", old, new).alias("content")))
    return rewritten.select("file_name", F.col("content").alias("body"))


FILE_REWRITE_SQL = f"""
SELECT file_name, replace(content, '肉', '菜') AS body FROM ({FILE_CONTENTS_SQL})
"""


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every replayed file split into numbered lines ('\\n', '\\r\\n' or '\\r')."""
    contents = file_contents(fragments(spark, tables_dir))
    return contents.select("file_name", F.posexplode(split_lines("content")).alias("line_no", "line")
                           ).withColumn("line_no", F.col("line_no").cast("bigint"))


FILE_LINES_SQL = f"""
SELECT file_name, CAST(generate_subscripts(a, 1) - 1 AS BIGINT) AS line_no, unnest(a) AS line
FROM (
  SELECT file_name,
    CASE WHEN content = '' THEN []
         WHEN regexp_matches(content, '(\\r\\n|\\r|\\n)$')
           THEN list_slice(string_split_regex(content, '\\r\\n|\\r|\\n'), 1,
                           len(string_split_regex(content, '\\r\\n|\\r|\\n')) - 1)
         ELSE string_split_regex(content, '\\r\\n|\\r|\\n') END AS a
  FROM ({FILE_CONTENTS_SQL}))
"""


def fragment_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three characters of each distinct fragment body."""
    frags = fragments(spark, tables_dir)
    return distinct_by(frags.select("frag_id", char_prefix("body", 3).alias("head")), "frag_id")


FRAGMENT_HEADS_SQL = """
SELECT DISTINCT frag_id, substring(body, 1, 3) AS head FROM fragments
"""


def fragment_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTF-8 bytes of each distinct fragment body, spelled in hexadecimal."""
    frags = distinct_by(fragments(spark, tables_dir).select("frag_id", "body"), "frag_id")
    data = encode_utf8("body")
    return frags.select("frag_id", hex_upper(data).alias("hx"),
                        F.octet_length(data).cast("bigint").alias("n_bytes"))


FRAGMENT_UTF8_SQL = """
SELECT DISTINCT frag_id, hex(encode(body)) AS hx, CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes
FROM fragments
"""


def fragment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per white-space-separated word of each distinct body, numbered from 0."""
    frags = distinct_by(fragments(spark, tables_dir).select("frag_id", "body"), "frag_id")
    return (frags.select("frag_id", F.posexplode(split_words("body")).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


# Unicode White_Space code points, as a regular-expression class for DuckDB.
_WS = ("[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")

FRAGMENT_WORDS_SQL = f"""
SELECT frag_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS word
FROM (SELECT frag_id, list_filter(regexp_split_to_array(body, '{_WS}'), lambda x: x <> '') AS a
      FROM (SELECT DISTINCT frag_id, body FROM fragments))
"""


FILE_WORD_INDEX_SQL = f"""
SELECT word, file_name, list(position ORDER BY position) AS positions
FROM (SELECT file_name, CAST(generate_subscripts(a, 1) - 1 AS BIGINT) AS position, unnest(a) AS word
      FROM (SELECT file_name, list_filter(regexp_split_to_array(content, '{_WS}'), lambda x: x <> '') AS a
            FROM ({FILE_CONTENTS_SQL})))
GROUP BY word, file_name
"""


CUTOFF = "2026-04-01 00:00:00"


def snapshot_then_append_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the writes landed before a cut-off, append the rest, count both states.

    Records are stored as Parquet so a body with newlines stays one record. The
    snapshot pins the stored files before the append, so counting it afterwards
    still gives the earlier size.
    """
    frags = distinct_writes(fragments(spark, tables_dir).select("frag_id", "body", "landed_at"))
    frags = frags.where(F.col("body").isNotNull())
    early = F.col("landed_at") < F.lit(CUTOFF).cast("timestamp_ntz")
    path = work_path(spark, "text-records")
    frags.where(early).select(F.col("body").alias("value")).write.parquet(path)
    snapshot, after = snapshot_then_append(frags.where(~early).select(F.col("body").alias("value")), path)
    counted = (snapshot.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
               .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return counted.agg(F.sum("b").cast("bigint").alias("n_before"), F.sum("a").cast("bigint").alias("n_after"))


SNAPSHOT_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE landed_at < TIMESTAMP '{CUTOFF}') AS BIGINT) AS n_before,
       CAST(count(*) AS BIGINT) AS n_after
FROM (SELECT DISTINCT frag_id, body, landed_at FROM fragments WHERE body IS NOT NULL)
"""


# Characters that end a sentence: full stop, question and exclamation marks,
# ideographic full stop and the full-width question and exclamation marks.
SENTENCE_ENDS = ".?!。？！"


def sentences(text):
    """Generator: each sentence of a text, trimmed, with its code-point offset.

    A sentence runs up to and including an ending character or the end of the
    text; blank pieces yield nothing.
    """
    if text is None:
        return
    start = 0
    for i, ch in enumerate(text):
        if ch in SENTENCE_ENDS or i == len(text) - 1:
            piece = text[start:i + 1]
            stripped = piece.strip()
            if stripped:
                yield stripped, start + (len(piece) - len(piece.lstrip()))
            start = i + 1


WHITE_SPACE_CHARACTERS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


class SentenceReader:
    """Puts sentences together from the texts of consecutive writes, with the writes that supplied them."""

    def __init__(self):
        self.parts: list[tuple[str, int]] = []

    def eval(self, row):
        body, at = row["body"], 0
        if self.parts and self.parts[-1][0][-1] in SENTENCE_ENDS and body[0] not in SENTENCE_ENDS:
            yield from self.terminate()
        for end in re.finditer(f"[{SENTENCE_ENDS}]+(?=[^{SENTENCE_ENDS}])", body):
            self.add(row, at, end.end())
            yield from self.terminate()
            at = end.end()
        self.add(row, at, len(body))

    def add(self, row, start: int, end: int) -> None:
        if not self.parts:
            self.file_name, self.start = row["file_name"], row["start"] + start
        self.parts.append((row["body"][start:end], row["frag_id"]))

    def terminate(self):
        text = "".join(part for part, _ in self.parts)
        sentence, first = text.strip(WHITE_SPACE_CHARACTERS), len(text) - len(text.lstrip(WHITE_SPACE_CHARACTERS))
        if sentence:
            ends, sources, last = 0, [], first + len(sentence)
            for part, frag_id in self.parts:
                if ends < last and ends + len(part) > first:
                    sources.append(frag_id)
                ends += len(part)
            yield self.file_name, self.start + first, sentence, sources
        self.parts = []


def file_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of the replayed files with its place and the writes that it came from.

    Files are not put together for it. A sentence that ends inside a write, with
    more text after it, parts the file there; what lies between two such places
    is read as a group of its own, so a file with many writes keeps many tasks busy.
    """
    writes = compacted_writes(fragments(spark, tables_dir), "frag_id", "file_name", "body", "written_at", "mode")
    first = F.regexp_extract("body", f"^(?s)([^{SENTENCE_ENDS}]*[{SENTENCE_ENDS}]+)[^{SENTENCE_ENDS}]", 1)
    sized = reset_running_sums(
        writes.where("body != ''").withColumn("first", first), ["file_name"], WRITE_ORDER, F.lit(False),
        {"segment": (F.col("first") != "").cast("int"), "end": F.char_length("body")}, hour_chunk("written_at"))
    start, split = F.col("end") - F.char_length("body"), F.char_length("first")
    whole = F.struct("segment", start.alias("start"), F.col("body"))
    before = F.struct((F.col("segment") - 1).alias("segment"), start.alias("start"), F.col("first").alias("body"))
    after = F.struct("segment", (start + split).alias("start"), F.substr("body", split + 1).alias("body"))
    parts = F.when(F.col("first") == "", F.array(whole)).otherwise(F.array(before, after))
    pieces = sized.select("file_name", "frag_id", F.explode(parts).alias("p")).select("file_name", "frag_id", "p.*")
    sentences = expand_groups(pieces, ["file_name", "segment"], ["start"], SentenceReader,
                              "file_name string, start bigint, sentence string, frag_ids array<bigint>")
    numbered = number_in_chunks(materialize(sentences, work_path(spark, "sentences")), ["file_name"], ["start"],
                                F.shiftright("start", 16), "place")
    return numbered.select("file_name", (F.col("place") - 1).alias("sentence_no"), "start", "sentence", "frag_ids")


def fragment_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each distinct fragment body into the sentences a Python generator yields.

    The generator is arbitrary user code, so it runs in Arrow batches on the
    executors; Spark still scans, deduplicates and partitions the rows.
    """
    frags = distinct_by(fragments(spark, tables_dir).select("frag_id", "body"), "frag_id")
    return expand_with_generator(frags, ["frag_id"], "body", sentences, "sentence string, start int")
