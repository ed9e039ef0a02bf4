"""Streaming jobs over the tables read as file feeds.

Each job streams one table's files with ``availableNow`` into a sink or a
stored table under a fresh folder, with its checkpoint beside it, and returns
the final stored rows. Rerunning a job on the same folders adds nothing;
stopping and restarting it ends in the same rows as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.rows import latest_by
from quire.operators.quarantine import store_rejected
from quire.operators.replay import hour_chunk, mark_live, replay_final, write_problem
from quire.plans.dictionaries import final_entries
from quire.plans.students import clean_sex
from quire.session import work_path
from quire.sources import files
from quire.sources.tables import read_table, table_path
from quire.streaming.dialogue import scripted_dialogue
from quire.streaming.ingest import feed, ingest_once
from quire.streaming.merge import BATCH, of_latest_batch, read_batches, run_batches, upsert_stream, write_batch


def _schema(spark: SparkSession, folder: str, pattern: str):
    return spark.read.option("pathGlobFilter", pattern).parquet(folder).schema


def _stream(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None = None):
    return feed(spark, folder, _schema(spark, folder, pattern), pattern,
                max_files_per_trigger=max_files_per_trigger)


def table_feed(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder and file pattern of a table, which may be one file or a folder of part files."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if files.is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def in_arrivals(spark: SparkSession, tables_dir: str, name: str, by: str, root: str,
                merge: Callable[[SparkSession, str, str, str], DataFrame], arrivals: int = 3) -> DataFrame:
    """Feed a table to ``merge`` in ``arrivals`` parts of about equal size, in the order of ``by``.

    Each part lands in one feed folder and ``merge`` runs on it again, so it
    merges into what the parts before it left.
    """
    table = read_table(spark, tables_dir, name)
    steps = [i / arrivals for i in range(1, arrivals)]
    bounds = [F.lit(str(bound)).cast("timestamp_ntz")
              for bound in table.agg(F.percentile_approx(by, steps)).first()[0] or []]
    arrival = sum(((F.col(by) > bound).cast("int") for bound in bounds), F.lit(0))
    for part in range(len(bounds) + 1):
        table.where(arrival == part).write.mode("append").parquet(f"{root}/feed")
        merged = merge(spark, f"{root}/feed", "*.parquet", root)
    return merged


def event_ingest(spark: SparkSession, folder: str, pattern: str, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest event files into a Parquet sink exactly once; returns the sink's rows."""
    return ingest_once(spark, folder, _schema(spark, folder, pattern), f"{root}/sink", f"{root}/checkpoint",
                       pattern=pattern, max_files_per_trigger=max_files_per_trigger)


def event_ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_ingest(spark, *table_feed(spark, tables_dir, "events"), work_path(spark, "event-ingest"))


def fragment_ingest(spark: SparkSession, folder: str, pattern: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest fragment files exactly once per ``frag_id``; nothing is validated."""
    return ingest_once(spark, folder, _schema(spark, folder, pattern), f"{root}/sink", f"{root}/checkpoint",
                       dedupe_keys=["frag_id"], pattern=pattern,
                       max_files_per_trigger=max_files_per_trigger)


def fragment_ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fragment_ingest(spark, *table_feed(spark, tables_dir, "fragments"), work_path(spark, "fragment-ingest"))


def dictionary_upsert_from(spark: SparkSession, folder: str, pattern: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed assignments into stored dictionaries by (dict_id, k).

    An assignment replaces the stored one only when its ``seq`` is greater.
    """
    stream = _stream(spark, folder, pattern, max_files_per_trigger).select("dict_id", "k", "v", "seq")
    return upsert_stream(stream, f"{root}/table", f"{root}/checkpoint", final_entries)


def dictionary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_arrivals(spark, tables_dir, "dict_entries", "assigned_at",
                       work_path(spark, "dictionary-upsert"), dictionary_upsert_from)


def student_upsert_from(spark: SparkSession, folder: str, pattern: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed student entries into a stored table by ``student_id``.

    Only a newer entry replaces the stored one, so a late older entry changes
    nothing. The stored table keeps the raw sex to compare entries exactly and
    shows the cleaned one.
    """
    stream = _stream(spark, folder, pattern, max_files_per_trigger).select(
        "student_id", "name", F.col("sex").alias("raw_sex"), "entered_at")
    stored = upsert_stream(
        stream, f"{root}/table", f"{root}/checkpoint",
        lambda rows: latest_by(rows, ["student_id"], ["entered_at", "name", "raw_sex"], ["name", "raw_sex", "entered_at"]))
    return stored.select("student_id", "name", clean_sex("raw_sex").alias("sex"), "entered_at")


def student_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_arrivals(spark, tables_dir, "students", "entered_at",
                       work_path(spark, "student-upsert"), student_upsert_from)


def file_contents_upsert_from(spark: SparkSession, folder: str, pattern: str, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the contents of files current as fragment files arrive.

    Each batch stores its own valid writes, without the text of those that a
    later write of the batch replaces, and sets the invalid ones aside. Files are
    replayed from all batches when they are read. A late write thus takes its
    place by ``written_at``, and a write that several batches bring counts once.
    """
    stream = _stream(spark, folder, pattern, max_files_per_trigger).select(
        "frag_id", "file_name", "mode", "body", "written_at")
    order = ("written_at", "frag_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        problem = write_problem("mode", "body", "w", "a")
        rejected = batch.where(problem.isNotNull()).select("frag_id", "file_name", "mode", problem.alias("why"))
        store_rejected(rejected.distinct(), f"{root}/rejected/{BATCH}={batch_id}", F.col("why"))
        marked = mark_live(batch.where(problem.isNull()), "file_name", "mode", order, "w", "live")
        write_batch(marked.withColumn("body", F.when(F.col("live"), F.col("body")).otherwise("")).drop("live").distinct(),
                    f"{root}/log", batch_id)

    run_batches(stream, each, f"{root}/checkpoint")
    log = read_batches(spark, f"{root}/log", stream.schema)
    # A copy without text was replaced in its batch, and so is the write as a whole.
    writes = log.groupBy("frag_id", "file_name", "mode", "written_at").agg(F.max("body").alias("body"))
    return replay_final(writes, "file_name", "mode", "body", order, "w", "written_at", chunk=hour_chunk("written_at"))


def file_contents_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_arrivals(spark, tables_dir, "fragments", "landed_at",
                       work_path(spark, "file-contents-upsert"), file_contents_upsert_from)


def dialogue_replay_from(spark: SparkSession, folder: str, pattern: str, scripts: DataFrame, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drive each session through its script as replies stream in.

    The scripts are a static table, gathered to one prompt list per script and
    joined to the stream (broadcast when Catalyst finds them small).
    """
    replies = _stream(spark, folder, pattern, max_files_per_trigger)
    prompt_lists = (scripts.dropDuplicates(["script_id", "step"]).groupBy("script_id")
                    .agg(F.transform(F.array_sort(F.collect_list(F.struct("step", "prompt"))),
                                     lambda x: x["prompt"]).alias("prompts")))
    joined = replies.join(prompt_lists, "script_id")
    answers = scripted_dialogue(joined, "session_id", ["seq", "reply_id"], "reply", "prompts",
                                "seq", distinct_id="reply_id")
    return upsert_stream(answers, f"{root}/table", f"{root}/checkpoint", of_latest_batch(["session_id"]), "update")


def dialogue_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dialogue_replay_from(spark, *table_feed(spark, tables_dir, "replies"),
                                read_table(spark, tables_dir, "scripts"), work_path(spark, "dialogue-replay"))


# The fixed script every conversation is driven through.
CONVERSATION_SCRIPT = ["q1", "q2", "q3", "END"]


def conversation_dialogue_from(spark: SparkSession, folder: str, pattern: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Drive every conversation through the fixed four-step script as turns stream in.

    Turns are taken in turn order, ties by role then text (nulls last); every
    row counts, repeated ones too.
    """
    conv = _stream(spark, folder, pattern, max_files_per_trigger).withColumn(
        "prompts", F.array(*[F.lit(p) for p in CONVERSATION_SCRIPT]))
    answers = scripted_dialogue(conv, "conv_id", ["turn", "role", "text"], "text", "prompts", "turn")
    stored = upsert_stream(answers, f"{root}/table", f"{root}/checkpoint", of_latest_batch(["conv_id"]), "update")
    return stored.select("conv_id", "turn", "text", "asked", "emitted")


def conversation_dialogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversation_dialogue_from(spark, *table_feed(spark, tables_dir, "conversations"),
                                      work_path(spark, "conversation-dialogue"))


EVENT_INGEST_SQL = """
SELECT * FROM events
"""

FRAGMENT_INGEST_SQL = """
SELECT DISTINCT frag_id, file_name, mode, body, written_at, landed_at FROM fragments
"""

STUDENT_UPSERT_SQL = """
SELECT student_id, name,
  CASE WHEN sex IS NULL OR trim(sex) = '' THEN '男' ELSE trim(sex) END AS sex, entered_at
FROM (SELECT DISTINCT student_id, name, sex, entered_at FROM students)
QUALIFY row_number() OVER (PARTITION BY student_id
  ORDER BY entered_at DESC, name DESC NULLS LAST, sex DESC NULLS LAST) = 1
"""

DIALOGUE_REPLAY_SQL = """
WITH r AS (
  SELECT session_id, script_id, seq, reply,
    row_number() OVER (PARTITION BY session_id ORDER BY seq, reply_id) - 1 AS i
  FROM (SELECT DISTINCT reply_id, session_id, script_id, seq, reply FROM replies)),
s AS (SELECT DISTINCT script_id, step, prompt FROM scripts)
SELECT r.session_id, r.seq, r.reply, a.prompt AS asked, e.prompt AS emitted
FROM r JOIN s a ON a.script_id = r.script_id AND a.step = r.i
       JOIN s e ON e.script_id = r.script_id AND e.step = r.i + 1
"""

CONVERSATION_DIALOGUE_SQL = """
SELECT conv_id, turn, text, ['q1', 'q2', 'q3'][n] AS asked, ['q2', 'q3', 'END'][n] AS emitted
FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS n FROM conversations)
WHERE n <= 3
"""
