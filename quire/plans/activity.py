"""Jobs over user events, conversations and dialogue replies: ordered gathering.

Groups are strongly skewed (one user, conversation or session may hold a large
share of all rows), so the ordered gathers sort in chunks of the order key on
many tasks before stitching each group together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quire.functions.numeric import micros_between
from quire.operators.medians import exact_medians
from quire.operators.ordered import number_in_chunks, ordered_collect, ordered_concat
from quire.operators.rows import distinct_by, latest_by
from quire.session import work_path
from quire.sources.tables import materialize, read_table


def event_type_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's event types in event order (by event id, then time); nulls kept."""
    ev = read_table(spark, tables_dir, "events").where(F.col("user_id").isNotNull())
    return ordered_collect(ev, ["user_id"], ["event_id", "ts"], "event_type",
                           chunk=F.shiftright("event_id", 16), name="items")


EVENT_SEQUENCES_SQL = """
SELECT user_id, list(event_type ORDER BY event_id, ts) AS items FROM events
WHERE user_id IS NOT NULL GROUP BY user_id
"""



def conversation_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's texts joined in turn order (then role, text; nulls last), no separator."""
    conv = read_table(spark, tables_dir, "conversations")
    return ordered_concat(conv, ["conv_id"], ["turn", "role", "text"], "text",
                          chunk=F.shiftright("turn", 10), name="body")


CONVERSATION_TRANSCRIPTS_SQL = """
SELECT conv_id, coalesce(string_agg(text, '' ORDER BY turn, role, text), '') AS body
FROM conversations GROUP BY conv_id
"""


def conversation_role_last_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation and role, the text of the latest turn (greatest text on ties)."""
    conv = read_table(spark, tables_dir, "conversations").where(F.col("role").isNotNull())
    return latest_by(conv, ["conv_id", "role"], ["turn", "text"], ["text"]).withColumnRenamed("text", "v")


ROLE_LAST_TEXT_SQL = """
SELECT conv_id, role, text AS v FROM conversations WHERE role IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY conv_id, role ORDER BY turn DESC, text DESC NULLS LAST) = 1
"""


def distinct_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies with repeated deliveries (same ``reply_id``) counted once."""
    return distinct_by(read_table(spark, tables_dir, "replies")
                       .select("reply_id", "session_id", "script_id", "seq", "reply"), "reply_id")


def session_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's replies as one list in ``seq`` order; null replies kept."""
    gathered = ordered_collect(distinct_replies(spark, tables_dir), ["session_id"], ["seq", "reply_id"],
                               "reply", chunk=F.shiftright("seq", 12), name="replies")
    return gathered.withColumn("n", F.size("replies").cast("bigint"))


SESSION_REPLIES_SQL = """
SELECT session_id, list(reply ORDER BY seq, reply_id) AS replies, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT reply_id, session_id, seq, reply FROM replies) GROUP BY session_id
"""


def session_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's non-null replies joined in ``seq`` order, no separator."""
    return ordered_concat(distinct_replies(spark, tables_dir), ["session_id"], ["seq", "reply_id"],
                          "reply", chunk=F.shiftright("seq", 12), name="body")


SESSION_TRANSCRIPTS_SQL = """
SELECT session_id, coalesce(string_agg(reply, '' ORDER BY seq, reply_id), '') AS body
FROM (SELECT DISTINCT reply_id, session_id, seq, reply FROM replies) GROUP BY session_id
"""


def script_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct steps of each script."""
    scripts = read_table(spark, tables_dir, "scripts")
    return scripts.groupBy("script_id").agg(F.countDistinct("step").cast("int").alias("n_prompts"))


def session_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each dialogue session has come through its script.

    The scripts table is a small dimension; Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    counts = distinct_replies(spark, tables_dir).groupBy("session_id", "script_id").agg(
        F.count(F.lit(1)).alias("n_replies"))
    joined = counts.join(script_lengths(spark, tables_dir), "script_id", "left")
    emitted = F.least(F.col("n_replies"), (F.col("n_prompts") - 1).cast("bigint"))
    return joined.select("session_id", "script_id", "n_replies", "n_prompts",
                         emitted.alias("n_emitted"),
                         (emitted == (F.col("n_prompts") - 1)).alias("done"))


SESSION_PROGRESS_SQL = """
SELECT session_id, r.script_id, n_replies, n_prompts,
  least(n_replies, n_prompts - 1) AS n_emitted, least(n_replies, n_prompts - 1) = n_prompts - 1 AS done
FROM (SELECT session_id, script_id, CAST(count(*) AS BIGINT) AS n_replies
      FROM (SELECT DISTINCT reply_id, session_id, script_id FROM replies) GROUP BY ALL) r
LEFT JOIN (SELECT script_id, CAST(count(DISTINCT step) AS INTEGER) AS n_prompts FROM scripts GROUP BY ALL) s
  ON r.script_id = s.script_id
"""


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ``seq`` ranges inside each session, to tell lost replies from late ones.

    One row per gap between consecutive distinct replies of a session:
    ``gap_from`` and ``gap_to`` are the first and last missing ``seq`` and
    ``n_missing`` their count. Consecutive replies are found with chunked
    numbering, so a very long session is not walked on one task.
    """
    replies = distinct_replies(spark, tables_dir).select("session_id", "seq").distinct()
    nxt = number_in_chunks(replies, ["session_id"], ["seq"], F.shiftright("seq", 12), name="_i",
                           next_cols=["seq"])
    gaps = nxt.where(F.col("next_seq") > F.col("seq") + 1)
    return gaps.select("session_id", (F.col("seq") + 1).alias("gap_from"), (F.col("next_seq") - 1).alias("gap_to"),
                       (F.col("next_seq") - F.col("seq") - 1).alias("n_missing"))


SESSION_GAPS_SQL = """
SELECT session_id, seq + 1 AS gap_from, next_seq - 1 AS gap_to, next_seq - seq - 1 AS n_missing
FROM (SELECT session_id, seq, lead(seq) OVER (PARTITION BY session_id ORDER BY seq) AS next_seq
      FROM (SELECT DISTINCT session_id, seq FROM replies))
WHERE next_seq > seq + 1
"""


def script_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct prompts of all scripts, with the ``last_step`` of their script, which takes no answer."""
    steps = read_table(spark, tables_dir, "scripts").select("script_id", "step", "prompt").distinct()
    return steps.join(steps.groupBy("script_id").agg(F.max("step").alias("last_step")), "script_id")


def script_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every prompt, the sessions that were asked it, those that answered, and their median wait.

    Sessions are counted by how far they came, so that each prompt adds up a
    few counts. A reply's wait runs from the reply before it.
    """
    steps = script_steps(spark, tables_dir)
    ends = steps.select("script_id", "last_step").distinct()
    replies = distinct_by(read_table(spark, tables_dir, "replies")
                          .select("reply_id", "session_id", "script_id", "seq", "sent_at"), "reply_id")
    reached = (replies.groupBy("session_id", "script_id").agg(F.count("*").alias("n_replies"))
               .join(ends, "script_id").groupBy("script_id", F.least("n_replies", "last_step").cast("int").alias("step"))
               .agg(F.count("*").alias("n_sessions")))
    onward = Window.partitionBy("script_id").orderBy(F.desc("step"))
    asked = F.coalesce(F.sum("n_sessions").over(onward), F.lit(0))
    numbered = number_in_chunks(replies, ["session_id"], ["seq", "reply_id"], F.shiftright("seq", 12), "step",
                                next_cols=["sent_at"])
    waits = (numbered.where("has_next").join(ends, "script_id").where("step < last_step")
             .select("script_id", F.col("step").cast("int").alias("step"), micros_between("sent_at", "next_sent_at").alias("wait")))
    medians = exact_medians(materialize(waits, work_path(spark, "reply-waits")), ["script_id", "step"], "wait", "median")
    return (steps.join(reached, ["script_id", "step"], "left").withColumn("n_asked", asked)
            .withColumn("n_answered", F.coalesce(F.lag("n_asked").over(onward), F.lit(0)))
            .join(medians, ["script_id", "step"], "left")
            .select("script_id", "step", "prompt", "n_asked", "n_answered",
                    (F.col("median") / 1_000_000).alias("median_wait_seconds")))


NUMBERED_REPLIES_SQL = """
(SELECT *, row_number() OVER w - 1 AS i, lag(sent_at) OVER w AS before
 FROM (SELECT DISTINCT reply_id, session_id, script_id, seq, reply, sent_at FROM replies)
 WINDOW w AS (PARTITION BY session_id ORDER BY seq, reply_id))
"""

SCRIPT_DROPOFF_SQL = f"""
WITH s AS (SELECT *, max(step) OVER (PARTITION BY script_id) AS last FROM (SELECT DISTINCT * FROM scripts)),
r AS {NUMBERED_REPLIES_SQL},
n AS (SELECT session_id, script_id, count(*) AS n FROM r GROUP BY ALL)
SELECT s.script_id, s.step, s.prompt,
  (SELECT count(*) FROM n WHERE n.script_id = s.script_id AND n.n >= s.step) AS n_asked,
  (SELECT count(*) FROM n WHERE n.script_id = s.script_id AND n.n > s.step AND s.step < s.last) AS n_answered,
  (SELECT median(epoch_us(sent_at) - epoch_us(before)) FROM r
   WHERE r.script_id = s.script_id AND r.i = s.step AND s.step BETWEEN 1 AND s.last - 1) / 1000000.0 AS median_wait_seconds
FROM s
"""


def prompt_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different answers to every prompt, the sessions that gave each, and their share of all who answered."""
    numbered = number_in_chunks(distinct_replies(spark, tables_dir), ["session_id"], ["seq", "reply_id"],
                                F.shiftright("seq", 12), "place")
    answers = (numbered.select("script_id", (F.col("place") - 1).cast("int").alias("step"), "reply")
               .groupBy("script_id", "step", "reply").agg(F.count("*").alias("n_sessions")))
    totals = answers.groupBy("script_id", "step").agg(F.sum("n_sessions").alias("n_answered"))
    return (script_steps(spark, tables_dir).where("step < last_step").join(totals, ["script_id", "step"])
            .join(answers, ["script_id", "step"])
            .select("script_id", "step", "prompt", "reply", "n_sessions",
                    (F.col("n_sessions") / F.col("n_answered")).alias("share")))


PROMPT_ANSWERS_SQL = f"""
WITH s AS (SELECT *, max(step) OVER (PARTITION BY script_id) AS last FROM (SELECT DISTINCT * FROM scripts))
SELECT s.script_id, s.step, s.prompt, r.reply, count(*) AS n_sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY s.script_id, s.step) AS share
FROM s JOIN {NUMBERED_REPLIES_SQL} r ON r.script_id = s.script_id AND r.i = s.step AND s.step < s.last
GROUP BY s.script_id, s.step, s.prompt, r.reply
"""
