"""Jobs over student record entries: defaults, formatting, current entries, history.

Entries of a student id arrive again later with other values; the current one
has the greatest ``entered_at``, and between different rows entered at the
same time the greatest (name, sex) in code-point order, nulls lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.nested import pack_map
from quire.functions.text import format_record, split_first_space, trim_white_space
from quire.operators.ordered import number_in_chunks
from quire.operators.quarantine import quarantine
from quire.operators.rows import fill_default, latest_by
from quire.session import work_path
from quire.sources.tables import read_table

DEFAULT_SEX = "男"
# Intake line: student id, name and sex.
INTAKE_TEMPLATE = "录入学生信息：id是%s,名字是%s,性别是%s"
ENTRY_ORDER = ("entered_at", "name", "sex")


def students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "students")


def students_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry, with the default sex where none (null or empty) is given."""
    s = students(spark, tables_dir)
    return s.select("student_id", "name", fill_default("sex", DEFAULT_SEX).alias("sex"), "entered_at")


STUDENTS_WITH_DEFAULTS_SQL = """
SELECT student_id, name, CASE WHEN sex IS NULL OR sex = '' THEN '男' ELSE sex END AS sex, entered_at
FROM students
"""


def intake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry rendered as one intake line, exactly as stored; null if a field is null."""
    s = students(spark, tables_dir)
    return s.select("student_id", format_record(INTAKE_TEMPLATE, "student_id", "name", "sex").alias("line"))


INTAKE_LINES_SQL = """
SELECT student_id, '录入学生信息：id是' || student_id || ',名字是' || name || ',性别是' || sex AS line
FROM students
"""


def student_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry's fields packed into one map from field name to value."""
    s = students(spark, tables_dir)
    return s.select("student_id", "entered_at",
                    pack_map(id="student_id", name="name", sex="sex").alias("fields"))


STUDENT_FIELDS_SQL = """
SELECT student_id, entered_at,
  MAP {'id': CAST(student_id AS VARCHAR), 'name': name, 'sex': sex} AS fields
FROM students
"""


def student_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed name split at its first space into family and given name."""
    s = students(spark, tables_dir)
    return s.select("student_id", split_first_space("name").alias("_p")).select(
        "student_id", "_p.family", "_p.given")


STUDENT_NAME_PARTS_SQL = """
SELECT student_id,
  CASE WHEN strpos(trim(name), ' ') > 0 THEN split_part(trim(name), ' ', 1) ELSE trim(name) END AS family,
  CASE WHEN strpos(trim(name), ' ') > 0 THEN substring(trim(name), strpos(trim(name), ' ') + 1) END AS given
FROM students
"""


def current_students(df: DataFrame) -> DataFrame:
    """The current entry of each student id (a partial aggregate, skew-safe)."""
    return latest_by(df, ["student_id"], ENTRY_ORDER, ["entered_at", "name", "sex"])


def clean_sex(c: str = "sex") -> F.Column:
    """Sex without surrounding white space; null or empty becomes the default."""
    return fill_default(trim_white_space(c), DEFAULT_SEX)


def student_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entry per student, cleaned and rendered; stored as the student table.

    Students whose current entry has no name are stored aside.
    """
    root = work_path(spark, "student-intake")
    current = current_students(students(spark, tables_dir))
    named = quarantine(current, F.col("name").isNotNull(), f"{root}/rejected", "null_name")
    cleaned = named.select("student_id", trim_white_space("name").alias("name"),
                           clean_sex().alias("sex"), "entered_at")
    table = cleaned.withColumn("line", format_record(INTAKE_TEMPLATE, "student_id", "name", "sex"))
    table.write.parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


CURRENT_STUDENTS_SQL = """
(SELECT * FROM (
   SELECT DISTINCT student_id, name, sex, entered_at FROM students)
 QUALIFY row_number() OVER (PARTITION BY student_id
   ORDER BY entered_at DESC, name DESC NULLS LAST, sex DESC NULLS LAST) = 1)
"""

STUDENT_INTAKE_SQL = f"""
SELECT student_id, trim(name) AS name,
  CASE WHEN sex IS NULL OR trim(sex) = '' THEN '男' ELSE trim(sex) END AS sex,
  entered_at,
  '录入学生信息：id是' || student_id || ',名字是' || trim(name) || ',性别是' ||
  CASE WHEN sex IS NULL OR trim(sex) = '' THEN '男' ELSE trim(sex) END AS line
FROM {CURRENT_STUDENTS_SQL} WHERE name IS NOT NULL
"""


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct entry of each student as a numbered version with its validity.

    Versions are numbered in daily chunks of ``entered_at`` (see
    ``number_in_chunks``), so a student with a very long history is not
    numbered on one task.
    """
    s = students(spark, tables_dir).select("student_id", "name", "sex", "entered_at").distinct()
    numbered = number_in_chunks(s, ["student_id"], ["entered_at", "name", "sex"],
                                F.date_trunc("day", "entered_at"), name="version",
                                next_cols=["entered_at"])
    return numbered.select("student_id", "version", "name", "sex", F.col("entered_at").alias("valid_from"),
                           F.col("next_entered_at").alias("valid_to"), (~F.col("has_next")).alias("is_current"))


STUDENT_HISTORY_SQL = """
SELECT student_id,
  CAST(row_number() OVER w AS BIGINT) AS version, name, sex,
  entered_at AS valid_from, lead(entered_at) OVER w AS valid_to,
  lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT student_id, name, sex, entered_at FROM students)
WINDOW w AS (PARTITION BY student_id ORDER BY entered_at, name NULLS FIRST, sex NULLS FIRST)
"""
