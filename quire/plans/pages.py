"""Jobs over page fetches: URL functions, stable snapshots and cursor reads.

Fetch order is ``fetched_at``, ties by ``fetch_id``: a total order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.ordered import carry_forward, following_min, number_in_chunks, sequential_index, take_ordered
from quire.operators.replay import hour_chunk
from quire.operators.rows import latest_by
from quire.operators.udf import apply_functions
from quire.session import work_path
from quire.sources.positions import count_stored, read_positions, store_in_order
from quire.sources.tables import materialize, read_table

FETCH_ORDER = ("fetched_at", "fetch_id")


def fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_fetches")


def url_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper case, reversed code points and code-point length of each URL."""
    return apply_functions(fetches(spark, tables_dir), "url", {
        "f1": F.upper,
        "f2": F.reverse,
        "f3": lambda c: F.char_length(c).cast("int"),
    }, keep=["fetch_id"])


URL_FUNCTIONS_SQL = """
SELECT fetch_id, upper(url) AS f1, reverse(url) AS f2, CAST(length(url) AS INTEGER) AS f3 FROM page_fetches
"""


def page_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored body per URL (latest successful fetch), stored once.

    Reading the stored snapshot again, in this job or another, gives the same
    rows, whereas a recomputed or merely cached result need not.
    """
    ok = fetches(spark, tables_dir).where((F.col("status") == 200) & F.col("html").isNotNull())
    latest = latest_by(ok, ["url"], FETCH_ORDER, ["fetch_id", "fetched_at", "html"])
    return materialize(latest, work_path(spark, "page-snapshot"))


PAGE_SNAPSHOT_SQL = """
SELECT url, fetch_id, fetched_at, html FROM page_fetches WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The successful fetches of each URL whose body differs from the one before.

    A URL's first successful fetch (status 200, a body) counts as a change,
    with a null ``prev_fetch_id``; a later one counts when its body differs
    from the previous successful fetch of the same URL (compared exactly, case
    included). Storing only these versions keeps every distinct state of a
    page. Bodies are compared by SHA-256 digest, so the shuffles carry 64
    characters per fetch rather than whole pages. One URL may be fetched far
    more than others, so neighbours are found with ``number_in_chunks`` (days
    of ``fetched_at`` on separate tasks, carried across), not a window over a
    whole URL. Each fetch emits itself when first and its successor when that
    one changed, in one pass.
    """
    ok = (fetches(spark, tables_dir).where((F.col("status") == 200) & F.col("html").isNotNull())
          .select("url", "fetch_id", "fetched_at", F.sha2("html", 256).alias("digest"),
                  F.char_length("html").cast("bigint").alias("n_chars")))
    numbered = number_in_chunks(ok, ["url"], FETCH_ORDER, F.date_trunc("day", "fetched_at"),
                                next_cols=["digest", "fetch_id", "fetched_at", "n_chars"])
    fields = ["fetch_id", "fetched_at", "prev_fetch_id", "n_chars"]
    first = F.when(F.col("position") == 1, F.struct(
        "fetch_id", "fetched_at", F.lit(None).cast("bigint").alias("prev_fetch_id"), "n_chars"))
    changed = F.when(F.col("has_next") & (F.col("next_digest") != F.col("digest")), F.struct(
        F.col("next_fetch_id").alias("fetch_id"), F.col("next_fetched_at").alias("fetched_at"),
        F.col("fetch_id").alias("prev_fetch_id"), F.col("next_n_chars").alias("n_chars")))
    emitted = numbered.select("url", F.explode(F.array_compact(F.array(first, changed))).alias("_e"))
    return emitted.select("url", *[F.col(f"_e.{f}").alias(f) for f in fields])


PAGE_CHANGES_SQL = """
SELECT url, fetch_id, fetched_at, prev_fetch_id, n_chars FROM (
  SELECT url, fetch_id, fetched_at, CAST(length(html) AS BIGINT) AS n_chars, html,
    lag(fetch_id) OVER w AS prev_fetch_id, lag(html) OVER w AS prev_html
  FROM page_fetches WHERE status = 200 AND html IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id))
WHERE prev_fetch_id IS NULL OR html <> prev_html
"""


def next_fetches(spark: SparkSession, tables_dir: str, offset: int = 10, n: int = 3) -> DataFrame:
    """The ``n`` fetches after ``offset`` in fetch order, with their positions."""
    picked = take_ordered(fetches(spark, tables_dir), FETCH_ORDER, n, offset)
    return picked.select("row_pos", "fetch_id", "url", "fetched_at")


NEXT_FETCHES_SQL = """
SELECT CAST(10 + row_number() OVER (ORDER BY fetched_at, fetch_id) - 1 AS BIGINT) AS row_pos,
  fetch_id, url, fetched_at
FROM (SELECT * FROM page_fetches ORDER BY fetched_at, fetch_id LIMIT 3 OFFSET 10)
"""


def fetches_by_tenths(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` fetches of every tenth of the fetch log, to see how fetching went over time.

    The log is stored in fetch order once. Each look into it then reads only
    the block where it lands.
    """
    path = work_path(spark, "fetches-in-order")
    store_in_order(fetches(spark, tables_dir).select("fetch_id", "url", "fetched_at", "status"), FETCH_ORDER, path)
    rows = count_stored(spark, path)
    looks = [read_positions(spark, path, tenth * rows // 10, n).withColumn("tenth", F.lit(tenth)) for tenth in range(10)]
    return reduce(DataFrame.unionByName, looks).select("tenth", "row_pos", "fetch_id", "url", "fetched_at", "status")


FETCHES_BY_TENTHS_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) - 1 AS row_pos, count(*) OVER () AS n FROM page_fetches)
SELECT CAST(tenth AS INTEGER) AS tenth, row_pos, fetch_id, url, fetched_at, status
FROM f, range(10) AS t(tenth)
WHERE row_pos >= tenth * n // 10 AND row_pos < tenth * n // 10 + 10
"""

PAGE_SIZE = 100


def cursor_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch numbered in fetch order and cut into pages of a hundred."""
    numbered = sequential_index(fetches(spark, tables_dir).select("fetch_id", *FETCH_ORDER[:1]),
                                FETCH_ORDER, "p")
    return numbered.select("fetch_id", F.floor(F.col("p") / PAGE_SIZE).cast("bigint").alias("page_no"),
                           (F.col("p") % PAGE_SIZE).cast("int").alias("slot"))


CURSOR_PAGES_SQL = """
SELECT fetch_id, CAST((row_number() OVER w - 1) // 100 AS BIGINT) AS page_no,
  CAST((row_number() OVER w - 1) % 100 AS INTEGER) AS slot
FROM page_fetches WINDOW w AS (ORDER BY fetched_at, fetch_id)
"""


def page_serve_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A body for every fetch: its own if it brought one, else the latest one stored before it for the URL.

    Only ids are carried forward in time. Bodies move only for fetches that
    brought none themselves.
    """
    rows = fetches(spark, tables_dir).withColumn(
        "brings", F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False)))
    own = rows.where("brings").select("fetch_id", "url", "fetched_at", F.col("fetch_id").alias("source_id"),
                                      F.col("fetched_at").alias("source_fetched_at"), "html")
    body = F.when(F.col("brings"), F.struct(F.col("fetch_id").alias("id"), F.col("fetched_at").alias("at")))
    carried = carry_forward(rows.select("fetch_id", "url", "fetched_at", "brings"), ["url"], FETCH_ORDER, body,
                            hour_chunk("fetched_at"), "source")
    stored = own.select("source_id", "html")
    served = (carried.where("NOT brings")
              .select("fetch_id", "url", "fetched_at", F.col("source.id").alias("source_id"),
                      F.col("source.at").alias("source_fetched_at"))
              .join(stored, "source_id", "left").select(*own.columns))
    return own.unionByName(served)


SERVED_PAGES_SQL = """
WITH f AS (
  SELECT *, max(CASE WHEN status = 200 AND html IS NOT NULL THEN (fetched_at, fetch_id) END) OVER (
      PARTITION BY url ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS source
  FROM page_fetches)
SELECT f.fetch_id, f.url, f.fetched_at, s.fetch_id AS source_id, s.fetched_at AS source_fetched_at, s.html
FROM f LEFT JOIN page_fetches s ON s.fetch_id = f.source[2]
"""


def page_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longest run of failed fetches of a URL, from its first failure to the success after it.

    A fetch succeeds with status 200 or 304. Failures between the same two
    successes share the success before them, so runs are plain groups.
    """
    rows = fetches(spark, tables_dir).select("fetch_id", "url", "fetched_at", "status")
    succeeded, hour = F.coalesce(F.col("status").isin(200, 304), F.lit(False)), hour_chunk("fetched_at")
    after = carry_forward(rows, ["url"], FETCH_ORDER, F.when(succeeded, F.col("fetch_id")), hour, "last_success")
    between = following_min(after.withColumn("success_at", F.when(succeeded, F.col("fetched_at"))), ["url"],
                            FETCH_ORDER, "success_at", hour, "recovered_at")
    runs = between.where(~succeeded).groupBy("url", "last_success").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first"), F.max("fetched_at").alias("last_failed_at"),
        F.count("*").alias("n_failed"), F.min("recovered_at").alias("recovered_at"))
    return runs.select("url", F.col("first.fetch_id").alias("first_fetch_id"),
                       F.col("first.fetched_at").alias("first_failed_at"), "last_failed_at", "n_failed", "recovered_at")


PAGE_OUTAGES_SQL = """
WITH f AS (
  SELECT *, coalesce(status IN (200, 304), false) AS ok,
    count(*) FILTER (WHERE coalesce(status IN (200, 304), false)) OVER w AS successes,
    min(CASE WHEN status IN (200, 304) THEN fetched_at END) OVER (
      PARTITION BY url ORDER BY fetched_at, fetch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
  FROM page_fetches WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING))
SELECT url, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, min(fetched_at) AS first_failed_at,
  max(fetched_at) AS last_failed_at, count(*) AS n_failed, min(next_success) AS recovered_at
FROM f WHERE NOT ok GROUP BY url, successes
"""
