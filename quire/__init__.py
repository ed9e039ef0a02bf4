"""quire: text and collection processing on Spark.

Plain functions over DataFrames and Columns, grouped by what they touch:

- ``quire.functions``: Column expressions (text, bytes, numbers, arrays, maps).
- ``quire.operators``: DataFrame-to-DataFrame operators (dedupe, latest-per-key,
  ordered collection, global numbering, write-log replay, user functions).
- ``quire.sources``: reading and writing text, binary and Parquet datasets safely.
- ``quire.streaming``: exactly-once ingestion, keyed merges and scripted dialogues.
- ``quire.plans``: the ready-made jobs, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
