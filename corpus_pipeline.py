"""Turns a table of documents into packed training sequences.

Each stage works on what the one before it kept, and its result is written and
read again before the next one starts. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.exact_dedup import drop_copies
from quire.llm.near_dedup import near_duplicates
from quire.llm.packing import assemble_sequences, pack_documents
from quire.llm.queries import PACKED_END_ID, tokenizer_file
from quire.llm.secret_scan import mask_secrets, scan_secrets
from quire.llm.toxicity import score_toxicity, train_toxicity
from quire.session import work_path
from quire.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, the one with the largest id."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    moved = near_duplicates(docs, width=5, threshold=0.8).where("NOT kept").select("doc_id")
    return docs.join(moved, "doc_id", "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and their lengths brought up to date."""
    found = scan_secrets(docs, spans_col="_secrets")
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("_secrets")))
    changed = F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096 with the ids of the documents in them."""
    return assemble_sequences(pack_documents(docs, tokenizer_file("word_bpe_49k.json"), PACKED_END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_path(spark, name.replace(" ", "-")))
    return docs
