"""Ready-made jobs over documents, pages, vectors and conversations.

Each takes ``(spark, tables_dir)`` and applies one operator to its whole table.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.byte_bpe import decode_ids, encode_texts
from quire.llm.chat_format import format_conversations, read_loss_texts, read_turns, turns_as_messages
from quire.llm.exact_dedup import mark_copies
from quire.llm.html_text import extract_text
from quire.llm.language_id import identify_languages, train_languages
from quire.llm.near_dedup import near_duplicates
from quire.llm.packing import pack_documents
from quire.llm.periodic_runs import find_runs
from quire.llm.prefix_tree import member_digests, prefix_tree
from quire.llm.secret_scan import scan_secrets
from quire.llm.top_k_search import top_k, usable
from quire.llm.toxicity import score_toxicity, train_toxicity
from quire.sources.tables import read_table

#: Ends each packed document.
PACKED_END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of those with its text, and how many there are."""
    return mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of those, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s.kind != "entropy")
    kinds = F.col("secrets.kind")
    counts = [F.size(F.filter(kinds, lambda found: found == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans_text(known), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = (read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
               .select("vec_id", steps.alias("vector")))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in packed sequences of 4096."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), PACKED_END_ID, length=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 3, 0.85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that learned from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs, ~held_out)
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def conversation_training_texts(turns: DataFrame) -> DataFrame:
    """Every conversation in the chat template, described by what is read back from the formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    formatted = format_conversations(turns_as_messages(turns)).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss_text"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def word_runs(docs: DataFrame) -> DataFrame:
    """How words repeat in every document: the number of runs, the longest one, and digests of all and of the rest.

    ``docs`` has ``doc_id`` and ``text``. Of runs of one length the first counts as the longest.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation, what it saves to read it once, and who ends there, as a digest.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has all ``conv_id``.
    """
    tree = prefix_tree(turns, conversations)
    found = tree.nodes.join(member_digests(tree.ends), ["conv_id", "depth"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved_words").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
