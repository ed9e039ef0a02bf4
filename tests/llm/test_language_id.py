"""Language identification on held-out texts and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.llm.language_id import family_of, identify_languages, train_languages


def test_families():
    assert [family_of(code) for code in ("en", "pt-BR", "DE_at", "xx", "ja")] == [
        "germanic", "romance", "germanic", "xx", "ja"]


def test_held_out_texts_get_their_language(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    held_out = F.xxhash64("doc_id") % 4 == 0
    found = identify_languages(docs.where(held_out), train_languages(docs, ~held_out))
    total, wrong = found.agg(F.count("*"), F.sum((F.col("lang") != F.col("lang_pred")).cast("int"))).first()
    assert total > 150 and wrong <= total // 100
    assert found.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_odd_rows(spark):
    # Made-up texts; one is copied so often that it would crowd out the rest if copies counted.
    known = [("the house and the garden are here", "en"), ("das haus und der garten sind hier", "de"),
             ("la maison et le jardin sont ici", "fr"), ("la casa y el jardín están aquí", "es"), ("12 34", "fr"), ("x", None)]
    rows = [(i, *known[i % 6], 0) for i in range(30)] + [(100 + i, *known[0], 0) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = train_languages(docs)
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 !? 😀"), (4, "der garten"), (5, "the garden"), (6, "el jardín " * 100_000)],
        "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in identify_languages(odd, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "de", 5: "en", 6: "es"}
    assert identify_languages(docs, model).columns == ["doc_id", "text", "lang", "lang_pred", "score"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert train_languages(docs) is None
    assert identify_languages(docs, None).first().lang_pred == "und"
    one = train_languages(docs.withColumn("lang", F.lit("nl")))
    assert identify_languages(docs, one).first().lang_pred == "nl"
    assert identify_languages(docs.where("false"), one).isEmpty()
