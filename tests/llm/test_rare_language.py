"""A language that few of many labelled documents have; all words are made up for the tests."""

from pyspark.sql import functions as F

from drawlake.llm import language_id


def test_rare_language_is_learned_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 50)
    monkeypatch.setattr(language_id, "KNOWN_WORDS", 20)
    rare = F.col("id") % 1000 == 7
    word = F.concat(F.lit("karo"), F.translate((F.col("id") % 40).cast("string"), "0123456789", "abcdefghij"))
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(rare, "schelp ornugg").otherwise(F.concat_ws(" ", word, word, word)).alias("text"),
        F.when(rare, "yy").otherwise("xx").alias("lang"),
    )
    model = language_id.fit_language_model(docs)
    assert model.languages == ("xx", "yy") and {"schelp", "ornugg"} <= set(model.words)
