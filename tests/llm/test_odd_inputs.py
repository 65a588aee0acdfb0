"""Inputs that once stopped a job. All texts are made up for the tests."""

from drawlake.llm import language_id, pii, toxicity


def test_addresses_with_thousands_of_zeros():
    zeros = "0" * 5000
    assert pii.base_spans(f"{zeros}.1.2.3 x {zeros}1.2.3.999") == [("ip", 0, 5006)]


def test_no_language_labels_and_number_signs(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    nothing = language_id.learned_model(docs)
    assert not nothing.languages
    found = docs.select(language_id.language_of(docs["text"], nothing)).collect()
    assert {tuple(r[0]) for r in found} == {("und", 0.0)}
    known = language_id.fit_language_model(spark.createDataFrame([(1, "some words", "en"), (2, "des mots", "fr")], docs.schema))
    texts = spark.createDataFrame([("\u00bd \u2163",), ("some \u00bd",)], "text string")
    assert [r[0]["lang_pred"] for r in texts.select(language_id.language_of(texts["text"], known)).collect()] == ["und", "en"]


def test_documents_with_a_column_named_like_a_label(spark, tmp_path):
    docs = [(i, "vile words" if i % 3 == 0 else "kind words", 5) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, toxic int").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = toxicity.score_toxicity_query(spark, str(tmp_path))
    assert all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in found.collect())
