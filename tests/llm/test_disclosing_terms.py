"""Words that give an address away; all names, addresses and texts are made up for the tests."""

from drawlake.llm import pii

GAP = " filler" * 20


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pii.sanitise(docs).orderBy("doc_id").collect()]


def test_terms_go_from_whole_texts_and_from_texts_without_the_value(spark):
    texts = [f"Zorbina{GAP} part{'abcd'[i]} zo@mail.example.org" for i in range(4)]
    texts += ["Yesterday Zorbina left", *(f"Other{GAP} text" for _ in range(100))]
    clean = cleaned(spark, texts)
    assert not any("Zorbina" in text or "@" in text for text in clean)
    assert clean[4] == "Yesterday [name] left" and clean[5:] == texts[5:]


def test_words_common_elsewhere_disclose_nothing(spark):
    texts = [f"{'abcd'[i]} garden tools: shop@mail.example.org" for i in range(4)]
    texts += ["We like the garden"] * 100
    clean = cleaned(spark, texts)
    assert all("garden" in text for text in clean) and clean[4:] == texts[4:]
