"""Language filter on documents without labels."""

from tripaudit.llm import langid


def test_documents_without_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "12 !", None), (3, None, None), (4, "дом", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in langid.keep_identified(docs).collect()} == {1, 4}
    model = langid.train(docs.selectExpr("doc_id", "text", "'en' AS lang").where("doc_id = 1"))
    assert {r.doc_id for r in langid.keep_identified(docs, model=model).collect()} == {1, 4}
