"""Stages of the corpus pipeline on small tables that the tests build."""

from corpus_pipeline import drop_near_duplicates
from tests.llm.test_documents import documents, prose


def test_one_document_of_each_class_stays(spark):
    one, other, unnamed = prose(1, 60), prose(2, 60), prose(3, 60)
    docs = documents(spark, [one, other, other, unnamed, unnamed, unnamed + " end", ""], [7, 7, 8, None, None, None, 9])
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(k for k in kept if k[0]) == sorted([(7, one), (7, other), (9, "")])
    assert len([k for k in kept if k[0] is None]) == 1
