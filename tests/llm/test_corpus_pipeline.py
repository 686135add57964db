import os

from corpus_pipeline import STAGES, run


def test_stages_keep_the_document_columns_and_lose_no_clean_text(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = docs
    for name, stage in STAGES[:-1]:
        rows = stage(spark, rows, sf0001).checkpoint()
        assert rows.columns == docs.columns, name
        assert 0.5 * docs.count() < rows.count() <= docs.count(), name
    packed = run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == rows.count()
