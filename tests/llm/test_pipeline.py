"""The whole pipeline over the small corpus."""

import corpus_pipeline
from rivulet.sources.tables import read_table


def test_pipeline(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    documents = read_table(spark, base, "documents")
    docs, kept = documents, [documents.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = str(tmp_path / str(number))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == documents.columns
        kept.append(docs.select("doc_id").distinct().count())
    assert sorted(kept, reverse=True) == kept and kept[-1] > kept[0] / 2
    assert docs.where(docs.text.rlike(r"[a-z0-9]@[a-z0-9]+\.example\.com")).count() == 0
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == kept[-1]


def test_pipeline_without_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read_table(spark, base, "documents").limit(0), base).count() == 0
