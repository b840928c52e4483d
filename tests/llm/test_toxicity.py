"""Toxicity of documents that the model has not learned from."""

from barlake.llm import toxicity
from tests.conftest import data_dir


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    toxic, ordinary = ([r for r in rows if r.toxic == label] for label in (1, 0))
    assert len(toxic) > 50
    limit = sorted(r.score for r in ordinary)[int(0.98 * len(ordinary))]
    found = sum(r.score > limit for r in toxic) / len(toxic)
    assert found >= 0.8, found
