"""Prepares raw documents for training: filters, de-duplicates and encodes them.

Each stage takes the documents its predecessor kept. ``run`` writes each
stage's result as Parquet below the shared working folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import bpe_codec, decontaminate, line_templates, set_join, texts, toxicity
from barlake.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.fit_documents(texts.documents(spark, source_dir), labels)
    return toxicity.keep_ordinary(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have too; those left blank by this go."""
    kept = line_templates.drop_recurring_lines(docs)
    return kept.where("n_dropped = 0 or trim(text) != ''").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = set_join.similar_components(docs, words=5, percent=80)
    later = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(set_join.short_or_shuffled(later), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_words(docs, benchmark)
    bad = found.where(decontaminate.contaminated()).select("doc_id")
    return docs.join(set_join.short_or_shuffled(bad), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document, to train on."""
    return bpe_codec.encode_documents(docs, bpe_codec.vocabulary_spec())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    folder = new_workspace(spark, "corpus")
    docs = texts.documents(spark, source_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
