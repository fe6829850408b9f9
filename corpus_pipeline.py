"""Prepare a text corpus for training, in stages.

Every stage takes (spark, docs, data_dir) and returns a frame; `run` writes
each as Parquet in the shared working folder and hands it to the next, so a
failed run costs one stage. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skysift.llm import bpe, contamination, near_duplicates, personal_data, quality
from skysift.llm.queries import byte_vocabulary
from skysift.sinks.storage import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled good."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and the terms that reveal it, by its kind."""
    return personal_data.sanitise(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the texts, and the text that they decode to."""
    others = [c for c in docs.columns if c not in ("text", "n_tokens", "ids")]
    encoded = bpe.encode(docs, byte_vocabulary(), keep=others)
    return bpe.decode(encoded, byte_vocabulary(), keep=[*others, "n_tokens", "ids"])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
