"""The operators, applied to the tables of a data folder.

Each function takes (spark, data_dir) and reads whole tables,
`<data_dir>/<table>.parquet`. Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.llm import (
    bpe,
    contamination,
    language_model,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    quality_rules,
    secret_scan,
    whitening,
)

TOKEN_BUDGET = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _of(*kinds):
    """The spans of some kinds."""
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _joined(spans):
    """kind:start:end of spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    counts = [F.size(_of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.sha2(_joined(_of(*kinds)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, _joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates.group(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data, and the terms that reveal it, in every document."""
    return _span_report(personal_data.find(_table(spark, data_dir, "documents")), personal_data.KINDS)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    return quality.select(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    found = contamination.find(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.size("_hits").cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.size("_hits") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of rules and trees."""
    docs = _table(spark, data_dir, "documents")
    return quality_rules.judge(docs, quality_rules.train(docs, _table(spark, data_dir, "labels")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return _span_report(secret_scan.scan(_table(spark, data_dir, "documents")), tuple(secret_scan.KINDS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score(_table(spark, data_dir, "documents"), held_out)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = byte_vocabulary()
    encoded = bpe.encode(_table(spark, data_dir, "documents"), path)
    return bpe.decode(encoded, path, keep=["doc_id", "n_tokens", "ids"]).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits the budget."""
    return bpe.count_tokens(_table(spark, data_dir, "documents"), byte_vocabulary(), TOKEN_BUDGET)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight components of largest variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
