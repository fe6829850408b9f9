"""Small result tables as one CSV file with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Write a bin- or summary-sized table as a single CSV file with a header.

    Nulls are written as empty fields; doubles use Java's shortest round-trip
    form, so reading back gives the same values."""
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).option("nullValue", "").schema(schema).csv(path)
