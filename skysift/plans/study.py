"""Several analyses of one stored catalogue, from a single pass over it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.binning import first_below
from skysift.functions.selection import lrg_mask
from skysift.operators.histogram import Axis
from skysift.operators.survival import MAG_LIMITS, Z_LIMITS
from skysift.plans.common import MAG_BINS, MAG_HI, MAG_LO, REPORT_Z_MAX, W1, Z, Z_BINS
from skysift.plans.preparation import N_PARTS, finished_catalog, prepare_catalog
from skysift.sinks.storage import fresh_path, materialize


def prepared_study(spark: SparkSession, data_dir: str, out: str | None = None, n_parts: int = N_PARTS) -> DataFrame:
    """Prepare the catalogue at `out`, unless a finished one from the same files is
    there, and study what is stored."""
    out = out or fresh_path(spark, "prepared")
    prepare_catalog(spark, data_dir, n_parts, out)  # a finished catalogue is left as it is
    if finished_catalog(spark, out) is None:
        raise RuntimeError(f"{out} is not finished")
    return study(spark.read.parquet(out))


def study(catalog: DataFrame) -> DataFrame:
    """LRG histograms and survival counts: result, ix, iy and count.

    Rows are counted once by all the bins and limits that any analysis asks for.
    Each analysis then adds up these cells, whose number depends on the bins and
    not on the catalogue."""
    spark = catalog.sparkSession
    cells = materialize(
        catalog.groupBy(
            Axis(0.0, REPORT_Z_MAX, Z_BINS).index(Z()).alias("bz"),
            Axis(MAG_LO, MAG_HI, MAG_BINS).index(W1()).alias("bm"),
            first_below(Z(), list(Z_LIMITS)).alias("lz"),
            first_below(W1(), list(MAG_LIMITS)).alias("lm"),
            (Z() < REPORT_Z_MAX).alias("near"),
            lrg_mask().alias("lrg"),
        ).agg(F.count("*").alias("n"))
    )
    nz, nm = len(Z_LIMITS), len(MAG_LIMITS)
    none = F.lit(None).cast("int")

    def part(rows: DataFrame, name: str, ix: Column, iy: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("result"), ix.alias("ix"), iy.alias("iy"), F.col("n").cast("long").alias("n"))

    def empty(name: str, nx: int, ny: int | None) -> DataFrame:
        grid = spark.range(nx * (ny or 1)).withColumn("n", F.lit(0))
        iy = none if ny is None else (F.col("id") % ny).cast("int")
        return part(grid, name, F.floor(F.col("id") / (ny or 1)).cast("int"), iy)

    report = cells.where("lrg and near and bz is not null")
    # A row below one limit is below all greater ones.
    below = cells.dropna(subset=["lz", "lm"]).withColumn("ix", F.explode(F.sequence("lz", F.lit(nz - 1))))
    below = below.withColumn("iy", F.explode(F.sequence("lm", F.lit(nm - 1))))
    parts = [
        part(report, "lrg_redshift", F.col("bz"), none),
        part(report.where("bm is not null"), "lrg_mag_redshift", F.col("bz"), F.col("bm")),
        part(below, "survival_all", F.col("ix"), F.col("iy")),
        part(below.where("lrg"), "survival_lrg", F.col("ix"), F.col("iy")),
        empty("lrg_redshift", Z_BINS, None),
        empty("lrg_mag_redshift", Z_BINS, MAG_BINS),
        empty("survival_all", nz, nm),
        empty("survival_lrg", nz, nm),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("result", "ix", "iy").agg(F.sum("n").alias("count"))
