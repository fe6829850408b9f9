"""Streaming jobs resume after a stop: files are processed once, and the
final result equals the batch job over the same input."""

import shutil

import pyarrow.parquet as pq

from skysift.plans import histograms, statistics
from skysift.streaming.catalog_streams import incremental_bake, running_bucket_counts, running_lrg_hist
from tests.helpers import assert_same_rows, spark_rows


def split_catalog(sf_dir, landing, parts=3):
    """Split the catalogue file into `parts` files; returns their paths in the order to drop them."""
    t = pq.read_table(f"{sf_dir}/galaxy_catalog.parquet")
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = f"{landing}/../staged_{i}.parquet"
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def test_bake_resumes_without_duplicates(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    staged = split_catalog(sf001, landing)
    wise = spark.read.parquet(f"{sf001}/wise_photometry.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    shutil.copy(staged[0], f"{landing}/part0.parquet")
    first = incremental_bake(spark, landing, wise, out, ckpt).count()
    for i in (1, 2):
        shutil.copy(staged[i], f"{landing}/part{i}.parquet")
    final = incremental_bake(spark, landing, wise, out, ckpt)
    assert 0 < first < final.count()
    again = incremental_bake(spark, landing, wise, out, ckpt)
    assert again.count() == final.count()
    from skysift.plans.preparation import bake_magnitudes

    want = bake_magnitudes(spark, sf001, root=f"{scratch}/batch")
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_running_aggregates_match_batch(spark, sf001, scratch):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged = split_catalog(sf001, landing)
    wise = spark.read.parquet(f"{sf001}/wise_photometry.parquet")
    shutil.copy(staged[0], f"{landing}/part0.parquet")
    running_lrg_hist(spark, landing, wise, f"{scratch}/h", f"{scratch}/hc")
    running_bucket_counts(spark, landing, wise, f"{scratch}/b", f"{scratch}/bc")
    for i in (1, 2):
        shutil.copy(staged[i], f"{landing}/part{i}.parquet")
    h = running_lrg_hist(spark, landing, wise, f"{scratch}/h", f"{scratch}/hc")
    b = running_bucket_counts(spark, landing, wise, f"{scratch}/b", f"{scratch}/bc")
    assert_same_rows(spark_rows(h), spark_rows(histograms.hist1d_redshift(spark, sf001)))
    assert_same_rows(spark_rows(b), spark_rows(statistics.lrg_fraction_by_bucket(spark, sf001)))
    h2 = running_lrg_hist(spark, landing, wise, f"{scratch}/h", f"{scratch}/hc")
    assert_same_rows(spark_rows(h2), spark_rows(h))
