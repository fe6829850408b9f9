"""Writers and layout: zstd, bounded row groups, sorted parts, versioned
publication, idempotent bake, histogram store and CSV round trips."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skysift.functions.photometry import MAG_COLUMNS
from skysift.plans import histograms, preparation, report, samples, statistics
from skysift.sinks.parquet import publish, read_current, versions, write_parquet
from skysift.sinks.storage import exists


def parquet_files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_write_roundtrip_zstd_row_groups(spark, sf001, scratch):
    out = f"{scratch}/rt"
    back = preparation.write_roundtrip(spark, sf001, out=out)
    src = spark.read.parquet(f"{sf001}/galaxy_catalog.parquet")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    for f in parquet_files(out):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            assert meta.row_group(g).num_rows <= 100_000
            assert meta.row_group(g).column(0).compression == "ZSTD"


def test_row_group_limit_is_applied(spark, scratch):
    df = spark.range(250_000).coalesce(1)
    write_parquet(df, f"{scratch}/rg")
    (f,) = parquet_files(f"{scratch}/rg")
    sizes = [pq.ParquetFile(f).metadata.row_group(g).num_rows for g in range(pq.ParquetFile(f).metadata.num_row_groups)]
    assert max(sizes) <= 100_000 and sum(sizes) == 250_000


def test_layout_parts_sorted_and_rerun_skips(spark, sf001, scratch):
    out = f"{scratch}/layout"
    laid = preparation.partition_by_random_index(spark, sf001, n_parts=16, out=out)
    cat = spark.read.parquet(f"{sf001}/galaxy_catalog.parquet")
    kept = cat.where((F.col("random_index") >= 0) & (F.col("random_index") <= 1))
    assert laid.count() == kept.count()
    bad = laid.where(
        ~((F.col("random_index") >= F.col("part") / 16.0)
          & ((F.col("random_index") < (F.col("part") + 1) / 16.0) | ((F.col("part") == 15) & (F.col("random_index") == 1.0))))
    )
    assert bad.count() == 0
    assert sorted(d for d in os.listdir(out) if d.startswith("part=")) == sorted(f"part={i}" for i in range(16) if laid.where(F.col("part") == i).count())
    for f in parquet_files(out):
        keys = pq.read_table(f, columns=["random_index"]).column(0).to_pylist()
        assert keys == sorted(keys)
    report_rows = preparation.sorted_files_report(laid).collect()
    assert all(r["sorted"] for r in report_rows)
    before = {f: os.path.getmtime(f) for f in parquet_files(out)}
    again = preparation.partition_by_random_index(spark, sf001, n_parts=16, out=out)
    assert again.count() == kept.count()
    assert {f: os.path.getmtime(f) for f in parquet_files(out)} == before


def test_publish_removes_partial_output_and_keeps_going(spark, scratch):
    root = f"{scratch}/ds"
    ok = publish(spark.range(10), root)
    assert ok.ok and versions(spark, root) == [ok.path.rsplit("/", 1)[1]]
    # A frame whose evaluation fails part-way through the write (made up for the test).
    failing = spark.range(100).select((F.col("id") / F.when(F.col("id") < 50, 1).otherwise(0)).cast("long").alias("id"))
    res = publish(failing, root, raise_on_error=False)
    assert not res.ok and res.path is None
    assert len(versions(spark, root)) == 1
    assert len([d for d in os.listdir(f"{root}/versions")]) == 1
    assert read_current(spark, root).count() == 10
    publish(read_current(spark, root).where("id < 5"), root)
    assert len(versions(spark, root)) == 2 and read_current(spark, root).count() == 5


def test_bake_is_idempotent(spark, sf001, scratch):
    baked = preparation.bake_magnitudes(spark, sf001, root=f"{scratch}/baked")
    assert all(c in baked.columns for c in MAG_COLUMNS)
    assert preparation.bake(baked, f"{scratch}/baked") is None
    assert len(versions(spark, f"{scratch}/baked")) == 1


def test_merge_laws(spark, sf001, scratch):
    m = preparation.merge_extra_photometry(spark, sf001, out=f"{scratch}/merged")
    cat = spark.read.parquet(f"{sf001}/galaxy_catalog.parquet")
    assert m.count() >= cat.count()
    assert m.drop("wise_w1", "wise_w2").distinct().exceptAll(cat.distinct()).count() == 0
    assert "_SUCCESS" in os.listdir(f"{scratch}/merged")
    assert exists(spark, f"{scratch}/merged/bucket=23070")


def test_hist_store_keeps_one_copy_per_run(spark, sf001, scratch):
    store = f"{scratch}/store"
    a = histograms.hist_save(spark, sf001, run_id="r1", name="h", store=store).count()
    histograms.hist_save(spark, sf001, run_id="r1", name="h", store=store)
    histograms.hist_save(spark, sf001, run_id="r2", name="h", store=store)
    from skysift.sinks.histstore import load_saved

    assert load_saved(spark, store, "r1").count() == a
    assert load_saved(spark, store).count() == 2 * a


def test_summary_csv_roundtrip(spark, sf001, scratch):
    direct = statistics.summary_stats(spark, sf001).collect()
    back = report.write_summary_csv(spark, sf001, out=f"{scratch}/csv").collect()
    assert len(glob.glob(f"{scratch}/csv/*.csv")) == 1
    assert sorted(map(tuple, direct)) == sorted(map(tuple, back))
    with open(glob.glob(f"{scratch}/csv/*.csv")[0]) as fh:
        assert fh.readline().strip().split(",")[:3] == ["column", "count", "null_count"]


def test_report_outputs(spark, sf001, scratch):
    out = f"{scratch}/report"
    res = report.lrg_selection_report(spark, sf001, out=out)
    assert res.count() == 5
    for name in ("colour_panel_rw1_w1", "colour_panel_gr_rw1", "colour_panel_zw1_rz"):
        assert exists(spark, f"{out}/panels/{name}/_SUCCESS")
    saved = spark.read.parquet(f"{out}/histograms/bins")
    assert saved.where(F.col("kind") == "hist1d").count() == 200
    assert saved.where(F.col("kind") == "hist2d").count() == 40_000


def test_report_refuses_empty_selection(spark, sf001, scratch, monkeypatch):
    from skysift.plans import common
    from skysift.plans import report as rep

    # An empty selection with the merged catalogue's columns.
    monkeypatch.setattr(common, "lrg_report_rows", lambda s, d: common.merged(s, d).limit(0))
    with pytest.raises(ValueError, match="nothing to report"):
        rep.lrg_selection_report(spark, sf001, out=f"{scratch}/empty")


def test_load_rejects_prepare_outside_selection(spark, sf001):
    with pytest.raises(ValueError, match="prepare step"):
        samples.load_query(spark, sf001, select=["true_redshift_gal", "random_index"])


def test_required_columns_error_names_columns(spark, sf001, monkeypatch):
    with pytest.raises(ValueError, match="no_such_column"):
        statistics.required_columns_check(spark, sf001, required=("dec_gal", "no_such_column"))


def test_flux_to_mag_unknown_column(spark, sf001):
    from skysift.plans import selection

    with pytest.raises(KeyError):
        selection.flux_to_mag(spark, sf001, flux="no_such_flux")


def test_layout_sample_prunes_parts(spark, sf001, scratch):
    out = f"{scratch}/layout_sample"
    frac, n_parts = 0.05, 20
    sample = preparation.layout_sample(spark, sf001, frac=frac, n_parts=n_parts, out=out)
    cat = spark.read.parquet(f"{sf001}/galaxy_catalog.parquet")
    want = cat.where((F.col("random_index") >= 0) & (F.col("random_index") < frac))
    got = sample.drop("part")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "part" in plan.split("PartitionFilters", 1)[1].split("]", 1)[0]
    # Only the parts at or below the bound (one part of slack) are opened.
    files = {r["f"] for r in sample.select(F.input_file_name().alias("f")).distinct().collect()}
    parts = {int(f.split("part=", 1)[1].split("/", 1)[0]) for f in files}
    assert parts and max(parts) <= int(frac * n_parts) + 1
    assert len(parquet_files(out)) > len(files)
