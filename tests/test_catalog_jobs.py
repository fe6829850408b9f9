"""Jobs on made-up catalogue folders: a folder table that grows, one region
only, saved runs with number-like ids, replaced datasets, panel densities."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skysift.operators.histogram import UnevenAxis, hist1d, hist2d
from skysift.operators.layout import laid_out
from skysift.plans import histograms, preparation, samples, selection, statistics, streams
from skysift.plans.common import lrg_report_rows
from skysift.sinks.histstore import load_saved, save_histogram
from skysift.sinks.parquet import write_parquet
from tests.helpers import assert_same_rows, spark_rows


def test_streams_resume_on_a_folder_table(spark, sf0001, scratch):
    rows = pq.read_table(f"{sf0001}/galaxy_catalog.parquet")
    table = f"{scratch}/galaxy_catalog.parquet"
    os.makedirs(table)
    os.symlink(f"{sf0001}/wise_photometry.parquet", f"{scratch}/wise_photometry.parquet")
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), f"{table}/a.parquet")
    jobs = (streams.incremental_bake, streams.streaming_bucket_counts, streams.streaming_lrg_hist)

    def run():
        return [job(spark, scratch, f"{scratch}/{job.__name__}", f"{scratch}/{job.__name__}-log") for job in jobs]

    before = run()[0].count()
    pq.write_table(rows.slice(half), f"{table}/b.parquet")
    baked, counts, hist = run()
    assert before < baked.count() == preparation.merged_frame(spark, sf0001).count()
    assert_same_rows(spark_rows(counts), spark_rows(statistics.lrg_fraction_by_bucket(spark, sf0001)))
    assert hist.agg({"count": "sum"}).first()[0] == lrg_report_rows(spark, sf0001).count()


def test_funnel_has_both_regions(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/galaxy_catalog.parquet").where("dec_gal < 0").write.parquet(f"{scratch}/galaxy_catalog.parquet")
    os.symlink(f"{sf0001}/wise_photometry.parquet", f"{scratch}/wise_photometry.parquet")
    got = {r.region: r for r in statistics.lrg_cut_funnel(spark, scratch).collect()}
    assert set(got) == {"north", "south"}
    assert got["north"].n_region == 0 and got["north"].fraction is None


def test_run_ids_stay_text(spark, scratch):
    for i, run in enumerate(("007", "7", "20260310")):
        bins = spark.createDataFrame([(0, 0.0, 1.0, i + 1)], "bin int, lo double, hi double, count long")
        save_histogram(bins, f"{scratch}/store", run, "z", "redshift")
    for i, run in enumerate(("007", "7", "20260310")):
        assert [(r.run_id, r["count"]) for r in load_saved(spark, f"{scratch}/store", run).collect()] == [(run, i + 1)]


def test_replace_keeps_versions(spark, sf0001, scratch):
    got = preparation.safe_replace(spark, sf0001, root=f"{scratch}/r").collect()
    assert len(got) == 8 and all(r.published and r.n_versions == 2 for r in got)
    assert sum(r.n_rows for r in got) == preparation.merged_frame(spark, sf0001).count()


def test_panel_density(spark, sf0001):
    got = statistics.panel_density(spark, sf0001).toPandas()
    assert len(got) == 120_000
    rows = lrg_report_rows(spark, sf0001).select("sdss_r_mag", "sdss_g_mag", "sdss_z_mag", "wise_w1_mag").toPandas()
    r, g, z, w = (rows[c].to_numpy(float) for c in rows.columns)
    panels = {"colour_panel_rw1_w1": (w, r - w), "colour_panel_gr_rw1": (r - w, g - r), "colour_panel_zw1_rz": (r - z, z - w)}
    for name, (x, y) in panels.items():
        fine = np.isfinite(x) & np.isfinite(y)
        span = [[14, 30] if x is w else [-2, 6], [-2, 6]]
        want, _, _ = np.histogram2d(x[fine], y[fine], bins=200, range=span)
        own = got[got.panel == name].sort_values(["bx", "by"])
        assert (own["count"].to_numpy().reshape(200, 200) == want).all()
        assert set(own.n_total) == {fine.sum()}


@pytest.mark.parametrize("closed_last", [True, False])
def test_histograms_on_uneven_edges_match_numpy(spark, closed_last):
    xe, ye = (0.0, 0.1, 0.5, 0.7, 3.0), (-1.0, 0.0, 10.0)
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.uniform(-1, 4, 500), xe, [np.nan, np.inf, -np.inf]])
    y = rng.uniform(-2, 11, len(x)).round()
    df = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 0.0)], "x double, y double")
    fine = np.isfinite(x) & (closed_last | ((x != xe[-1]) & (y != ye[-1])))
    alone = np.isfinite(x) & (closed_last | (x != xe[-1]))
    one = hist1d(df, "x", UnevenAxis(xe, closed_last)).orderBy("bin").collect()
    assert [r["count"] for r in one] == np.histogram(x[alone], xe)[0].tolist()
    assert [(r.lo, r.hi) for r in one] == list(zip(xe, xe[1:])) and one[0].n_total == np.isfinite(x).sum()
    two = hist2d(df, "x", "y", UnevenAxis(xe, closed_last), UnevenAxis(ye, closed_last)).orderBy("bx", "by").collect()
    assert [r["count"] for r in two] == np.histogram2d(x[fine], y[fine], (xe, ye))[0].ravel().tolist()


def test_analyses_read_a_prepared_catalogue_without_a_join(spark, sf0001, scratch):
    preparation.prepare_catalog(spark, sf0001, n_parts=8, out=f"{scratch}/prepared_catalog.parquet")
    for job in (histograms.hist2d_mag_z, statistics.survival_grid, selection.lrg_select):
        got = job(spark, scratch)
        assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(spark_rows(got), spark_rows(job(spark, sf0001)))
    total = statistics.row_count(spark, scratch).where("bucket is null").first().n_rows
    assert total == preparation.merged_frame(spark, sf0001).count()
    assert_same_rows(spark_rows(samples.head_ordered(spark, scratch, 100)), spark_rows(samples.head_ordered(spark, sf0001, 100)))


def test_a_prepared_catalogue_changes_no_result(spark, sf0001, scratch):
    rows, key = spark.read.parquet(f"{sf0001}/galaxy_catalog.parquet"), F.col("random_index")
    odd = F.when(F.col("galaxy_id") % 5 == 0, None).when(F.col("galaxy_id") % 5 == 1, key + 2).otherwise(key)
    rows.withColumn("random_index", odd).write.parquet(f"{scratch}/galaxy_catalog.parquet")
    photometry = spark.read.parquet(f"{sf0001}/wise_photometry.parquet")
    photometry.union(photometry.limit(50)).write.parquet(f"{scratch}/wise_photometry.parquet")
    jobs = (statistics.row_count, statistics.panel_density, selection.lrg_select)
    want = [spark_rows(job(spark, scratch)) for job in jobs]
    out = f"{scratch}/prepared_catalog.parquet"
    preparation.prepare_catalog(spark, scratch, n_parts=4, out=out)
    assert preparation.finished_catalog(spark, out).count() == preparation.merged_frame(spark, scratch).count()
    for job, rows in zip(jobs, want):
        assert_same_rows(spark_rows(job(spark, scratch)), rows)
    os.remove(f"{out}/_finished/4/part=2")  # as if the job had stopped before
    assert preparation.finished_catalog(spark, out) is None


def test_preparation_merges_once_and_shuffles_no_magnitudes(spark, sf0001, scratch, monkeypatch):
    plans, laid, kept = [], [], len(spark.sparkContext._jsc.getPersistentRDDs())

    def planned(df):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        return df

    def seen(df, n_parts):
        laid.append(planned(df).columns)
        return laid_out(df, n_parts)

    monkeypatch.setattr(preparation, "laid_out", seen)
    monkeypatch.setattr(preparation, "write_parquet", lambda df, path: write_parquet(planned(df), path))
    out = f"{scratch}/prepared"
    rows = preparation.prepare_catalog(spark, sf0001, n_parts=4, out=out)
    assert len(plans) == 2 and all("InMemoryRelation" in p and " Join " not in p for p in plans)
    assert not any(c.endswith("_mag") for c in laid[0])
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    assert all(r["sorted"] for r in preparation.sorted_files_report(rows).collect())
    want = spark_rows(rows)
    os.remove(f"{out}/_finished/4/part=2")  # as if the job had stopped before
    assert_same_rows(spark_rows(preparation.prepare_catalog(spark, sf0001, n_parts=4, out=out)), want)
    assert len(plans) == 3 and "InMemoryRelation" not in plans[2]


def test_layout_rerun_writes_only_unfinished_parts(spark, sf0001, scratch):
    out = f"{scratch}/layout"
    rows = preparation.partition_by_random_index(spark, sf0001, 8, out).count()

    def files():
        return {p: sorted(os.listdir(f"{out}/part={p}")) for p in range(8)}

    before = files()
    assert preparation._write_layout(spark.read.parquet(f"{sf0001}/galaxy_catalog.parquet"), out, 8) == []
    for p in (2, 3, 6):  # as if the job had stopped before these were complete
        os.remove(f"{out}/_finished/8/part={p}")
    assert preparation.partition_by_random_index(spark, sf0001, 8, out).count() == rows
    assert {p for p, names in files().items() if names != before[p]} == {2, 3, 6}
    with pytest.raises(ValueError, match="another number of parts"):
        preparation.partition_by_random_index(spark, sf0001, 9, out)


def near_rank(values, got, q):
    """Whether `got` is a value whose rank is within a thousandth of q."""
    values = np.sort(values)
    first, last = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
    slack = 0.001 * len(values) + 1
    return first <= last and first <= q * len(values) + slack and last >= q * len(values) - slack


def test_approximate_quartiles_are_near_their_rank(spark, sf001):
    rows = lrg_report_rows(spark, sf001).select(*statistics.SUMMARY_COLUMNS).toPandas()
    for r in statistics.approx_summary_stats(spark, sf001).collect():
        values = rows[r.column].dropna().to_numpy()
        assert all(near_rank(values, r[f"p{q}"], q / 100) for q in (25, 50, 75))


def test_approximate_panel_percentiles_are_near_their_rank(spark, sf001):
    got = statistics.approx_percentile_range(spark, sf001).collect()
    assert len({r.panel for r in got}) == 3
    for panel in {r.panel for r in got}:
        rows = getattr(statistics, panel)(spark, sf001).toPandas()
        for r in got:
            if r.panel == panel:
                values = rows[r.axis].to_numpy()
                assert near_rank(values, r.p01, 0.01) and near_rank(values, r.p99, 0.99)
