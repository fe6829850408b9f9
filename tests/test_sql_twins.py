"""Every job that has a SQL twin returns the same rows as the twin run by DuckDB."""

import os

import pytest

from skysift.plans import histograms, preparation, report, samples, selection, statistics, streams
from skysift.plans.sql import oracle_queries
from tests.conftest import data_root
from tests.helpers import assert_same_rows, spark_rows, sql_rows

JOBS = {
    "flux_to_mag": selection.flux_to_mag,
    "colour_index": selection.colour_index,
    "finite_only": selection.finite_only,
    "region_split": selection.region_split,
    "lrg_cut_flags": selection.lrg_cut_flags,
    "lrg_select": selection.lrg_select,
    "lrg_union": selection.lrg_union,
    "redshift_mag_filter": selection.redshift_mag_filter,
    "random_fraction": selection.random_fraction,
    "boundary_rw1_w1": selection.boundary_rw1_w1,
    "boundary_gr_rw1": selection.boundary_gr_rw1,
    "boundary_zw1_rz": selection.boundary_zw1_rz,
    "bin_index": selection.bin_index,
    "bin_index_open": selection.bin_index_open,
    "redshift_class": histograms.redshift_class,
    "hist1d_redshift": histograms.hist1d_redshift,
    "hist1d_open": histograms.hist1d_open,
    "hist2d_mag_z": histograms.hist2d_mag_z,
    "hist2d_open": histograms.hist2d_open,
    "prefix_hist2d": histograms.prefix_hist2d,
    "lrg_mag_redshift_run": histograms.lrg_mag_redshift_run,
    "hist_save": histograms.hist_save,
    "lrg_redshift_by_region": histograms.lrg_redshift_by_region,
    "hist2d_mag_z_by_region": histograms.hist2d_mag_z_by_region,
    "streaming_lrg_hist": streams.streaming_lrg_hist,
    "lrg_fraction": statistics.lrg_fraction,
    "lrg_fraction_by_bucket": statistics.lrg_fraction_by_bucket,
    "streaming_bucket_counts": streams.streaming_bucket_counts,
    "lrg_fraction_by_redshift_class": statistics.lrg_fraction_by_redshift_class,
    "lrg_cut_funnel": statistics.lrg_cut_funnel,
    "survival_z": statistics.survival_z,
    "survival_mag": statistics.survival_mag,
    "survival_grid": statistics.survival_grid,
    "survival_grid_by_region": statistics.survival_grid_by_region,
    "survival_report": statistics.survival_report,
    "survival_report_by_bucket": statistics.survival_report_by_bucket,
    "summary_stats": statistics.summary_stats,
    "write_csv": report.write_summary_csv,
    "lrg_selection_report": report.lrg_selection_report,
    "colour_range": statistics.colour_range,
    "colour_panel_rw1_w1": statistics.colour_panel_rw1_w1,
    "colour_panel_gr_rw1": statistics.colour_panel_gr_rw1,
    "colour_panel_zw1_rz": statistics.colour_panel_zw1_rz,
    "panel_valid": statistics.panel_valid,
    "percentile_range": statistics.percentile_range,
    "merge_match_report": statistics.merge_match_report,
    "magnitude_coverage": statistics.magnitude_coverage,
    "magnitude_coverage_by_bucket": statistics.magnitude_coverage_by_bucket,
    "row_count": statistics.row_count,
    "scan_buckets": statistics.scan_buckets,
    "catalog_preview": statistics.catalog_preview,
    "topk_random": samples.topk_random,
    "head_ordered": samples.head_ordered,
    "load_query": samples.load_query,
    "sample_after_prepare": samples.sample_after_prepare,
    "sample_before_prepare": samples.sample_before_prepare,
    "merge_extra_photometry": preparation.merge_extra_photometry,
    "merge_with_wise_mags": preparation.merge_with_wise_mags,
    "bake_magnitudes": preparation.bake_magnitudes,
    "incremental_bake": streams.incremental_bake,
    "partition_by_random_index": preparation.partition_by_random_index,
    "prepare_catalog": preparation.prepare_catalog,
    "partition_counts": preparation.partition_counts,
    "layout_sample": preparation.layout_sample,
    "write_roundtrip": preparation.write_roundtrip,
    "mag_z_sweep": histograms.mag_z_sweep,
    "hist_load": histograms.hist_load,
    "hist_merge": histograms.hist_merge,
    "hist_run_diff": histograms.hist_run_diff,
}
ORDERED = {"colour_panel_rw1_w1", "colour_panel_gr_rw1", "colour_panel_zw1_rz"}


def _dirs():
    root = data_root()
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


def test_every_twin_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("data_dir", _dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    got = spark_rows(JOBS[name](spark, data_dir))
    want = sql_rows(data_dir, oracle_queries()[name])
    assert_same_rows(got, want)
    if name in ORDERED:
        zs = [r[got[0].index("z")] for r in got[1]]
        assert zs == sorted(zs)
