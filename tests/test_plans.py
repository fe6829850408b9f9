"""Physical plans: filters and column selections reach the Parquet scan, the
histograms shuffle the data once, and no job evaluates Python per row."""

import re

import pytest

from skysift.plans import histograms, samples, selection, statistics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def catalog_scans(plan: str) -> list[str]:
    """The node sections of the formatted plan that scan the catalogue table."""
    return [sec for sec in plan.split("\n\n") if "Scan parquet" in sec and "galaxy_catalog.parquet" in sec]


def test_flagship_pushes_redshift_cut_and_prunes_columns(spark, sf0001):
    plan = physical(histograms.hist1d_redshift(spark, sf0001))
    (scan,) = catalog_scans(plan)
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "LessThan(true_redshift_gal,1.3)" in pushed
    schema = scan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = {f.split(":")[0] for f in schema.split(",")}
    # The cuts need dec, g, r, z and the join keys; no other flux is read.
    assert read == {"galaxy_id", "halo_id", "dec_gal", "true_redshift_gal", "sdss_g", "sdss_r", "sdss_z"}


def test_histogram_shuffles_the_data_once(spark, sf0001):
    plan = physical(histograms.hist2d_mag_z(spark, sf0001))
    # One hash exchange on the bin codes; the others are the join (if not
    # broadcast) and the single-partition total over the bin-sized result.
    assert len(re.findall(r"Arguments: hashpartitioning\(bx#\d+L?, by#\d+L?", plan)) == 1


@pytest.mark.parametrize(
    "job, pushed",
    [
        (selection.random_fraction, "LessThan(random_index,0.01)"),
        (statistics.scan_buckets, "GreaterThanOrEqual(bucket,"),
    ],
    ids=["random_fraction", "scan_buckets"],
)
def test_key_filters_reach_the_scan(spark, sf0001, job, pushed):
    scans = catalog_scans(physical(job(spark, sf0001)))
    assert scans and all(pushed in s.split("PushedFilters: [", 1)[1].split("]", 1)[0] for s in scans)


@pytest.mark.parametrize(
    "job",
    [
        histograms.hist1d_redshift,
        histograms.hist2d_mag_z,
        histograms.lrg_redshift_by_region,
        histograms.hist2d_mag_z_by_region,
        histograms.hist_merge,
        histograms.hist_run_diff,
        selection.lrg_select,
        selection.lrg_cut_flags,
        selection.boundary_rw1_w1,
        statistics.lrg_cut_funnel,
        statistics.survival_grid,
        statistics.survival_report_by_bucket,
        statistics.magnitude_coverage,
        statistics.magnitude_coverage_by_bucket,
        statistics.merge_match_report,
        samples.topk_random,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_staged_selection_is_read_without_a_join(spark, sf0001):
    from skysift.plans.common import staged_report_rows

    plan = physical(staged_report_rows(spark, sf0001))
    assert "Join" not in plan and not catalog_scans(plan)


def test_grouped_survival_reads_the_catalogue_once(spark, sf0001):
    # The cell table is stored while the job is built; the returned plan
    # works from it, with no further catalogue scan or join.
    plan = physical(statistics.survival_report_by_bucket(spark, sf0001))
    assert not catalog_scans(plan) and "Left keys [2]: [galaxy_id" not in plan


def test_ordered_sample_joins_only_rows_below_its_key(spark, sf0001):
    scans = catalog_scans(physical(samples.first_merged_rows(spark, sf0001, 50)))
    assert scans and all("LessThanOrEqual(random_index," in s for s in scans)


def test_chosen_rows_are_found_below_a_rising_bound(spark, sf0001):
    def bright(rows):
        return rows.where("wise_w1_mag < 19").select("random_index", "galaxy_id", "halo_id", "wise_w1", "wise_w2")

    for n in (3, 10**6):
        got = samples.first_chosen_rows(spark, sf0001, n, bright, reach=1).collect()
        want = bright(samples.merged(spark, sf0001)).orderBy("random_index", "galaxy_id", "halo_id").limit(n).collect()
        assert want and sorted(got) == sorted(want)
