"""The LRG selection report and its CSV summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators.histogram import Axis, hist1d_and_2d
from skysift.operators.stats import SUMMARY_SCHEMA, panel, summary
from skysift.plans.common import MAG_BINS, MAG_HI, MAG_LO, REPORT_Z_MAX, W1, Z, Z_BINS, staged_report_rows
from skysift.plans.samples import first_rows
from skysift.plans.statistics import SUMMARY_COLUMNS, panels, summary_stats
from skysift.sinks.csv import read_csv, write_csv
from skysift.sinks.histstore import save_histogram
from skysift.sinks.parquet import write_parquet
from skysift.sinks.storage import fresh_path, materialize


def lrg_selection_report(
    spark: SparkSession, data_dir: str, n_sample: int = 50_000, out: str | None = None, run_id: str = "lrg_report"
) -> DataFrame:
    """Select LRGs with z < 1.3, write their redshift and W1-redshift
    histograms, draw the n_sample galaxies of smallest random key, write the
    three colour panels and the sample's summary statistics (CSV), and return
    the summary as read back.

    Raises ValueError when the selection is empty."""
    out = (out or fresh_path(spark, "lrg_report")).rstrip("/")
    # The report passes over the selection several times (the histograms, the
    # order-statistic search for the sample). Each pass over the plan would
    # repeat the catalogue scan and the shuffle join with the photometry, so
    # the narrow selection (LRGs with z < 1.3, the columns the report uses)
    # is written once to the working folder and every pass reads that.
    sel = staged_report_rows(spark, data_dir)
    xa, ya = Axis(0.0, REPORT_Z_MAX, Z_BINS), Axis(MAG_LO, MAG_HI, MAG_BINS)
    h1, h2 = hist1d_and_2d(sel, Z(), W1(), xa, ya)
    # Every selected row has a finite redshift (z < 1.3), so n_total is the
    # size of the selection; it comes from the stored bin table, not a new scan.
    if not h1.select("n_total").first()["n_total"]:
        raise ValueError("no galaxy passes the LRG cuts with z < 1.3: nothing to report")
    # Both histograms are derived from the stored cell table: no need to keep them again.
    save_histogram(h1, f"{out}/histograms", run_id, "h1d_redshift", x_label="redshift", keep=False)
    save_histogram(
        h2, f"{out}/histograms", run_id, "h2d_wise_w1_mag_vs_z", x_label="redshift", y_label="wise_w1_mag", keep=False
    )
    # The sample is bounded by n_sample and read by four writers and the
    # statistics, so it is kept once instead of recomputing the selection.
    sample = materialize(first_rows(sel.where(F.col("random_index").isNotNull()), n_sample))
    for name, (x, y) in panels().items():
        write_parquet(panel(sample, x, y, Z()).coalesce(1), f"{out}/panels/{name}")
    stats = summary(sample, SUMMARY_COLUMNS)
    write_csv(stats, f"{out}/summary")
    return read_csv(spark, f"{out}/summary", SUMMARY_SCHEMA)


def write_summary_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the LRG summary statistics as one CSV file with a header and read it back."""
    out = out or fresh_path(spark, "summary_csv")
    write_csv(summary_stats(spark, data_dir), out)
    return read_csv(spark, out, SUMMARY_SCHEMA)
