"""Tables kept from arriving files, and datasets published by bucket: results do
not depend on how files arrive, on stops, or on buckets that fail."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skysift.operators.merge import merge_extra
from skysift.plans import preparation, streams
from skysift.sinks import batches, buckets
from skysift.sinks.parquet import write_parquet
from skysift.streaming import arrivals
from tests.helpers import assert_same_rows, spark_rows

KEYS = ["galaxy_id", "halo_id"]


def drop_files(sf_dir, table, folder, cuts, extra=()):
    """Yields after each file: the table cut at some rows, in order, and repeats."""
    rows = pq.read_table(f"{sf_dir}/{table}.parquet")
    ends = [int(c * rows.num_rows) for c in cuts]
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate([*zip([0, *ends], [*ends, rows.num_rows]), *extra]):
        pq.write_table(rows.slice(lo, hi - lo), f"{folder}/{i}.parquet")
        yield i


@pytest.fixture()
def stop_once(monkeypatch):
    """Ends the next batch after its tables are written, before it counts."""

    def arm():
        real = batches.storage.touch

        def fail(*_):
            monkeypatch.setattr(batches.storage, "touch", real)
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(batches.storage, "touch", fail)

    return arm


def run(spark, job, folder, scratch, name, **more):
    return job(spark, folder, out=f"{scratch}/{name}", checkpoint=f"{scratch}/{name}-checkpoint", **more)


def test_each_galaxy_once(spark, sf0001, scratch, stop_once):
    def job(*args, **more):
        return run(spark, arrivals.ingest_catalog, f"{scratch}/in", scratch, "out", n_parts=10)

    for i in drop_files(sf0001, "galaxy_catalog", f"{scratch}/in", (0.5,), extra=[(100, 200)]):
        if i == 1:
            stop_once()
            with pytest.raises(Exception, match="stopped for the test"):
                job()
        got = job()
    arrived = spark.read.parquet(f"{scratch}/in")
    copies = arrived.groupBy(*KEYS).agg(F.count("*").alias("n_copies"))
    assert_same_rows(spark_rows(got.select(*KEYS, "n_copies")), spark_rows(copies))
    catalog = batches.read_batches(spark, f"{scratch}/out", "catalog")
    unplaced = batches.read_batches(spark, f"{scratch}/out", "unplaced")
    assert unplaced.where("random_index between 0 and 1").count() == 0
    columns = arrived.columns
    assert_same_rows(spark_rows(catalog.select(columns).union(unplaced.select(columns))), spark_rows(arrived.dropDuplicates(KEYS)))
    assert catalog.where(~F.col("random_index").between(F.col("part") / 10, (F.col("part") + 1) / 10)).count() == 0
    assert_same_rows(spark_rows(job()), spark_rows(got))  # nothing new


def test_galaxies_are_found_once_a_batch(spark, sf0001, scratch, monkeypatch):
    """All tables of a batch are written from the galaxies as grouped once."""
    plans, kept = {}, len(spark.sparkContext._jsc.getPersistentRDDs())

    def planned(df, path):
        plans[path.split("/")[-2]] = df._jdf.queryExecution().withCachedData().toString()
        write_parquet(df, path)

    monkeypatch.setattr(arrivals, "write_parquet", planned)
    for _ in drop_files(sf0001, "galaxy_catalog", f"{scratch}/in", (0.5,), extra=[(100, 200)]):
        run(spark, arrivals.ingest_catalog, f"{scratch}/in", scratch, "out", n_parts=10)
        assert plans.keys() == {"unplaced", "arrivals"}
        assert all("InMemoryRelation" in p and " Aggregate [" not in p and " Join " not in p for p in plans.values())
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_galaxies_with_odd_keys(spark, sf0001, scratch):
    """Null ids are a galaxy of their own in each batch; an empty file adds nothing."""
    rows = spark.read.parquet(f"{sf0001}/galaxy_catalog.parquet").limit(40).toArrow()
    table = rows.set_column(rows.schema.get_field_index("halo_id"), "halo_id", pa.array([None] * 10 + [7] * 30, "int64"))
    table = table.set_column(table.schema.get_field_index("galaxy_id"), "galaxy_id", pa.array([1] * 20 + [*range(20)], "int64"))
    table = table.set_column(table.schema.get_field_index("random_index"), "random_index", pa.array([0.5] * 20 + [None, float("nan"), -0.1, 1.1, 1.0, 0.0] + [0.25] * 14))
    os.makedirs(f"{scratch}/in")
    for i, part in enumerate((table, table.slice(0, 0), table.slice(0, 25))):
        pq.write_table(part, f"{scratch}/in/{i}.parquet")
        got = run(spark, arrivals.ingest_catalog, f"{scratch}/in", scratch, "out", n_parts=4)
    found = {(r["galaxy_id"], r["halo_id"]): (r["n_copies"], r["part"]) for r in got.collect()}
    assert len(found) == 21 and found[1, None] == (20, 2)
    assert found[1, 7][0] == 10 + 1 + 10 + 1 and found[0, 7] == (2, None) and found[4, 7] == (2, 3) and found[19, 7] == (1, 1)


def test_photometry_by_key(spark, sf0001, scratch, stop_once):
    for i in drop_files(sf0001, "wise_photometry", f"{scratch}/in", (0.5,), extra=[(0, 50)]):
        if i == 1:
            stop_once()
            with pytest.raises(Exception, match="stopped for the test"):
                run(spark, arrivals.store_photometry, f"{scratch}/in", scratch, "out", n_buckets=4)
        stored = run(spark, arrivals.store_photometry, f"{scratch}/in", scratch, "out", n_buckets=4)
    arrived = spark.read.parquet(f"{scratch}/in")
    assert_same_rows(spark_rows(stored), spark_rows(arrived.dropna(subset=KEYS)))
    assert batches.read_batches(spark, f"{scratch}/out", "unkeyed").count() == arrived.count() - stored.count()
    catalog = spark.read.parquet(f"{sf0001}/galaxy_catalog.parquet")
    merged = merge_extra(catalog, stored.hint("merge"))
    # Only the catalogue is shuffled.
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert_same_rows(spark_rows(merged), spark_rows(merge_extra(catalog, arrived)))


def test_later_measurement_takes_a_galaxy_off_the_list(spark, scratch):
    # One made-up galaxy that passes the cuts with the first flux only.
    flux = {m: 10 ** (-(v + 48.6) / 2.5) for m, v in {"g": 21.0, "r": 19.5, "z": 18.4, "bright": 16.0, "faint": 25.0}.items()}
    catalog = spark.createDataFrame([(1, 1, 40.0, flux["g"], flux["r"], flux["z"])], "galaxy_id long, halo_id long, dec_gal double, sdss_g double, sdss_r double, sdss_z double")
    os.makedirs(f"{scratch}/in")
    sizes = []
    for i, w1 in enumerate((flux["bright"], -flux["bright"], 3 * flux["bright"])):
        measured = spark.createDataFrame([(1, 1, w1, w1)], "galaxy_id long, halo_id long, wise_w1 double, wise_w2 double")
        pq.write_table(measured.toArrow(), f"{scratch}/in/{i}.parquet")
        sizes.append(run(spark, arrivals.follow_lrgs, f"{scratch}/in", scratch, "out", catalog=catalog).count())
    assert sizes == [1, 0, 1]
    changes = batches.read_batches(spark, f"{scratch}/out", "changes").orderBy("batch").collect()
    assert [r["change"] for r in changes] == ["added", "removed", "added"]


def test_failing_bucket_keeps_its_version(spark, scratch):
    root = f"{scratch}/root"
    first = spark.range(40).selectExpr("id", "cast(id % 4 as int) as bucket", "1 as v")
    assert all(r.version for r in buckets.publish_buckets(first, root, [0, 1, 2, 3]))
    broken = F.when(F.col("id") == 6, F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(2)
    results = buckets.publish_buckets(buckets.read_buckets(spark, root).withColumn("v", broken), root, [0, 1, 2, 3])
    assert [r.version is None for r in results] == [False, False, True, False] and "made up" in results[2].error
    got = buckets.read_buckets(spark, root)
    assert {(r["bucket"], r["v"], r["n"]) for r in got.groupBy("bucket", "v").agg(F.count("*").alias("n")).collect()} == {(0, 2, 10), (1, 2, 10), (2, 1, 10), (3, 2, 10)}
    used = {r.version for r in results if r.version} | {buckets.current_buckets(spark, root)[2]}
    assert {d.split("=")[1] for d in os.listdir(f"{root}/versions") if d.startswith("version=")} == used


def test_upgrade_has_nothing_to_add_twice(spark, sf0001, scratch):
    got = preparation.catalog_upgrade(spark, sf0001, root=f"{scratch}/root")
    assert {(r["mag_col"], r["added"]) for r in got.collect()} >= {("wise_w1_mag", False), ("sdss_r_mag", True)} and got.count() == 8 * 15
    assert preparation.upgrade_buckets(spark, f"{scratch}/root") == []


def test_streams_of_a_data_folder(spark, sf0001, scratch):
    for table in ("galaxy_catalog", "wise_photometry"):
        shutil.copy(f"{sf0001}/{table}.parquet", f"{scratch}/{table}.parquet")
    assert streams.catalog_ingest(spark, scratch).columns == [*KEYS, "n_copies", "random_index", "part"]
    stored = streams.photometry_store(spark, scratch).agg(F.sum("n_rows")).first()[0]
    assert stored == spark.read.parquet(f"{scratch}/wise_photometry.parquet").dropna(subset=KEYS).count()
