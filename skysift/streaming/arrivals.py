"""Tables kept current from files as they arrive.

Each job reads a folder of files as a stream and adds every micro-batch to its
tables as one batch of `sinks.batches`. The checkpoint knows which files were
read, the batches know which of them are stored, so a job that was stopped at any
point goes on without losing or repeating a row. Keep `out` and `checkpoint`
together: a new checkpoint belongs to a new `out`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.binning import part_index
from skysift.functions.selection import lrg_mask
from skysift.operators.galaxies import clean
from skysift.operators.layout import KEY, laid_out
from skysift.operators.merge import JOIN_KEYS
from skysift.sinks.batches import add_batch, finished_batches, folder, read_batches
from skysift.sinks.parquet import parquet_writer, write_parquet
from skysift.streaming.catalog_streams import catalog_stream, run_available

KEYS = list(JOIN_KEYS)
#: Hash buckets of stored photometry: as many as the tasks of a later join.
N_BUCKETS = 32


def _take_in(stream: DataFrame, out: str, checkpoint: str, write: Callable[[DataFrame, str], None], persist: bool = True) -> None:
    """Call `write` with each micro-batch and the name of its folders, once.

    `persist` is for a `write` that reads its micro-batch several times."""

    def add(batch: DataFrame, number: int) -> None:
        if persist:
            batch.persist()
        add_batch(batch.sparkSession, out, number, lambda name: write(batch, name))
        if persist:
            batch.unpersist()

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))


def ingest_catalog(
    spark: SparkSession, source: str, out: str, checkpoint: str, n_parts: int, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Store each galaxy once, though copies of it may arrive in several files.

    New galaxies go to `out`/catalog, laid out by parts of the random key, or to
    `out`/unplaced if their key lies in none. Returns every galaxy with its number
    of copies, key and part, which `out`/arrivals holds for each batch."""

    def write(batch: DataFrame, name: str) -> None:
        others = [F.first(c).alias(c) for c in batch.columns if c not in KEYS]
        # Read by all three tables; the micro-batch itself is read only for this.
        galaxies = batch.groupBy(*KEYS).agg(*others, F.count("*").alias("n_copies")).persist()
        new, known = galaxies, read_batches(batch.sparkSession, out, "arrivals")
        if known is not None:
            new = galaxies.join(known.select(*KEYS), KEYS, "left_anti").persist()
        rows = new.select(*batch.columns)
        placed = parquet_writer(laid_out(rows, n_parts)).partitionBy("part")
        placed.parquet(folder(out, "catalog", name))
        write_parquet(rows.where(part_index(KEY, n_parts).isNull()), folder(out, "unplaced", name))
        write_parquet(galaxies.select(*KEYS, "n_copies", KEY, part_index(KEY, n_parts).alias("part")), folder(out, "arrivals", name))
        new.unpersist()
        galaxies.unpersist()

    _take_in(catalog_stream(spark, source, pattern, max_files_per_trigger), out, checkpoint, write, persist=False)
    return read_batches(spark, out, "arrivals").groupBy(*KEYS).agg(
        F.sum("n_copies").alias("n_copies"), F.first(KEY).alias(KEY), F.first("part").alias("part")
    )


def store_photometry(
    spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str = "*.parquet", n_buckets: int = N_BUCKETS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Store photometry in hash buckets of its keys and return all of it, as
    `stored_photometry` does. Rows with a null key go to `out`/unkeyed."""

    def write(batch: DataFrame, name: str) -> None:
        keyed = batch.dropna(subset=KEYS).repartition(n_buckets, *KEYS)
        table = "photometry_batch_" + name.replace("-", "_")
        parquet_writer(keyed).bucketBy(n_buckets, *KEYS).sortBy(*KEYS).option("path", folder(out, "photometry", name)).saveAsTable(table)
        batch.sparkSession.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
        write_parquet(batch.where(F.col(KEYS[0]).isNull() | F.col(KEYS[1]).isNull()), folder(out, "unkeyed", name))

    _take_in(catalog_stream(spark, source, pattern, max_files_per_trigger), out, checkpoint, write)
    return stored_photometry(spark, out, n_buckets)


def stored_photometry(spark: SparkSession, out: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """All stored photometry. A join on its keys reads it bucket by bucket, without
    a shuffle of this side."""
    batches = finished_batches(spark, out)
    schema = read_batches(spark, out, "photometry").schema
    # One partition a batch; the session's catalogue only keeps their places.
    name = "photometry_" + hashlib.md5(out.encode()).hexdigest()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    keys = ", ".join(KEYS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, _batch STRING) USING parquet PARTITIONED BY (_batch) "
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n_buckets} BUCKETS LOCATION '{out}/_table'"
    )
    for b in batches:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (_batch = '{b}') LOCATION '{folder(out, "photometry", b)}'")
    return spark.table(name).select(*schema.names)


def follow_lrgs(
    spark: SparkSession, source: str, catalog: DataFrame, out: str, checkpoint: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The LRGs of the cleaned catalogue, as measurements arrive.

    A measurement changes a galaxy's mean flux, which can bring it onto the list or
    take it off. `out`/changes holds a row for each galaxy that an update adds,
    removes or measures anew. Only galaxies of the new measurements are judged."""

    def write(batch: DataFrame, name: str) -> None:
        spark = batch.sparkSession
        touched = batch.select(*KEYS).dropna().distinct()
        earlier = read_batches(spark, out, "photometry")
        known = batch if earlier is None else batch.unionByName(earlier.join(touched, KEYS, "left_semi"))
        galaxies = clean(catalog.join(touched, KEYS, "left_semi"), known)
        now = galaxies.where(lrg_mask()).select(*KEYS, "wise_w1_mag", "n_measurements")
        changes = read_batches(spark, out, "changes")
        if changes is None:
            told = now.withColumn("change", F.lit("added"))
        else:
            before = listed(changes).join(touched, KEYS, "left_semi").select(*KEYS, F.lit(True).alias("_listed"), F.col("n_measurements").alias("_n"))
            change = F.when(F.col("_listed").isNull(), "added").when(F.col("n_measurements").isNull(), "removed").when(F.col("n_measurements") != F.col("_n"), "measured")
            told = now.join(before, KEYS, "full").withColumn("change", change).where("change is not null").drop("_listed", "_n")
        write_parquet(told.withColumn("batch", F.lit(name)), folder(out, "changes", name))
        write_parquet(batch, folder(out, "photometry", name))

    _take_in(catalog_stream(spark, source, pattern, max_files_per_trigger), out, checkpoint, write)
    return listed(read_batches(spark, out, "changes"))


def listed(changes: DataFrame) -> DataFrame:
    """The list that a record of changes leads to."""
    last = F.max_by(F.struct("change", "wise_w1_mag", "n_measurements"), "batch").alias("last")
    return changes.groupBy(*KEYS).agg(last).where("last.change != 'removed'").select(*KEYS, "last.wise_w1_mag", "last.n_measurements")
