"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that only tasks hold. Each step
multiplies it by a small block of directions and the result by X transposed,
in one pass over the rows; blocks take fewer passes than single directions.
New directions are made orthogonal to all earlier ones (full
reorthogonalisation). The long left vectors are never stored: each is X times a
short combination, which gives their inner products without another pass. The
singular values of the small block-bidiagonal matrix give the components and
their deviations.

Entries are scaled to whole numbers first, so that sums over all vectors are
exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

#: Whole number of an entry c: floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Directions multiplied in one pass.
BLOCK = 16
#: Components below this share of the first one's variance are rounding errors.
NEGLIGIBLE = 1e-10
#: Error of a component, against the first singular value, at which steps end.
PRECISION = 1e-13
#: Rows in a stored block.
BLOCK_ROWS = 4096


def _by_size(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimensions, rows, whole numbers) of the vectors of a batch that are not
    null or empty and have finite entries only."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    broken = np.r_[0, np.cumsum(~np.isfinite(flat))]
    good = np.flatnonzero((sizes > 0) & (broken[ends] == broken[ends - sizes]))
    starts = ends - sizes
    for size in np.unique(sizes[good]).tolist():
        rows = good[sizes[good] == size]
        entries = np.floor(SCALE * flat[starts[rows][:, None] + np.arange(size)])
        yield size, rows, np.clip(entries, -(2.0**62), 2.0**62).astype(np.int64) + SHIFT


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sums of their entries."""

    n: int
    sums: tuple[int, ...]

    def _multiple(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sums: rounded, and modulo 2**64 (exact where it fits)."""
        low = np.array([s % 2**64 for s in self.sums], np.uint64)
        exact = (x.astype(np.uint64) * np.uint64(self.n % 2**64) - low).view(np.int64)
        return x * float(self.n) - np.array(self.sums, float), exact

    def centred(self, x: np.ndarray) -> np.ndarray:
        rounded, exact = self._multiple(x)
        return np.where(np.abs(rounded) < 2.0**62, exact, rounded) / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sums)^2 of each row; null if it exceeds 64 bits."""
        rounded, exact = self._multiple(x)
        fits = (rounded**2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
        return pa.array((exact.view(np.uint64) ** 2).sum(axis=1).view(np.int64), mask=~fits)


def _store_blocks(vectors: DataFrame) -> DataFrame:
    """Usable vectors as whole numbers, many to a row: size, sums, n and bytes."""

    def pack(batches):
        waiting: dict[int, list[np.ndarray]] = {}

        def block(size):
            x = np.vstack(waiting.pop(size))
            width = np.int32 if np.abs(x).max() < 2**31 else np.int64
            sums = [str(s) for s in (x.sum(axis=0) if np.abs(x).max() < 2**40 else x.astype(object).sum(axis=0))]
            columns = [[size], [len(x)], [sums], [x.astype(width).tobytes()]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.string()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["size", "n", "sums", "data"])

        for batch in batches:
            for size, _, x in _by_size(batch.column(0)):
                waiting.setdefault(size, []).append(x)
                if sum(map(len, waiting[size])) >= BLOCK_ROWS:
                    yield block(size)
        for size in list(waiting):
            yield block(size)

    packed = vectors.mapInArrow(pack, "size int, n long, sums array<string>, data binary")
    return stage(packed, fresh_path(vectors.sparkSession, "whitening", "blocks"))


def _centre(blocks: DataFrame) -> Centre | None:
    """Centre of the vectors of the commonest size (ties: the smaller); None if there are none."""
    sizes = blocks.groupBy("size").agg(F.sum("n").alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return None
    each = blocks.where(F.col("size") == common["size"]).select(F.posexplode("sums").alias("at", "sum"))
    sums = each.groupBy("at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect()
    return Centre(common["n"], tuple(int(r["sum"]) for r in sorted(sums)))


def _products(blocks: DataFrame, centre: Centre, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """With W = X directions: X'W, W'W, the column sums of W, and the sum of X's squares."""
    size, width = directions.shape

    def multiply(batches):
        total = np.zeros((size + width + 2, width))
        for batch in batches:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_buffer()
                x = centre.centred(np.frombuffer(data, np.int32 if data.size == 4 * n * size else np.int64).reshape(n, size).astype(np.int64))
                w = x @ directions
                total += np.vstack([x.T @ w, w.T @ w, w.sum(axis=0), np.full(width, np.vdot(x, x))])
        columns = [pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T)]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row", *(f"c{i}" for i in range(width))]
    parts = blocks.where(F.col("size") == size).select("n", "data").mapInArrow(multiply, ", ".join(["row long", *(f"{c} double" for c in names[1:])]))
    rows = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in names[1:])).collect()
    total = np.zeros((size + width + 2, width))
    for row in rows:
        total[row["row"]] = row[1:]
    return total[:size], total[size:-2], total[-2], float(total[-1, 0])


def _new_directions(block: np.ndarray, known: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal directions of what a block holds beside the known ones."""
    room = len(known) - known.shape[1]
    block, sizes, _ = np.linalg.svd(block - known @ (known.T @ block), full_matrices=False)
    block = block[:, sizes > least][:, :room]
    return np.linalg.qr(block - known @ (known.T @ block))[0]


def components(blocks: DataFrame, centre: Centre, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading components (columns), their variances, and the total variance."""
    size = len(centre.sums)
    right = np.zeros((size, 0))  # V
    short, images = np.zeros((size, 0)), np.zeros((size, 0))  # U = X short, X'U
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(BLOCK, size))))[0]
    largest = squares = 0.0
    while block.shape[1]:
        right = np.hstack([right, block])
        # X block without what the earlier left vectors explain.
        rest = block - short @ (images.T @ block)
        image, inner, _, squares = _products(blocks, centre, rest)
        weights, axes = np.linalg.eigh(inner)
        largest = max(largest, weights[-1] ** 0.5 if weights[-1] > 0 else 0.0)
        kept = weights > NEGLIGIBLE * largest**2
        if not kept.any():
            break
        axes = axes[:, kept] / np.sqrt(weights[kept])
        short, images = np.hstack([short, rest @ axes]), np.hstack([images, image @ axes])
        left, values, _ = np.linalg.svd(images.T @ right)
        block = _new_directions(images[:, -kept.sum() :], right, PRECISION * largest)
        # What the last block still holds of each component outside the directions so far.
        missing = block.T @ images @ left[:, : min(count, len(values))]
        if len(values) >= count and np.linalg.norm(missing, axis=0).max(initial=0.0) <= PRECISION * largest:
            break
    if not short.shape[1]:
        return np.zeros((size, 0)), np.zeros(0), squares / centre.n
    _, values, turned = np.linalg.svd(images.T @ right)  # block-bidiagonal, but for rounding
    variances = values**2 / centre.n
    kept = variances[:count] > NEGLIGIBLE * variances[0]
    return (right @ turned.T)[:, : len(kept)][:, kept], variances[:count][kept], squares / centre.n


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 8) -> DataFrame:
    """Whitened coordinates of each vector along the `count` leading components.

    Rows whose vector is null, empty or of another size than most, or holds null
    or non-finite entries, are left out. With x the whole numbers of a vector, n
    the number of vectors and S their sum, returns a row for each vector and
    component, from 1 by falling variance: id, component, n, deviation (the sum
    of (n x - S)^2; null beyond 64 bits), whitened, explained (share of all
    variance) and identity_error (largest entry of the whitened vectors'
    covariance minus the identity). Rounding errors of a component grow with the
    ratio of the first one's variance to its own. Fewer components vary if the vectors do not
    span `count` dimensions; equal vectors give no rows. Repeated rows count each.
    """
    fields = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    named = table.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{vector_col}`").alias("_vector"))
    id_type = named.schema["_id"].dataType.simpleString()
    blocks = _store_blocks(named.select("_vector"))
    centre = _centre(blocks)
    axes = np.zeros((0, 0))
    if centre:
        axes, variances, total = components(blocks, centre, count)
    if not axes.size:
        return table.sparkSession.createDataFrame([], f"_id {id_type}, {fields}").withColumnRenamed("_id", id_col)
    scaled = axes / np.sqrt(variances)
    _, inner, sums, _ = _products(blocks, centre, scaled)
    means = sums / centre.n
    error = float(np.abs(inner / centre.n - np.outer(means, means) - np.eye(len(variances))).max())
    explained = variances / total
    width = len(variances)

    def project(batches):
        for batch in batches:
            for size, rows, x in _by_size(batch.column(1)):
                if size != len(centre.sums):
                    continue
                each = pa.array(np.repeat(np.arange(len(rows)), width))
                m = len(rows) * width
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(m, centre.n)),
                    centre.deviation(x).take(each),
                    pa.array((centre.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(m, error)),
                ], names=names)

    names = ["_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return named.mapInArrow(project, f"_id {id_type}, {fields}").withColumnRenamed("_id", id_col)
