"""Groups of near-duplicate documents, by SimHash fingerprints.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked. To find all links without comparing all pairs, the bits are split into
groups of correlated bits, each with a threshold of its own. The thresholds
add up to `distance - groups + 1`, so two linked fingerprints must be within
the threshold in some group (else they would differ in more bits). Which
groups get a high threshold, a low one or none is chosen by dynamic
programming on the number of candidates that each choice is expected to give.

Fingerprints that agree on the bits of a probe meet in one cell and are
compared there; a cell passes on only as many links as connect its members.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts, numbered
from skysift.sinks.storage import fresh_path

BITS = 64
SHINGLE, DISTANCE = 3, 3
#: Fingerprints compared in one cell are at most about twice as many.
CELL = 4096
#: Links that one task connects at most.
CHUNK = 2_000_000
_PAIRS = 2_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text over word shingles (repeats included), unsigned."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    ones, n = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    for low in range(0, n, 1 << 16):
        high = min(n, low + (1 << 16))
        hashes = [digest(line[a : b - 1], 42) for a, b in zip(starts[low:high], ends[min(low + shingle, len(ends)) - 1 :])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The `keep` columns and _print: the fingerprint as a signed long."""

    def run(texts):
        for text in texts:
            value = fingerprint(text, shingle)
            yield (value - (1 << 64) if value >> 63 else value,)

    return map_texts(docs, text_col, "_print long", run, keep)


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """Fingerprints with both bits i and j set; row and column BITS count all."""

    def count(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            data = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(data, axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        columns = [pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["cell", "n"])

    out = np.zeros((BITS + 1) ** 2)
    parts = prints.select("_print").mapInArrow(count, "cell long, n long")
    for r in parts.groupBy("cell").agg(F.sum("n").alias("n")).coalesce(1).collect():  # a fixed number of cells
        out[r.cell] = r.n
    return out.reshape(BITS + 1, BITS + 1)


def group_bits(pairs: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in groups of equal size, correlated ones together."""
    n = max(pairs[BITS, BITS], 1)
    p = pairs[:BITS, BITS] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(pairs[:BITS, :BITS] / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for k in range(groups, 0, -1):
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) / k:
            group.append(max(left, key=lambda b: related[b, group].max()))
            left.remove(group[-1])
        out.append(group)
    return out


def distance_odds(pairs: np.ndarray, group: list[int], most: int) -> list[float]:
    """Chance that two fingerprints differ in 0, 1, ... `most` bits of a group.

    Follows the bits in order; each depends on the one before it.
    """
    n = max(pairs[BITS, BITS], 1)

    def differ(a, b):  # chance that the pair differs in both bits
        both, pa_, pb = pairs[a, b] / n, pairs[a, BITS] / n, pairs[b, BITS] / n
        return 2 * (both * (1 - pa_ - pb + both) + (pa_ - both) * (pb - both))

    single = [2 * pairs[b, BITS] / n * (1 - pairs[b, BITS] / n) for b in group]
    odds = np.zeros((most + 2, 2))
    odds[0, 0], odds[1, 1] = 1 - single[0], single[0]
    for k in range(1, len(group)):
        both = differ(group[k - 1], group[k])
        after1 = min(1.0, both / single[k - 1]) if single[k - 1] > 0 else 0.0
        after0 = min(1.0, max(0.0, single[k] - both) / (1 - single[k - 1]))
        new = np.zeros_like(odds)
        new[:, 0] = odds[:, 0] * (1 - after0) + odds[:, 1] * (1 - after1)
        new[1:, 1] = odds[:-1, 0] * after0 + odds[:-1, 1] * after1
        odds = new
    return odds.sum(axis=1)[: most + 1].tolist()


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost that add up to `total`; costs[i][t + 1], t from -1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, extra in enumerate(row, -1):
                new = (cost + extra, [*chosen, t])
                if spent + t not in step or new < step[spent + t]:
                    step[spent + t] = new
        best = step
    return best[total]


def probes(pairs: np.ndarray, distance: int) -> list[int]:
    """Bit masks: fingerprints within `distance` agree on the bits of one at least."""
    n, plans = max(1.0, pairs[BITS, BITS]), []
    for groups in range(1, distance + 2):
        split = group_bits(pairs, groups)
        costs = []
        for group in split:
            odds = distance_odds(pairs, group, distance)
            row = [0.0]
            for t in range(distance + 1):
                met = sum(odds[d] * comb(len(group) - d, t - d) for d in range(t + 1))
                row.append(20 * n * comb(len(group), t) + n * n / 2 * met)
            costs.append(row)
        cost, thresholds = allocate(costs, distance - groups + 1)
        plans.append((cost, groups, list(zip(split, thresholds))))
    _, _, plan = min(plans)
    return [
        sum(1 << b for b in group if b not in left_out)
        for group, t in plan
        if t >= 0
        for left_out in combinations(group, t)
    ]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes, the least node that links a-b connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new[new]


def _link_cells(prints: np.ndarray, ends: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near members of each cell; ends: of the row's cell."""
    rows = np.arange(len(prints))
    a = b = np.zeros(0, np.int64)
    step, waiting = 1, []
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        if len(near):
            waiting.append((near, near + step))
        if sum(len(w[0]) for w in waiting) > _PAIRS:
            label = _forest(*(np.concatenate([x, *(w[i] for w in waiting)]) for i, x in enumerate((a, b))), len(prints))
            a = np.flatnonzero(label != np.arange(len(prints)))
            b, waiting = label[a], []
        step += 1
    label = _forest(*(np.concatenate([x, *(w[i] for w in waiting)]) for i, x in enumerate((a, b))), len(prints))
    a = np.flatnonzero(label != np.arange(len(prints)))
    return prints[a], prints[label[a]]


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `distance`."""
    masks = [m - (1 << 64) if m >> 63 else m for m in probes(_bit_pairs(prints), distance)]
    keys = [F.struct(F.lit(i).alias("probe"), F.col("_print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)]
    met = prints.select("_print", F.explode(F.array(*keys)).alias("key")).select("_print", "key.*")
    # A value that very many share is cut into chunks; every two chunks meet.
    crowded = met.groupBy("probe", "value").agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    chunks = F.coalesce(F.ceil(F.col("n") / CELL), F.lit(1))
    own = F.pmod(F.xxhash64("_print"), chunks)
    cells = (
        met.join(crowded, ["probe", "value"], "left")
        .select("_print", "probe", "value", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
        .select("probe", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "_print")
    )
    order = ["probe", "value", "a", "b"]

    def compare(batches):
        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.vstack([held, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
            held = rows[starts[-1] :]  # the last cell may go on
            yield from done(rows[: starts[-1]], starts)
        yield from done(held, np.array([0, len(held)]))

    def done(rows, starts):
        if len(rows):
            ends = np.repeat(starts[1:], np.diff(starts)) if len(starts) > 1 else np.full(len(rows), len(rows))
            a, b = _link_cells(rows[:, 4], ends, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _store(frame: DataFrame, name: str) -> DataFrame:
    """Write to the shared working folder and read back: a lost executor then
    costs no more than the step under way."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _contract(batches):
    """The links of one task, replaced by links of each node to its least one."""
    found = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches]
    if found:
        nodes, at = np.unique(np.concatenate(found), return_inverse=True)
        at = at.reshape(-1, 2)
        label = _forest(at[:, 0], at[:, 1], len(nodes))
        a = np.flatnonzero(label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[label[a]])], names=["a", "b"])


def connect(edges: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(a, b) for every node a but the least of its component, which is b.

    Tasks first connect the links of a chunk among themselves. If there are
    several chunks, every node's greater neighbours are then linked to its
    least one, and its lesser neighbours likewise, and all is repeated until
    nothing changes: about as often as the logarithm of the longest chain.
    """

    def state(links):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = _store(edges, "links")
    while True:
        chunks = -(-edges.count() // chunk)
        if not chunks:
            return edges
        dealt = edges.coalesce(1) if chunks == 1 else edges.repartition(chunks)
        edges = _store(dealt.mapInArrow(_contract, "a long, b long"), "links")
        if chunks == 1:
            return edges
        before = state(edges.distinct())
        both = edges.union(edges.select("b", "a")).distinct()
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        far = both.where("b > a").join(least, "a").selectExpr("b as a", "low as b").distinct()
        low = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(low, "a").selectExpr("b as a", "low as b").union(low.select("a", "low"))
        edges = _store(near.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
        if state(edges) == before:
            return edges


def _components(stored: DataFrame, distance: int) -> DataFrame:
    """_print, _first (its least id), _root: a fingerprint that names its component."""
    prints = _store(stored.groupBy("_print").agg(F.min("_id").alias("_first")), "fingerprints")
    roots = connect(links(prints, distance)).toDF("_node", "_to")
    return prints.join(roots, F.col("_print") == F.col("_node"), "left").select(
        "_print", "_first", F.coalesce("_to", "_print").alias("_root")
    )


def _stored_prints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    return _store(fingerprints(docs, [id_col], text_col, shingle).toDF("_id", "_print"), "fingerprints")


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """id, fingerprint (16 hex digits) and component_id of each row.

    component_id is the least id that links reach, the row's own included.
    Texts without words have fingerprint zero and are linked like any other.
    Null ids name no component: one whose ids are all null has a null id.
    """
    stored = _stored_prints(docs, id_col, text_col, shingle)
    members = _components(stored, distance)
    names = members.groupBy("_root").agg(F.min("_first").alias("component_id"))
    known = members.join(names, "_root").select("_print", "component_id")
    digits = F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint")
    return stored.join(known, "_print").select(F.col("_id").alias(id_col), digits, "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each component, with its columns: the one of least id."""
    rows, key, text = numbered(docs, id_col, text_col)
    stored = _stored_prints(rows, key, text, shingle)
    first = F.min(F.struct(F.col("_first").isNull().alias("none"), "_first", "_print")).alias("_chosen")
    chosen = _components(stored, distance).groupBy("_root").agg(first).selectExpr("_chosen._print as _p", "_chosen._first as _f")
    kept = fingerprints(rows, rows.columns, text, shingle).join(
        chosen, (F.col("_print") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_f"))
    )
    copy = F.row_number().over(Window.partitionBy("_print", key).orderBy(F.xxhash64(*rows.columns)))
    return kept.withColumn("_copy", copy).where("_copy = 1").select(*rows.columns).toDF(*docs.columns)
