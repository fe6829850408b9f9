"""Select documents that resemble a target corpus, by importance resampling.

Two bags of hashed n-grams describe the target (documents labelled good) and
the raw corpus. The log-ratio of a document's probability under the two models
is its importance weight. Adding Gumbel noise to the log-weights and keeping
the k greatest draws k documents without replacement, in proportion to their
weights.

A second pair of models, of documents labelled toxic and of the others, rejects
toxic documents before the draw, however well they are written. It is built on
the n-grams that plainly more toxic documents have, each counted once a
document, since a few words decide.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.rows import SLICE_ROWS, map_texts, numbered
from skysift.sinks.storage import fresh_path

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 16
#: Labelled documents that describe the target, at most.
SAMPLE = 20_000
#: Occurrences that a bucket needs before its ratio counts for half.
PRIOR = 30
#: Chance of coming from the target below which a document is not counted.
DOUBT = 0.05
#: Standard errors by which an n-gram must lean towards toxic documents, and
#: the sum of what is left of its log-ratios from which a document is rejected.
MARGIN, TOXIC = 3.5, 2.0
#: Least log-ratio left that counts: toxic documents may be longer, and then have
#: somewhat more of every n-gram.
CLEAR = 1.4
#: Marks that stand before a token: written in capitals; the same as the last.
CAPITALS, AGAIN = 1, 2


def ngram_hashes(text: str, known: dict[str, int]) -> np.ndarray:
    """Hashes of the single tokens and pairs of a text, good in their high bits.

    Capitals and immediate repetition are tokens of their own, so that they
    count alike for every word.
    """
    ids: list[int] = []
    last = None
    for token in TOKEN.findall(text):
        if token == last:
            ids.append(AGAIN)
            continue
        last = token
        found = known.get(token)
        if found is None:
            if len(known) > 300_000:
                known.clear()
            found = known[token] = xxhash.xxh32_intdigest(token.lower(), 7) | (
                1 << 32 if len(token) > 1 and token.isupper() else 0
            )
        if found >> 32:
            ids.append(CAPITALS)
            found &= 0xFFFFFFFF
        ids.append(found)
    one = np.array(ids, np.uint64)
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two])


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def ngram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Occurrences of each bucket over all rows: BUCKETS numbers."""

    def count(batches):
        total, known = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                texts = batch.column(0).slice(start, SLICE_ROWS).to_pylist()
                found = ngram_buckets(np.concatenate([ngram_hashes(t or "", known) for t in texts]))
                total += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    parts = docs.select(f"`{text_col}`").mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r.bucket] = r.n
    return out


def labelled(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """_id, quality and toxic of at most SAMPLE labelled documents."""
    return (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id", "quality", "toxic")
        .limit(SAMPLE)
    )


def toxic_ngrams(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that lean towards toxic documents, in order, and
    by how much: the log-ratio of the shares of toxic and of other documents
    that have them, less MARGIN standard errors. Learnt from at most SAMPLE
    documents; without a toxic one, there are none."""
    marks = labelled(labels, id_col).groupBy("_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    n, toxic = marks.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return np.zeros(0, np.uint64), np.zeros(0)

    def count(batches):
        known: dict[str, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = [np.unique(ngram_hashes(t or "", known)) for t in part.column(0).to_pylist()]
                marked = np.repeat(part.column(1).to_numpy(), [len(f) for f in found])
                ngrams, at = np.unique(np.concatenate(found), return_inverse=True)
                both = [np.bincount(at, marked == m, len(ngrams)).astype(np.int64) for m in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ngrams.view(np.int64), *both)], names=["ngram", "t", "c"])

    texts = docs.select(F.col(f"`{id_col}`").alias("_doc"), F.col(f"`{text_col}`").alias("_text"))
    texts = texts.join(F.broadcast(marks), F.col("_doc") == F.col("_id")).select("_text", "toxic")
    counts = texts.mapInArrow(count, "ngram long, t long, c long").groupBy("ngram").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    t, c = F.col("t") + 1, F.col("c") + 1
    lean = F.log(t / (toxic + 2)) - F.log(c / (n - toxic + 2)) - MARGIN * F.sqrt(1 / t + 1 / c)
    rows = counts.where("t > 0").select("ngram", lean.alias("lean")).where(F.col("lean") > CLEAR).collect()
    ngrams = np.array([r.ngram for r in rows], np.int64).view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], np.array([r.lean for r in rows])[order]


def toxicity(hashes: np.ndarray, ngrams: np.ndarray, leans: np.ndarray) -> float:
    """Sum of the leans of the n-grams that a text has, each once."""
    if not len(ngrams):
        return 0.0
    at = np.searchsorted(ngrams, hashes).clip(max=len(ngrams) - 1)
    return float(leans[np.unique(at[ngrams[at] == hashes])].sum())


def log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """log p(bucket | target) - log p(bucket | raw), and the share of good labels.

    The target is made of at most SAMPLE documents labelled quality 1 and not
    toxic. Without any, all ratios are 0.
    """
    some = labelled(labels, id_col)
    good = some.where("quality = 1 and toxic = 0").select("_id").distinct()
    share = some.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    target = ngram_counts(
        docs.select(f"`{id_col}`", f"`{text_col}`").join(F.broadcast(good), F.col(f"`{id_col}`") == F.col("_id")), text_col
    )
    raw = ngram_counts(docs, text_col)
    if not target.sum():
        return np.zeros(BUCKETS), 1.0
    # Both counts are drawn together, so that an n-gram seen a few times in the
    # raw corpus says nothing when the (smaller) target lacks it.
    expected = raw * target.sum() / raw.sum()
    ratio = (target + PRIOR) / (expected + PRIOR)
    return np.log(ratio / (ratio * raw).sum() * raw.sum()), share


def weigh(
    docs: DataFrame,
    ratios: np.ndarray,
    toxic: tuple[np.ndarray, np.ndarray],
    keep: list[str],
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The `keep` columns, log_weight, toxicity, and draw: log_weight plus Gumbel noise.

    The noise follows from the id, the text and the seed, so it is the same
    whenever a lost task runs again. A null or empty text weighs 0.
    """

    def run(ids, texts):
        known: dict[str, int] = {}
        for i, text in zip(ids, texts):
            hashes = ngram_hashes(text or "", known)
            weight = float(ratios[ngram_buckets(hashes)].sum())
            u = (xxhash.xxh64_intdigest(f"{i}\n{text}".encode(), seed) + 0.5) / 2**64
            yield weight, toxicity(hashes, *toxic), weight - log(-log(min(u, 1 - 1e-16)))

    return map_texts(docs, [id_col, text_col], "log_weight double, toxicity double, draw double", run, keep)


def kth_greatest(frame: DataFrame, column: str, k: int) -> float:
    """The k-th greatest value of a column, by counting ever finer ranges."""
    low, high = frame.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        place = F.least(F.lit(4095), F.floor((F.col(column) - low) / width)).cast("int")
        inside = frame.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
        for r in sorted(inside.agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).collect(), reverse=True):
            if above + r.n >= k:
                low, high = r.a, r.b
                break
            above += r.n
    return low


def select(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, log_weight, toxicity, draw and kept for each document.

    Documents of a toxicity of TOXIC or more are rejected. k is the number of
    the others that are not plainly unlike the target: those for which the
    share of good labels times the weight is at least DOUBT. Equal draws (repeated rows) are kept or rejected together.
    """
    ratios, share = log_ratios(docs, labels, id_col, text_col)
    path = fresh_path(docs.sparkSession, "quality")
    toxic = toxic_ngrams(docs, labels, id_col, text_col)
    weigh(docs, ratios, toxic, [id_col], id_col=id_col, text_col=text_col).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    return scored.withColumn("kept", chosen(scored, share))


def chosen(scored: DataFrame, share: float) -> Column:
    """Is a document not toxic, and among the k greatest draws of those?"""
    clean = F.col("toxicity") < TOXIC
    others = scored.where(clean)
    k = others.where(F.col("log_weight") >= log(DOUBT / max(share, DOUBT))).count()
    return clean & (F.col("draw") >= (kth_greatest(others, "draw", k) if k else float("inf")))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that `select` keeps, with their columns."""
    rows, key, text = numbered(docs, id_col, text_col)
    marks = labels.withColumnRenamed(id_col, key)
    ratios, share = log_ratios(rows, marks, key, text)
    path = fresh_path(docs.sparkSession, "quality")
    weigh(rows, ratios, toxic_ngrams(rows, marks, key, text), rows.columns, id_col=key, text_col=text).write.parquet(path)
    drawn = docs.sparkSession.read.parquet(path)
    return drawn.where(chosen(drawn, share)).select(*rows.columns).toDF(*docs.columns)
