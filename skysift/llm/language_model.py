"""Score texts with a backoff n-gram model, as an automaton with failure arcs.

A state stands for the last words read. Its arcs weigh the words that the
corpus has after them; for any other word, the failure arc leads to the state
with one word less, at the price of the mass that the prior leaves for it. A
state of n occurrences pays PRIOR / (n + PRIOR), so the counts of the n-grams
are all that the model needs, and its probabilities add up to one.

Every n-gram of the corpus is counted, once or a million times, and no table
of them goes to one place. Documents are dealt into blocks of some megabytes.
Each block sends the hashes of its n-grams, sorted, to the buckets that add
them up, and gets back their totals in the same order. From these it builds
the part of the automaton that its texts can reach, and reads them with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORDER = 3
#: Occurrences that the shorter state counts for, beside those of a state.
PRIOR = 30.0
#: Text that a block holds, in bytes.
BLOCK_BYTES = 12_000_000
#: Bits of an n-gram's hash.
BITS = 56
END = b"\n"  # no word has white space
COUNTED = {"bucket": pa.int32(), "block": pa.int32(), "size": pa.int64(), "steps": pa.binary(), "counts": pa.binary()}
TOTALS = {"block": pa.int32(), "bucket": pa.int32(), "size": pa.int64(), "totals": pa.binary()}


def tokens_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), then the end."""
    return [*(text or "").encode().lower().split(), END]


class _WordKeys(dict):
    """Hashes of words, each made once."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key


def _mix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Tokens of each text, each token's place in its text, and for each length
    the hashes of the n-grams that end at a token (valid from place length - 1)."""
    keys, lines = _WordKeys(), [tokens_of(t.as_py()) for t in texts]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    words = np.fromiter(map(keys.__getitem__, chain.from_iterable(lines)), np.uint64, int(sizes.sum()))
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [words]
    for _ in range(1, ORDER):
        grams.append(_mix(np.concatenate([words[:1], grams[-1][:-1]]), words))
    return sizes, place, [g >> np.uint64(64 - BITS) for g in grams]


def _valid(place: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([g[place >= i] for i, g in enumerate(grams)])


def _first(ordered: np.ndarray) -> np.ndarray:
    """Where a sorted array has a new value."""
    return np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed by byte position: high bytes of small numbers are all zero."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, size * 8, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _count(texts: pa.Table, buckets: int) -> pa.Table:
    """The different n-grams of a block by bucket, in order, with their
    occurrences in training (0 for those of held-out texts alone).

    A bucket without any gets no row, so rows never outnumber n-grams."""
    sizes, place, grams = _ngrams(texts["text"])
    held = np.repeat(texts["held_out"].to_numpy().astype(np.uint64), sizes)
    marked = np.sort(_valid(place, [g << np.uint64(1) | held for g in grams]))
    ordered = marked >> np.uint64(1)
    starts = np.flatnonzero(_first(ordered))
    counts = np.add.reduceat(1 - (marked & np.uint64(1)).astype(np.int64), starts)
    ordered = ordered[starts]
    borders = np.array([(i << BITS) // buckets for i in range(buckets)], np.uint64)
    cuts = [*np.searchsorted(ordered, borders), len(ordered)]
    block, rows = texts["block"][0].as_py(), []
    for bucket, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low == high:
            continue
        steps = np.diff(ordered[low:high], prepend=np.uint64(0))
        rows.append((bucket, block, high - low, _pack(steps), _pack(counts[low:high])))
    return _table(rows, COUNTED)


def _table(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table([pa.array(c, t) for c, t in zip(columns, fields.values())], names=list(fields))


def _add_up(parts: pa.Table) -> pa.Table:
    """For each block's n-grams of a bucket, their occurrences in all blocks."""
    sizes = parts["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(s.as_py(), n), dtype=np.uint64) for s, n in zip(parts["steps"], sizes)])
    counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(parts["counts"], sizes)])
    order = np.argsort(keys)
    first = _first(keys[order])
    totals = np.empty_like(counts)
    if len(keys):
        totals[order] = np.add.reduceat(counts[order], np.flatnonzero(first))[np.cumsum(first) - 1]
    ends = np.cumsum(sizes)
    rows = zip(parts["block"].to_pylist(), parts["bucket"].to_pylist(), sizes, (_pack(totals[e - n : e]) for e, n in zip(ends, sizes)))
    return _table(list(rows), TOTALS)


@dataclass
class Automaton:
    """States and arcs, each named by the number of its n-gram.

    The arc of an n-gram reads its last word in the state of the words before.
    """

    #: Occurrences in training; an n-gram without any is no state and no arc.
    seen: np.ndarray
    #: Probability of the arc.
    arc: np.ndarray
    #: Price of the state's failure arc, as a probability.
    fail: np.ndarray

    @classmethod
    def build(cls, seen: np.ndarray, grams: list[np.ndarray], place: np.ndarray, total: int, distinct: int) -> Automaton:
        """seen: occurrences of each n-gram. grams: for each length, the number
        of the n-gram that ends at a token (valid from place length - 1)."""
        arc = np.empty(len(seen))
        arc[grams[0]] = (seen[grams[0]] + 1) / (total + distinct + 1)
        fail = PRIOR / (seen + PRIOR)
        for i in range(1, len(grams)):
            at = np.flatnonzero(place >= i)
            gram, state, shorter = grams[i][at], grams[i - 1][at - 1], grams[i - 1][at]
            arc[gram] = seen[gram] / (seen[state] + PRIOR) + fail[state] * arc[shorter]
        return cls(seen, arc, fail)

    def read(self, grams: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """log10 p of each token in the state that the tokens before it lead to.

        That state depends on the last words alone, so all tokens take their
        step at once: first those with an arc in the longest state, then those
        that its failure arc sends to the next shorter one.
        """
        p = np.ones(len(place))
        waiting = np.arange(len(place))
        for i in range(len(grams) - 1, 0, -1):
            long = place[waiting] >= i
            found = np.zeros(len(waiting), bool)
            found[long] = self.seen[grams[i][waiting[long]]] > 0
            p[waiting[found]] *= self.arc[grams[i][waiting[found]]]
            failed = waiting[long & ~found]
            p[failed] *= self.fail[grams[i - 1][failed - 1]]
            waiting = waiting[~found]
        p[waiting] *= self.arc[grams[0][waiting]]  # the empty state has an arc for every word
        return np.log10(p)


def _vocabulary(rows: DataFrame) -> tuple[int, int]:
    """Tokens and different words of the training texts."""

    def words(batches):
        keys, n = _WordKeys(), 0
        for batch in batches:
            for text in batch.column(0):
                line = tokens_of(text.as_py())
                n += len(line)
                for word in line:
                    keys[word]
                if len(keys) > 1_000_000:
                    yield found(keys, n)
                    keys, n = _WordKeys(), 0
        yield found(keys, n)

    def found(keys, n):
        # One row carries the number of tokens.
        words = np.fromiter(keys.values(), np.uint64, len(keys)).view(np.int64)
        tokens = np.zeros(len(words), np.int64)
        tokens[:1] = n
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(tokens)], names=["word", "n"])

    counted = rows.where("not held_out").select("text").mapInArrow(words, "word long, n long")
    by_word = counted.groupBy("word").agg(F.sum("n").alias("n"))
    return by_word.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()


def score(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where the condition `held_out` fails; score all.

    Returns id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 p with words alone, one added
    to each count) and score (log10 p by the automaton, the same for equal
    texts). A null or empty text is one end. A null condition counts as false. Every row is
    scored whole.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    total, distinct = _vocabulary(rows)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    dealt = dealt.repartitionById(blocks, "block")

    def count(texts: pa.Table) -> pa.Table:
        return _count(texts, blocks)

    counted = dealt.groupBy("block").applyInArrow(count, "bucket int, block int, size long, steps binary, counts binary")
    totals = (
        counted.repartitionById(blocks, "bucket").groupBy("bucket")
        .applyInArrow(_add_up, "block int, bucket int, size long, totals binary")
        .repartitionById(blocks, "block")
    )
    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = StructType([docs.schema[id_col], *StructType.fromDDL(fields).fields])

    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        sizes, place, grams = _ngrams(texts["text"])
        keys = _valid(place, grams)
        order = np.argsort(keys)
        number = np.empty(len(keys), np.int64)
        number[order] = np.cumsum(_first(keys[order])) - 1
        del keys, order
        parts = totals.sort_by("bucket")
        seen = np.concatenate([_unpack(t.as_py(), n) for t, n in zip(parts["totals"], parts["size"].to_pylist())])
        for i, end in enumerate(np.cumsum([np.count_nonzero(place >= i) for i in range(ORDER)])):
            valid = place >= i
            grams[i] = np.zeros(len(place), np.int64)
            grams[i][valid] = number[end - np.count_nonzero(valid) : end]
        automaton = Automaton.build(seen.astype(np.int64), grams, place, total, distinct)
        known = seen[grams[0]] > 0
        alone = np.log10(automaton.arc[grams[0]])
        held, starts = texts["held_out"].to_numpy(), np.cumsum(sizes) - sizes
        made = [
            pa.array(held, pa.bool_()),
            pa.array(sizes),
            pa.array(np.add.reduceat(known.astype(np.int64), starts)),
            pa.array(np.full(len(sizes), total, np.int64)),
            pa.array(np.add.reduceat(alone, starts)),
            pa.array(np.add.reduceat(automaton.read(grams, place), starts)),
        ]
        return pa.Table.from_arrays([texts["id"].combine_chunks(), *made], names=schema.fieldNames())

    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)
