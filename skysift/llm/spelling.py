"""Spelling variants: words one edit apart, found by variable-length grams.

An edit is one code point inserted, deleted or replaced. A gram dictionary is
built from the vocabulary: every gram of two code points, and longer ones, up
to `LONGEST`, only where the shorter gram is frequent. A word is decomposed into
the longest dictionary gram at each of its positions.

One edit changes only the grams whose choice depended on the edited place. For
each word the largest number of them is known (its affected-gram bound b), so
two near words share an unaffected gram among the b + 1 rarest of each. Beside
such a gram, the side without the edit is equal in both words. The words are
therefore listed by these grams with either side; lists are merged by comparing
their members, and what passes is verified letter by letter.

Frequencies of grams are kept in a table of fixed size (a gram's hash is its
place), so the dictionary needs the same memory for any vocabulary. Grams that
share a place count as more frequent than they are, which changes list lengths
but never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.sinks.parquet import stage
from skysift.sinks.storage import fresh_path

#: Letters of words: Latin-1, so that every code point is one byte here.
LETTERS = "A-Za-zÀ-ÿ"
#: Shorter words may have every gram affected by one edit.
SHORTEST = 7
FIRST, LONGEST = 2, 4
#: Grams seen more often are replaced by longer ones.
FREQUENT = 500
#: Places of the frequency table.
PLACES = 1 << 18
#: Longer lists are cut into chunks of about this size.
CHUNK = 20_000
#: Letters compared by arrays; longer words are compared one by one.
WIDE = 32
#: Rows whose lists are compared at a time.
_ROWS = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(docs: DataFrame, keep: list[str], text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Maximal runs of letters with `shortest` or more of them, one a row, as
    the columns `keep` and `run`; only A-Z are lower-cased. Null has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    run = F.col("_run")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(run.rlike("[À-ÿ]"), F.translate(run, upper, upper.lower())).otherwise(F.lower(run))
    return docs.select(*keep, F.explode(runs).alias("_run")).select(*keep, lowered.alias("run"))


class Grams:
    """The positions of a batch of words, each with its code and its word.

    Words stand one after another, with a zero byte behind each."""

    def __init__(self, words: list[str]):
        self.flat = np.frombuffer("\0".join([*words, ""]).encode("latin-1"), np.uint8).astype(np.uint64)
        ends = np.flatnonzero(self.flat == 0)
        self.starts = np.r_[0, ends[:-1] + 1]
        self.word = np.repeat(np.arange(len(words)), ends - self.starts + 1)
        self.start, self.end = self.starts[self.word], ends[self.word]
        code, self.codes = self.flat, {}
        for size in range(2, LONGEST + 1):
            code = code[:-1] * np.uint64(256) + self.flat[size - 1 :]
            self.codes[size] = code

    def places(self, at: np.ndarray, size: int) -> np.ndarray:
        """Where the table keeps the frequency of the grams at some positions."""
        return ((self.codes[size][at] * _MIX) >> np.uint64(46)).astype(np.int64)

    def frequencies(self) -> np.ndarray:
        """How often each place of the table is met by grams of any length."""
        total = np.zeros(PLACES, np.int64)
        for size in range(FIRST, LONGEST + 1):
            at = np.flatnonzero(np.arange(len(self.flat)) + size <= self.end)
            total += np.bincount(self.places(at, size), minlength=PLACES)
        return total

    def decompose(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the b + 1 rarest grams of each word, b being the
        largest number of its grams that one edit can affect."""
        at = np.flatnonzero(np.arange(len(self.flat)) + FIRST <= self.end)
        end, seen = at + FIRST, at + FIRST - 1  # seen: the last place that the choice depended on
        code, often = self.codes[FIRST][at], table[self.places(at, FIRST)]
        growing = np.arange(len(at))
        for size in range(FIRST + 1, LONGEST + 1):
            growing = growing[often[growing] > FREQUENT]
            whole = at[growing] + size > self.end[at[growing]]
            seen[growing[whole]] += 1
            growing = growing[~whole]
            here = at[growing]
            end[growing], seen[growing] = here + size, here + size - 1
            code[growing], often[growing] = self.codes[size][here], table[self.places(here, size)]
        change = np.bincount(at, minlength=len(self.flat) + 1) - np.bincount(seen + 1, minlength=len(self.flat) + 1)
        bound = np.maximum.reduceat(np.cumsum(change)[:-1], self.starts)
        word = self.word[at]
        order = np.lexsort((at, code, often, word))
        rank = np.arange(len(order)) - np.searchsorted(word[order], word[order])
        chosen = order[rank <= bound[word[order]]]
        return at[chosen], end[chosen]

    def sides(self, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each gram with all that stands before it, and with all behind."""
        place = np.arange(len(self.flat))
        powers = np.cumprod(np.full(int((self.end - self.start).max()) + 1, _MIX))
        head = np.r_[np.uint64(0), np.cumsum(self.flat * powers[place - self.start])]
        tail = np.r_[np.uint64(0), np.cumsum(self.flat * powers[self.end - place])]
        before = head[end] - head[self.start[at]]
        behind = tail[self.end[at]] - tail[at]
        return before * np.uint64(2) + np.uint64(1), behind * np.uint64(2)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if b.num_rows)


def gram_table(words: DataFrame) -> np.ndarray:
    """Frequencies of the vocabulary's grams, by place: PLACES numbers."""

    def count(batches):
        total = np.zeros(PLACES, np.int64)
        for batch in _batches(batches):
            total += Grams(batch.column(0).to_pylist()).frequencies()
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["place", "n"])

    counts = words.select("word").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(PLACES, np.int32)
    table[counts["place"].to_numpy()] = np.minimum(counts["n"].to_numpy(), 2**31 - 1)
    return table


def one_edit(a: str, b: str) -> bool:
    """Whether two different words are one edit apart."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class Spellings:
    """A batch of words whose pairs are compared by arrays."""

    def __init__(self, words: list[str]):
        self.words = words
        flat = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.size = np.array([len(w) for w in words])
        starts = np.cumsum(self.size) - self.size
        bits = np.left_shift(np.uint32(1), flat & 31, dtype=np.uint32)
        self.present = np.bitwise_or.reduceat(bits, starts)
        self.odd = np.bitwise_xor.reduceat(bits, starts)
        place = np.arange(len(flat)) - np.repeat(starts, self.size)
        short = place < WIDE
        self.letters = np.zeros((len(words), WIDE + 1), np.uint8)
        self.letters[np.repeat(np.arange(len(words)), self.size)[short], place[short]] = flat[short]

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs may be near: an edit changes the presence of two letters
        at most, and whether their number is odd."""
        return (
            (np.abs(self.size[a] - self.size[b]) <= 1)
            & (np.bitwise_count(self.odd[a] ^ self.odd[b]) <= 2)
            & (np.bitwise_count(self.present[a] ^ self.present[b]) <= 2)
        )

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are one edit apart, letter by letter."""
        a, b = np.where(self.size[a] <= self.size[b], a, b), np.where(self.size[a] <= self.size[b], b, a)
        less, more = self.letters[a], self.letters[b]
        differ = less != more
        behind = np.arange(WIDE) >= differ.argmax(axis=1)[:, None]
        shifted = ~(behind & (less[:, :-1] != more[:, 1:])).any(axis=1)
        result = np.where(self.size[a] == self.size[b], differ.sum(axis=1) == 1, shifted)
        for i in np.flatnonzero(self.size[b] > WIDE):
            x, y = self.words[a[i]], self.words[b[i]]
            result[i] = x != y and one_edit(x, y)
        return result


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words (a < b), each once, with their numbers n_a and n_b."""
    table = gram_table(words)

    def enlist(batches):
        for batch in _batches(batches):
            grams = Grams(batch.column(0).to_pylist())
            at, end = grams.decompose(table)
            rows = pa.array(np.tile(grams.word[at], 2))
            keys = np.concatenate(grams.sides(at, end)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column(0).take(rows), batch.column(1).take(rows)], names=["list", "word", "n"]
            )

    listed = words.select("word", "n").mapInArrow(enlist, "list long, word string, n long")
    listed = stage(listed, fresh_path(words.sparkSession, "spelling", "lists"))
    # Every two chunks of a crowded list meet.
    crowded = listed.groupBy("list").agg(F.count("*").alias("_size")).where(F.col("_size") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("_size") / CHUNK), F.lit(1))
    own, others = F.pmod(F.xxhash64("word"), chunks), F.sequence(F.lit(0).cast("long"), chunks - 1)
    cells = (
        listed.join(crowded, "list", "left")
        .select("list", own.alias("own"), F.explode(others).alias("other"), "word", "n")
        .select("list", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "word", "n")
    )

    def merge(batches):
        held: list[pa.RecordBatch] = []
        for batch in _batches(batches):
            held.append(batch)
            if sum(b.num_rows for b in held) >= _ROWS:
                rows = pa.Table.from_batches(held).combine_chunks()
                cell = np.column_stack([rows[c].to_numpy() for c in ("list", "a", "b")])
                last = int(np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(axis=1)])[-1])
                yield from compare(rows[:last], cell[:last])  # the last list may go on
                held = rows[last:].to_batches()
        if held:
            rows = pa.Table.from_batches(held)
            yield from compare(rows, np.column_stack([rows[c].to_numpy() for c in ("list", "a", "b")]))

    def compare(rows, cell):
        if not len(rows):
            return
        words = Spellings(rows["word"].to_pylist())
        starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(axis=1)])
        ends = np.repeat(np.r_[starts[1:], len(rows)], np.diff(np.r_[starts, len(rows)]))
        at, step, waiting = np.arange(len(rows)), 1, []
        while len(at := at[at + step < ends[at]]):
            like = at[words.alike(at, at + step)]
            waiting.append(np.stack([like, like + step]))
            step += 1
            if sum(w.shape[1] for w in waiting) >= _ROWS:
                yield found(rows, words, np.hstack(waiting))
                waiting = []
        if waiting:
            yield found(rows, words, np.hstack(waiting))

    def found(rows, words, pairs):
        a, b = pairs[:, words.near(*pairs)]
        columns = [rows[c].take(i).combine_chunks() for i in (pa.array(a), pa.array(b)) for c in ("word", "n")]
        return pa.RecordBatch.from_arrays(columns, names=["a", "n_a", "b", "n_b"])

    order = ["list", "a", "b"]
    pairs = cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(merge, "a string, n_a long, b string, n_b long")
    ends = F.sort_array(F.array(*(F.struct(F.col(w).alias("word"), F.col(n).alias("n")) for w, n in (("a", "n_a"), ("b", "n_b")))))
    return pairs.select(ends.alias("p")).selectExpr("p[0].word as a", "p[0].n as n_a", "p[1].word as b", "p[1].n as n_b").distinct()


def group_variants(runs: DataFrame, word: str | Column = "run", least: int = 2, times: int = 10) -> DataFrame:
    """The words that occur `least` times or more, each with its usual form.

    `runs` has one row per occurrence; words shorter than SHORTEST or null are
    left out. Returns word, form, root, n, n_near and form_n. form is the near
    word of largest n (ties: the smallest in code-point order) if it occurs
    `times` as often as the word, else null. root follows the forms to the
    last one and is the word itself if it has no form. n_near counts near words.
    """
    spark = runs.sparkSession
    spoken = runs.select((F.col(word) if isinstance(word, str) else word).alias("word")).where(F.length("word") >= SHORTEST)
    counted = spoken.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    words = stage(counted, fresh_path(spark, "spelling", "words"))
    pairs = near_words(words)
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "near", "near_n")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.when(-F.col("first.less") >= times * F.col("n"), F.struct(F.col("first.near").alias("form"), (-F.col("first.less")).alias("form_n"))).alias("to")
    )
    near = stage(near.select("word", "n_near", "to.*"), fresh_path(spark, "spelling", "near"))
    # Each form occurs `times` as often as the word before it, which bounds the
    # length of a chain; every step below doubles the part that is followed.
    most = words.agg(F.max("n")).first()[0] or least
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(log(most / least, times), 1))) + 1):
        onward = roots.toDF("root", "_next")
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), fresh_path(spark, "spelling", "roots"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
