"""Find passages of benchmark items inside documents.

A document shares an item's passage if it has `WINDOW` consecutive words of it
(all words of a shorter item). Since every word of such a window must occur,
one necessary word is enough to look it up by: the one that is rarest in the
documents. Each occurrence of such a word fixes where the item would lie in
the document; the words around it then decide exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts, numbered
from skysift.sinks.storage import fresh_path

WINDOW = 10
#: Characters of benchmark text that one pass over the documents looks for. A
#: larger benchmark takes several passes, so tasks never hold more than this.
BLOCK_CHARS = 20_000_000
#: Lower-cases A-Z and turns all other ASCII but letters and digits into blanks.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class Lookup:
    """Where to look for the windows of some items: anchor word -> (item, place)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], frequency: Counter, window: int):
        self.items, self.window = items, window
        self.anchors: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(items):
            size = min(window, len(words))
            places = {
                min(range(s, s + size), key=lambda i: (frequency[words[i]], words[i], i))
                for s in range(len(words) - size + 1)
            }
            for place in sorted(places) if size else ():
                self.anchors[words[place]].append((k, place))

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of document words inside windows, and the items they are of."""
        hits: set[int] = set()
        found: set[str] = set()
        anchors = self.anchors
        for at in [i for i, w in enumerate(words) if w in anchors]:
            for k, place in anchors[words[at]]:
                item_id, item = self.items[k]
                size = min(self.window, len(item))
                # How far a window around this word can reach in both texts.
                left = min(size - 1, place, at)
                right = min(size, len(item) - place, len(words) - at)
                if left + right < size:
                    continue
                a = 0
                while a < left and words[at - a - 1] == item[place - a - 1]:
                    a += 1
                b = 1
                while b < right and words[at + b] == item[place + b]:
                    b += 1
                if a + b >= size:
                    hits.update(range(at - a, at + b))
                    found.add(item_id)
        return hits, found


def _frequencies(docs: DataFrame, text_col: str, words: frozenset[bytes]) -> Counter:
    """How often the documents have each of some words."""

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(words.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    parts = docs.select(f"`{text_col}`").mapInArrow(count, "word binary, n long")
    return Counter({bytes(r.word): r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()})


def find(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW,
) -> DataFrame:
    """Benchmark passages in each document.

    Returns the `keep` columns (default doc_id), _n_words, _hits (positions of
    the words inside passages) and _items (ids, as sorted strings). Null and
    empty texts have no words, on either side; items with a null id are left
    out, and an id that stands on several items counts once.
    """
    keep = keep or ["doc_id"]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), "text").where("item is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_CHARS))
    fields = "_n_words long, _hits array<int>, _items array<string>"
    frame = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        listed = sorted({(r.item, tuple(words_of(r.text))) for r in part})
        vocabulary = frozenset(w for _, words in listed for w in words)
        lookup = Lookup(listed, _frequencies(docs, text_col, vocabulary), window)

        def run(texts, hits=None, found=None, lookup=lookup):
            for i, text in enumerate(texts):
                words = words_of(text)
                places, ids = lookup.find(words)
                if hits:
                    places, ids = places.union(hits[i]), ids.union(found[i])
                yield len(words), sorted(places), sorted(ids)

        last = block == blocks - 1
        held = keep if last else list(dict.fromkeys([*keep, text_col]))
        frame = map_texts(frame, [text_col] + ["_hits", "_items"] * (block > 0), fields, run, held)
        if not last:  # so that no task holds two blocks
            path = fresh_path(docs.sparkSession, "contamination")
            frame.write.parquet(path)
            frame = docs.sparkSession.read.parquet(path)
    return frame


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their columns."""
    rows, text = numbered(docs, "text")
    found = find(rows, benchmark, keep=rows.columns, text_col=text)
    return found.where(F.size("_hits") == 0).select(*rows.columns).toDF(*docs.columns)
