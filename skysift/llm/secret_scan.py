"""Find credentials in texts: known formats, and strings that look random.

Known formats are found by pattern. Beyond them, a window slides over every
long run of key-like characters and its Shannon entropy is kept up to date by
adding the character that enters and removing the one that leaves. Windows
above the threshold of their character class are reported, unless an
allow-list names the string as harmless. A string is also harmless if its
characters follow each other as in the words, links and names of the corpus.
"""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts

#: Known kinds: pattern, group whose length counts, least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)"""
        ),
        1,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes from narrow to wide, with the entropy (bits a character)
#: that a window of WINDOW characters must reach.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.5),
    (re.compile(r".+", re.S), 3.7),
)
#: Harmless strings: UUIDs, and rows of one repeated group.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(.{1,6}?)\1{3,}.{0,5}"
)
#: Common words of English, German, French and Spanish, and numbers as they are
#: written in names. What follows each other here or in the corpus is harmless.
WORDS = """
about after again also another article because before between change could country development different
every example from general government great group have house image important information large little
long make management might most name national never number other people photo place point power
problem program public question report right school service should small some state still system their
there thing think through time title under user version water where which while with without work world
year young
aber alle auch auf aus bei das dass der die durch eine einer es für gegen haben ich ihre jahr kann keine
machen mehr menschen mit nach nicht noch oder schon sein sich sind und unter viel von werden wie wieder
zeit zwischen
aussi autre avec bien cette comme dans depuis deux elle encore entre être faire grand homme jour leur
mais même monde notre nous par pays peut plus pour quand que qui sans sont sous tout très vous
ahora algo años cada como con cuando donde ella entonces era esta gobierno hacer hasta hombre los mismo
mucho muy nada nuestro para parte pero porque puede ser siempre sobre también tiempo todo una vida
2024-01-31 12:45:30 1999/07/06 300x200 1280x720 v2 v1.0 img_4021 file1 page12 part3 2nd 5th 20240131
"""
#: Kinds of characters: 0 any other, 1 to 26 letters, 27 digits; by byte. Bytes
#: of characters outside ASCII have no kind (28).
DIGIT, NONE = 27, 28
#: Times that a pair counts as seen before any text is read.
UNSEEN = 0.05
#: Characters that a corpus must have of a kind before its pairs count for half,
#: so that a key in a small table does not vouch for itself.
LEAST = 1000
KIND = np.array(
    [b - 96 if chr(b).islower() else b - 64 if chr(b).isupper() else DIGIT if chr(b).isdigit() else 0 for b in range(128)] + [NONE] * 128
)
#: Bits by which a stretch may cost more than characters drawn at random.
UNLIKE_WORDS = 15.0
_TERM = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, least: float) -> list[tuple[int, int]]:
    """Unions of the windows of a string whose entropy is at least `least`."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if end > WINDOW:
            old = text[end - WINDOW - 1]
            n = counts[old]
            counts[old] = n - 1
            total += _TERM[n - 1] - _TERM[n]
        if end >= WINDOW and log2(WINDOW) - total / WINDOW >= least - 1e-9:
            if spans and spans[-1][1] >= end - WINDOW:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((end - WINDOW, end))
    return spans


def pair_counts(text: str) -> np.ndarray:
    """How often each kind of character follows each other one."""
    kinds = KIND[np.frombuffer(f" {text} ".encode(), np.uint8)]
    return np.bincount(kinds[:-1] * (NONE + 1) + kinds[1:], minlength=(NONE + 1) ** 2).reshape(NONE + 1, -1)[:NONE, :NONE]


def excess_bits(counts: np.ndarray) -> list[list[float]]:
    """What a character costs after another one, beyond one drawn at random."""
    ways = (counts, LEAST), (pair_counts(WORDS), 0)
    bits = [np.log2(((c + UNSEEN).sum(1, keepdims=True) + least) / (c + UNSEEN)) for c, least in ways]
    return (np.min(bits, 0) - log2(NONE)).tolist()


#: Excess bits where no corpus is at hand.
PLAIN = excess_bits(pair_counts(WORDS))


def learn_pairs(docs: DataFrame, text_col: str = "text") -> list[list[float]]:
    """`excess_bits` of all texts of a table."""

    def count(batches):
        total = np.zeros((NONE, NONE), np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += pair_counts(text.as_py() or "")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["pair", "n"])

    counted = docs.select(f"`{text_col}`").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    total = np.zeros(NONE * NONE)
    for row in counted.collect():  # one row for each pair of kinds
        total[row.pair] = row.n
    return excess_bits(total.reshape(NONE, NONE))


def reads_as_words(text: str, excess: list[list[float]] = PLAIN) -> bool:
    """Does no stretch of an ASCII text look drawn at random?

    A running sum, never below 0, adds up the excess bits, so words around a
    random part do not hide it. Repeated characters and steps of the alphabet
    add nothing.
    """
    extra, last = 0.0, 0
    for kind in KIND[np.frombuffer(f"{text} ".encode(), np.uint8)].tolist():
        if kind - last not in (0, 1):
            extra = max(0.0, extra + excess[last][kind])
            if extra >= UNLIKE_WORDS:
                return False
        last = kind
    return True


def find_secrets(text: str, excess: list[list[float]] = PLAIN) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind: assign, access, hex, entropy."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end(), kind))
    known = sorted((s, e) for s, _, e, _ in found)
    for m in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(m[0]) or reads_as_words(m[0], excess):
            continue
        least = next(t for pattern, t in CLASSES if pattern.fullmatch(m[0]))
        for start, end in random_spans(m[0], least):
            start, end = start + m.start(), end + m.start()
            if not any(s < end and start < e for s, e in known):
                found.append((start, len(KINDS), end, "entropy"))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and spans (array of kind, start, end in code points, end exclusive).

    A null or empty text has an empty array. Every row is scanned whole; what
    reads as words is learnt from all of them first. An `entropy` span never
    overlaps a span of a known kind.
    """
    excess = learn_pairs(docs, text_col)

    def run(texts):
        return (([dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "", excess)],) for t in texts)

    fields = "spans array<struct<kind:string,start:int,end:int>>"
    return map_texts(docs, text_col, fields, run, [id_col])
