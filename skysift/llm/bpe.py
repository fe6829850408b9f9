"""Byte-pair encoding, decoding and exact token counts of every prefix.

`Vocabulary` reads a byte-level BPE vocabulary file of the tokenizers library
and gives the same ids as that library. Three ideas replace its merge loop:

* Two neighbouring tokens can stand in an encoding only if no merge would
  ever have crossed their border (`compatible`). An encoding is right exactly
  when every neighbouring pair is compatible, so tokens can be placed left to
  right: take the longest match, and step back to a shorter one at a dead end.
* The last token of each prefix follows from the prefixes before it, which
  gives the exact token count at every position (`prefix_counts`).
* Decoding copies slices of one byte table, found by token offsets.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import Any

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from skysift.llm.rows import map_texts

#: Split pattern of the byte-level pre-tokenizer.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the blank before them, and runs of white space. No piece crosses
#: the border of two words, and words are much quicker to find than pieces.
WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words and token pairs that a worker remembers, and the length of such words.
REMEMBERED, SHORT = 250_000, 64


def _byte_names() -> dict[str, str]:
    """Character that stands for each byte in the file -> that byte (latin-1).

    Printable bytes stand for themselves, the others for 256, 257, ...
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class Memory(dict):
    """Results by word. When it is full, those of the generation before last go,
    so words that keep coming back stay."""

    def __init__(self, make: Callable[[str], Any]):
        self._make, self._older = make, {}

    def __missing__(self, word: str):
        value = self._older.get(word)
        if value is None:
            value = self._make(word)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[word] = value
        return value


class Vocabulary:
    """Tokens are numbered as they arise: 256 bytes, then one per merge."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = _byte_names()
        ids = {"".join(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        self.texts = [chr(b) for b in range(256)]
        numbers = {t: i for i, t in enumerate(self.texts)}
        self.parts: list[tuple[int, int]] = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = ("".join(byte[c] for c in t) for t in (left, right))
            if left + right in numbers:
                raise ValueError("two merges make the same token")
            pair = numbers[left], numbers[right]
            numbers[left + right] = self.merged[pair] = len(self.texts)
            self.parts.append(pair)
            self.texts.append(left + right)
        self.sizes = [len(t) for t in self.texts]
        self.ids = np.array([ids[t] for t in self.texts], "<u4")
        #: The longest shorter token that begins the token, or -1.
        self.shorter = [
            next((numbers[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in numbers), -1)
            for t in self.texts
        ]
        self.matches = ahocorasick.Automaton()
        for i, t in enumerate(self.texts):
            self.matches.add_word(t, i)
        self.matches.make_automaton()
        self._width = max(self.sizes)
        self._numbers = numbers
        self._compatible: dict[int, bool] = {}
        self._encoded, self._pieces = Memory(self._encode_word), Memory(self._encode_bytes)
        self._counted, self._prefixes = Memory(self._count_word), Memory(self.count_piece)

        added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        if any(a[k] for a in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self._added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None

        table = {i: t.encode("latin-1") for t, i in ids.items()}
        table |= {i: t.encode() for t, i in added.items()}
        slices = [table.get(i, b"") for i in range(max(table) + 1)]
        self._bytes = np.frombuffer(b"".join(slices), np.uint8)
        self._lengths = np.array([len(s) for s in slices])
        self._offsets = np.cumsum(self._lengths) - self._lengths

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can be neighbours in an encoding."""
        key = left << 20 | right
        fits = self._compatible.get(key)
        if fits is None:
            if len(self._compatible) >= 2 * REMEMBERED:
                self._compatible.clear()
            fits = self._compatible[key] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, a: int, b: int) -> bool:
        """Undo the newest token at the border again and again: the pair must
        not merge at any of these moments, or it would not have stayed apart.
        Equal merges apply from left to right, hence the + 1."""
        before = len(self.texts)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            if max(a, b) < 256:
                return True
            if a > b:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]

    def _longest(self, text: str, at: int) -> int:
        """The longest token that the text has at a position."""
        text = text[at : at + self._width]
        size = self.matches.longest_prefix(text)
        while (token := self._numbers.get(text[:size])) is None:
            size -= 1
        return token

    def encode_piece(self, piece: str) -> list[int]:
        """Token numbers of one piece."""
        text, sizes = piece.encode().decode("latin-1"), self.sizes
        dead: set[int] = set()
        placed: list[int] = []
        at, token = 0, self._longest(text, 0)
        while True:
            while token >= 0 and (
                at + sizes[token] in dead or placed and not self.compatible(placed[-1], token)
            ):
                token = self.shorter[token]
            if token < 0:
                dead.add(at)
                last = placed.pop()
                at -= sizes[last]
                token = self.shorter[last]
                continue
            placed.append(token)
            at += sizes[token]
            if at == len(text):
                return placed
            token = self._longest(text, at)

    def count_piece(self, piece: str) -> list[int]:
        """Token count of each beginning of a piece, by characters from 0."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        sizes, known = self.sizes, self._compatible
        last, counts = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end, token in self.matches.iter(data):
            end += 1
            if counts[end]:
                continue
            start = end - sizes[token]
            if not start or known.get(last[start] << 20 | token) or self.compatible(last[start], token):
                last[end], counts[end] = token, counts[start] + 1
        if len(data) == len(piece):
            return counts
        return [c for c, b in zip(counts, [*piece.encode(), 0]) if b & 0xC0 != 0x80]

    def _encode_bytes(self, piece: str) -> bytes:
        return self.ids[self.encode_piece(piece)].tobytes()

    def _encode_word(self, word: str) -> bytes:
        pieces = PIECES.findall(word)
        return self._encode_bytes(word) if len(pieces) == 1 else b"".join(map(self._pieces.__getitem__, pieces))

    def _count_word(self, word: str) -> int:
        return sum(self._prefixes[piece][-1] for piece in PIECES.findall(word))

    def _sections(self, text: str) -> list[str]:
        """Ordinary text and added tokens by turns, beginning with text."""
        return self._added.split(text) if self._added else [text]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as unsigned 32-bit integers."""
        known, out = self._encoded.__getitem__, []
        for i, section in enumerate(self._sections(text)):
            if i % 2:
                out.append(self.added[section].to_bytes(4, "little"))
            else:
                out += map(known, WORDS.findall(section))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self._lengths[ids]
        shift = self._offsets[ids] - (np.cumsum(lengths) - lengths)
        at = np.repeat(shift, lengths) + np.arange(lengths.sum())
        return self._bytes[at].tobytes().decode("utf-8", "replace")

    def prefix_counts(self, text: str) -> PrefixCounts:
        return PrefixCounts(self, text)


class PrefixCounts:
    """Exact token counts of the prefixes of one text.

    Holds the running count at every word; the count inside a word comes from
    the stored prefix counts of its pieces. No question encodes text again that
    the vocabulary still remembers.
    """

    def __init__(self, vocabulary: Vocabulary, text: str):
        self._vocabulary, self._text = vocabulary, text
        known = vocabulary._counted.__getitem__
        self._words: list[str] = []
        totals: list[int] = []
        for i, section in enumerate(vocabulary._sections(text)):
            words = [section] if i % 2 else WORDS.findall(section)
            self._words += words
            totals += [1] if i % 2 else map(known, words)
        self._before = [0, *accumulate(totals)]

    @property
    def total(self) -> int:
        return self._before[-1]

    @cached_property
    def _starts(self) -> list[int]:
        return [0, *accumulate(map(len, self._words))]

    def at(self, end: int) -> int:
        """Token count of text[:end] encoded on its own."""
        if end <= 0 or end >= len(self._text):
            return 0 if end <= 0 else self.total
        k = bisect_left(self._starts, end) - 1
        # A cut also changes the split of white space or of an added token that
        # the last word touches: begin before those.
        added, text = self._vocabulary.added, self._text
        while k and (
            text[self._starts[k] - 1].isspace() or self._words[k] in added or self._words[k - 1] in added
        ):
            k -= 1
        tail = text[self._starts[k] : end]
        if self._words[k].startswith(tail) and tail not in added:
            return self._before[k] + self._inside(self._words[k])[len(tail)]
        return self._before[k] + PrefixCounts(self._vocabulary, tail).total

    def _inside(self, word: str) -> list[int]:
        """Token count of each beginning of a word, by characters from 0."""
        counts = [0]
        for piece in PIECES.findall(word):
            # A cut contraction is an apostrophe and letters, no piece.
            whole = self._vocabulary._prefixes[piece]
            if piece in ("'re", "'ve", "'ll"):
                whole = [*whole[:2], 2, *whole[3:]]
            before = counts[-1]
            counts += [before + c for c in whole[1:]]
        return counts

    def longest(self, budget: int) -> int:
        """Length of the prefix up to where the budget runs out.

        The cut falls in the first word that does not fit whole: after as many
        of its characters as fit.
        """
        if self.total <= budget:
            return len(self._text)
        k = bisect_right(self._before, budget) - 1
        end = self._starts[k]
        if self._words[k] in self._vocabulary.added or self._words[k].isspace():
            return end
        left = budget - self._before[k]
        inside = self._inside(self._words[k])
        blank = self._words[k][0] == " "
        return end + max((i for i, c in enumerate(inside) if c <= left and i > blank), default=0)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once per process."""
    return Vocabulary(path)


def encode(
    docs: DataFrame, path: str, keep: list[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """Token ids of each document.

    Returns the `keep` columns (default doc_id), n_tokens (long) and ids
    (binary: unsigned 32-bit little-endian integers). A null or empty text has
    no tokens. Every row is encoded whole and on its own; repeated rows repeat.
    """

    def run(texts):
        v = vocabulary(path)
        for text in texts:
            ids = v.encode(text or "")
            yield len(ids), ids.tobytes()

    return map_texts(docs, text_col, "n_tokens long, ids binary", run, keep or ["doc_id"])


def decode(encoded: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns (default doc_id) and the text of the ids column.

    Null ids give an empty text.
    """

    def run(rows):
        v = vocabulary(path)
        for ids in rows:
            yield (v.decode(np.frombuffer(ids or b"", "<u4")),)

    return map_texts(encoded, "ids", "text string", run, keep or ["doc_id"])


def count_tokens(
    docs: DataFrame, path: str, budget: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Exact token counts, and where each document meets a token budget.

    Returns id, n_bytes, n_tokens, over_limit (n_tokens > budget) and
    budget_chars: the characters that fit the budget, all of them for a text
    within it. A null or empty text has 0 of each and is not over.
    """

    def run(texts):
        v = vocabulary(path)
        for text in texts:
            text = text or ""
            counts = v.prefix_counts(text)
            over = counts.total > budget
            yield len(text.encode()), counts.total, over, counts.longest(budget)

    fields = "n_bytes long, n_tokens long, over_limit boolean, budget_chars long"
    return map_texts(docs, text_col, fields, run, [id_col])
