"""Spelling variants against a comparison of all words. Words are made up for the tests."""

import random
from collections import Counter

import pytest

from skysift.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up(rnd: random.Random, n: int) -> Counter:
    words = Counter()
    for _ in range(n):
        word = "".join(rnd.choice("abcé×") for _ in range(rnd.choice([6, 7, 7, 8, 9, 31, 32, 33, 80])))
        words[word] = rnd.choice([1, 2, 3, 20, 30, 200, 300])
        i = rnd.randrange(len(word))
        words[word[:i] + rnd.choice(["", "x", "x" + word[i]]) + word[i + 1 :]] = rnd.choice([1, 2, 3, 20])
    return words | Counter(longestway=300, longestwa=20, longetwa=2)


@pytest.mark.parametrize("frequent, chunk", [(500, 20_000), (3, 10)])
def test_variants(spark, monkeypatch, frequent, chunk):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    monkeypatch.setattr(spelling, "_ROWS", 500)
    words = made_up(random.Random(6), 400)
    runs = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)], "run string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(runs.repartition(5)).collect()}
    known = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    beside = {w: [v for v in known if near(v, w)] for w in known}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 10 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), n, len(beside[w]), known.get(form[w])) for w, n in known.items()}
    assert any(form[f] for f in form.values() if f)  # some chains have two steps


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "run string")).collect() == []
    assert spelling.group_variants(spark.createDataFrame([(None,), ("short",), ("abcdefgh",)], "run string")).collect() == []


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "ÉCOLEsup ABCDEFG-abcdef Straße12", "x"), (2, None, ""), (3, "", "")], "id int, text string, run string")
    got = spelling.letter_runs(docs, keep=["id"]).collect()
    assert [tuple(r) for r in got] == [(1, "Écolesup"), (1, "abcdefg")]
