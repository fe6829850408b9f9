"""The automaton against direct counts; its probabilities add up to one."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysift.llm import language_model as lm


def ngram_counts(lines):
    return Counter(tuple(line[i - n : i]) for line in lines for n in (1, 2, 3) for i in range(n, len(line) + 1))


def direct(counts, line, total, distinct):
    """log10 p of a line of tokens, one n-gram after the other."""
    score = 0.0
    for i in range(len(line)):
        p = (counts[tuple(line[i : i + 1])] + 1) / (total + distinct + 1)
        for n in range(1, min(i, 2) + 1):
            state, gram = tuple(line[i - n : i]), tuple(line[i - n : i + 1])
            p = (counts[gram] + lm.PRIOR * p) / (counts[state] + lm.PRIOR)
        score += log10(p)
    return score


def test_probabilities_add_up_to_one():
    lines = [lm.tokens_of(t) for t in ("a b c a b", "a b a", "c c b a b c", "b", "")]
    counts = ngram_counts(lines)
    words = sorted({w for line in lines for w in line})
    total = sum(map(len, lines))
    for history in ([], [b"a"], [b"b"], [b"c"], [b"a", b"b"], [b"c", b"c"], [b"b", b"b"], [b"new", b"a"]):
        p = 0.0
        for word in [*words, b"new"]:
            line = [*history, word]
            names = {g: i for i, g in enumerate(ngram_counts([line]))}
            place = np.arange(len(line))
            grams = [np.array([names.get(tuple(line[max(0, i - n) : i + 1]), 0) for i in place]) for n in range(3)]
            automaton = lm.Automaton.build(np.array([counts[g] for g in names]), grams, place, total, len(words))
            p += 10 ** automaton.read(grams, place)[-1]
        assert p == pytest.approx(1)


def test_equal_texts_have_equal_scores_in_training_or_not(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 500)
    texts = [f"some words {i} about the weather and the sea" for i in range(40)] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score(rows, F.col("doc_id") >= 40).collect()}
    assert [got[i] for i in range(40)] == [got[i + 40] for i in range(40)]


def test_rare_ngrams_count_whole_in_any_number_of_blocks(spark, monkeypatch):
    texts = [f"w{i % 97} w{i % 89} w{i % 83} w{i % 7} w{i % 5}" for i in range(900)] + ["one rare phrase"] * 2 + ["", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = [lm.tokens_of(t) for t in texts]
    train = [line for i, line in enumerate(lines) if i % 7 != 2]
    counts, total = ngram_counts(train), sum(map(len, train))
    distinct = len({w for line in train for w in line})
    for size in (10**9, 3_000):  # one block, then several
        monkeypatch.setattr(lm, "BLOCK_BYTES", size)
        got = {r.doc_id: r.score for r in lm.score(rows, F.col("doc_id") % 7 == 2).collect()}
        assert got == pytest.approx({i: direct(counts, line, total, distinct) for i, line in enumerate(lines)})


def test_scores(spark):
    texts = ["the cat sat on the mat"] * 40 + ["The dog sat", "", None, "unseen words\nsat", "x " * 5000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").coalesce(1)
    held = F.col("doc_id").isin(39, 43)
    got = {r.doc_id: r for r in lm.score(rows, held).collect()}
    train = Counter(w for i, t in enumerate(texts) if i not in (39, 43) for w in lm.tokens_of(t))
    n, v = sum(train.values()), len(train)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = lm.tokens_of(t)
        base = sum(log10((train[w] + 1) / (n + v + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(train[w] > 0 for w in words))
        assert got[i].train_tokens == n and got[i].held_out == (i in (39, 43))
    assert got[39].score > got[39].base_score + 2  # word order is learnt
    assert lm.score(rows.where("false"), held).count() == 0
