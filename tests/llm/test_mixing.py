"""Targets against a plain reckoning, and what a mix must keep. Rows are made up for the tests."""

import random
from collections import defaultdict

import pytest

from skysift.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else weight[s] * rest / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def made_up(rnd: random.Random, n: int) -> list[tuple]:
    rows = []
    for i in range(n):
        source = rnd.choice(["a", "a", "a", "a", "Z", "é", "b", "c", "", None])
        words = rnd.choice([0, 1, 3, 10, 40, rnd.randrange(400)])
        rows.append((i, source, None if i % 50 == 7 else "w \t" * words, "other"))
    return rows + [(9999, "a", "copied row", "x")] * 20


@pytest.mark.parametrize("group", [50_000, 20])
def test_mix(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = made_up(random.Random(4), 700)
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, len((t or "").split())) for i, _, t, _ in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    source_of = {i: s for i, s, _, _ in rows}
    for r in got:
        s = source_of[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    want = plain_targets(sizes)
    for r in got:
        s = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_expected_copies(spark):
    # 300 equal documents of one source that is to shrink to 5/7 of all words.
    rows = [(i, "a" if i < 300 else "b", "x y", "") for i in range(1200)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA), weights=(1, 3)).collect()
    assert sum(r["taken"] for r in got) == 2400
    rows = [(i, "a" if i < 900 else "b", "x y", "") for i in range(1200)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA), weights=(1, 1)).collect()
    a = [r["copies"] for r in sorted(got, key=lambda r: r["doc_id"])[:900]]
    assert sum(a) == 600 and set(a) == {0, 1}
    assert 150 < sum(a[:300]) < 250  # no part of the source is preferred


def test_nothing_to_mix(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
    empty = mixing.mix(spark.createDataFrame([(1, "a", None, ""), (2, None, " ", "")], SCHEMA)).collect()
    assert sorted(map(tuple, empty)) == [(1, 0, 0, 0.0, 0, 0), (2, 0, 0, 0.0, 0, 0)]
