"""Fingerprint groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from skysift.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, _print string, component_id int"


def brute(prints: list[int], distance: int) -> list[int]:
    """Least member of each one's component."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            near = [label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance]
            label[i] = min([label[i], *near])
    return label


def texts():
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefghij") + str(rnd.randint(0, 30)) for _ in range(120)) for _ in range(12)]
    changed = [b.replace(b.split()[k], "changed", 1) for b in base for k in (0, 60)]
    return [*base, *changed, base[0], "", None, " \n", "One", "one", "two words", "A" * 50_000]


def test_groups_match_all_pairs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in nd.group(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    prints = [nd.fingerprint(t) for t in texts()]
    want = brute(prints, nd.DISTANCE)
    assert [got[i].component_id for i in range(len(rows))] == want
    assert [int(got[i].fingerprint, 16) for i in range(len(rows))] == prints
    kept = nd.keep_first(spark.createDataFrame(rows + rows[:3], SCHEMA).coalesce(1)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want))


def test_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c", "", 0), (4, "a b c", "", 0), (None, "other words here", "", 0)], SCHEMA).coalesce(1)
    assert sorted(nd.group(rows).select("component_id").collect(), key=str) == [(4,), (4,), (None,)]
    assert nd.keep_first(rows).count() == 2
    empty = rows.where("false")
    assert nd.group(empty).count() == nd.keep_first(empty).count() == 0


def test_crowded_values_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(nd, "CELL", 5)
    rnd = random.Random(2)
    prints = {rnd.getrandbits(8) | 1 << 40 for _ in range(60)} | {rnd.getrandbits(63) for _ in range(60)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "_print long").coalesce(1)
    edges = nd.connect(nd.links(frame, 2), chunk=20).collect()
    root = {e.a: e.b for e in edges}
    want = brute(prints, 2)
    assert [root.get(p, p) for p in prints] == [prints[w] for w in want]


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_probes_meet_all_near_prints(distance):
    rnd = np.random.default_rng(1)
    bits = np.hstack([rnd.random((500, 64)) < rnd.random(64), np.ones((500, 1))]).astype(float)
    masks = nd.probes(bits.T @ bits * 1000, distance)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rnd.choice(64, distance, replace=False)) if distance else 0
        assert any(flipped & m == 0 for m in masks)
