"""Sketch dedup against brute force over all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from strata.llm import sketch_dedup as dedup
from strata.llm.set_overlap import Overlaps, connected_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, width=4):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def _components(texts, percent=80):
    """Smallest id reachable over links, by comparing all pairs."""
    sets, least = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= (least[i], least[j]) != (low, low)
            least[i] = least[j] = low
    return {i: (len(sets[i]), least[i], least[i] == i) for i in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    out = [None, "", " \t\n", "One", "one", "one two", "ONE\vtwo", "one two three four", "É é É é", "é é é é", "x" * 9000]
    for size in (6, 12, 30, 200, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                copy[rng.randrange(size)] = f"new{rng.randrange(99)}"
            out.append(" ".join(copy) + rng.choice(["", "\n", "  "]))
    # A template whose fillings differ too much for most copies to link.
    form = [f"form{i}" for i in range(400)]
    for _ in range(40):
        start = rng.randrange(300)
        out.append(" ".join(form[:start] + [f"f{rng.randrange(10**6)}" for _ in range(rng.randrange(30, 80))] + form[start:]))
    rng.shuffle(out)
    return {3 * i: t for i, t in enumerate(out)}


@pytest.mark.parametrize("tile_rows,tile_shingles", [(4096, 2_000_000), (7, 2_000_000), (4096, 3000)])
def test_groups_equal_brute_force(spark, texts, monkeypatch, tile_rows, tile_shingles):
    monkeypatch.setattr(dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(dedup, "TILE_SHINGLES", tile_shingles)
    docs = spark.createDataFrame([(t, i, "clash") for i, t in texts.items()] + [("one two", None, "clash")], "text string, doc_id int, digest string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in dedup.find_copies(docs).collect()}
    assert got == _components(texts)


def test_bands_of_a_single_holder_do_not_go_on(spark, monkeypatch):
    """They are most of all bands, so storing or dealing them once more would cost more than the rest."""
    stage, stored = dedup.stage_table, {}

    def counted(df, label):
        table = stage(df, label)
        stored[label] = table.count()
        return table

    monkeypatch.setattr(dedup, "stage_table", counted)
    rng = random.Random(9)
    docs = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(50)]
    found = dedup.find_copies(spark.createDataFrame(list(enumerate([*docs, docs[7] + " end"])), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(50)} | {50: 7}
    assert max(stored.values()) <= 2 * (dedup.BUCKETS // dedup.BAND)


def test_no_documents(spark):
    assert dedup.find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_meet_and_are_estimated_well():
    rng = np.random.default_rng(1)
    for size in (5, 40, 300, 3000):
        for _ in range(200):
            pool = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            own = rng.permutation(len(pool))[:size // 5]
            a, b = np.delete(pool, own[::2]), np.delete(pool, own[1::2])
            x, y = dedup.registers(a), dedup.registers(b)
            assert len(np.intersect1d(dedup.band_keys(x), dedup.band_keys(y)))
            value, filled = dedup.estimate(x, len(a), y[None], np.array([len(b)]))
            assert abs(value[0] - 0.8) < 5 * 0.4 / np.sqrt(filled[0])


def test_overlaps_equal_set_intersections():
    rng = np.random.default_rng(2)
    common = rng.integers(0, 2**63, 50)
    sets = [np.unique(np.concatenate([common[rng.random(50) < 0.5], rng.integers(0, 40, rng.integers(0, 30))])) for _ in range(150)]
    sets += [np.array([-5, 7]), np.zeros(0, np.int64), np.array([-5])]
    overlaps, others = Overlaps(sets), np.array([0, 3, 149, 150, 151, 152])
    for i in range(len(sets)):
        assert overlaps.of(i, others).tolist() == [len(np.intersect1d(sets[i], sets[j])) for j in others]


def test_connected_rows_join_a_chain():
    links = connected_rows(6, lambda i, rest: np.flatnonzero(abs(rest - i) == 2))
    assert sorted(links) == [(0, 2), (1, 3), (2, 4), (3, 5)]
