"""Searches over vectors against all pairs, on made-up vectors with copies, odd components and a common label."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm.hard_negatives import PRIMES, ResidueProducts, hard_negatives
from churnlens.llm.nearest import build_index, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, label string, id string, vector int, block string, score int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    made = draw.normal(size=(1500, 16)) * 0.3
    made[:300] = made[0] + draw.normal(size=(300, 16)) * 1e-5  # near copies
    made[300:600] = made[300]  # exact copies
    rows = [(i, v.tolist(), "common" if i % 3 else str(i % 5)) for i, v in enumerate(made)]
    rows += [rows[7], rows[7], (8, [9.0] * 16, "zz")]  # repeated ids: the smallest label and vector count
    return rows + [(None, [1.0] * 16, "1"), (2000, None, "1"), (2001, [1.0] * 16, None), (2002, [0.0] * 16, "1"), (2003, [1.0] * 3, "1"),
                   (2004, [None] + [1.0] * 15, "1"), (2005, [float("nan")] * 16, "1"), (2006, [float("-inf")] * 16, "1"), (2007, [], "1")]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, "a", 1, "b", 2) for row in vectors], SCHEMA).repartition(5).cache()


def usable(vectors, labelled: bool) -> dict:
    """Label and vector of each id that takes part."""
    found = {}
    for key, vector, label in vectors:
        if key is None or vector is None or (labelled and label is None) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label if labelled else "", [*vector, *[0.0] * (16 - len(vector))])
        found[key] = min(found.get(key, row), row)
    return found


def test_residue_products_are_exact():
    draw = np.random.default_rng(1)
    for size, terms in ((10, 3), (10 ** 4, 64), (10 ** 7, 200)):
        left, right = (draw.integers(-size, size + 1, (n, terms)).astype(float) for n in (5, 9))
        products = ResidueProducts(right, np.abs(left).max())
        assert (products(left) == left.astype(np.int64) @ right.astype(np.int64).T).all()
        assert len(products.primes) <= len(PRIMES)
    with pytest.raises(OverflowError):
        ResidueProducts(np.full((1, 4), 1e12), 1e12)


def test_hard_negatives_match_all_pairs(table, vectors):
    known = usable(vectors, labelled=True)
    ids = sorted(known)
    whole = np.floor(256 * np.array([known[i][1] for i in ids])).astype(np.int64)
    expected = set()
    for anchor in (i for i in ids if i % 50 == 0):
        scores = (whole @ whole[ids.index(anchor)]).tolist()
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if known[ids[j]][0] == known[anchor][0] and ids[j] != anchor][:5]:
            hard = [j for j in order if known[ids[j]][0] != known[anchor][0] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            expected |= {(anchor, ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(hard[:5], 1)}
    for block_rows in (16_384, 400):
        found = [tuple(r) for r in hard_negatives(table, "vec_id % 50 = 0", block_rows=block_rows).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_neighbours_are_those_of_all_pairs(table, vectors):
    known = {i: v for i, (_, v) in usable(vectors, labelled=False).items() if any(v)}
    ids = np.array(sorted(known))
    points = np.array([known[i] for i in ids])
    found = {}
    for r in nearest_neighbours(build_index(table, shard_rows=600), table.where("vec_id % 20 = 0"), block_rows=50).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        distance = np.sqrt(((points - known[query]) ** 2).sum(axis=1))
        nearest = [i for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        got = found.pop(query)
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in got] == sorted((r.score, r.vec_id) for r in got)
        assert np.allclose([r.score for r in got], distance[np.searchsorted(ids, [r.vec_id for r in got])], rtol=1e-12, atol=0)
        if 300 <= query < 600:  # exact copies: the smallest ids
            assert [r.vec_id for r in got] == nearest
        hits, total = hits + len({r.vec_id for r in got} & set(nearest)), total + 10
    assert not found
    assert hits >= 0.97 * total


def test_few_and_no_vectors(spark, table):
    none, one = table.where("false"), table.where("vec_id = 20")
    assert hard_negatives(none, "true").count() == hard_negatives(one, "true").count() == 0
    assert nearest_neighbours(build_index(none), table).count() == nearest_neighbours(build_index(table), none).count() == 0
    assert nearest_neighbours(build_index(one), one).count() == 0
    three = table.where("vec_id in (20, 21, 700)")
    assert [r.vec_id for r in nearest_neighbours(build_index(three), one).orderBy("rank").collect()] == [21, 700]
