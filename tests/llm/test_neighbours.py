"""Nearest neighbours against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from stockline.llm import neighbours


def all_pairs(ids, rows, queries, k):
    out = {}
    for i in queries:
        scores = rows @ rows[i]
        best = sorted((-s, j) for s, j in zip(scores, ids, strict=True) if j != ids[i])[:k]
        out[ids[i]] = [(j, -s) for s, j in best]
    return out


def search(spark, data, kind="double", **more):
    df = spark.createDataFrame([(*r, "x") for r in data], f"vec_id long, embedding array<{kind}>, node string").repartition(4)
    got = {}
    for r in sorted(neighbours.nearest(df, df.where("vec_id % 20 = 0"), **more).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return got


@pytest.mark.parametrize("block", [4096, 64])
def test_clusters_copies_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([np.repeat(centres, 40, 0) + 0.1 * rng.normal(size=(1600, 16)), np.repeat(centres[:1], 400, 0)]) * rng.uniform(0.5, 3)
    rows[1600:1900] += 1e-5 * rng.normal(size=(300, 16))  # one place in every hash order
    rows = rows.astype(np.float32).astype(float)
    data = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, []), (9080, [None] * 16), (None, [1.0] * 16), data[3], data[40]]
    got = search(spark, data + odd, "float")
    want = all_pairs(list(range(len(rows))), rows, range(0, len(rows), 20), 20)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    found = [sum(s >= want[q][-1][1] - 1e-9 for _, s in got[q]) / 20 for q in want]
    assert np.mean(found) >= 0.9
    for q, list_ in got.items():
        assert [s for _, s in list_] == sorted((s for _, s in list_), reverse=True)
        assert all(abs(s - rows[q] @ rows[j]) < 1e-9 and j != q for j, s in list_)


def test_few_vectors_are_all_found_with_ties_by_id(spark):
    data = [(i, [float(i % 3), 1.0][:1 + i % 2] or [1.0]) for i in range(1, 12)] + [(20, [1.0, 1.0]), (40, [1.0, 1.0]), (40, [-5.0, 0.0])]
    value = lambda v: np.array([*v, 0.0][:2])
    got = search(spark, data)
    rows = [(i, value(v)) for i, v in data if any(v)]
    best = {}
    for j, v in rows:
        best[j] = max(best.get(j, -99.0), float(v @ value([1.0, 1.0])))
    assert got[20] == [(j, s) for j, s in sorted(best.items(), key=lambda x: (-x[1], x[0])) if j != 20]
    assert len(got[40]) == len(best) - 1


def test_empty_table(spark):
    assert search(spark, []) == {}
    assert search(spark, [(20, [1.0, 2.0])]) == {}
