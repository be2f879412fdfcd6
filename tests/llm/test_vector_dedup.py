"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from stockline.llm import vector_dedup


def test_links_and_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    rows = np.concatenate([base, base[:30] + 0.2 * rng.normal(size=(30, 24)), np.repeat(base[:1], 40, 0)])
    label = np.arange(len(rows)) % 60 % 2
    label[-40:] = 0
    data = [(i, r.tolist(), int(k)) for i, (r, k) in enumerate(zip(rows, label, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, rows[0].tolist(), None), (904, [], 1)]
    got = {r["vec_id"]: r for r in vector_dedup.similar_vectors(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    assert [got[i]["n_links"] for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(rows))] == group.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _, _ in odd)


def test_links_are_counted_once_when_buckets_are_cut(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART", 7)
    rng = np.random.default_rng(6)
    rows = np.repeat(rng.normal(size=(6, 24)), 40, 0) + 0.1 * rng.normal(size=(240, 24))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    got = vector_dedup.similar_vectors(spark.createDataFrame(
        [(i, r.tolist(), 0) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate(want.tolist()))


def test_text_and_fractional_labels_and_further_columns(spark):
    rows = [(1, [1.0, 0.0], "a", 1.2, 5), (2, [1.0, 0.01], "a", 1.7, 6), (3, [1.0, 0.0], "b", 1.2, 7), (4, [1.0, 0.01], "b", 1.2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, share double, node int")
    groups = lambda df: {r["vec_id"]: r["component_id"] for r in df.collect()}
    assert groups(vector_dedup.similar_vectors(table)) == {1: 1, 2: 1, 3: 3, 4: 3}
    assert groups(vector_dedup.similar_vectors(table, label_column="share")) == {1: 1, 2: 2, 3: 1, 4: 1}
    assert groups(vector_dedup.similar_vectors(table.where("vec_id > 9"))) == {}
