"""Merkle manifest against a plain tree built in memory, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from stockline.llm import manifest as m


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree and each leaf's siblings (left, right) by level."""
    nodes, at, found = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p - p % 8:p - p % 8 + 8]
            found[i].append(("".join(run[:p % 8]), "".join(run[p % 8 + 1:])))
            at[i] = p // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], found


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    own = {}
    for lang in langs:
        part = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        own[lang] = (part, *proofs([leaf(r) for r in part]))
    root, upper = proofs([own[lang][1] for lang in langs])
    out = []
    for lang, above in zip(langs, upper, strict=True):
        part, subroot, below = own[lang]
        for r, path in zip(part, below, strict=True):
            hit = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0
            text = None if r[4] is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4])
            node = leaf((*r[:4], text if hit else r[4]))
            for left, right in path + above:
                node = digest(left, node, right)
            out.append((r[0], leaf(r), subroot, root, digest(*(s for p in path + above for s in p)), node, node == root))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def run(spark, tmp_path, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", tree int, position string").repartition(3)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda r: tuple(str(v) for v in r)
    return sorted((tuple(r) for r in m.manifest_job(spark, str(tmp_path)).collect()), key=key), sorted(expected(rows), key=key) if rows else []


@pytest.mark.parametrize("stride", [1, 3])
def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch, stride):
    monkeypatch.setattr(m, "STRIDE", stride)
    monkeypatch.setattr(m, "SPAN", 8 ** stride)
    rng = random.Random(3)
    rows = [(i, rng.choice(["web", None]), rng.choice(["en"] * 5 + ["dé", None]), rng.choice([None, i]), rng.choice(["Abc É", "small", "", None, "X" * 9000]))
            for i in rng.sample(range(9000), 700)]
    rows += [(77777, "one", "lone", 1, "A"), (5, "a", "en", 1, "T"), (5, "a", "en", 1, "T"), (5, "b", "en", 1, "t"), (None, None, None, None, None)]
    got, want = run(spark, tmp_path, rows)
    assert got == want
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)


def test_small_and_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path / "one", [(1, "a", "en", 1, "text")])[0][0][3] == leaf((1, "a", "en", 1, "text"))
    assert run(spark, tmp_path / "none", []) == ([], [])
