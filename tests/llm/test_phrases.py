"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stockline.llm import phrases


def expected(rows, least, top, share=100):
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                found.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    kept = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= least}
    out = []
    for lang in totals:
        mine = []
        for (own, w), a in kept.items():
            if own != lang:
                continue
            if any(own == lang and len(v) > len(w) and 100 * b >= share * a and any(v[i:i + len(w)] == w for i in range(len(v))) for (own, v), b in kept.items()):
                continue
            cuts = [(found[lang, w[:k]], found[lang, w[k:]]) for k in range(1, len(w))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            mine.append((-score, -a, " ".join(w).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(mine)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["New", "york", "é", "Ωm", "a", "b", "the", "of", "x\x00y", "\x1f", "日本"]
    def text():
        some = [rng.choice([*words, "state of the Art", "a a a a", f"w{rng.randint(0, 400)}"]) + rng.choice([" "] * 9 + ["\t ", ". ", ",", "\n", "!? "]) for _ in range(rng.randint(0, 60))]
        return "".join(some)
    out = [(rng.choice(["en", "en", "en", "fr", None]), text()) for _ in range(300)]
    return [*out, ("en", None), ("en", ""), ("fr", " \t . "), ("en", "the end " * 3000), ("de", "one two"), *[("en", "copy of one line")] * 40]


@pytest.mark.parametrize("burst,room,bits", [(4096, 600_000, 1 << 29), (3, 50, 64)])
def test_matches_plain_counting(spark, rows, monkeypatch, burst, room, bits):
    for name, value in (("BURST", burst), ("ROOM", room), ("MOST_BITS", bits), ("RANGE", min(bits, 1 << 16)), ("PARTS", 64 if room > 50 else 4)):
        monkeypatch.setattr(phrases, name, value)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, words int").repartition(5)
    for least, top, share in ((12, 2000, 100), (5, 7, 60)):
        got = sorted(tuple(r) for r in phrases.collocations(df, least=least, top=top, share=share).collect())
        assert got == expected(rows, least, top, share)
        assert len({g[0] for g in got}) >= 2


def test_tables_without_phrases(spark):
    schema = "doc_id long, lang string, text string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None), (2, "en", "only one")], schema)).count() == 0
