"""Text operators against brute-force versions and exact round trips, on small made-up texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockline.llm import (curve_packing, grammar_store, passages, personal_data, quality_rules, resampling, simhash,
                           token_counts, word_bpe)
from stockline.llm.components import connected_components
from stockline.llm.token_ids import library_tokenizer, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up documents: random words, copies, shared passages, and odd cases."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = some(70)
    rows = {i: " ".join(some(rng.randint(1, 200))) for i in range(40)}
    rows |= {100 + i: " ".join([*some(20), *shared, *some(rng.randint(0, 30))]) for i in range(6)}
    rows |= {200: rows[3], 201: rows[3] + " x", 202: "", 203: None, 204: "  \n\t ", 205: "Don't  <|endoftext|>\n日本語 ½ ΣΑΣ",
             206: " ".join(["word"] * 3000), 207: "a\x00b  c", 208: "One. Two, three!\nOne. Two, three!\n"}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves, and one row twice."""
    rows = [(i, t, "id", i % 3) for i, t in [*texts.items(), (5, texts[5])]]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row int").repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def library_ids(path: str, text: str | None) -> list[int]:
    with open(path, encoding="utf-8") as file:
        return library_tokenizer(file.read()).encode(text or "", add_special_tokens=False).ids


def test_personal_data_in_extreme_texts():
    """Made-up texts that are long in one way each; every one is searched within seconds."""
    many = " ".join(f"u{i}@example.org +49 170 {1000000 + i} and 212-555-{i % 10000:04d}" for i in range(50_000))
    cases = {"x 1.2.3." + "7" * 5000 + " and 1.2.3." + "0" * 5000 + "4": (1, 0), "a-" * 200_000: (0, 0), "a-" * 200_000 + "1": (0, 1),
             many: (100_000, 50_000), "+1" + " (" * 200_000: (0, 0), "1-" * 200_000: (0, 0), "@" * 200_000: (0, 0), "a@" * 200_000: (0, 0),
             "1." * 200_000: None, "AB12 " * 100_000: None}
    for text, want in cases.items():
        began = time.monotonic()
        strict = personal_data.base_spans(text)
        found = len(strict), len(personal_data.candidates(text, strict))
        assert (want is None or found == want) and time.monotonic() - began < 20, text[:20]


def test_passages(docs, texts):
    seen: dict = {}
    got = by_id(passages.without_repeats(docs))
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        windows = [tuple(words[p:p + 50]) for p in range(len(words) - 49)]
        for p, w in enumerate(windows):
            if w in seen:
                gone[p:p + 50] = [True] * 50
        seen |= {w: i for w in windows if w not in seen}
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), sum(gone), kept)


def test_passages_do_not_depend_on_shards_or_large_anchors(spark):
    """A passage that most documents quote in part, cut at other places each time, and copies of longer stretches."""
    rng = random.Random(11)
    some = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    quoted, longer = some(90), some(130)
    words = {}
    for i in range(120):
        a, b = rng.randrange(45), rng.randrange(50)
        words[i] = [*some(rng.randrange(40)), *quoted[a:a + rng.randrange(20, 80)], *some(rng.randrange(40)), *longer[b:b + rng.randrange(30, 80)]]
    seen, want = {}, {}
    for i, own in words.items():
        windows = [tuple(own[p:p + 50]) for p in range(len(own) - 49)]
        want[i] = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        seen |= {w: i for w in windows if w not in seen}
    rows = [(i, " ".join(own)) for i, own in words.items()]
    docs = spark.createDataFrame([*rows, rows[70]], "id long, text string").withColumn("row", F.xxhash64("text"))
    for limits in ({"shard_words": 500}, {"shard_words": 500, "anchor_words": 300}):
        cuts = {r["id"]: {q for c in r["cuts"] for q in range(c["start"], c["stop"])} for r in passages.earlier_passages(docs, **limits).collect()}
        assert {i: cuts.get(i, set()) for i in words} == want and sum(map(bool, want.values())) > 30


def test_token_counts_and_word_ids(docs, texts):
    counts, words = by_id(token_counts.token_counts(docs, BYTES)), by_id(word_bpe.encode_and_decode(docs, WORDS))
    with open(WORDS, encoding="utf-8") as file:
        library = library_tokenizer(file.read())
    for i, text in texts.items():
        assert counts[i]["n_tokens"] == len(library_ids(BYTES, text)) and counts[i]["n_bytes"] == len((text or "").encode())
        assert words[i]["ids"] == (ids := library_ids(WORDS, text))
        assert words[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    grammar_store.write_ids(docs, BYTES, f"{tmp_path}/ids", end_id=2)
    start = 0
    rows = sorted(grammar_store.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    texts = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()))
    for row, (i, text) in zip(rows, texts, strict=True):
        ids = [*library_ids(BYTES, text), 2]
        assert (row["doc_id"], row["start"], list(np.frombuffer(row["ids"], "<u4"))) == (i, start, ids)
        start += len(ids)


def test_random_access_in_a_block():
    ids = np.tile(np.arange(50), 200)[:9000]
    rules, lengths, symbols = grammar_store.compress(ids, 60, 1000)
    block = grammar_store.Block({"terminals": 60, "width": 2, "rules": rules.astype("<u4").tobytes(),
                                 "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u2").tobytes()})
    assert len(symbols) < len(ids) / 4
    for a, b in ((0, 9000), (17, 18), (4321, 8765), (5, 5)):
        assert block.ids(a, b).tolist() == ids[a:b].tolist()


def test_no_frequent_pair_stays_in_a_block():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 5000, 400)
    ids = np.concatenate([np.concatenate([passage, rng.integers(0, 5000, 30)]) for _ in range(100)] + [np.full(3000, 7)])
    rules, lengths, symbols = grammar_store.compress(ids, 5000, 20_000)
    pairs = Counter()
    last = None
    for p, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist(), strict=False)):
        if last != (p - 1, pair):  # a pair that overlaps itself counts once
            pairs[pair] += 1
            last = (p, pair)
    assert max(pairs.values()) < 8 and lengths.max() >= 400 and len(symbols) < 3500


def test_packing(docs):
    rows = curve_packing.pack(docs, WORDS, end_id=2, size=64).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sequences: dict = {}
    total: Counter = Counter()
    for r in rows:
        full = [*library_ids(WORDS, texts[r["doc_id"]]), 2]
        assert list(np.frombuffer(r["ids"], "<u4")) == full[r["start"]:r["start"] + r["length"]] and r["doc_tokens"] == len(full)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total[r["doc_id"]] += r["length"]
    assert total[5] == 2 * len([*library_ids(WORDS, texts[5]), 2]) and set(total) == set(texts)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_quality_measurements(docs, texts):
    got = by_id(quality_rules.rule_ledger(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[p:p + 3]) for p in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {q for p, w in enumerate(windows) if w in twice for q in (p, p + 1, p + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
    assert quality_rules.passing(docs).columns == docs.columns


def test_passing_agrees_with_the_ledger(docs):
    rules = {"short": "n_words < 20", "long": "n_words > 100", "marked": "n_symbols > 0"}
    ledger = quality_rules.rule_ledger(docs, rules)
    want = ledger.where(quality_rules.passes(quality_rules.policy_mask(["short", "long"], rules)))
    got = quality_rules.passing(docs, ["short", "long"], rules)
    assert sorted(r["doc_id"] for r in got.collect()) == sorted(r["doc_id"] for r in want.collect()) != []


def test_ablation_counts(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures long")
    rows = {r["rule"]: tuple(r)[1:] for r in quality_rules.ablation(ledger, quality_rules.POLICIES["base-1"]).collect()}
    assert rows == {"too_few_words": (2, 1, 1, 2), "repeated_words": (3, 2, 1, 3)}


def test_fingerprints_count_the_bits_of_all_shingles(texts):
    import xxhash

    for text in texts.values():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert simhash.fingerprint(text or "", 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_one_per_group_keeps_every_column(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8, 9), (2, "a b c", 1, 2, 3), (3, "x y z w", 4, 5, 6)], "doc_id long, text string, _row int, _kept_id int, id int")
    assert sorted(map(tuple, simhash.one_per_group(docs).collect())) == [(1, "a b c", 7, 8, 9), (3, "x y z w", 4, 5, 6)]


def test_prose_policy_keeps_tables_and_scripts_without_spaces(spark):
    """Made-up documents: a table, Chinese lines and prices stay, symbol junk goes."""
    prose = [f"word{i}" for i in range(60)]
    rows = {1: " | ".join(prose), 2: "\n".join("".join(chr(0x4E00 + 37 * i + k) for k in range(30)) for i in range(60)), 3: " $5 ".join(prose),
            4: " ".join(w + "***" for w in prose), 5: " ".join(w * 5 for w in prose)}
    assert {r["doc_id"] for r in quality_rules.passing(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()} == {1, 2, 3}


def test_simhash_groups(docs, texts):
    got = by_id(simhash.simhash_groups(docs))
    prints = {i: got[i]["fingerprint"] & (1 << 64) - 1 for i in texts}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: got[i]["component_id"] for i in texts} == group and group[204] == group[203] == 202 and group[200] == 3
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_odd_distances_link_whole_chains(spark):
    prints = spark.createDataFrame([(i, i, f) for i, f in enumerate([0b0101, 0b1101, 0b1100, 0b1000, 0b110011])],
                                   "id long, row long, fingerprint long")
    assert {r["fingerprint"]: r["group"] for r in simhash.linked(prints, 1).collect()} == {5: 5, 13: 5, 12: 5, 8: 5, 51: 51}


def test_one_per_group_without_ids_and_with_a_repeated_id(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(rng.choices("abcdefgh", k=60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (None, c), (1, c), (2, d), (2, e), (3, e), (3, e)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(None, a), (None, b), (1, c), (2, d), (2, e)])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1200)] + [(7, None), (9, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 1000 for i in range(1001, 1200)}


def test_personal_data(spark):
    # made-up persons, numbers and keys
    texts = ["Mail jo.doe+x@mail.example.com or +1 (212) 555-0101, card 4111 1111 1111 1111.", "Host 10.0.0.256 and 10.0.0.25",
             'the key is token = "ghp_A1b2C3d4E5f6G7h8I9j0K1l2"', "", None, "Plain words, 12 of them."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["base"] + r["added"]]
             for r in personal_data.personal_spans(docs).collect()}
    assert found == {0: ["jo.doe+x@mail.example.com", "+1 (212) 555-0101", "4111 1111 1111 1111"], 1: ["10.0.0.25"],
                     2: ["ghp_A1b2C3d4E5f6G7h8I9j0K1l2"], 3: [], 4: [], 5: []}
    masked = by_id(personal_data.without_personal_data(docs))
    assert masked[0]["text"] == "Mail <EMAIL> or <PHONE>, card <CARD>." and masked[5]["text"] == texts[5]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # made-up addresses and numbers
    texts = ["Call +1 (212) 555-0101 or +1 (212) 555-0102", "Hosts 10.0.0.25, 10.0.0.26, 10.0.0.27 of al.roe@mail.example.com",
             "Card 4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(personal_data.personal_data_job(spark, str(tmp_path)))
    counts = {i: tuple(r[f"n_{kind}"] for kind in personal_data.BASE) for i, r in found.items()}
    assert counts == {0: (0, 0, 0, 2), 1: (1, 3, 0, 0), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0)}


def test_personal_data_is_masked_without_an_id(spark):
    # made-up addresses
    rows = [(None, "Mail jo.doe@mail.example.com now"), (None, "Mail al.roe@mail.example.com, please"), (None, "Plain words")]
    masked = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in masked) == ["Mail <EMAIL> now", "Mail <EMAIL>, please", "Plain words"]


def test_strict_forms_match_their_plain_patterns():
    plain = {0: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), 1: re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    rng = random.Random(4)
    for _ in range(3000):  # made-up text, dense in near misses
        text = "".join(rng.choices("a1.@_ -", k=rng.randint(0, 30)))
        want = sorted((m.start(), k, m.end()) for k, form in plain.items() for m in form.finditer(text))
        assert [s for s in personal_data.base_spans(text) if s[1] < 2] == want
    assert personal_data.base_spans("1" * 200_000 + " a@b.example " + "x" * 200_000) == [(200_001, 0, 200_012)]


def test_resampling_on_held_out_labels(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("good plain prose about stock" .split() if i % 4 else "buy now $$$ click".split()) for _ in range(80)))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in resampling.resample(docs, labels).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(200, 400)) >= 195


def test_resampling_weights_and_draws_equal_plain_counts(spark):
    """Made-up documents; weights from plain counts of words and pairs, draws from the sorted keys."""
    from math import log

    from xxhash import xxh3_64_intdigest

    def features(text):
        words = [xxh3_64_intdigest(w) for w in WORD.findall(text or "")]
        pairs = []
        for a, b in zip(words, words[1:], strict=False):
            x = (3 * a + b) % (1 << 64)
            x = (x ^ x >> 31) * 0xBF58476D1CE4E5B9 % (1 << 64)
            pairs.append(x ^ x >> 29)
        return [h % resampling.BUCKETS for h in words + pairs]

    rng = random.Random(6)
    rows = {i: " ".join(rng.choices("abcdefgh" if i % 3 else "efghijkl", k=rng.randint(1, 60))) for i in range(90)} | {90: "", 91: None}
    labels = {i: int(i % 3 > 0) for i in range(0, 90, 2)}
    got = by_id(resampling.resample(spark.createDataFrame(list(rows.items()), "doc_id long, text string"),
                                    spark.createDataFrame(list(labels.items()), "doc_id long, quality int")))
    found = {i: features(t) for i, t in rows.items()}
    every, good = Counter(b for f in found.values() for b in f), Counter(b for i, f in found.items() if labels.get(i) for b in f)
    n, m = every.total() + resampling.BUCKETS, good.total() + resampling.BUCKETS
    weight = {i: sum(log((good[b] + 1) / m) - log((every[b] + 1) / n) for b in f) / max(len(f), 1) * resampling.LENGTH for i, f in found.items()}
    for i, f in found.items():
        assert got[i]["n_features"] == len(f) and got[i]["log_weight"] == pytest.approx(weight[i], abs=1e-6)

    def told_apart(border):
        return sum((weight[i] > border) == (q > 0) and 1 / sum(v == q for v in labels.values()) for i, q in labels.items())

    best = max(told_apart(weight[i]) for i in labels)
    full = sorted((i for i in rows if found[i]), key=lambda i: -got[i]["draw_key"])
    drawn = {i for i in rows if got[i]["kept"]}
    assert drawn == set(full[:len(drawn)])
    assert any(len(drawn) == sum(weight[i] > weight[b] for i in full) for b in labels if told_apart(weight[b]) > best - 1e-9)


def test_word_ids_with_a_small_memory_of_fits(monkeypatch, texts):
    monkeypatch.setattr(word_bpe, "REMEMBERED_FITS", 10)
    with open(WORDS, encoding="utf-8") as file:
        definition = file.read()
    words = sorted({w for t in texts.values() for w in re.findall("[a-e]+", t or "")})
    small, library = word_bpe.TrieEncoder(definition), library_tokenizer(definition)
    for at in range(0, len(words), 20):
        for word, ids in small.encode(words[at:at + 20]).items():
            assert ids == library.encode(word, add_special_tokens=False).ids
    assert len(small.fits) < 2000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (passages.without_repeats(docs), curve_packing.pack(docs, WORDS, 2), personal_data.personal_spans(docs),
                   simhash.simhash_groups(docs), quality_rules.rule_ledger(docs), token_counts.token_counts(docs, BYTES),
                   word_bpe.encoding_digests(docs, WORDS), resampling.resample(docs, labels)):
        assert result.count() == 0


