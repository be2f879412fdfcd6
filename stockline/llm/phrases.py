"""Collocations: phrases that occur more often than their parts would by chance.

Every task counts its phrases in a trie.  The first words lead down a few
nodes; below them lie hash containers of endings, and a container that gets
too full bursts into a node with smaller ones.  When a task holds too many
phrases, its largest subtrees leave as sorted runs.  A run is dealt out by the
first two words of its phrases, so that a word that starts very many of them is
spread over tasks, and the runs of one such part are merged by one task.

A phrase cannot be frequent unless its words and pairs of words are.  So a
first pass counts these by hash only, and the tasks that count phrases are
told, by a bit table of limited size, which hashes are frequent.  A wrong
"yes" costs a little counting and never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, read, stored, words_of

#: Endings in a container before it bursts, phrases a task holds before it spills.
BURST, ROOM = 4096, 600_000
#: Bits of the largest bit table, and of the part of it that one task sums up at a time.
MOST_BITS, RANGE = 1 << 29, 1 << 16
#: Bytes of text for each part that runs are merged in, and the fewest parts.
PART_BYTES, PARTS = 1 << 25, 64
#: Bytes of a word's number in a phrase.
WIDE = 4
RUN = "part long, lang string, phrases array<string>, found array<bigint>"


class Node:
    """Phrases below one word of the trie: those that end with the next word, and those that go on."""

    def __init__(self, endings: dict[bytes, int] | None = None):
        self.ends: dict[bytes, int] = {}
        self.below: dict[bytes, dict | Node] = {}
        for rest, count in (endings or {}).items():
            if len(rest) == WIDE:
                self.ends[rest] = count
            else:
                self.below.setdefault(rest[:WIDE], {})[rest[WIDE:]] = count

    def add(self, phrase: bytes, count: int) -> None:
        node, at = self, WIDE
        while at < len(phrase):
            word = phrase[at - WIDE:at]
            box = node.below.setdefault(word, {})
            if type(box) is dict:
                rest = phrase[at:]
                box[rest] = box.get(rest, 0) + count
                if len(box) > BURST:
                    node.below[word] = Node(box)
                return
            node, at = box, at + WIDE
        word = phrase[at - WIDE:]
        node.ends[word] = node.ends.get(word, 0) + count

    def items(self):
        yield from self.ends.items()
        for word, box in self.below.items():
            for rest, count in box.items():
                yield word + rest, count


class Counter:
    """The phrases of one task: the trie, and the numbers of the words in it."""

    def __init__(self, parts: int):
        self.root, self.held, self.parts = Node(), 0, parts
        self.numbers: dict[str, dict[str, int]] = {}
        self.langs, self.words, self.hashes = [], [], []

    def number(self, lang: str, words: list[str]) -> list[int]:
        known = self.numbers.setdefault(lang, {})
        for word in words:
            if word not in known:
                known[word] = len(self.words)
                self.langs.append(lang)
                self.words.append(word)
                self.hashes.append(word_hash(lang, word))
        return [known[w] for w in words]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count phrases given as rows of word numbers."""
        size, flat = WIDE * phrases.shape[1], phrases.astype(">u4").tobytes()
        add = self.root.add
        for at, count in enumerate(counts.tolist()):
            add(flat[at * size:at * size + size], count)
        self.held += len(counts)

    def run(self, phrases: list[tuple[bytes, int]]) -> pa.RecordBatch:
        """Phrases in text as a sorted run: one row per part and language."""
        words, langs, hashes = pa.array(self.words, pa.string()), pa.array(self.langs, pa.string()), np.array(self.hashes, np.uint64)
        tables = []
        for size in sorted({len(p) for p, _ in phrases}):
            own = [x for x in phrases if len(x[0]) == size]
            numbers = np.frombuffer(b"".join(p for p, _ in own), ">u4").astype(np.int64).reshape(-1, size // WIDE)
            tables.append(pa.table({
                "part": slots([hashes[c] for c in numbers.T[:2]], self.parts), "lang": langs.take(pa.array(numbers[:, 0])),
                "phrase": pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in numbers.T), " "),
                "found": pa.array([c for _, c in own], pa.int64())}))
        return run_rows(pa.concat_tables(tables).sort_by([(c, "ascending") for c in ("part", "lang", "phrase")]))

    def spill(self, down_to: int):
        """Send out whole subtrees, the largest first, until at most ``down_to`` phrases are held."""
        subtrees = {word: sum(1 for _ in box.items()) for word, box in self.root.below.items()}
        self.held = len(self.root.ends) + sum(subtrees.values())
        out: list[tuple[bytes, int]] = []
        for word in sorted(subtrees, key=subtrees.get, reverse=True):
            if self.held <= down_to:
                break
            out += [(word + rest, count) for rest, count in self.root.below.pop(word).items()]
            self.held -= subtrees[word]
        if self.held > down_to:
            out += self.root.ends.items()
            self.held -= len(self.root.ends)
            self.root.ends = {}
        if out:
            yield self.run(out)


def run_rows(table: pa.Table) -> pa.RecordBatch:
    """Sorted phrases (part, lang, phrase, found) with those of one part and language in one row."""
    part, lang = table.column("part").to_numpy(), table.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
    marks = np.concatenate([[0], np.flatnonzero((part[1:] != part[:-1]) | (lang[1:] != lang[:-1])) + 1, [len(part)]]).astype(np.int32)
    first = pa.array(marks[:-1])
    lists = [pa.ListArray.from_arrays(pa.array(marks), table.column(c).combine_chunks()) for c in ("phrase", "found")]
    return pa.RecordBatch.from_arrays([table.column(c).take(first).combine_chunks() for c in ("part", "lang")] + lists, ["part", "lang", "phrases", "found"])


def merged(batches, least: int):
    """Whole counts of at least ``least`` from runs that come sorted by part; the empty phrase always stays."""
    part, held = None, []

    def summed():
        return pa.concat_tables(held).group_by(["lang", "phrase"]).aggregate([("found", "sum")]).rename_columns(["lang", "phrase", "found"])

    def finished():
        table = summed()
        words = np.where(pc.equal(table.column("phrase"), "").to_numpy(), 0, pc.count_substring(table.column("phrase"), " ").to_numpy() + 1)
        table = table.append_column("words", pa.array(words.astype(np.int32)))
        return table.filter(pa.array((table.column("found").to_numpy() >= least) | (words == 0))).to_batches()

    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            if row.column("part")[0].as_py() != part:
                if held:
                    yield from finished()
                part, held = row.column("part")[0].as_py(), []
            phrases = row.column("phrases").flatten()
            held.append(pa.table({"lang": pa.repeat(row.column("lang")[0], len(phrases)), "phrase": phrases, "found": row.column("found").flatten()}))
            if sum(len(t) for t in held[1:]) > ROOM:
                held = [summed()]
    if held:
        yield from finished()


def word_hash(lang: str, word: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{lang} {word}")


def slots(hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """Places in a table of ``bits`` bits for phrases, given the hashes of their first, second, ... words."""
    mixed = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        mixed = (mixed ^ h) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed & np.uint64(bits - 1)).astype(np.int64)


def in_table(table: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
    """Whether the phrases' bits are set."""
    at = slots(hashes, 8 * len(table))
    return (table[at >> 3] >> (at & 7)) & 1 == 1


def tokenized(batches):
    """Language, distinct words and their hashes, and the words' places in texts (-1 between two pieces), slice by slice."""
    for batch in by_bytes(batches, "text"):
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und")
        for lang in pc.unique(langs).to_pylist():
            texts = as_strings(batch.column("text").filter(pc.equal(langs, lang)))
            # a lone full stop marks the end of a piece
            coded = words_of(pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+|$", " . "))[0].dictionary_encode()
            words = coded.dictionary.to_pylist()
            numbers = np.arange(len(words))
            numbers[words.index(".")] = -1
            yield lang, words, np.array([word_hash(lang, w) for w in words], np.uint64), numbers[coded.indices.to_numpy()]


def frequent_slots(docs: DataFrame, size: int, least: int) -> np.ndarray:
    """Bit table of the hashes that words and pairs of words give ``least`` times or more.

    It has about one bit for every 27 of the ``size`` bytes of text, ``MOST_BITS`` at most.
    """
    bits = min(MOST_BITS, max(RANGE, 1 << (size // 27).bit_length()))

    def tally(batches):
        for _, _, hashes, ids in tokenized(batches):
            pairs = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            at, found = np.unique(np.concatenate([slots([hashes[ids[ids >= 0]]], bits), slots([hashes[ids[pairs]], hashes[ids[pairs + 1]]], bits)]),
                                  return_counts=True)
            marks = np.searchsorted(at, np.arange(0, bits + 1, RANGE))
            some = np.flatnonzero(np.diff(marks))
            at, found = (at % RANGE).astype("<u2"), np.minimum(found, least).astype("<u4")
            yield pa.RecordBatch.from_arrays([pa.array(some)] + [pa.array([x[marks[i]:marks[i + 1]].tobytes() for i in some], pa.binary())
                                                                 for x in (at, found)], ["range", "slots", "found"])

    def total(batches):
        part, sums = None, None
        ready = lambda: pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(sums >= least, bitorder="little").tobytes()])],
                                                   ["range", "bits"])
        for batch in batches:
            for at, places, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != part:
                    if part is not None:
                        yield ready()
                    part, sums = at, np.zeros(RANGE)
                sums += np.bincount(np.frombuffer(places, "<u2"), np.frombuffer(found, "<u4"), RANGE)
        if part is not None:
            yield ready()

    sums = docs.mapInArrow(tally, "range long, slots binary, found binary").repartition("range").sortWithinPartitions("range")
    table = np.zeros((bits // RANGE, RANGE // 8), np.uint8)
    for row in sums.mapInArrow(total, "range long, bits binary").toArrow().to_pylist():
        table[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words found ``least`` times or more, and all words of each language.

    Returns (lang, phrase, words, found) and (lang, n).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs, size, least))
    parts = max(PARTS, 1 << (size // PART_BYTES).bit_length())

    def count(batches):
        task, table, totals = Counter(parts), shared.value, {}
        for lang, words, hashes, ids in tokenized(batches):
            totals[lang] = totals.get(lang, 0) + int((ids >= 0).sum())
            known = np.flatnonzero(in_table(table, [hashes]))
            numbers = np.full(len(words) + 1, -1)
            numbers[known] = task.number(lang, [words[i] for i in known])
            whole = numbers[ids] >= 0
            linked = np.append(whole[:-1] & whole[1:], False)
            pairs = np.flatnonzero(linked)
            linked[pairs] = in_table(table, [hashes[ids[pairs]], hashes[ids[pairs + 1]]])
            ids = numbers[ids]
            starts = np.flatnonzero(whole)
            codes = ids[starts]
            for n in range(1, longest + 1):
                if n > 1:
                    kept = linked[starts + n - 2]
                    starts = starts[kept]
                    codes = codes[kept] << 32 | ids[starts + n - 1]
                _, first, codes, found = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
                task.add(ids[starts[first][:, None] + np.arange(n)], found)
            if max(task.held, len(task.words)) > ROOM:
                full = len(task.words) > ROOM // 2
                yield from task.spill(0 if full else ROOM // 2)
                if full:
                    task = Counter(parts)
        yield from task.spill(0)
        if totals:  # the phrase of no words occurs once for every word
            yield run_rows(pa.table({"part": pa.array([0] * len(totals)), "lang": pa.array(list(totals), pa.string()), "phrase": [""] * len(totals),
                                     "found": list(totals.values())}))

    runs = docs.mapInArrow(count, RUN).repartition("part").sortWithinPartitions("part")
    found = stored(runs.mapInArrow(lambda b: merged(b, least), "lang string, phrase string, found long, words int"), "phrases")
    return found.where("words > 0"), found.where("words = 0").select("lang", F.col("found").alias("n"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; a phrase
    lies within one piece.  ``a`` counts the phrase, ``n`` all words, ``l`` and
    ``r`` the two parts of the cut with the lowest score 1000 a n / (l r).
    Phrases inside a longer one that has ``share`` percent of their count or
    more are left out.  A null text counts as empty, a null language as
    ``und``; repeated rows count each; other columns are ignored; tables
    without frequent phrases give no rows.
    """
    docs = docs.select(F.col(f"`{lang_column}`").cast("string").alias("lang"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found, totals = frequent_phrases(docs, longest, least)
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    part = lambda start, size: F.array_join(F.slice("each", start, size), " ")
    several = found.where("words > 1").withColumn("each", F.split("phrase", " "))
    cuts = (several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("found").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    scored = (cuts.join(totals, "lang").withColumns({"over": F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n"), "under": whole("l") * whole("r")})
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")))
    # a longer phrase with enough of the count also has a stretch one word longer with as much
    longer = (several.where("words > 2").select("lang", F.col("found").alias("longer"), F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of all documents, found 100 times or more."""
    return collocations(read(spark, folder, "documents"))
