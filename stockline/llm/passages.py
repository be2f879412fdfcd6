"""Passages that repeat across documents, found with a full-text index per shard.

A window of words is routed by its anchor: the smallest hash among its
16-word grams.  Equal windows have equal anchors, so they meet in one shard
although most windows never travel: anchors that a single document holds are
dropped first.  Neighbouring windows with one anchor form a segment; equal
segments are kept once, with their smallest document.  Each shard puts its
segments into an FM-index and streams them past it: backward search gives
the longest match of every stretch in an earlier document.

Grams found in many documents of a sample become anchors only where a window
has no other.  Windows that merely touch a very common passage are then
routed by their own words, so such a passage does not fill one shard.  The
sample decides nothing but the routing.

An anchor may still gather very many different segments.  Beyond a fixed
number of words its windows are routed one by one, each by the hash of all its
words; those that a single document holds are dropped again.  So no index
grows with the number of documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.fm_index import earlier_matches
from stockline.llm.texts import as_strings, by_bytes, edited, ranges, read, stored, words_of

GRAM = 16
#: Documents sampled to find very common grams, and the share of them from which a gram counts as such.
SAMPLED, COMMON_SHARE = 4000, 1 / 64
#: Windows after which a segment ends, and words after which a shard's index ends (at the next anchor).
LONGEST_RUN, SHARD_WORDS = 64, 600_000
#: Words in an anchor's different segments beyond which its windows are routed one by one.
ANCHOR_WORDS = 200_000
ODD = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin."""
    from xxhash import xxh3_64_intdigest

    words, begins = words_of(texts)
    coded = words.dictionary_encode()
    hashes = np.array([xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy()], begins


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the GRAM words from each position on; positions near the end are left out."""
    step = 1
    while step < GRAM:
        words = _mixed(words[:-step] * np.uint64(ODD + 2 * step) + words[step:])
        step *= 2
    return words


def _contents(words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to its stop, the same wherever they stand."""
    powers, undo = _powers(ODD, len(words)), _powers(pow(ODD, -1, 1 << 64), len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    return _mixed((sums[stop] - sums[start]) * undo[start])


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _common_grams(docs: DataFrame) -> np.ndarray:
    """Grams that many sampled documents hold, sorted (a document has few, so the list is short)."""
    every = max(1, docs.count() // SAMPLED)
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)

    def grams(batches):
        for batch in by_bytes(batches, "text"):
            words, begins = _word_hashes(as_strings(batch.column("text")))
            for a, b in zip(begins, begins[1:], strict=False):
                if b - a >= GRAM:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(_gram_hashes(words[a:b])).view(np.int64))], ["gram"])

    least = max(4, int(SAMPLED * COMMON_SHARE))
    common = sample.mapInArrow(grams, "gram long").groupBy("gram").count().where(F.col("count") >= least).select("gram")
    return np.sort(common.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def _segments(batches, window: int, common: np.ndarray):
    """Runs of windows with one anchor: (id, row, anchor, content, start, size) with start and size in words."""
    span = window - GRAM + 1  # grams of a window
    for batch in by_bytes(batches, "text", 8 << 20):
        words, begins = _word_hashes(as_strings(batch.column("text")))
        if len(words) < window:
            continue
        grams = _gram_hashes(words)
        known = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams if len(common) else False
        low = (grams >> np.uint64(1)) | (np.asarray(known, np.uint64) << np.uint64(63))
        step = 1
        while 2 * step <= span:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        anchors = np.minimum(low[:len(low) - (span - step)], low[span - step:])
        counts = np.maximum(np.diff(begins) - window + 1, 0)
        at = ranges(begins[:-1], counts)  # starts of all windows within one text
        if not len(at):
            continue
        doc = np.repeat(np.arange(len(counts)), counts)
        own = anchors[at]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])])
        begun = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        first = np.flatnonzero(new | ((np.arange(len(at)) - begun) % LONGEST_RUN == 0))
        last = np.concatenate([first[1:], [len(at)]]) - 1
        start, stop = at[first], at[last] + window
        content = _contents(words, start, stop)
        owner = doc[first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), batch.column("row").take(pa.array(owner)),
             pa.array(own[first].view(np.int64)), pa.array(content.view(np.int64)),
             pa.array((start - begins[owner]).astype(np.int32)), pa.array((stop - start).astype(np.int32))],
            ["id", "row", "anchor", "content", "start", "size"])


def _single_windows(batches, window: int):
    """Every window of each document's listed segments as a segment of its own, its content being its anchor."""
    for batch in by_bytes(batches, "text"):
        words, begins = _word_hashes(as_strings(batch.column("text")))
        listed = batch.column("listed")
        owner = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
        first, size = (listed.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "size"))
        counts = size - window + 1
        owner, at = np.repeat(owner, counts), ranges(first, counts)
        start = begins[owner] + at
        content = pa.array(_contents(words, start, start + window).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), batch.column("row").take(pa.array(owner)), content, content,
             pa.array(at.astype(np.int32)), pa.array(np.full(len(at), window, np.int32))],
            ["id", "row", "anchor", "content", "start", "size"])


def _segment_words(batches):
    """The words of each document's listed segments."""
    for batch in by_bytes(batches, "text"):
        out = []
        for doc, text, listed in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "listed")), strict=True):
            words = text.encode().split()  # bytes split at ASCII white space only
            out += [(s["anchor"], s["content"], s["size"], doc, b" ".join(words[s["start"]:s["start"] + s["size"]]).decode())
                    for s in listed]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                         ["anchor", "content", "size", "first", "words"])


def _search_shards(batches, window: int, shard_words: int):
    """Index segments that come sorted by anchor, shard by shard, and report their earlier stretches."""
    held: list[pa.RecordBatch] = []

    def search(table):
        words, begins = words_of(as_strings(table.column("words").combine_chunks()))
        symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        pieces = [symbols[a:b] for a, b in zip(begins, begins[1:], strict=False)]
        which, start, stop = earlier_matches(pieces, table.column("first").to_numpy(), window)
        order = np.argsort(which, kind="stable")
        marks = np.searchsorted(which[order], np.arange(len(pieces) + 1)).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(marks), pa.StructArray.from_arrays(
            [pa.array(start[order].astype(np.int32)), pa.array(stop[order].astype(np.int32))], ["start", "stop"]))
        plain = table.drop(["words"]).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.chunk(0) for c in plain.columns), found], [*plain.column_names, "found"])

    size = 0
    for batch in by_bytes(batches, "words", 1 << 20):
        held.append(batch)
        size += int(batch.column("size").to_numpy().sum())
        if size >= shard_words:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield search(table.slice(0, cut))
                rest = table.slice(cut)
                held, size = rest.to_batches(), int(rest.column("size").to_numpy().sum())
    if held:
        yield search(pa.Table.from_batches(held))


def _held_by_several(segments: DataFrame) -> DataFrame:
    """The segments whose anchor two documents or more hold."""
    shared = segments.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    return segments.join(shared, "anchor", "left_semi")


def _classes(segments: DataFrame) -> DataFrame:
    """Equal segments once, with where they stand first."""
    return segments.groupBy("anchor", "content", "size").agg(F.min(F.struct("id", "row", "start")).alias("f"))


def earlier_passages(docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Stretches of ``docs`` (id long, text, row = xxhash64 of the text) that an earlier document holds too.

    Returns (id, row, cuts array<struct<start, stop>>) in words, for
    documents that have any.  Every word in ``cuts`` lies in a run of
    ``window`` words that also stands in a document with a smaller id.
    ``shard_words`` and ``anchor_words`` bound what one index holds and do
    not change the result.  Null texts and rows without an id have no cuts.
    """
    named = docs.where("id is not null and text is not null")
    common = docs.sparkSession.sparkContext.broadcast(_common_grams(named))
    kinds = "id long, row long, anchor long, content long, start int, size int"
    segments = stored(named.mapInArrow(lambda batches: _segments(batches, window, common.value), kinds), "segments")
    segments = stored(_held_by_several(segments), "shared-segments")
    classes = stored(_classes(segments), "classes")
    large = stored(classes.groupBy("anchor").agg(F.sum("size").alias("n")).where(F.col("n") > anchor_words).select("anchor"), "large-anchors")
    if not large.isEmpty():
        split = segments.join(large, "anchor").groupBy("id", "row").agg(F.collect_list(F.struct("start", "size")).alias("listed"))
        texts = named.join(split, ["id", "row"]).select("id", "row", "text", "listed")
        single = stored(texts.mapInArrow(lambda batches: _single_windows(batches, window), kinds), "windows")
        single = stored(_held_by_several(single), "shared-windows")
        segments = segments.join(large, "anchor", "left_anti").unionByName(single)
        classes = classes.join(large, "anchor", "left_anti").unionByName(_classes(single))
    listed = classes.groupBy("f.id", "f.row").agg(F.collect_list(F.struct("anchor", "content", "f.start", "size")).alias("listed"))
    once = named.join(listed, ["id", "row"]).select("id", "text", "listed")
    texts = once.mapInArrow(_segment_words, "anchor long, content long, size int, first long, words string")
    found = (texts.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(lambda batches: _search_shards(batches, window, shard_words),
                         "anchor long, content long, size int, first long, found array<struct<start int, stop int>>"))
    cuts = (segments.join(found, ["anchor", "content", "size"]).where("id > first or size(found) > 0")
            .select("id", "row", F.when(F.col("id") > F.col("first"), F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("stop"))))
                    .otherwise(F.transform("found", lambda f: F.struct((f["start"] + F.col("start")).alias("start"), (f["stop"] + F.col("start")).alias("stop")))).alias("cuts")))
    return cuts.groupBy("id", "row").agg(F.flatten(F.collect_list("cuts")).alias("cuts"))


def _removed(n: int, cuts) -> np.ndarray:
    gone = np.zeros(n, bool)
    for cut in () if cuts is None else cuts:
        gone[cut["start"]:cut["stop"]] = True
    return gone


def without_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one holds: (id, n_words, n_removed, kept).

    Words are what stands between ASCII white space; a word goes when a run of
    ``window`` words around it also stands in a document with a smaller id,
    judged on the texts as they came.  ``kept`` has the remaining words joined
    by spaces.  A null text counts as empty.  Rows that repeat an id are one
    document and not earlier than each other; a document without an id
    stays whole and is no one's earlier document.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("row"))
    marked = rows.join(earlier_passages(rows, window), ["id", "row"], "left").select("id", "text", "cuts")

    def remove(batches):
        for batch in by_bytes(batches, "text"):
            out = []
            for doc, text, cuts in zip(batch.column("id").to_pylist(), as_strings(batch.column("text")).to_pylist(),
                                       batch.column("cuts").to_pylist(), strict=True):
                words = text.encode().split()
                gone = _removed(len(words), cuts)
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if cuts else words
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(remove, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)


def passages_job(spark, folder):
    """All documents without 50-word passages of earlier documents, as counts and a digest of what stays."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with passages of earlier documents cut out of their texts; white space around other words stays."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("row"))
    return edited(docs, earlier_passages(rows, window).withColumnRenamed("cuts", "marks"), cut_words)


def cut_words(text: str, cuts) -> str:
    """The text without the words in ``cuts``, each taken with the white space before it."""
    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    gone, out, end = _removed(len(spans), cuts), [], 0
    for (start, stop), drop in zip(spans, gone.tolist(), strict=True):
        if not drop:
            out.append(text[end:stop])
        end = stop
    return "".join([*out, text[end:]])
