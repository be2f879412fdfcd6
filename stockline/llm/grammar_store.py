"""Token-id files compressed by a grammar per block, with random access.

Documents are written in ascending id order.  Each block of ids is shortened
by replacing frequent neighbouring pairs with new symbols, again and again;
it stores the rules, how many ids each symbol stands for, and the remaining
symbols.  Any range of ids is decoded from the symbols that cover it.

A block is one row of a Parquet table:
    part, block        place in the order; parts and blocks within a part ascend
    before             ids of earlier blocks of the part
    doc_ids, begins    the block's documents and where each one's ids begin, with the block's end
    terminals, width   first symbol that stands for a pair; bytes of a stored symbol (2 or 4)
    rules, lengths     two symbols for each pair symbol; ids it expands to (32-bit)
    symbols            the remaining symbols
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, ranges, read
from stockline.llm.token_ids import ids_of, library_encoder, shared_tokenizer, tokenizer_file, with_end
from stockline.sources.tables import require_checkpoint_dir

BLOCK_SCHEMA = ("part int, block int, before long, doc_ids array<long>, begins array<int>, terminals int, width int, "
                "rules binary, lengths binary, symbols binary")
#: Ids after which a block ends (a document is never cut).
BLOCK_IDS = 1 << 20


def compress(ids: np.ndarray, terminals: int, room: int, least: int = 8):
    """Replace frequent pairs until none occurs ``least`` times without overlap, or symbols run out.

    Each round replaces many pairs, the frequent ones first: the count that a
    pair needs is halved from round to round until it is ``least``.  Of pairs
    that overlap the more frequent one is replaced.  Counts in a table indexed
    by a hash leave out most rare pairs; the others are counted exactly.
    Returns (rules, lengths, symbols).
    """
    symbols = ids.astype(np.uint32)
    lengths = np.ones(terminals, np.uint32)
    rules = [np.empty((0, 2), np.uint32)]
    bits = max(10, min(20, int(len(ids)).bit_length()))
    level = len(ids)
    while len(symbols) > 1 and (left := room - (len(lengths) - terminals)) > 0:
        # an odd factor keeps different pairs apart and puts equally frequent ones in no special order
        keys = ((symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]) * np.uint64(0x9E3779B97F4A7C15)
        slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
        count = np.bincount(slot, minlength=1 << bits)
        level = max(least, min(level, int(count.max())) // 2)
        at = np.flatnonzero((count >= level)[slot])
        own = keys[at]
        # in a run of one symbol every second pair overlaps the one before it
        same = np.flatnonzero((own[1:] == own[:-1]) & (at[1:] == at[:-1] + 1)) + 1
        if len(same):
            begins = np.flatnonzero(np.diff(same, prepend=-1) != 1)
            second = (np.arange(len(same)) - np.repeat(begins, np.diff(begins, append=len(same)))) % 2 == 0
            at, own = np.delete(at, same[second]), np.delete(own, same[second])
        pairs, which, number = np.unique(own, return_inverse=True, return_counts=True)
        if not len(pairs) or number.max() < level:
            if level == least:
                break
            continue
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(number, kind="stable")] = np.arange(1, len(pairs) + 1)
        rank[number < level] = 0
        mine, order = rank[which], np.zeros(len(keys) + 2, np.int64)
        order[at + 1] = mine
        won = (mine > order[at]) & (mine > order[at + 2])
        at, which = at[won], which[won]
        used = np.bincount(which, minlength=len(pairs))
        chosen = np.flatnonzero(used >= level)
        chosen = chosen[np.argsort(-used[chosen], kind="stable")[:left]]
        name, place = np.zeros(len(pairs), np.uint32), np.zeros(len(pairs), np.int64)
        name[chosen] = np.arange(len(lengths), len(lengths) + len(chosen), dtype=np.uint32)
        place[which] = at
        made = np.stack([symbols[place[chosen]], symbols[place[chosen] + 1]], 1)
        rules.append(made)
        lengths = np.concatenate([lengths, lengths[made[:, 0]] + lengths[made[:, 1]]])
        at, new = at[name[which] > 0], name[which][name[which] > 0]
        symbols[at] = new
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
    return np.concatenate(rules), lengths[terminals:], symbols


class Block:
    """Reads one stored block."""

    def __init__(self, row: dict):
        self.terminals = row["terminals"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], "<u4")
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
        grown: list[bytes] = []
        for a, b in self.rules.tolist():
            grown.append((grown[a - self.terminals] if a >= self.terminals else a.to_bytes(4, "little"))
                         + (grown[b - self.terminals] if b >= self.terminals else b.to_bytes(4, "little")))
        self.pool = np.concatenate([np.arange(self.terminals, dtype="<u4"), np.frombuffer(b"".join(grown), "<u4")])
        self.sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ends = np.cumsum(self.sizes[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions start to stop of the block."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        covering = self.symbols[first:last + 1]
        out = self.pool[ranges(self.starts[covering], self.sizes[covering])]
        skipped = start - (int(self.ends[first - 1]) if first else 0)
        return out[skipped:skipped + stop - start]


def _blocks(docs: Iterator[tuple[list, np.ndarray, np.ndarray]], terminals: int) -> Iterator[dict]:
    """Group runs of documents (ids, tokens, begins) into stored blocks."""
    width = 2 if terminals <= 60_000 else 4
    room = (1 << 16) - terminals if width == 2 else 1 << 20
    block, before = 0, 0
    for doc_ids, ids, begins in docs:
        start = 0
        while start < len(doc_ids):
            stop = max(start + 1, int(np.searchsorted(begins, begins[start] + BLOCK_IDS, side="right")) - 1)
            own = ids[begins[start]:begins[stop]]
            rules, lengths, symbols = compress(own, terminals, room)
            yield {"block": block, "before": before, "doc_ids": doc_ids[start:stop],
                   "begins": (begins[start:stop + 1] - begins[start]).tolist(), "terminals": terminals, "width": width,
                   "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
                   "symbols": symbols.astype(f"<u{width}").tobytes()}
            block, before, start = block + 1, before + len(own), stop


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_column: str = "doc_id",
              text_column: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending document id to ``path``.

    A null text counts as empty and a null id comes first; rows that repeat an
    id are all written, ordered by text.  Other columns are ignored; an empty
    table writes an empty one.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)
    name = f"ids {tokenizer_path}"
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text")
               .withColumn("part", F.spark_partition_id()))
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("begins", pa.list_(pa.int32())), ("terminals", pa.int32()),
                        ("width", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])

    terminals = vocabulary_size(definition.value, end_id)

    def write(batches):
        encoder = library_encoder(definition.value)
        part: list[int] = []

        def encoded():
            for batch in by_bytes(batches, "text"):
                part[:] = [batch.column("part")[0].as_py()]
                ids, begins = with_end(*ids_of(as_strings(batch.column("text")), name, *encoder), end_id)
                yield batch.column("id").to_pylist(), ids, begins

        for row in _blocks(encoded(), terminals):
            yield pa.RecordBatch.from_pylist([row | {"part": part[0]}], schema)

    ordered.mapInArrow(write, BLOCK_SCHEMA).write.parquet(path)


def vocabulary_size(definition: str, *more: int) -> int:
    """One above the largest id that the tokenizer or ``more`` can give."""
    parsed = json.loads(definition)
    return 1 + max([*more, *parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it, ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one small row per written part: where the parts begin in the whole order
    ends = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("begins", -1)).alias("ids")).orderBy("part").collect()
    offsets, total = {}, 0
    for row in ends:
        offsets[row["part"]] = total
        total += row["ids"]

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block, begins = Block(row), np.array(row["begins"], np.int64)
                ids = block.ids(0, int(begins[-1])).tobytes()
                marks = (begins * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins[:-1] + (offsets[row["part"]] + row["before"])),
                     pa.array(np.diff(begins)), pa.array([ids[a:b] for a, b in zip(marks, marks[1:], strict=False)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark, folder):
    """Write all documents' ids in the byte-level vocabulary and read every document back from the files."""
    path = f"{require_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_ids(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
