"""Packing documents into training sequences along a space-filling curve.

Every document gets a vector: random signs of its hashed token ids, averaged
in a few dimensions.  Documents are range-sorted by the Hilbert key of that
vector, so similar ones become neighbours, and cut into sequences in that
order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, ranges, read, stored
from stockline.llm.token_ids import ids_of, library_encoder, shared_tokenizer, tokenizer_file, with_end

DIMENSIONS, BITS = 4, 15


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates below 2**bits.

    From the coarsest bit on, each dimension either mirrors the lower bits of
    the first one or swaps them with it; the result is then Gray-decoded.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(n):
            mirrored = (x[d] >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[d] ^= swapped
    for d in range(1, n):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(n):
            keys = (keys << 1) | ((x[d] >> bit) & 1)
    return keys


def document_keys(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents whose ids lie one after the other (one id each at least)."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (1 << 16, DIMENSIONS))
    sums = np.add.reduceat(signs[ids & 0xFFFF], begins[:-1], axis=0)
    mean = sums / np.diff(begins)[:, None]
    return hilbert_keys(np.clip((mean + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def sequence_ends(total: int, size: int, last: bool) -> np.ndarray:
    """Where sequences end in ``total`` ids: every ``size``; the rest, if last, in falling powers of two."""
    ends = np.arange(size, total + 1, size)
    if last and (rest := total % size):
        powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        ends = np.concatenate([ends, total - rest + np.cumsum(powers)])
    return ends


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``size`` ids, similar documents side by side.

    Returns (id, start, length, ids, doc_tokens, sequence_id, offset): ids are
    little-endian unsigned 32-bit integers and each lies in exactly one piece.
    All sequences are full but for a few at the end of each task, whose
    lengths are powers of two, so nothing is padded.  A null text counts as
    empty (its end id alone), repeated rows are packed each, an empty table
    gives no pieces, other columns are ignored.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)
    name = f"ids {tokenizer_path}"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches):
        encoder = library_encoder(definition.value)
        for batch in by_bytes(batches, "text", 4 << 20):
            ids, begins = with_end(*ids_of(as_strings(batch.column("text")), name, *encoder), end_id)
            data = ids.astype("<u2" if (width := 2 if ids.max() < 1 << 16 else 4) == 2 else "<u4").tobytes()
            # rows of one sequence at most, so that long documents do not make some ranges heavier than others
            tokens = np.diff(begins)
            parts = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), parts)
            start = ranges(np.zeros(len(parts), np.int64), parts) * size
            length = np.minimum(tokens[doc] - start, size)
            marks = ((begins[doc] + start) * width).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(document_keys(ids, begins)[doc]), pa.array(tokens[doc]),
                 pa.array(start), pa.array(length),
                 pa.array([data[a:a + n * width] for a, n in zip(marks, length.tolist(), strict=True)], pa.binary())],
                ["id", "key", "n", "start", "length", "ids"])

    # stored, as the range sort reads its input twice
    encoded = stored(rows.mapInArrow(encode, f"id {kind}, key long, n long, start long, length long, ids binary"), "encoded")

    def cut(batches):
        first = TaskContext.get().partitionId() << 32
        held: list[tuple] = []  # documents' ids of the sequence that is not full yet: (id, start, ids, doc_tokens)

        def pieces(last):
            nonlocal first, held
            total = np.cumsum([len(h[2]) for h in held])
            ends = sequence_ends(int(total[-1]) if held else 0, size, last)
            rows, at, sequence, offset = [], 0, 0, 0
            left = []
            for doc, start, ids, tokens in held:
                done = 0
                while done < len(ids) and sequence < len(ends):
                    length = min(len(ids) - done, int(ends[sequence]) - at)
                    rows.append((doc, start + done, length, ids[done:done + length].tobytes(), tokens, first + sequence, offset))
                    done, at, offset = done + length, at + length, offset + length
                    if at == ends[sequence]:
                        sequence, offset = sequence + 1, 0
                if done < len(ids):
                    left.append((doc, start + done, ids[done:], tokens))
            first, held = first + len(ends), left
            return rows

        def batch_of(rows, kind):
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_kind = None
        for batch in by_bytes(batches, "ids"):
            id_kind = batch.schema.field("id").type
            for doc, n, start, length, data in zip(
                    *(batch.column(c).to_pylist() for c in ("id", "n", "start", "length", "ids")), strict=True):
                held.append((doc, start, np.frombuffer(data, f"<u{len(data) // length}").astype("<u4"), n))
            if rows := pieces(False):
                yield batch_of(rows, id_kind)
        if held and (rows := pieces(True)):
            yield batch_of(rows, id_kind)

    ordered = encoded.repartitionByRange("key", "id", "start").sortWithinPartitions("key", "id", "n", "start", "ids")
    return ordered.mapInArrow(
        cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)


def packing_job(spark, folder):
    """All documents packed into sequences of 4096 ids of the word-level vocabulary."""
    return packed_digests(read(spark, folder, "documents"))


def packed_digests(docs: DataFrame) -> DataFrame:
    """Pieces of 4096-id sequences with a checksum in place of their ids."""
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
