"""Token counts of whole texts, without keeping the tokens.

Arrow batches are cut into slices of equal bytes, long texts are split at
places no token spans, and only lengths leave the Python workers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, pieces_of, read
from stockline.llm.token_ids import library_tokenizer, remembered, shared_tokenizer, tokenizer_file


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text: (id, n_bytes, n_tokens, over_limit).

    Counts are the library's without added special tokens, truncation or
    padding.  A null text counts as empty; repeated rows give repeated
    results, an empty table gives none, other columns are ignored.
    """
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)
    name = f"counts {tokenizer_path}"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches):
        tokenizer = library_tokenizer(definition.value)

        def lengths(pieces):
            return [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        for batch in by_bytes(batches, "text"):
            texts = as_strings(batch.column("text"))
            pieces, begins = pieces_of(texts)
            coded = pieces.dictionary_encode()
            sizes = np.array(remembered(name, coded.dictionary.to_pylist(), lengths), np.int64)
            before = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(before[begins]))],
                ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark, folder):
    """Tokens of every document in the byte-level vocabulary, and whether it exceeds 512."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
