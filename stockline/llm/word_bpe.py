"""Encoding and decoding with a word-level BPE vocabulary over a trie of distinct words.

A byte-pair encoding of a word is fixed by the last token of each of its
prefixes: the encoding of a prefix that ends in token t is the encoding of
the rest followed by t, and exactly one t fits the token before it.  Words
are visited in sorted order, which walks their trie depth first, so the last
tokens of a shared prefix are computed once.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, read, worker_memo
from stockline.llm.token_ids import WordCutter, ids_of, shared_tokenizer, tokenizer_file

#: Pairs of tokens whose fit a worker remembers before it starts anew (with those last used at hand).
REMEMBERED_FITS = 500_000


class TrieEncoder:
    """Encodes sets of distinct words; a word's last character carries the word-end mark."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.made: dict[str, tuple[int, str, str]] = {}
        for i, (a, b) in enumerate(pairs):
            self.made.setdefault(a + b, (i, a, b))
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.fits: dict[tuple[str, str], bool] = {}
        self.older_fits: dict[tuple[str, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging: the best-ranked, leftmost pair first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.end)
        out = list(body)
        if body != token:
            out[-1] += self.end
        return out

    def fit(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when encoded side by side (left may be empty).

        Goes back in time: the token merged last is taken apart, and the two
        parts that then met at the border must not have merged earlier.  Of
        equal merges the left one comes first.
        """
        key = (left, right)
        if (known := self.fits.get(key, self.older_fits.get(key))) is not None:
            self.fits[key] = known
            return known
        if not left:
            good = self.merged(self.symbols(right)) == [right]
        else:
            single, ranks, made = (-1, "", ""), self.ranks, self.made
            good = (left, right) not in ranks
            a, b = made.get(left, single), made.get(right, single)
            while good and (a[0] >= 0 or b[0] >= 0):
                if a[0] > b[0]:
                    time, left = a[0], a[2]
                    a = made.get(left, single)
                    good = ranks.get((left, right), time) >= time
                else:
                    time, right = b[0], b[1]
                    b = made.get(right, single)
                    good = ranks.get((left, right), time + 1) > time
        self.fits[key] = good
        return good

    def last(self, word: str, stop: int, mark: str, states: list[str]) -> str:
        """The last token of ``word[:stop]``, given those of all shorter prefixes."""
        vocab, fits = self.vocab, self.fits
        for start in range(max(0, stop - self.longest), stop):
            token = word[start:stop] + mark
            if token in vocab:
                left = states[start]
                known = fits.get((left, token))
                if known or known is None and self.fit(left, token):
                    return token
        raise ValueError(f"no token ends {word[:stop]!r}")

    def encode(self, words: Collection[str]) -> dict[str, list[int]]:
        """Ids of every word."""
        if len(self.fits) > REMEMBERED_FITS:
            self.fits, self.older_fits = {}, self.fits
        out: dict[str, list[int]] = {}
        states, before = [""], ""
        mark, size = self.end, len(self.end)
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for stop in range(len(states), len(word)):
                states.append(self.last(word, stop, "", states))
            token = self.last(word, len(word), mark, states)
            ids, at = [self.vocab[token]], len(word) - (len(token) - size)
            while at:
                ids.append(self.vocab[states[at]])
                at -= len(states[at])
            out[word] = ids[::-1]
            before = word[:len(states) - 1]
        return out


def trie_encoder(definition: str):
    """A cutter, an encoder of its words to ids as bytes, and the token texts by id."""
    memo = worker_memo("trie encoders")
    if (key := hash(definition)) not in memo:
        cutter, trie = WordCutter(definition), TrieEncoder(definition)
        names = {i: t for t, i in cutter.tokenizer.get_vocab(with_added_tokens=True).items()}

        def encode(words):
            letters = [w if w[:1] == "\0" else cutter.model_word(w) for w in words]
            known = trie.encode({w for w in letters if w and w[0] != "\0"})
            return [array("I", [cutter.tokenizer.token_to_id(w[1:])] if w[:1] == "\0" else known.get(w, ())).tobytes() for w in letters]

        memo[key] = cutter, encode, np.array([names.get(i, "") for i in range(max(names) + 1)], object)
    return memo[key]


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of each text and the text they decode to: (id, ids array<int>, decoded).

    Ids are those of the ``tokenizers`` library without added special tokens,
    truncation or padding, and the decoded text is the library's with special
    tokens kept.  A null text counts as empty; repeated rows give repeated
    results, an empty table gives none, other columns are ignored.
    """
    return _map_texts(docs, tokenizer_path, id_column, text_column, "ids array<int>, decoded string", lambda ids, text: (
        ids.view("<i4"), text))


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_and_decode``, but only the number of ids and SHA-256 digests of ids and decoded text leave the workers."""
    return _map_texts(docs, tokenizer_path, id_column, text_column,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, text: (
                          len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))


def _map_texts(docs, tokenizer_path, id_column, text_column, columns, finish):
    definition = shared_tokenizer(docs.sparkSession, tokenizer_path)
    name = f"word bpe {tokenizer_path}"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = [c.strip().split(" ") for c in columns.split(",")]

    def run(batches):
        cutter, encode, names = trie_encoder(definition.value)
        for batch in by_bytes(batches, "text"):
            ids, begins = ids_of(as_strings(batch.column("text")), name, cutter, encode)
            done = [finish(own := ids[a:b], " ".join(names[own].tolist())) for a, b in zip(begins, begins[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*done, strict=True), fields, strict=True))],
                ["id", *(n for n, _ in fields)])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {columns}").withColumnRenamed("id", id_column)


def word_bpe_job(spark, folder):
    """Digests of every document's ids in the word-level vocabulary and of the text they decode to."""
    return encoding_digests(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
