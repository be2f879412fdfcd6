"""Token ids of whole texts through the ``tokenizers`` library, each distinct word encoded once.

Texts are cut into the words that the library's model sees; a batch's distinct
words are looked up in a memo of the worker and only new ones are encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from stockline.llm.texts import ranges, worker_memo

#: Pieces a worker remembers per generation; two generations are kept.
MEMO_PIECES = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str):
    """Broadcast the text of a tokenizer file (a few MB, whatever the data)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def library_tokenizer(definition: str):
    """The library's tokenizer for a definition, built once per worker; truncation and padding are off."""
    memo = worker_memo("tokenizers")
    if (key := hash(definition)) not in memo:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(definition)
        made.no_truncation()
        made.no_padding()
        memo[key] = made
    return memo[key]


#: Letters and digits up to U+00FF, and the split patterns of the known vocabularies for text up to there.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: What stands between plain words, which are runs of letters (after a space, in the byte-level vocabulary).
BYTE_MARKS = rf"({ENDINGS}| ?[{DIGITS}]+| ?[^ \t\n\r{LETTERS}{DIGITS}]+|[\t\n\r])"
LOWER_MARKS = rf"({ENDINGS}|[{DIGITS}]|[^ \t\n\r{LETTERS}{DIGITS}]+)"
LOWER_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it can be seen, else the next one from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCutter:
    """Cuts texts into the words that the tokenizer's model encodes one by one.

    Where the vocabulary's split pattern is known, Arrow cuts whole arrays of
    texts.  Texts with characters above U+00FF, unusual white space or names
    of special tokens take the library's own way; their words are marked by a
    leading U+0001, special tokens by U+0000.
    """

    def __init__(self, definition: str):
        self.tokenizer, parsed = library_tokenizer(definition), json.loads(definition)
        names = "|".join(re.escape(t["content"]) for t in parsed["added_tokens"])
        self.special = re.compile(f"({names})") if names else None
        before, normal = parsed["pre_tokenizer"], parsed["normalizer"]
        self.lower = ([p.get("pattern") for p in before.get("pretokenizers", [])] == [{"Regex": LOWER_SPLIT}, None]
                      and [n["type"] for n in (normal or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"])
        plain = before == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} and not normal
        self.marks = LOWER_MARKS if self.lower else BYTE_MARKS if plain else None
        self.odd = "|".join(["[^ -~¡-ÿ\t\n\r]", *([] if self.lower else ["[ \t\n\r]{2}"]), *([names] if names else [])])
        self.letters = byte_letters()

    def split(self, text: str) -> list[str]:
        """One text, the library's way."""
        out = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                out.append(f"\0{part}")
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            out += [f"\1{w}" for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return out

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words in one array, and where each text's words begin."""
        odd = pc.match_substring_regex(texts, self.odd) if self.marks else pa.array(np.ones(len(texts), bool))
        some = pc.any(odd).as_py()
        if self.marks:
            usual = pc.if_else(odd, "", texts) if some else texts
            usual = pc.replace_substring_regex(pc.utf8_lower(usual) if self.lower else usual, self.marks, "\0\\1\0")
            if self.lower:
                for white in " \t\n\r":
                    usual = pc.replace_substring(usual, white, "\0")
            else:
                usual = pc.replace_substring(usual, " ", "\0 ")
            lists = pc.split_pattern(usual, "\0")
        if some:
            own = pa.array([self.split(t) for t in texts.filter(odd).to_pylist()], pa.list_(pa.string()))
            if len(own) == len(texts):
                lists = own
            else:
                places = np.arange(len(texts))
                places[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(own))
                lists = pa.concat_arrays([lists, own]).take(pa.array(places))
        return lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()

    def model_word(self, word: str) -> str:
        """The word in the letters that stand for its bytes."""
        if word[:1] == "\1":
            return word[1:]
        if word.isascii() and word.isprintable():
            return word.replace(" ", self.letters[32])
        return word.encode().decode("latin-1").translate(self.letters)


def library_encoder(definition: str) -> tuple[WordCutter, Callable[[Sequence[str]], list[bytes]]]:
    """A cutter and an encoder of its words through the library's model, ids as little-endian unsigned 32-bit integers."""
    memo = worker_memo("library encoders")
    if (key := hash(definition)) not in memo:
        cutter = WordCutter(definition)
        tokenizer = cutter.tokenizer
        tokenize = tokenizer.model.tokenize

        def encode(words: Sequence[str]) -> list[bytes]:
            return [array("I", [tokenizer.token_to_id(w[1:])] if w[:1] == "\0" else [t.id for t in tokenize(cutter.model_word(w))]).tobytes()
                    for w in words]

        memo[key] = cutter, encode
    return memo[key]


def remembered(name: str, pieces: Sequence[str], encode: Callable[[Sequence[str]], list]) -> list:
    """``encode`` for every piece, through a two-generation memo of this worker."""
    memo = worker_memo(name)
    young, old = memo.setdefault("young", {}), memo.setdefault("old", {})
    found = list(map(young.get, pieces))
    missing = []
    for i in [i for i, value in enumerate(found) if value is None]:
        if (value := old.get(pieces[i])) is None:
            missing.append(i)
        else:
            found[i] = young[pieces[i]] = value
    for i, value in zip(missing, encode([pieces[i] for i in missing]) if missing else [], strict=True):
        found[i] = value
        if len(pieces[i]) <= 64:
            young[pieces[i]] = value
    if len(young) > MEMO_PIECES:
        memo["young"], memo["old"] = {}, young
    return found


def ids_of(texts: pa.Array, name: str, cutter: WordCutter, encode) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in one array, and where each text's ids begin (one more entry than texts)."""
    pieces, begins = cutter(texts)
    coded = pieces.dictionary_encode()
    codes = coded.indices.to_numpy()
    values = remembered(name, coded.dictionary.to_pylist(), encode)
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    pool = np.frombuffer(b"".join(values), "<u4")
    lengths = sizes[codes]
    ids = pool[ranges((np.cumsum(sizes) - sizes)[codes], lengths)]
    return ids, np.concatenate([[0], np.cumsum(lengths)])[begins]


def with_end(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    n = len(begins) - 1
    out = np.full(len(ids) + n, end_id, "<u4")
    out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(begins))] = ids
    return out, begins + np.arange(n + 1)
