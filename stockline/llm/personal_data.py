"""Personal data in texts, by weak supervision.

Four kinds with a strict form (email, ip, card, phone) are always reported.
Looser candidates - national phone numbers, social security numbers, bank
accounts, access keys - are judged by labelers that vote for, against or not
at all: the form, lists of known beginnings, the words before, the characters
around.  Expectation-maximisation over the corpus' vote patterns estimates how
reliable each labeler is; a logistic classifier trained on the resulting
probabilities decides.
"""

from __future__ import annotations

import bisect
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.llm.texts import as_strings, by_bytes, edited, read, stored

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "ssn", "iban", "secret")

#: Characters before the @ of an email address, and what follows them.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does; saying so keeps long runs linear
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "phone": re.compile(r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}\b"),
    "ssn": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])-*+(?P<value>[A-Za-z0-9_][A-Za-z0-9_-]{18,}+)"),
}
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
#: Lists of the gazetteer labeler: how real values of a kind begin.
BEGINNINGS = {
    "iban": ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE"),
    "secret": ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ"),
}
#: Words of the context labeler, for a kind and against all.
CUES = {
    "phone": re.compile(r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell|telefon|tél|téléphone|teléfono)\b"),
    "ssn": re.compile(r"(?i)\b(ssn|social security)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|konto|compte|cuenta)\b"),
    "secret": re.compile(r"(?i)(key|token|secret|password|credential)"),
}
AGAINST = re.compile(r"(?i)\b(order|invoice|isbn|serial|version|page|item|part|sku|id|no)\b")
LABELERS = 4


def luhn(digits: str) -> bool:
    """Check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """(start, end) of leftmost addresses, found from their @ so that long runs without one cost nothing."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strict forms, leftmost and non-overlapping per kind."""
    found = []
    found += [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def form_vote(kind: str, value: str) -> int:
    """1 if the value has the kind's exact form, -1 if it cannot be one."""
    if kind == "phone":
        digits = re.sub("[^0-9]", "", value)
        return 1 if digits[0] in "23456789" and digits[3] in "23456789" else -1
    if kind == "ssn":
        return -1 if value[:3] in ("000", "666") or value[0] == "9" or value[4:6] == "00" or value[7:] == "0000" else 1
    if kind == "iban":
        plain = value.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]"))
    return 1 if classes == 3 and len(set(value)) >= 12 else -1 if len(set(value)) < 8 else 0


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern) of loose matches that touch no strict one; ``pattern`` packs kind and votes."""
    # the strict spans as disjoint stretches in order, to look up the one next to a match
    begins, ends = [], []
    for start, _, end in taken:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(start)
            ends.append(end)
    found = []
    for kind, form in LOOSE.items():
        for m in form.finditer(text):
            start, end = m.span()
            if kind == "secret":  # a whole run of key characters, with letters and digits, not part of a longer word
                start, end = m.start("value"), m.start("value") + len(m["value"].rstrip("-"))
                if (end - start < 20 or text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
                        or not LETTER.search(text, start, end) or not DIGIT.search(text, start, end)):
                    continue
            near = bisect.bisect_right(ends, start)
            if near < len(begins) and begins[near] < end:
                continue
            before, value = text[max(0, start - 40):start], text[start:end]
            cue, listed = bool(CUES[kind].search(before)), BEGINNINGS.get(kind)
            around = text[max(0, start - 1):start] + text[end:end + 1]
            votes = (form_vote(kind, value), (1 if value.startswith(listed) else -1) if listed else 0,
                     1 if cue else -1 if AGAINST.search(before) else 0, -1 if re.search(r"[^\s.,;:()\[\]\"']", around) else 0)
            code = KINDS.index(kind)
            pattern = code
            for v in votes:
                pattern = pattern * 3 + v + 1
            found.append((start, code, end, pattern))
    return found


def unpacked(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds and votes (one column per labeler) of packed patterns."""
    votes = np.stack([patterns // 3 ** k % 3 - 1 for k in range(LABELERS - 1, -1, -1)], 1)
    return patterns // 3 ** LABELERS, votes


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each vote pattern, with the labelers' reliabilities fitted to the counts.

    Starts from labelers that are right more often than not; every table of
    votes has one imagined vote of each kind, so no probability becomes zero.
    """
    p = 1 / (1 + np.exp(-1.5 * votes.sum(1)))
    for _ in range(rounds):
        prior = (counts @ p + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for k in range(votes.shape[1]):
            for vote in (-1, 1):  # an abstention says nothing
                has = votes[:, k] == vote
                right = (counts[has] @ p[has] + (2 if vote == 1 else 1)) / (counts @ p + 3)
                wrong = (counts[has] @ (1 - p[has]) + (1 if vote == 1 else 2)) / (counts @ (1 - p) + 3)
                odds[has] += np.log(right / wrong)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train(kinds: np.ndarray, votes: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic classifier on kind and votes, fitted to the estimated probabilities; returns its own for each pattern."""
    x = np.concatenate([np.ones((len(votes), 1)), kinds[:, None] == np.arange(len(KINDS)), votes == 1, votes == -1], 1).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (counts * (target - p)) - 0.1 * w
        w += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), slope)
    return 1 / (1 + np.exp(-x @ w))


def personal_spans(docs: DataFrame, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: (id, row, base, added).

    Both are arrays of (start, kind, end) in code points, end exclusive, with
    kind a position in ``KINDS``; ``base`` has the strict forms, ``added``
    what the classifier accepts at a probability of ``least``.  ``row`` is the
    xxhash64 of the text.  A null text counts as empty; repeated rows give
    repeated results, an empty table none; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text"))
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    loose = pa.struct([*span, ("pattern", pa.int32())])

    def scan(batches):
        for batch in by_bytes(batches, "text"):
            base, more = [], []
            for text in as_strings(batch.column("text")).to_pylist():
                strict = base_spans(text)
                base.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in strict])
                more.append([dict(zip(("start", "kind", "end", "pattern"), s, strict=True)) for s in candidates(text, strict)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(base, pa.list_(span)),
                                              pa.array(more, pa.list_(loose))], ["id", "row", "base", "loose"])

    fields = "start int, kind int, end int"
    found = stored(rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, row long, base array<struct<{fields}>>, "
                                         f"loose array<struct<{fields}, pattern int>>"), "spans")
    # at most one row per kind and combination of votes
    seen = found.select(F.explode("loose.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").toPandas()
    accepted = []
    if len(seen):
        patterns, counts = seen["pattern"].to_numpy(np.int64), seen["count"].to_numpy(float)
        kinds, votes = unpacked(patterns)
        accepted = patterns[train(kinds, votes, estimate(votes, counts), counts) >= least].tolist()
    good = F.array(*map(F.lit, accepted)).cast("array<int>")
    added = F.transform(F.filter("loose", lambda s: F.array_contains(good, s["pattern"])), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "row", "base", added.alias("added"))


def written(spans: Column) -> Column:
    """Spans as text, by start and then kind: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def of_kind(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark, folder):
    """Counts of strict forms, their digest, and all spans of personal data in every document."""
    found = personal_spans(read(spark, folder, "documents"))
    counts = [of_kind("base", k).alias(f"n_{name}") for k, name in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))


def masked(text: str, spans) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become the first one's kind."""
    out, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["kind"])):
        if s["start"] >= end:
            out += [text[end:s["start"]], f"<{KINDS[s['kind']].upper()}>"]
        end = max(end, s["end"])
    return "".join([*out, text[end:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in their texts replaced by its kind."""
    found = personal_spans(docs).select(F.col("doc_id").alias("id"), "row", F.concat("base", "added").alias("marks"))
    return edited(docs, found.where(F.size("marks") > 0).dropDuplicates(["id", "row"]), masked)
