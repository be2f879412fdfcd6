"""Ordered stock-balance fold with rejection of overselling.

The balance of a product after a movement depends on which earlier movements
were accepted, so it is not a prefix sum.  ``fold_arrays`` folds one run of a
product's rows; ``fold_sorted`` reads a partition sorted by product and id and
carries the balance from batch to batch, so its memory does not depend on how
many movements a product has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

FOLD_SCHEMA = "id long, product_id long, accepted boolean, reason string, balance_after long"
#: Rows of a product that are folded at a time when all of them are at hand.
FOLD_ROWS = 100_000


def fold_arrays(opening: int, signed: np.ndarray, is_out: np.ndarray, valid: np.ndarray):
    """Fold rows of one product in id order.

    ``signed`` is +quantity for additions and -quantity for OUT rows (0 for
    invalid rows), ``is_out`` marks OUT rows, ``valid`` rows that passed the
    row checks.  Returns (accepted, balance_after) arrays.
    """
    accepted, balances, balance = [], [], int(opening)
    for change, out, good in zip(signed.tolist(), is_out.tolist(), valid.tolist(), strict=True):
        good = good and not (out and balance + change < 0)
        if good:
            balance += change
        accepted.append(good)
        balances.append(balance)
    return np.array(accepted, dtype=bool), np.array(balances, dtype=np.int64)


def fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas kernel: rows sorted by product and id, each with its product's opening balance."""
    product, carried = None, 0
    for pdf in batches:
        if not len(pdf):
            continue
        pid = pdf["product_id"].to_numpy(dtype=np.int64)
        valid = pdf["valid"].to_numpy(dtype=bool)
        qty = pdf["quantity"].fillna(0).to_numpy(dtype=np.int64)
        is_out = pdf["type"].to_numpy(dtype=object) == "OUT"
        signed = np.where(valid, np.where(is_out, -qty, qty), 0)
        opening = pdf["opening"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, pid[1:] != pid[:-1]])
        accepted, balance = np.empty(len(pid), bool), np.empty(len(pid), np.int64)
        for a, b in zip(starts, np.r_[starts[1:], len(pid)], strict=True):
            first = carried if pid[a] == product else opening[a]
            accepted[a:b], balance[a:b] = fold_arrays(first, signed[a:b], is_out[a:b], valid[a:b])
            product, carried = pid[a], balance[b - 1]
        yield pd.DataFrame({
            "id": pdf["id"].to_numpy(dtype=np.int64),
            "product_id": pid,
            "accepted": accepted,
            "reason": np.where(~valid, "invalid", np.where(accepted, None, "negative_balance")),
            "balance_after": balance,
        })


def ledger_state_step(_, batches, state):
    """applyInPandasWithState step for a group of products: decide their new rows in id order,
    skipping ids not above a product's last decided one.

    ``change`` is the quantity, negative for OUT rows and 0 for invalid ones.
    The state has one entry per ``key`` in each of its arrays: balance (null
    for an unknown product) and last id.
    """
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True).sort_values(["key", "id"]).drop_duplicates(["key", "id"])
    held = {k: (balance, last) for k, balance, last in zip(*state.get, strict=True)} if state.exists else {}
    key, ids, change = (rows[c].to_numpy(dtype=np.int64) for c in ("key", "id", "change"))
    opening = rows["opening"].to_numpy(dtype=float, na_value=np.nan)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    new, known, accepted = np.ones(len(ids), bool), np.ones(len(ids), bool), np.zeros(len(ids), bool)
    after = np.zeros(len(ids), np.int64)
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
        k = int(key[a])
        if k in held:
            balance, last = held[k]
            done = a + int(np.searchsorted(ids[a:b], last, side="right"))
            new[a:done] = False
            a = done
        else:
            balance = None if np.isnan(opening[a]) else int(opening[a])
        if a == b:
            continue
        if balance is None:
            known[a:b] = False
        else:
            for c in range(a, b, FOLD_ROWS):
                part = slice(c, min(b, c + FOLD_ROWS))
                accepted[part], after[part] = fold_arrays(balance, change[part], change[part] < 0, change[part] != 0)
                balance = int(after[part][-1])
        held[k] = balance, int(ids[b - 1])
    state.update((list(held), [balance for balance, _ in held.values()], [last for _, last in held.values()]))
    yield pd.DataFrame({
        "id": ids,
        "product_id": rows["product_id"].astype("Int64").array,
        "accepted": accepted & known,
        "reason": np.where(~known | (change == 0), "invalid", np.where(accepted, None, "negative_balance")),
        "balance_after": pd.arrays.IntegerArray(after, ~known),
    })[new]


# Ship these kernels to Python workers by value, so workers need numpy and
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
