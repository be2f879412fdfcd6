"""Live reorder alerts: a product's balance follows the movement stream, and an
alert is raised when a movement makes its stock level worse.

The balance of every product is kept in the stream's state, so it survives a
restart.  Each micro-batch writes its alerts to a folder of its own; a batch
that is repeated after a stop replaces that folder, so no alert is there twice.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stockline.functions import core as fn
from stockline.operators.ledger_fold import fold_arrays
from stockline.sources.tables import read_table, run_folder
from stockline.streaming.jobs import batch_folder_sink, file_stream, run_available_now, stream_source

ALERT = "id long, product_id long, sku string, micros long, level string, balance_before long, balance_after long"
#: Stock levels from good to bad.
LEVELS = np.array(["fine", "warning", "critical"], dtype=object)
#: The state store that named states need.
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def named_states(spark: SparkSession):
    """Streams started inside use the state store that named states need."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STORE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stock_levels(balance: np.ndarray, reorder_point: int, critical_pct: float) -> np.ndarray:
    """0 fine, 1 warning (at or below the reorder point), 2 critical (empty, or at or below a share of it)."""
    critical = (balance <= 0) | (balance * 100 <= reorder_point * critical_pct)
    return np.where(critical, 2, (balance <= reorder_point).astype(int))


class ReorderAlerts(StatefulProcessor):
    """Balance and last movement of one product; gives a row for each movement that makes its level worse."""

    def __init__(self, critical_pct: float):
        self.critical_pct = critical_pct

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stock = handle.getValueState("stock", "balance long, last_id long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        moves = pd.concat(list(rows), ignore_index=True).sort_values("id").drop_duplicates("id")
        balance, last_id = self.stock.get() if self.stock.exists() else (int(moves["opening"].iloc[0]), None)
        if last_id is not None:
            moves = moves[moves["id"] > last_id]
        if not len(moves):
            return
        out = (moves["type"] == "OUT").to_numpy()
        quantity = moves["quantity"].to_numpy(dtype=np.int64)
        accepted, after = fold_arrays(balance, np.where(out, -quantity, quantity), out, np.ones(len(moves), bool))
        before = np.concatenate([[balance], after[:-1]])
        self.stock.update((int(after[-1]), int(moves["id"].iloc[-1])))
        least = int(moves["reorder_point"].iloc[0])
        level = stock_levels(after, least, self.critical_pct)
        worse = accepted & (level > stock_levels(before, least, self.critical_pct))
        if worse.any():
            hit = moves[worse]
            yield pd.DataFrame({"id": hit["id"], "product_id": key[0], "sku": hit["product_sku"], "micros": hit["micros"], "level": LEVELS[level[worse]],
                                "balance_before": before[worse], "balance_after": after[worse]})

    def close(self) -> None:
        pass


def reorder_alerts(movements: DataFrame, products: DataFrame, critical_pct: float = 10) -> DataFrame:
    """Alerts of a movement stream in id order: (id, product_id, sku, created_at, level, balance_before, balance_after).

    A product starts at its catalogue stock; a movement that is not valid or
    would oversell changes nothing, and a repeated id counts once.  Staying at
    a level or recovering gives no row.
    """
    zero = lambda c, name: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(name)
    catalogue = products.select(F.col("id").alias("product_id"), F.col("sku").alias("product_sku"), zero("current_stock", "opening"),
                                zero("reorder_point", "reorder_point"))
    valid = movements.where(F.col("type").isin(fn.MOVEMENT_TYPES) & (F.col("quantity") > 0))
    moves = valid.select("id", "product_id", "type", "quantity", F.unix_micros("created_at").alias("micros")).join(catalogue, "product_id")
    alerts = moves.groupBy("product_id").transformWithStateInPandas(ReorderAlerts(critical_pct), ALERT, "Append", "None")
    return alerts.select("id", "product_id", "sku", F.timestamp_micros("micros").alias("created_at"), "level", "balance_before", "balance_after")


def run_alerts(spark: SparkSession, source: str, products: DataFrame, folder: str, critical_pct: float = 10,
               files_per_batch: int | None = None) -> DataFrame:
    """Process the movement files that have arrived at ``source`` and return all alerts written below ``folder`` so far."""
    with named_states(spark):
        stream = reorder_alerts(file_stream(spark, source, "movements", files_per_batch), products, critical_pct)
        run_available_now(stream, f"{folder}/checkpoint", sink=batch_folder_sink(f"{folder}/alerts"))
    return spark.read.parquet(f"{folder}/alerts").drop("batch_id")


def reorder_alert_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder's movements and return the alerts they raised."""
    return run_alerts(spark, stream_source(path, "movements"), read_table(spark, path, "products"), run_folder(spark, "reorder-alerts"))


# Ship the state's code to Python workers by value, so workers need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
