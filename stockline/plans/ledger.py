"""Stock ledger: apply movements to product stock in arrival (id) order,
rejecting invalid rows and any outbound movement that would oversell.

Row checks are native Spark (``movement_checks``).  The ordered fold reads
partitions sorted by product and id (see ``operators.ledger_fold``) and holds
one batch of rows at a time, whatever the size of a product's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators.ledger_fold import FOLD_SCHEMA, fold_sorted
from stockline.operators.relational import task_count
from stockline.plans.quality import movement_checks
from stockline.sources.tables import Tables, append_changed, append_once, run_folder, written


def opening_stock(products: DataFrame) -> DataFrame:
    """(product_id, opening): the stock each product starts with."""
    return products.select(
        F.col("id").alias("product_id"), F.coalesce("current_stock", F.lit(0)).cast("long").alias("opening")
    ).dropDuplicates(["product_id"])


def stock_ledger(movements: DataFrame, products: DataFrame) -> DataFrame:
    """One decision per distinct movement id: accepted, reason, balance after.

    Rows without a known product are rejected as invalid with no balance.
    """
    stock = opening_stock(products).withColumnRenamed("product_id", "id")
    checked = movement_checks(movements, stock, opening="opening").select(
        "id", "product_id", "type", "quantity", F.col("accepted").alias("valid"), "opening"
    )
    known = checked.filter(F.col("opening").isNotNull())
    # narrow rows with much Python work each: an explicit number keeps adaptive execution from merging them
    decided = known.repartition(task_count(movements), "product_id").sortWithinPartitions("product_id", "id").mapInPandas(fold_sorted, FOLD_SCHEMA)
    homeless = checked.filter(F.col("opening").isNull()).select(
        "id", "product_id", F.lit(False).alias("accepted"), F.lit("invalid").alias("reason"),
        F.lit(None).cast("long").alias("balance_after"),
    )
    return decided.unionByName(homeless)


def ledger_effects(decisions: DataFrame, movements: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """What applying the ledger writes: final stock per product, one audit
    event per accepted movement, and the rejected movements with reasons.

    Decisions meet their movements in tasks of a fixed size; the final stock
    needs the decisions only.
    """
    n = task_count(movements)
    m = movements.select("id", "sku", "type", "quantity", "user_id", "created_at").repartition(n, "id").dropDuplicates(["id"])
    d = decisions.repartition(n, "id").join(m, "id")
    final = decisions.filter(F.col("balance_after").isNotNull()).groupBy("product_id").agg(
        F.max_by("balance_after", "id").alias("current_stock")
    )
    stock = products.select(F.col("id").alias("product_id"), "current_stock").join(
        final.withColumnRenamed("current_stock", "_new"), "product_id", "left"
    ).select("product_id", F.coalesce("_new", F.col("current_stock")).alias("current_stock"))
    audit = d.filter("accepted").select(
        "user_id", F.lit("movement.record").alias("action"), F.lit("movement").alias("target_type"),
        F.col("id").alias("target_id"),
        F.to_json(F.struct("product_id", "sku", "type", "quantity", F.col("balance_after").alias("new_stock"))).alias("detail"),
        "created_at",
    )
    rejected = d.filter(~F.col("accepted")).select("id", "product_id", "type", "quantity", "reason", "created_at")
    return {"stock": stock, "audit": audit, "rejected": rejected}


def record_ledger(effects: dict[str, DataFrame], path: str) -> None:
    """Write final stock, audit events and rejected movements below ``path``.

    Recording the same movements again adds nothing; recording more of them
    adds their events and a new version of each stock that changed, which
    ``newest_rows`` reads.
    """
    append_changed(effects["stock"], f"{path}/stock", ["product_id"])
    for name, key in (("audit", "target_id"), ("rejected", "id")):
        append_once(effects[name], f"{path}/{name}", [key])


def stock_ledger_job(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Decide every movement and record what follows from it in ``store``, which later runs add to.

    Without a store, a new folder below the checkpoint folder takes the results.
    """
    t = Tables(spark, path)
    folder = run_folder(spark, "ledger")
    decisions = written(stock_ledger(t.movements, t.products), f"{folder}/decisions")
    record_ledger(ledger_effects(decisions, t.movements, t.products), store or folder)
    return decisions


def ledger_audit_events_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger_effects(stock_ledger(t.movements, t.products), t.movements, t.products)["audit"]


def ledger_final_stock_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ledger_effects(stock_ledger(t.movements, t.products), t.movements, t.products)["stock"]
