"""The stock ledger for products with very long histories.

Movements are cut by id into slices.  For each product and slice a summary
holds the net change and the lowest balance on the way, counted from zero.  As
long as the balance handed over covers that low point, nothing in the slice is
rejected and its balances are plain running sums, so all such slices are
worked on at once.  Only a slice that would oversell is folded movement by
movement, and then hands its real closing balance to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.operators.ledger_fold import FOLD_SCHEMA, fold_sorted
from stockline.plans.ledger import ledger_effects, opening_stock, record_ledger
from stockline.plans.quality import movement_checks
from stockline.sources.tables import Tables, run_folder, written


def _slice_of(movements: DataFrame, slices: int):
    """Number of the slice that an id lies in; slices hold about equally many movements."""
    if slices < 2:
        return F.lit(0)
    cuts = movements.select(F.col("id").cast("double").alias("i")).approxQuantile("i", [k / slices for k in range(1, slices)], 0.001)
    return F.size(F.filter(F.array(*(F.lit(int(c)) for c in cuts)), lambda c: c < F.col("id"))) if cuts else F.lit(0)


def stock_ledger_sliced(movements: DataFrame, products: DataFrame, folder: str, slices: int = 4) -> DataFrame:
    """The decisions of ``stock_ledger``, from ``slices`` slices with their balances handed on.

    Intermediate tables are written below ``folder``.  There are at most
    ``slices`` turns, and one is enough when no product would oversell.
    """
    opening = opening_stock(products)
    change = F.when(F.col("valid"), F.when(F.col("type") == "OUT", -F.col("quantity")).otherwise(F.col("quantity"))).otherwise(0).cast("long")
    checked = movement_checks(movements, products).select("id", "product_id", "type", "quantity", F.col("accepted").alias("valid"))
    checked = written(checked.withColumn("change", change).withColumn("slice", _slice_of(movements, slices)), f"{folder}/checked")
    in_order = Window.partitionBy("product_id", "slice").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    known = checked.join(opening.select("product_id"), "product_id", "left_semi")
    rows = written(known.withColumn("running", F.sum("change").over(in_order)), f"{folder}/rows")

    summaries = rows.groupBy("product_id", "slice").agg(F.sum("change").alias("net"), F.min("running").alias("low"))
    parts = summaries.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("slice", "net", "low"))).alias("parts"))
    parts = written(parts, f"{folder}/parts")

    # hand the balance on from slice to slice, up to the first one that it does not cover
    def hand_on(state, part):
        covered = state["balance"] + part["low"] >= 0
        goes_on = state["stop"].isNull() & (part["slice"] >= F.col("next"))
        openings = F.array_append(state["openings"], F.struct(part["slice"].alias("slice"), state["balance"].alias("opening")))
        return F.struct(F.when(goes_on & covered, state["balance"] + part["net"]).otherwise(state["balance"]).alias("balance"),
                        F.when(goes_on & ~covered, part["slice"]).otherwise(state["stop"]).alias("stop"),
                        F.when(goes_on & covered, openings).otherwise(state["openings"]).alias("openings"))

    heads = opening.select("product_id", F.lit(0).alias("next"), F.col("opening").alias("balance"))
    covered, folded, turn = [], [], 0
    while True:
        start = F.struct(F.col("balance"), F.lit(None).cast("int").alias("stop"), F.array().cast("array<struct<slice: int, opening: bigint>>").alias("openings"))
        walked = written(parts.join(heads, "product_id").select("product_id", F.aggregate("parts", start, hand_on).alias("s")).select("product_id", "s.*"),
                         f"{folder}/turn-{turn}")
        covered.append(walked.select("product_id", F.explode("openings").alias("o")).select("product_id", "o.*"))
        stopped = walked.where("stop is not null").select("product_id", F.col("stop").alias("slice"), F.col("balance").alias("opening"))
        if stopped.isEmpty():
            break
        fold = rows.join(stopped, ["product_id", "slice"]).select("id", "product_id", "type", "quantity", "valid", "opening", "slice")
        n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        decided = fold.repartition(n, "product_id").sortWithinPartitions("product_id", "id").mapInPandas(fold_sorted, FOLD_SCHEMA)
        folded.append(written(decided, f"{folder}/folded-{turn}"))
        closing = folded[-1].groupBy("product_id").agg(F.max_by("balance_after", "id").alias("balance"))
        heads = stopped.join(closing, "product_id").select("product_id", (F.col("slice") + 1).alias("next"), "balance")
        turn += 1

    openings = covered[0]
    for more in covered[1:]:
        openings = openings.unionByName(more)
    reason = F.when(~F.col("valid"), F.lit("invalid"))
    decisions = rows.join(openings, ["product_id", "slice"]).select(
        "id", "product_id", F.col("valid").alias("accepted"), reason.alias("reason"), (F.col("opening") + F.col("running")).alias("balance_after"))
    for part in folded:
        decisions = decisions.unionByName(part)
    homeless = checked.join(opening, "product_id", "left_anti").select(
        "id", "product_id", F.lit(False).alias("accepted"), F.lit("invalid").alias("reason"), F.lit(None).cast("long").alias("balance_after"))
    return decisions.unionByName(homeless)


def stock_ledger_sliced_job(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Decide every movement slice by slice and record what follows from it in ``store`` (or a new folder)."""
    t = Tables(spark, path)
    folder = run_folder(spark, "ledger-slices")
    decisions = written(stock_ledger_sliced(t.movements, t.products, f"{folder}/work"), f"{folder}/decisions")
    record_ledger(ledger_effects(decisions, t.movements, t.products), store or folder)
    return decisions
