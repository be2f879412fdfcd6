"""Sales at the prices of their time, from logged price changes.

The price of a sale is that of the last change before it.  Most days of a
product see no change, so their sales are summed first and take the price the
day opened with; only sales on a day with changes are put in time order with
them, one product and day at a time.  No task orders a product's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import once
from stockline.sources.tables import Tables


def price_changes(audit_log: DataFrame) -> DataFrame:
    """Logged price changes: (product_id, change_id, at, old, new).

    The detail of an event must be a JSON object with the field ``unit_price``
    and numbers for the old and new price; other events are left out.
    """
    a = audit_log.where((F.col("action") == "product.update") & (F.col("target_type") == "product") & F.col("target_id").isNotNull())
    detail = F.try_parse_json("detail")
    a = once(a.select("id", "target_id", "detail", "created_at")).withColumn("detail", detail)
    a = a.where(F.try_variant_get("detail", "$.field", "string") == "unit_price")
    for side in ("old", "new"):
        a = a.where(F.schema_of_variant(F.try_variant_get("detail", f"$.{side}", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"))
    return a.select(F.col("target_id").alias("product_id"), F.col("id").alias("change_id"), F.col("created_at").alias("at"),
                    *(F.try_variant_get("detail", f"$.{side}", "decimal(18,4)").alias(side) for side in ("old", "new")))


def sales_at_past_prices(movements: DataFrame, products: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Monthly sales per product at the price of each sale's time, beside today's price.

    A change counts from its own moment on, of several at once the one with
    the greatest id.  Before a product's first change its old price holds;
    without any change the catalogue price does (null: 0).
    """
    changes = price_changes(audit_log).withColumn("day", fn.utc_date("at"))
    sales = movements.where((F.col("type") == "OUT") & (F.col("quantity") > 0) & F.col("product_id").isNotNull())
    sales = once(sales.select("id", "product_id", "quantity", "created_at")).withColumn("day", fn.utc_date("created_at"))
    changed = changes.groupBy("product_id", "day").agg(F.max_by("new", F.struct("at", "change_id")).alias("closing"))
    marked = sales.join(changed, ["product_id", "day"], "left")

    quiet = (marked.where("closing is null").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))
             .withColumn("price", F.lit(None).cast("decimal(18,4)")))
    # changes come before the sales of the same moment
    ordered = (marked.where("closing is not null").select("product_id", "day", F.col("created_at").alias("at"), F.lit(True).alias("sale"), "id", "quantity",
                                                          F.lit(None).cast("decimal(18,4)").alias("new"))
               .unionByName(changes.select("product_id", "day", "at", F.lit(False).alias("sale"), F.col("change_id").alias("id"),
                                           F.lit(None).cast("int").alias("quantity"), "new")))
    so_far = Window.partitionBy("product_id", "day").orderBy("at", "sale", "id")
    busy = (ordered.withColumn("price", F.last("new", ignorenulls=True).over(so_far)).where("sale")
            .groupBy("product_id", "day", "price").agg(F.sum("quantity").alias("units")))

    # a product's days in order carry the last closing price on; they are few, whatever it sells
    days = quiet.unionByName(busy).withColumn("closing", F.lit(None).cast("decimal(18,4)")).unionByName(
        changed.select("product_id", "day", "closing"), allowMissingColumns=True)
    earlier = Window.partitionBy("product_id").orderBy("day", F.col("closing").isNotNull())
    days = days.withColumn("opening", F.last("closing", ignorenulls=True).over(earlier)).where("units is not null")
    first = changes.groupBy("product_id").agg(F.min_by("old", F.struct("at", "change_id")).alias("first"))
    now = F.coalesce("unit_price", F.lit(0).cast("decimal(12,2)"))
    priced = days.join(products.select(F.col("id").alias("product_id"), now.alias("now")), "product_id").join(first, "product_id", "left")
    units, price = F.col("units").cast("decimal(18,0)"), F.coalesce("price", "opening", "first", "now")
    return priced.groupBy("product_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("units").alias("units"), fn.money(F.sum(units * price)).alias("value"), fn.money(F.sum(units * F.col("now"))).alias("current_value"))


def sales_at_past_prices_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales_at_past_prices(t.movements, t.products, t.audit_log)


# ------------------------------------------------------- the result stated in DuckDB SQL

SALES_AT_PAST_PRICES_SQL = """
WITH c AS (SELECT DISTINCT id, target_id AS pid, created_at AS ts, CAST(json_extract_string(detail, '$.old') AS DECIMAL(18,4)) AS old,
                  CAST(json_extract_string(detail, '$.new') AS DECIMAL(18,4)) AS new
           FROM (SELECT * FROM audit_log WHERE action = 'product.update' AND target_type = 'product' AND json_valid(detail))
           WHERE json_extract_string(detail, '$.field') = 'unit_price'
             AND json_type(detail, '$.old') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND json_type(detail, '$.new') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
s AS (SELECT DISTINCT m.id, product_id, quantity, m.created_at AS ts, coalesce(unit_price, 0) AS now
      FROM movements m JOIN products p ON p.id = m.product_id WHERE type = 'OUT' AND quantity > 0),
v AS (SELECT s.*, coalesce((SELECT arg_max(new, (c.ts, c.id)) FROM c WHERE c.pid = s.product_id AND c.ts <= s.ts),
                           (SELECT arg_min(old, (c.ts, c.id)) FROM c WHERE c.pid = s.product_id), now) AS price FROM s)
SELECT product_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price) AS DECIMAL(18,2)) AS value, CAST(sum(quantity * now) AS DECIMAL(18,2)) AS current_value
FROM v GROUP BY ALL
"""
