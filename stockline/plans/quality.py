"""Data-quality jobs: split batches into accepted and rejected rows with every
reason, audit schema rules, check account fields and reconcile loads.

Reasons are built as an array of optional labels and compacted, so a row
carries every rule it breaks in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import busy_keys, join_spread, once
from stockline.sources.tables import Tables


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(fn._c(c), r"^\s+|\s+$", "")


def movement_checks(movements: DataFrame, products: DataFrame, **columns: str) -> DataFrame:
    """Each movement id once with its list of failed rules, in rule order.

    ``columns`` adds columns of the movement's product: new name = name there.
    """
    also = [F.col(c).alias(name) for name, c in columns.items()]
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"), *also).dropDuplicates(["product_id"])
    m = join_spread(once(movements), known, "product_id", busy_keys(movements, "product_id"))
    reasons = _reasons(
        (F.col("product_id").isNull(), "product_missing"),
        (F.col("product_id").isNotNull() & F.col("_known").isNull(), "product_unknown"),
        (F.col("type").isNull() | ~F.col("type").isin(fn.MOVEMENT_TYPES), "type_invalid"),
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), "quantity_invalid"),
    )
    return m.withColumn("reasons", reasons).drop("_known").withColumn("accepted", F.size("reasons") == 0)


def validate_movements(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted flag and failure reasons of every distinct movement."""
    return movement_checks(movements, products).select("id", "accepted", "reasons")


def validate_products(products: DataFrame) -> DataFrame:
    """Normalised catalogue rows with the rules each breaks (duplicate sku after normalising included)."""
    p = products.select(
        "id",
        F.upper(F.trim("sku")).alias("sku"),
        F.trim("name").alias("name"),
        F.trim("category").alias("_cat"),
        F.trim("warehouse").alias("_wh"),
        "unit_price", "current_stock", "reorder_point", "demand_rate", "ordering_cost", "holding_cost",
    )
    first = p.groupBy("sku").agg(F.min("id").alias("_first"))
    p = p.join(first, "sku", "left")
    name_len = F.length("name")
    reasons = _reasons(
        (F.col("name").isNull() | (name_len < 2) | (name_len > 150), "name_length"),
        (F.col("unit_price").isNull(), "price_missing"),
        (F.col("unit_price") < 0, "price_negative"),
        (F.coalesce("current_stock", F.lit(0)) < 0, "stock_negative"),
        (F.coalesce("reorder_point", F.lit(0)) < 0, "rop_negative"),
        ((F.col("demand_rate") < 0) | (F.col("ordering_cost") < 0) | (F.col("holding_cost") < 0), "cost_negative"),
        (F.col("id") > F.col("_first"), "duplicate_sku"),
    )
    return p.select(
        "id", "sku", "name",
        F.when(F.col("_cat") != "", F.col("_cat")).alias("category"),
        F.when(F.col("_wh").isNull() | (F.col("_wh") == ""), F.lit("WH-Pune")).otherwise(F.col("_wh")).alias("warehouse"),
        F.bround("unit_price", 4).cast("decimal(16,4)").alias("unit_price"),
        reasons.alias("reasons"),
    ).withColumn("accepted", F.size("reasons") == 0).select(
        "id", "sku", "name", "category", "warehouse", "unit_price", "accepted", "reasons"
    )


def validate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Normalised supplier rows with defaults and the rules each breaks."""
    name_len = F.length(F.trim("name"))
    reasons = _reasons(
        (F.col("name").isNull() | (name_len < 2) | (name_len > 150), "name_length"),
        (F.col("lead_days") < 0, "lead_negative"),
        (F.col("spend_amount").isNull(), "spend_missing"),
        (F.col("spend_amount") < 0, "spend_negative"),
        (F.col("reliability") < 0, "reliability_negative"),
    )
    loc = F.trim("location")
    return suppliers.select(
        "id",
        F.trim("name").alias("name"),
        F.when(loc != "", loc).alias("location"),
        F.coalesce("lead_days", F.lit(0)).cast("int").alias("lead_days"),
        F.when(F.col("reliability").isNull() | (F.col("reliability") == 0), F.lit(90).cast("decimal(5,2)"))
        .otherwise(F.col("reliability")).cast("decimal(5,2)").alias("reliability"),
        F.when(F.col("tone").isNull() | (F.col("tone") == ""), F.lit("amber")).otherwise(F.col("tone")).alias("tone"),
        reasons.alias("reasons"),
    ).withColumn("accepted", F.size("reasons") == 0).select(
        "id", "name", "location", "lead_days", "reliability", "tone", "accepted", "reasons"
    )


def _rules(table: str, df: DataFrame, unique: tuple[str, ...] = (), checks: dict[str, Column] | None = None) -> DataFrame:
    """Violations of a table's unique and check rules, all from one scan."""
    counts = {f"{c}_unique": F.count(F.lit(1)) - F.countDistinct(c) for c in unique}
    counts |= {f"{c}_check": F.count(F.when(bad, 1)) for c, bad in (checks or {}).items()}
    rows = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in counts))
    return df.agg(*(c.alias(rule) for rule, c in counts.items())).select(F.inline(rows))


def _orphans(table: str, df: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    """Rows whose key has no parent; keys are counted first, so the join sees each of them once."""
    keys = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return keys.join(parent.select(F.col("id").alias(col)), col, "left_anti").agg(fn.sum_long("rows").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"{col}_fk").alias("rule"), "violations")


def constraint_audit(t: Tables) -> DataFrame:
    """Violations of the operational schema's unique, check and foreign-key rules."""
    m, p, po = t.movements, t.products, t.purchase_orders
    users, audit = t.app_users, t.audit_log
    outside = lambda c, allowed: F.col(c).isNull() | ~F.col(c).isin(allowed)
    parts = [
        _rules("movements", m, ("id",), {"type": outside("type", fn.MOVEMENT_TYPES), "quantity": F.col("quantity").isNull()}),
        _rules("audit_log", audit, ("id",)),
        _rules("products", p, ("sku",)),
        _rules("purchase_orders", po, ("po_number",), {"status": outside("status", fn.PO_STATUSES)}),
        _rules("app_users", users, ("username", "email"), {"role": outside("role", ["admin", "manager", "viewer"])}),
        _orphans("products", p, "supplier_id", t.suppliers),
        _orphans("purchase_orders", po, "supplier_id", t.suppliers),
        _orphans("purchase_orders", po, "product_id", p),
        _orphans("movements", m, "product_id", p),
        _orphans("movements", m, "user_id", users),
        _orphans("po_status_updates", t.po_status_updates, "po_id", po),
        _orphans("audit_log", audit, "user_id", users),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def user_contact_checks(app_users: DataFrame) -> DataFrame:
    """Account-rule checks of user names and e-mail addresses with normalised forms."""
    u = strip_ws("username")
    e = strip_ws("email")
    u_ok = F.coalesce(u.rlike(r"^[A-Za-z0-9._-]{3,60}$"), F.lit(False))
    e_ok = F.coalesce(e.rlike(r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"), F.lit(False))
    return app_users.select(
        "id",
        u_ok.alias("username_ok"),
        e_ok.alias("email_ok"),
        F.when(u_ok, F.lower(u)).alias("username_norm"),
        F.when(e_ok, F.lower(e)).alias("email_norm"),
    )


def table_reconcile_counts(t: Tables) -> DataFrame:
    """Row counts of the loaded tables (repeats included) and distinct warehouses."""
    out = None
    for name in ["suppliers", "products", "movements", "purchase_orders", "audit_log"]:
        part = getattr(t, name).agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("name"), "count")
        out = part if out is None else out.unionByName(part)
    wh = t.products.agg(F.countDistinct("warehouse").alias("count")).select(F.lit("warehouses").alias("name"), "count")
    return out.unionByName(wh)


# ------------------------------------------------------------------- jobs

def validate_movements_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return validate_movements(t.movements, t.products)


def validate_products_job(spark: SparkSession, path: str) -> DataFrame:
    return validate_products(Tables(spark, path).products)


def validate_suppliers_job(spark: SparkSession, path: str) -> DataFrame:
    return validate_suppliers(Tables(spark, path).suppliers)


def constraint_audit_job(spark: SparkSession, path: str) -> DataFrame:
    return constraint_audit(Tables(spark, path))


def user_contact_checks_job(spark: SparkSession, path: str) -> DataFrame:
    return user_contact_checks(Tables(spark, path).app_users)


def table_reconcile_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return table_reconcile_counts(Tables(spark, path))


# ------------------------------------------------------- results stated in DuckDB SQL

VALIDATE_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT id, product_id, type, quantity FROM movements),
k AS (SELECT DISTINCT id AS pid FROM products),
r AS (SELECT m.id, list_filter([
        CASE WHEN m.product_id IS NULL THEN 'product_missing' END,
        CASE WHEN m.product_id IS NOT NULL AND k.pid IS NULL THEN 'product_unknown' END,
        CASE WHEN m.type IS NULL OR m.type NOT IN ('IN', 'OUT', 'ADJUSTMENT', 'RETURN') THEN 'type_invalid' END,
        CASE WHEN m.quantity IS NULL OR m.quantity <= 0 THEN 'quantity_invalid' END], lambda x: x IS NOT NULL) AS reasons
      FROM m LEFT JOIN k ON k.pid = m.product_id)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
"""

VALIDATE_PRODUCTS_SQL = """
WITH p AS (SELECT *, upper(trim(sku)) AS nsku, trim(name) AS nname FROM products),
d AS (SELECT *, min(id) OVER (PARTITION BY nsku) AS first_id FROM p),
r AS (SELECT id, nsku AS sku, nname AS name,
             CASE WHEN trim(category) <> '' THEN trim(category) END AS category,
             CASE WHEN warehouse IS NULL OR trim(warehouse) = '' THEN 'WH-Pune' ELSE trim(warehouse) END AS warehouse,
             CAST(unit_price AS DECIMAL(16,4)) AS unit_price,
             list_filter([
               CASE WHEN nname IS NULL OR length(nname) < 2 OR length(nname) > 150 THEN 'name_length' END,
               CASE WHEN unit_price IS NULL THEN 'price_missing' END,
               CASE WHEN unit_price < 0 THEN 'price_negative' END,
               CASE WHEN coalesce(current_stock, 0) < 0 THEN 'stock_negative' END,
               CASE WHEN coalesce(reorder_point, 0) < 0 THEN 'rop_negative' END,
               CASE WHEN demand_rate < 0 OR ordering_cost < 0 OR holding_cost < 0 THEN 'cost_negative' END,
               CASE WHEN id > first_id THEN 'duplicate_sku' END], lambda x: x IS NOT NULL) AS reasons
      FROM d)
SELECT id, sku, name, category, warehouse, unit_price, len(reasons) = 0 AS accepted, reasons FROM r
"""

VALIDATE_SUPPLIERS_SQL = """
WITH r AS (SELECT id, trim(name) AS name, CASE WHEN trim(location) <> '' THEN trim(location) END AS location,
                  CAST(coalesce(lead_days, 0) AS INTEGER) AS lead_days,
                  CAST(CASE WHEN reliability IS NULL OR reliability = 0 THEN 90 ELSE reliability END AS DECIMAL(5,2))
                    AS reliability,
                  CASE WHEN tone IS NULL OR tone = '' THEN 'amber' ELSE tone END AS tone,
                  list_filter([
                    CASE WHEN name IS NULL OR length(trim(name)) < 2 OR length(trim(name)) > 150 THEN 'name_length' END,
                    CASE WHEN lead_days < 0 THEN 'lead_negative' END,
                    CASE WHEN spend_amount IS NULL THEN 'spend_missing' END,
                    CASE WHEN spend_amount < 0 THEN 'spend_negative' END,
                    CASE WHEN reliability < 0 THEN 'reliability_negative' END], lambda x: x IS NOT NULL) AS reasons
           FROM suppliers)
SELECT id, name, location, lead_days, reliability, tone, len(reasons) = 0 AS accepted, reasons FROM r
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'movements' AS table_name, 'id_unique' AS rule, count(*) - count(DISTINCT id) AS violations FROM movements
UNION ALL SELECT 'audit_log', 'id_unique', count(*) - count(DISTINCT id) FROM audit_log
UNION ALL SELECT 'products', 'sku_unique', count(*) - count(DISTINCT sku) FROM products
UNION ALL SELECT 'purchase_orders', 'po_number_unique', count(*) - count(DISTINCT po_number) FROM purchase_orders
UNION ALL SELECT 'app_users', 'username_unique', count(*) - count(DISTINCT username) FROM app_users
UNION ALL SELECT 'app_users', 'email_unique', count(*) - count(DISTINCT email) FROM app_users
UNION ALL SELECT 'movements', 'type_check', count(*) FROM movements
          WHERE type IS NULL OR type NOT IN ('IN', 'OUT', 'ADJUSTMENT', 'RETURN')
UNION ALL SELECT 'movements', 'quantity_check', count(*) FROM movements WHERE quantity IS NULL
UNION ALL SELECT 'purchase_orders', 'status_check', count(*) FROM purchase_orders
          WHERE status IS NULL OR status NOT IN ('draft', 'approved', 'in_transit', 'received', 'cancelled')
UNION ALL SELECT 'app_users', 'role_check', count(*) FROM app_users
          WHERE role IS NULL OR role NOT IN ('admin', 'manager', 'viewer')
UNION ALL SELECT 'products', 'supplier_id_fk', count(*) FROM products
          WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers)
UNION ALL SELECT 'purchase_orders', 'supplier_id_fk', count(*) FROM purchase_orders
          WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers)
UNION ALL SELECT 'purchase_orders', 'product_id_fk', count(*) FROM purchase_orders
          WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'movements', 'product_id_fk', count(*) FROM movements
          WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'movements', 'user_id_fk', count(*) FROM movements
          WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
UNION ALL SELECT 'po_status_updates', 'po_id_fk', count(*) FROM po_status_updates
          WHERE po_id IS NOT NULL AND po_id NOT IN (SELECT id FROM purchase_orders)
UNION ALL SELECT 'audit_log', 'user_id_fk', count(*) FROM audit_log
          WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
"""

TABLE_RECONCILE_COUNTS_SQL = """
SELECT 'suppliers' AS name, count(*) AS count FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'movements', count(*) FROM movements
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'audit_log', count(*) FROM audit_log
UNION ALL SELECT 'warehouses', count(DISTINCT warehouse) FROM products
"""

USER_CONTACT_CHECKS_SQL = """
WITH u AS (SELECT id, regexp_replace(username, '^\\s+|\\s+$', '', 'g') AS un,
                  regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS em FROM app_users),
c AS (SELECT id, un, em, coalesce(regexp_full_match(un, '[A-Za-z0-9._-]{3,60}'), false) AS username_ok,
             coalesce(regexp_full_match(em, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false) AS email_ok FROM u)
SELECT id, username_ok, email_ok, CASE WHEN username_ok THEN lower(un) END AS username_norm,
       CASE WHEN email_ok THEN lower(em) END AS email_norm
FROM c
"""
