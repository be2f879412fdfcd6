"""Column -> Column building blocks shared by every job.

All of these are native Spark expressions (no Python UDF), so they stay
inside whole-stage code generation.  Times in the tables are instants; the
business calendar is UTC, so day, month and year are taken from the UTC
wall clock whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_OUT = T.DecimalType(18, 2)

# Movement types as the ledger stores them (exact spelling counts).
MOVEMENT_TYPES = ["IN", "OUT", "ADJUSTMENT", "RETURN"]
# Purchase-order states accepted by the order workflow.
PO_STATUSES = ["draft", "approved", "in_transit", "received", "cancelled"]
# States after which an order no longer counts as open.
PO_CLOSED = ["received", "cancelled"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------- calendar

def utc_wall(ts) -> Column:
    """Timestamp whose session-local rendering is the UTC wall clock."""
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC day starts, as an aware datetime usable in ``lit``.

    Filters written as ``created_at >= lit(utc_midnight(d))`` compare the raw
    column with a constant and are pushed into the Parquet scan.
    """
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_range(ts, start: dt.date | None, end_inclusive: dt.date | None) -> Column:
    """Half-open filter ``[start 00:00 UTC, end + 1 day 00:00 UTC)`` on an instant."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_c(ts) >= F.lit(utc_midnight(start)))
    if end_inclusive is not None:
        cond = cond & (_c(ts) < F.lit(utc_midnight(end_inclusive + dt.timedelta(days=1))))
    return cond


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a first-of-month date by whole months."""
    idx = day.year * 12 + (day.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def same_day_last_year(day: dt.date) -> dt.date:
    """Same month and day one year earlier; 29 February becomes 28 February."""
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return day.replace(year=day.year - 1, day=28)


def month_label(d) -> Column:
    """'Mar 25': English month abbreviation and two-digit year."""
    return F.date_format(_c(d), "MMM yy")


def day_label(d) -> Column:
    """'05 Mar': two-digit day and English month abbreviation."""
    return F.date_format(_c(d), "dd MMM")


def minute_text(ts) -> Column:
    """Instant as 'YYYY-MM-DD HH:MM' on the UTC clock."""
    # a time without a zone: a session's clock change cannot move it
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.unix_micros(_c(ts)) / 1000000).cast("decimal(18,6)"))
    return F.substring(wall.cast("string"), 1, 16)


# ------------------------------------------------------------------ money

def money(c) -> Column:
    """Cast an exact money sum to decimal(18,2)."""
    return _c(c).cast(MONEY_OUT)


def line_value(qty, price) -> Column:
    """quantity x unit price as an exact decimal; null when either is null."""
    return _c(qty).cast("decimal(12,0)") * _c(price)


def sum_money(c) -> Column:
    """Exact sum of decimal money, 0 when there is nothing to add."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def sum_long(c) -> Column:
    return F.coalesce(F.sum(_c(c).cast("long")), F.lit(0).cast("long"))


# ------------------------------------------------------- inventory formulas

def eoq(demand, ordering, holding) -> Column:
    """Economic order quantity sqrt(2ds/h); null when any input is null or <= 0."""
    d, s, h = (_c(x).cast("double") for x in (demand, ordering, holding))
    ok = (d > 0) & (s > 0) & (h > 0)
    return F.when(ok, F.sqrt(F.lit(2.0) * d * s / h))


def total_cost(demand, ordering, holding, qty) -> Column:
    """Yearly ordering plus holding cost d/q*s + q/2*h; null when q or d <= 0."""
    d, s, h, q = (_c(x).cast("double") for x in (demand, ordering, holding, qty))
    return F.when((q > 0) & (d > 0), d / q * s + q / F.lit(2.0) * h)


def reorder_point(daily_demand, lead_days, safety=0) -> Column:
    return _c(daily_demand) * _c(lead_days) + (F.lit(safety) if not isinstance(safety, Column) else safety)


def stock_status(stock, rop, low_pct=20, critical_pct=10) -> Column:
    """(status, label) struct of the catalogue's traffic light.

    Thresholds are compared exactly in integers: stock <= rop x pct / 100
    is written stock x 100 <= rop x pct.
    """
    s = F.coalesce(_c(stock), F.lit(0)).cast("long")
    r = F.coalesce(_c(rop), F.lit(0)).cast("long")
    crit = F.lit(float(critical_pct))
    low = F.lit(float(low_pct))

    def pair(status, label):
        return F.struct(F.lit(status).alias("status"), F.lit(label).alias("label"))

    return (
        F.when(s <= 0, pair("critical", "Critical"))
        .when(r <= 0, pair("good", "Healthy"))
        .when(s * 100 <= r * crit, pair("critical", "Critical"))
        .when(s * 100 <= r * low, pair("warning", "Low stock"))
        .when(s <= r, pair("warning", "Monitor"))
        .otherwise(pair("good", "Healthy"))
    )


def gauge_ratios(stock, rop) -> tuple[Column, Column]:
    """Runway and reorder-point gauge percentages of the catalogue cards."""
    s = F.coalesce(_c(stock), F.lit(0)).cast("double")
    r = F.coalesce(_c(rop), F.lit(0)).cast("double")
    raw = F.greatest(r * 1.65, s)
    denom = F.when(raw == 0, F.lit(1.0)).otherwise(raw)
    runway = F.bround(F.least(F.lit(100.0), F.greatest(F.lit(4.0), s / denom * 100)), 0).cast("int")
    rop_ratio = F.bround(F.least(F.lit(94.0), F.greatest(F.lit(8.0), r / denom * 100)), 0).cast("int")
    return runway, rop_ratio


def word_initials(name, fallback_first_two: bool = True) -> Column:
    """First letters of the first two words, upper-cased.

    With fewer than two words the first two characters of the text are used
    when ``fallback_first_two`` (product cards); otherwise the initials of the
    words present (supplier cards).
    """
    n = _c(name)
    words = F.filter(F.split(n, r"\s+"), lambda w: w != "")
    two = F.concat(F.substring(F.try_element_at(words, F.lit(1)), 1, 1), F.substring(F.try_element_at(words, F.lit(2)), 1, 1))
    if fallback_first_two:
        return F.upper(F.when(F.size(words) >= 2, two).otherwise(F.substring(n, 1, 2)))
    one = F.coalesce(F.substring(F.try_element_at(words, F.lit(1)), 1, 1), F.lit(""))
    return F.upper(F.when(F.size(words) >= 2, two).otherwise(one))


def money_display(v) -> Column:
    """Compact rupee text: Cr from one million, L from one lakh, K from one thousand."""
    x = F.coalesce(_c(v).cast("double"), F.lit(0.0))
    rupee = "₹ "
    return (
        F.when(x >= 1_000_000, F.format_string(rupee + "%.2fCr", x / 1_000_000))
        .when(x >= 100_000, F.format_string(rupee + "%.1fL", x / 100_000))
        .when(x >= 1000, F.format_string(rupee + "%.1fK", x / 1000))
        .otherwise(F.concat(F.lit(rupee), x.cast("long").cast("string")))
    )


def supplier_tone(reliability) -> Column:
    """'green' from 90 % reliability, else 'amber' (also when unknown)."""
    return F.when(_c(reliability) >= 90, F.lit("green")).otherwise(F.lit("amber"))


def lead_text(lead_days) -> Column:
    return F.concat(F.coalesce(_c(lead_days), F.lit(0)).cast("string"), F.lit(" days"))


def status_title(status) -> Column:
    """'in_transit' -> 'In Transit'."""
    return F.initcap(F.regexp_replace(_c(status), "_", " "))


def coverage(stock, rop) -> Column:
    """stock / reorder point, rounded half-up to 2 places, exact decimal."""
    s = _c(stock).cast("decimal(12,0)")
    r = _c(rop).cast("decimal(12,0)")
    return F.round(F.try_divide(s, F.when(r != 0, r)), 2).cast("decimal(10,2)")


def holding_cost_from_price(price) -> Column:
    """max(2, 0.2 x price) for a positive price, else 2."""
    p = _c(price).cast("double")
    return F.when(p > 0, F.greatest(F.lit(2.0), p * 0.20)).otherwise(F.lit(2.0))


def rop_from_demand(demand, days: int = 14) -> Column:
    """max(5, floor(demand / 365 x days))."""
    return F.greatest(F.lit(5), F.floor(_c(demand).cast("double") / 365.0 * days)).cast("long")


# Regions of the known warehouse cities; any other city is 'General'.
WAREHOUSE_REGIONS = {
    "Pune": "Central",
    "Mumbai": "West",
    "Delhi": "North",
    "Bengaluru": "South",
    "Chennai": "South",
}


def warehouse_parts(name) -> dict[str, Column]:
    """Parse a trimmed warehouse name into base code, city and region.

    'WH-Pune' -> WH-PUN / Pune; 'Warehouse 07 - Orchid Point' -> WH07 / Orchid Point.
    """
    n = _c(name)
    pos = F.instr(n, " - ")
    body = F.when(pos > 0, F.trim(F.substr(n, pos + 3))).otherwise(n)
    city_raw = F.when(body.startswith("WH-"), F.trim(F.substr(body, F.lit(4)))).otherwise(body)
    city = F.when(city_raw.isNull() | (city_raw == ""), F.lit("Unknown")).otherwise(city_raw)
    digits = F.regexp_replace(n, "[^0-9]", "")
    num = F.when(digits == "", F.lit("00")).otherwise(F.lpad(F.substring(digits, 1, 2), 2, "0"))
    code = F.when(n.startswith("WH-"), F.concat(F.lit("WH-"), F.upper(F.substring(city, 1, 3)))).otherwise(
        F.concat(F.lit("WH"), num)
    )
    region = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in WAREHOUSE_REGIONS.items() for x in kv]), city),
        F.lit("General"),
    )
    return {"code": code, "city": city, "region": region}


# ------------------------------------------------------------ labels, checks

def idle_class(days_idle) -> Column:
    """Colour class of an idle product: 'critical' from 60 days, 'warning' from 30, else ''."""
    d = _c(days_idle)
    return F.when(d >= 60, "critical").when(d >= 30, "warning").otherwise("")


def turnover_class(rate) -> Column:
    """Colour class of a turnover rate: 'good' from 4, 'warning' from 2, else 'critical'."""
    r = _c(rate)
    return F.when(r >= 4, "good").when(r >= 2, "warning").otherwise("critical")


def quarter_label(d) -> Column:
    """'Q3 2025' for a date."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"), F.lit(" "), F.year(_c(d)).cast("string"))


def month_bounds(text) -> Column:
    """(first, last) day of a 'YYYY-MM' text; null for text that is not a month."""
    t = _c(text)
    first = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
    return F.struct(first.alias("first"), F.last_day(first).alias("last"))


# Catalogue text rules: sku and free text.
SKU_PATTERN = r"^[A-Z0-9][A-Z0-9\-_]{1,49}$"
SAFE_TEXT_PATTERN = r"^[\w\s\.\,\-\:\(\)\&\#\/\%\$\@\+]{0,500}$"


def sku_valid(sku) -> Column:
    """Whether a sku, trimmed and upper-cased, is 2-50 characters of A-Z, 0-9, dash or underscore."""
    return F.coalesce(F.upper(F.trim(_c(sku))).rlike(SKU_PATTERN), F.lit(False))


def safe_text(text) -> Column:
    """Whether free text is at most 500 characters of letters, digits, spaces and common punctuation."""
    return F.coalesce(_c(text).rlike("(?U)" + SAFE_TEXT_PATTERN), F.lit(True))
