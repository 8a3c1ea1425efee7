"""Sales reports over receipt lines: normalization, per-receipt rollup, and
the tables behind the platform, basket-size, amount and trend charts.

Receipt-level rollups are grouped aggregations on ``receiptId`` (partial
aggregation on the map side); everything after them works on one row per
receipt or on tiny per-platform results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ranked_top
from tillroll.functions.text import label, parse_day_first, split_list
from tillroll.sources.tables import require_any, require_columns

# Display names of shops, by substring of the trimmed lower-cased label, in order.
SALES_PLATFORM_NAMES = [(("bhx", "bach hoa xanh"), "BHX"), (("lotte",), "Lotte"), (("tiki",), "Tiki"),
                        (("winmart",), "WinMart")]
HISTOGRAM_BINS = 28


def display_platform(raw: Column, names=SALES_PLATFORM_NAMES) -> Column:
    """Display name of a shop label; other labels stay as they are, null is 'unknown'."""
    p = F.lower(F.btrim(raw))
    expr = None
    for parts, name in names:
        cond = F.lit(False)
        for part in parts:
            cond = cond | p.contains(part)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(raw.isNull(), F.lit("unknown")).otherwise(expr.otherwise(raw))


def normalize_sales(df: DataFrame) -> DataFrame:
    """Accept line, encoded or wide receipt tables and normalize them for reporting.

    Output ``receiptId, display_platform, display_brand, quantity,
    finalAmount, receipt_ts`` (plus ``itemCount`` for wide input). Rows
    without an id, amount or quantity are dropped; unreadable times become
    null and stay.
    """
    require_columns(df, ["receiptId", "receiptDateTime", "finalAmount"], "sales input")
    platform_col = require_any(df, ["platform_text", "platform"], "sales input")
    brand_col = next((c for c in ("brand_text", "brand", "brands") if c in df.columns), None)
    brand = F.coalesce(F.col(brand_col).cast("string"), F.lit("unknown")) if brand_col else F.lit("unknown")
    if "quantity" in df.columns:
        qty = F.col("quantity").try_cast("long")
    elif "quantities" in df.columns:
        parts = F.filter(F.transform(split_list("quantities"), lambda x: F.btrim(x)), lambda x: x != "")
        qty = F.aggregate(parts, F.lit(0).cast("long"),
                          lambda acc, x: acc + F.coalesce(x.try_cast("double").try_cast("long"), F.lit(0).cast("long")))
    elif "itemCount" in df.columns:
        qty = F.col("itemCount").try_cast("long")
    else:
        qty = F.lit(1).cast("long")
    extra = [F.col("itemCount").try_cast("long").alias("itemCount")] if "itemCount" in df.columns else []
    extra += [F.col("_row_order")] if "_row_order" in df.columns else []
    out = df.select(
        F.col("receiptId"), display_platform(F.col(platform_col).cast("string")).alias("display_platform"),
        brand.alias("display_brand"), qty.alias("quantity"), F.col("finalAmount").try_cast("long").alias("finalAmount"),
        parse_day_first(F.col("receiptDateTime")).alias("receipt_ts"), *extra)
    return out.where(F.col("receiptId").isNotNull() & F.col("finalAmount").isNotNull() & F.col("quantity").isNotNull())


def invoice_level(norm: DataFrame, use_item_count: bool | None = None) -> DataFrame:
    """One row per receipt: first non-null platform, time and amount in time order.

    Rows are ordered by receipt time with nulls last, then by file order
    when a ``_row_order`` column is present. Line tables count rows and sum
    quantities; wide tables (``use_item_count``) take the first item count
    and quantity.
    """
    tie = F.col("_row_order") if "_row_order" in norm.columns else F.lit(0)
    order = F.struct(F.col("receipt_ts").isNull(), F.col("receipt_ts"), tie)

    def first_non_null(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), order))

    if use_item_count is None:
        use_item_count = "itemCount" in norm.columns
    aggs = [first_non_null("display_platform").alias("display_platform"),
            first_non_null("receipt_ts").alias("receipt_ts"),
            first_non_null("finalAmount").alias("finalAmount")]
    if use_item_count:
        aggs += [first_non_null("itemCount").alias("item_count"), first_non_null("quantity").alias("total_quantity")]
    else:
        aggs += [F.count(F.lit(1)).alias("item_count"), F.sum("quantity").cast("long").alias("total_quantity")]
    return norm.groupBy("receiptId").agg(*aggs)


def platform_distribution(inv: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Receipts and percentage share per platform, largest first.

    With ``only`` just those platforms are kept, ranked in list order.
    """
    counts = inv.groupBy(F.col("display_platform").alias("platform")).agg(F.count(F.lit(1)).alias("receipts"))
    total = F.sum("receipts").over(Window.partitionBy())
    counts = counts.withColumn("share_pct", F.lit(100.0) * F.col("receipts") / total)
    if only:
        listed = F.array(*[F.lit(p) for p in only])
        counts = counts.where(F.array_contains(listed, F.col("platform")))
        order = [F.array_position(listed, F.col("platform"))]
    else:
        order = [F.col("receipts").desc(), F.col("platform").asc()]
    return ranked_top(counts, order, None).select("rank", "platform", "receipts", "share_pct")


def basket_size_distribution(inv: DataFrame) -> DataFrame:
    """Receipts per number of lines."""
    return inv.groupBy("item_count").agg(F.count(F.lit(1)).alias("receipts")).orderBy("item_count")


def histogram_edges(lo: float, hi: float, bins: int = HISTOGRAM_BINS) -> list[float]:
    """Bin edges of an equal-width, right-closed histogram over ``[lo, hi]``.

    The first edge is lowered by 0.1% of the range so the minimum falls in the
    first bin; a constant column is widened by 0.1% of its value on each side.
    """
    if hi == lo:
        lo, hi = lo - 0.001 * abs(lo), hi + 0.001 * abs(hi)
        step = (hi - lo) / bins
        edges = [lo + i * step for i in range(bins)] + [hi]
        return edges
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    edges[0] = lo - 0.001 * (hi - lo)
    return edges


def amount_histogram(inv: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Receipt counts in equal-width right-closed bins of the final amount; empty bins kept.

    Only the minimum and maximum reach the driver; each receipt's bin is an
    arithmetic expression, checked against the neighbouring edges so that a
    value on an edge lands exactly as the edge comparison says.
    """
    spark = inv.sparkSession
    values = inv.select(F.col("finalAmount").cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, left double, right double, centre double, width double, receipts bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(float(lo), float(hi), bins)
    edge_arr = F.array(*[F.lit(e) for e in edges])
    # When all amounts are 0, the edges fall together and every amount is in the first bin.
    step = (edges[-1] - edges[1]) / (bins - 1) if bins > 1 and edges[-1] > edges[1] else 1.0
    guess = F.least(F.greatest(F.ceil((F.col("x") - F.lit(edges[1])) / F.lit(step)).cast("int") + 1, F.lit(1)), F.lit(bins))
    left = F.element_at(edge_arr, guess)
    right = F.element_at(edge_arr, guess + 1)
    fixed = (F.when(F.col("x") <= left, guess - 1).when(F.col("x") > right, guess + 1).otherwise(guess))
    counts = values.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("receipts"))
    frame = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, bins + 1)],
                                  "bin int, left double, right double")
    return (frame.join(counts, "bin", "left")
            .select("bin", "left", "right", ((F.col("left") + F.col("right")) / 2).alias("centre"),
                    (F.col("right") - F.col("left")).alias("width"),
                    F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"))
            .orderBy("bin"))


def smoothed_histogram(hist: DataFrame) -> DataFrame:
    """Centred three-bin moving average of the bin counts."""
    w = Window.orderBy("bin").rowsBetween(-1, 1)
    return hist.select("bin", "centre", "receipts", F.avg("receipts").over(w).alias("smoothed"))


def top_brands_by_lines(norm: DataFrame, top: int = 8) -> DataFrame:
    """The brands with the most lines; brand text is taken as it is."""
    counts = norm.groupBy(F.col("display_brand").alias("brand")).agg(F.count(F.lit(1)).alias("lines"))
    return ranked_top(counts, [F.col("lines").desc(), F.col("brand").asc()], top).select("rank", "brand", "lines")


def top_brands_from_wide(receipts: DataFrame, top: int = 8) -> DataFrame:
    """Top brands by line count from the wide layout's pipe-joined brand lists."""
    b = F.explode(F.transform(split_list(F.coalesce(F.col("brands"), F.lit(""))), lambda x: F.btrim(x)))
    counts = (receipts.select(b.alias("brand")).where(F.col("brand") != "")
              .groupBy("brand").agg(F.count(F.lit(1)).alias("lines")))
    return ranked_top(counts, [F.col("lines").desc(), F.col("brand").asc()], top).select("rank", "brand", "lines")


def _month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def monthly_trend(inv: DataFrame) -> DataFrame:
    """Receipts per month and platform, zero-filled across the platforms present.

    The receipts are counted once. Each platform's few monthly counts are then
    read for every month that occurs, 0 where it has none.
    """
    counts = (inv.where(F.col("receipt_ts").isNotNull())
              .groupBy(_month(F.col("receipt_ts")).alias("month"), F.col("display_platform").alias("platform"))
              .agg(F.count(F.lit(1)).alias("receipts")))
    months = counts.agg(F.collect_set("month")).scalar()
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "receipts")))
    filled = counts.groupBy("platform").agg(by_month.alias("_by_month")).withColumn("month", F.explode(months))
    return filled.select("month", "platform", F.coalesce(F.try_element_at("_by_month", F.col("month")), F.lit(0)).cast("long").alias("receipts"))


def platform_sales_summary(inv: DataFrame) -> DataFrame:
    """Per platform: receipts, mean and total final amount, mean item count and quantity."""
    agg = inv.groupBy(F.col("display_platform").alias("platform")).agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("finalAmount").alias("avg_final_amount"),
        F.sum("finalAmount").cast("long").alias("total_final_amount"), F.avg("item_count").alias("avg_item_count"),
        F.avg("total_quantity").alias("avg_quantity"))
    return ranked_top(agg, [F.col("receipts").desc(), F.col("platform").asc()], None).select(
        "rank", "platform", "receipts", "avg_final_amount", "total_final_amount", "avg_item_count", "avg_quantity")


def monthly_basket_kpis(inv: DataFrame) -> DataFrame:
    """Per month and platform: receipts, mean basket size, total and mean spend."""
    return (inv.where(F.col("receipt_ts").isNotNull())
            .groupBy(_month(F.col("receipt_ts")).alias("month"), F.col("display_platform").alias("platform"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.avg("item_count").alias("avg_item_count"),
                 F.sum("finalAmount").cast("long").alias("total_amount"), F.avg("finalAmount").alias("avg_amount")))


def brand_revenue_by_platform(lines: DataFrame) -> DataFrame:
    """Lines, receipts and revenue per labelled brand within each labelled platform."""
    dl = lines.dropDuplicates(["receiptId", "itemIndex"])
    whole = {"max_len": 2**31 - 1}  # labels that differ only late in a long text stay apart
    return (dl.groupBy(label(F.col("platform"), **whole).alias("platform"), label(F.col("brand"), **whole).alias("brand"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("receiptId").alias("receipts"),
                 F.sum(F.col("quantity") * F.col("unitPrice")).cast("long").alias("revenue")))


def top_products_by_lines(lines: DataFrame, top: int = 20) -> DataFrame:
    """The most frequently sold product keys by line count.

    Counting is a grouped count with partial aggregation (one row per product
    per task crosses the shuffle) followed by a top-k, so the counts are
    exact at any scale and well inside any error budget for monitoring.
    """
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("est_lines"))
    return ranked_top(counts, [F.col("est_lines").desc(), F.col("product_key").asc()], top).select(
        "rank", "product_key", "est_lines")


def late_receipt_monitor(receipts: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Per arrival day and platform: receipts arrived, arrived late, and with unreadable times.

    Rows repeated in (receiptId, ingestTime) count once. When such rows
    disagree, the one with the smallest (platform, receiptDateTime), nulls
    first, is kept, so the counts do not depend on the order rows are read.
    The pick is a partial aggregate, combined on the map side.
    """
    rows = (receipts.where(F.col("receiptId").isNotNull()).groupBy("receiptId", "ingestTime")
            .agg(F.min(F.struct("platform", "receiptDateTime")).alias("_r"))
            .select("receiptId", "ingestTime", "_r.platform", "_r.receiptDateTime"))
    ts = parse_day_first(F.col("receiptDateTime")).cast("timestamp_ntz")
    shop = F.coalesce(F.lower(F.btrim(F.col("platform"))), F.lit("unknown"))
    return (rows.select(F.to_date("ingestTime").alias("arrival_day"), shop.alias("platform"), ts.alias("ts"),
                        "ingestTime")
            .groupBy("arrival_day", "platform")
            .agg(F.count(F.lit(1)).alias("arrived"),
                 F.count(F.when(F.col("ingestTime") > F.col("ts") + F.expr(f"INTERVAL {late_after}"), 1)).alias("late"),
                 F.count(F.when(F.col("ts").isNull(), 1)).alias("bad_time")))
