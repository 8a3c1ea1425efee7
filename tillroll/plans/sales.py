"""Sales report jobs over the receipt line table (and wide receipts where noted)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import receipts as R
from tillroll.operators import sales as S
from tillroll.sources.tables import read_table, write_csv

LINES = "receipt_lines"


def _norm(spark: SparkSession, data_dir: str, by: str | None = None) -> DataFrame:
    return S.normalize_sales(read_table(spark, data_dir, LINES, file_order=True, by=by))


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.invoice_level(_norm(spark, data_dir, by="receiptId"))


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines with display platform and brand, quantity, amount and parsed time."""
    return _norm(spark, data_dir).select("receiptId", "display_platform", "display_brand", "quantity",
                                         "finalAmount", "receipt_ts")


def invoice_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per receipt with platform, time, amount, item count and quantity."""
    return _invoices(spark, data_dir)


def platform_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and percentage share per platform."""
    return S.platform_distribution(_invoices(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per number of lines."""
    return S.basket_size_distribution(_invoices(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amounts in 28 equal-width bins, empty bins included."""
    return S.amount_histogram(_invoices(spark, data_dir).persist())


def smoothed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-bin moving average of the amount histogram."""
    return S.smoothed_histogram(amount_histogram(spark, data_dir))


def top_brands_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight brands with the most receipt lines."""
    return S.top_brands_by_lines(_norm(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per month and platform, zero-filled."""
    return S.monthly_trend(_invoices(spark, data_dir))


def platform_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform receipt count, amounts, basket size and quantity."""
    return S.platform_sales_summary(_invoices(spark, data_dir))


def write_sales_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the per-platform sales summary table."""
    summary = platform_sales_summary(spark, data_dir)
    write_csv(summary, out_path)
    return summary


def monthly_basket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly receipts, basket size and spend per platform."""
    return S.monthly_basket_kpis(_invoices(spark, data_dir))


def brand_revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, receipts and revenue per labelled brand and platform."""
    return S.brand_revenue_by_platform(read_table(spark, data_dir, LINES))


def approx_top_products(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequently sold products by line count."""
    return S.top_products_by_lines(R.invoice_lines(read_table(spark, data_dir, "receipts")), top)


def late_receipt_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts arrived, late and with unreadable times per arrival day and platform."""
    return S.late_receipt_monitor(read_table(spark, data_dir, "receipts"))


def write_sales_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every sales report table under ``out_dir``."""
    inv = _invoices(spark, data_dir).persist()
    tables = {
        "platform_distribution": S.platform_distribution(inv),
        "basket_size_distribution": S.basket_size_distribution(inv),
        "amount_histogram": S.amount_histogram(inv),
        "monthly_trend": S.monthly_trend(inv),
        "platform_sales_summary": S.platform_sales_summary(inv),
        "top_brands_by_lines": S.top_brands_by_lines(_norm(spark, data_dir)),
    }
    tables["smoothed_histogram"] = S.smoothed_histogram(tables["amount_histogram"])
    for name, df in tables.items():
        write_csv(df, os.path.join(out_dir, name))
    inv.unpersist()


# Reference SQL (DuckDB, tables registered as views by name) for the sales reports.
def _sales_sql() -> dict[str, str]:
    from tillroll.plans.receipts import INVOICE_LINES_SQL
    from tillroll.plans.sql_fragments import day_first, label

    p = "lower(trim(platform))"
    norm = f"""
norm AS (
  SELECT receiptId,
         CASE WHEN platform IS NULL THEN 'unknown'
              WHEN contains({p}, 'bhx') OR contains({p}, 'bach hoa xanh') THEN 'BHX'
              WHEN contains({p}, 'lotte') THEN 'Lotte' WHEN contains({p}, 'tiki') THEN 'Tiki'
              WHEN contains({p}, 'winmart') THEN 'WinMart' ELSE platform END AS display_platform,
         coalesce(brand, 'unknown') AS display_brand, quantity, finalAmount,
         {day_first('receiptDateTime')} AS receipt_ts
  FROM receipt_lines WHERE receiptId IS NOT NULL AND finalAmount IS NOT NULL AND quantity IS NOT NULL)"""
    inv = f"""{norm},
inv AS (
  SELECT receiptId,
         first(display_platform ORDER BY receipt_ts ASC NULLS LAST) FILTER (WHERE display_platform IS NOT NULL)
           AS display_platform,
         min(receipt_ts) AS receipt_ts,
         first(finalAmount ORDER BY receipt_ts ASC NULLS LAST) FILTER (WHERE finalAmount IS NOT NULL) AS finalAmount,
         count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM norm GROUP BY receiptId)"""
    month = "strftime(receipt_ts, '%Y-%m')"
    hist = f"""WITH {inv},
mm AS (SELECT min(CAST(finalAmount AS DOUBLE)) AS lo, max(CAST(finalAmount AS DOUBLE)) AS hi FROM inv),
adj AS (SELECT CASE WHEN hi = lo THEN lo - 0.001 * abs(lo) ELSE lo END AS lo2,
               CASE WHEN hi = lo THEN hi + 0.001 * abs(hi) ELSE hi END AS hi2, hi = lo AS flat, lo, hi FROM mm),
edges AS (SELECT i, CASE WHEN i = 28 THEN hi2 ELSE lo2 + i * ((hi2 - lo2) / 28) END AS e FROM adj, range(0, 29) t(i)),
bins AS (SELECT b.i AS bin, CASE WHEN a.i = 0 AND NOT flat THEN lo - 0.001 * (hi - lo) ELSE a.e END AS "left",
                b.e AS "right"
         FROM edges a JOIN edges b ON b.i = a.i + 1, adj),
counted AS (SELECT bin, count(inv.receiptId) AS receipts FROM bins
            LEFT JOIN inv ON CAST(inv.finalAmount AS DOUBLE) > "left" AND CAST(inv.finalAmount AS DOUBLE) <= "right"
            GROUP BY bin)"""
    return {
        "normalize_sales": f"WITH {norm}\nSELECT * FROM norm",
        "invoice_level": f"WITH {inv}\nSELECT * FROM inv",
        "platform_distribution": f"""WITH {inv},
c AS (SELECT display_platform AS platform, count(*) AS receipts FROM inv GROUP BY 1)
SELECT row_number() OVER (ORDER BY receipts DESC, platform) AS rank, platform, receipts,
       100.0::DOUBLE * receipts / sum(receipts) OVER () AS share_pct FROM c""",
        "basket_size_distribution": f"WITH {inv}\nSELECT item_count, count(*) AS receipts FROM inv GROUP BY 1",
        "amount_histogram": f"""{hist}
SELECT CAST(bin AS INTEGER) AS bin, "left", "right", ("left" + "right") / 2 AS centre, "right" - "left" AS width,
       receipts FROM bins JOIN counted USING (bin)""",
        "smoothed_histogram": f"""{hist}
SELECT CAST(bin AS INTEGER) AS bin, ("left" + "right") / 2 AS centre, receipts,
       avg(receipts) OVER (ORDER BY bin ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed
FROM bins JOIN counted USING (bin)""",
        "top_brands_by_lines": f"""WITH {norm},
c AS (SELECT display_brand AS brand, count(*) AS lines FROM norm GROUP BY 1)
SELECT row_number() OVER (ORDER BY lines DESC, brand) AS rank, brand, lines FROM c ORDER BY rank LIMIT 8""",
        "monthly_trend": f"""WITH {inv},
d AS (SELECT {month} AS month, display_platform AS platform FROM inv WHERE receipt_ts IS NOT NULL),
c AS (SELECT month, platform, count(*) AS receipts FROM d GROUP BY 1, 2)
SELECT m.month, p.platform, coalesce(c.receipts, 0) AS receipts
FROM (SELECT DISTINCT month FROM d) m CROSS JOIN (SELECT DISTINCT platform FROM d) p
LEFT JOIN c ON c.month = m.month AND c.platform = p.platform""",
        "platform_sales_summary": f"""WITH {inv},
a AS (SELECT display_platform AS platform, count(*) AS receipts, avg(finalAmount) AS avg_final_amount,
             CAST(sum(finalAmount) AS BIGINT) AS total_final_amount, avg(item_count) AS avg_item_count,
             avg(total_quantity) AS avg_quantity FROM inv GROUP BY 1)
SELECT row_number() OVER (ORDER BY receipts DESC, platform) AS rank, * FROM a""",
        "monthly_basket_kpis": f"""WITH {inv}
SELECT {month} AS month, display_platform AS platform, count(*) AS receipts, avg(item_count) AS avg_item_count,
       CAST(sum(finalAmount) AS BIGINT) AS total_amount, avg(finalAmount) AS avg_amount
FROM inv WHERE receipt_ts IS NOT NULL GROUP BY 1, 2""",
        "brand_revenue_by_platform": f"""
WITH d AS (SELECT DISTINCT ON (receiptId, itemIndex) * FROM receipt_lines)
SELECT {label('platform')} AS platform, {label('brand')} AS brand, count(*) AS lines,
       count(DISTINCT receiptId) AS receipts, CAST(sum(quantity * unitPrice) AS BIGINT) AS revenue
FROM d GROUP BY 1, 2""",
        "approx_top_products": f"""
WITH l AS ({INVOICE_LINES_SQL}), c AS (SELECT product_key, count(*) AS est_lines FROM l GROUP BY 1)
SELECT row_number() OVER (ORDER BY est_lines DESC, product_key) AS rank, product_key, est_lines
FROM c ORDER BY rank LIMIT 20""",
        "late_receipt_monitor": f"""
WITH r AS (SELECT DISTINCT ON (receiptId, ingestTime) * FROM receipts WHERE receiptId IS NOT NULL
           ORDER BY receiptId, ingestTime, platform NULLS FIRST, receiptDateTime NULLS FIRST),
t AS (SELECT CAST(ingestTime AS DATE) AS arrival_day, coalesce(lower(trim(platform)), 'unknown') AS platform,
             {day_first('receiptDateTime')} AS ts, ingestTime FROM r)
SELECT arrival_day, platform, count(*) AS arrived,
       count(*) FILTER (WHERE ingestTime > ts + INTERVAL 1 DAY) AS late, count(*) FILTER (WHERE ts IS NULL) AS bad_time
FROM t GROUP BY 1, 2""",
    }


_SALES_SQL = _sales_sql()
NORMALIZE_SALES_SQL = _SALES_SQL["normalize_sales"]
INVOICE_LEVEL_SQL = _SALES_SQL["invoice_level"]
PLATFORM_DISTRIBUTION_SQL = _SALES_SQL["platform_distribution"]
BASKET_SIZE_DISTRIBUTION_SQL = _SALES_SQL["basket_size_distribution"]
AMOUNT_HISTOGRAM_SQL = _SALES_SQL["amount_histogram"]
SMOOTHED_HISTOGRAM_SQL = _SALES_SQL["smoothed_histogram"]
TOP_BRANDS_BY_LINES_SQL = _SALES_SQL["top_brands_by_lines"]
MONTHLY_TREND_SQL = _SALES_SQL["monthly_trend"]
PLATFORM_SALES_SUMMARY_SQL = _SALES_SQL["platform_sales_summary"]
MONTHLY_BASKET_KPIS_SQL = _SALES_SQL["monthly_basket_kpis"]
BRAND_REVENUE_BY_PLATFORM_SQL = _SALES_SQL["brand_revenue_by_platform"]
APPROX_TOP_PRODUCTS_SQL = _SALES_SQL["approx_top_products"]
LATE_RECEIPT_MONITOR_SQL = _SALES_SQL["late_receipt_monitor"]
