"""Assortment report jobs over crawled listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import assortment as A
from tillroll.operators import listings as L
from tillroll.sources.tables import read_table, write_csv

LISTINGS = "listings"


def _norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.normalize_assortment(read_table(spark, data_dir, LISTINGS))


def normalize_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the four known shops with cleaned brand and numeric price."""
    return _norm(spark, data_dir)


def assortment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop distinct products, mean and median price."""
    return A.assortment_summary(_norm(spark, data_dir))


def write_assortment_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the per-shop assortment summary table."""
    summary = assortment_summary(spark, data_dir)
    write_csv(summary, out_path)
    return summary


def approx_assortment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop summary with sketch-based distinct counts and medians."""
    return A.approx_assortment_summary(_norm(spark, data_dir))


def top_brands_by_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The brands with the most distinct listed products."""
    return A.top_brands_by_products(_norm(spark, data_dir), top)


def assortment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's share of listed products."""
    return A.assortment_share(A.assortment_summary(_norm(spark, data_dir)))


def listing_vs_sold_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sold price against resolved listing prices per product name."""
    products = L.build_products(L.clean_master(read_table(spark, data_dir, LISTINGS, file_order=True)))
    return A.listing_vs_sold_price(read_table(spark, data_dir, "receipt_lines"), products)


def write_assortment_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the assortment summary, top brands and shares under ``out_dir``."""
    norm = _norm(spark, data_dir).persist()
    summary = A.assortment_summary(norm)
    for name, df in {"assortment_summary": summary, "top_brands_by_products": A.top_brands_by_products(norm),
                     "assortment_share": A.assortment_share(summary)}.items():
        write_csv(df, os.path.join(out_dir, name))
    norm.unpersist()


# Reference SQL (DuckDB, tables registered as views by name) for the assortment reports.
def _assortment_sql() -> dict[str, str]:
    from tillroll.plans.sql_fragments import py_trim

    p = f"lower({py_trim('platform')})"
    price = py_trim("sale_price")
    norm = f"""
n0 AS (SELECT product_id,
              CASE WHEN contains({p}, 'bhx') THEN 'BHX' WHEN contains({p}, 'tiki') THEN 'Tiki'
                   WHEN contains({p}, 'lotte') THEN 'Lotte Mart' WHEN contains({p}, 'winmart') THEN 'WinMart' END
                AS platform,
              coalesce(lower({py_trim('brand')}), 'unknown') AS brand,
              CASE WHEN regexp_full_match({price}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                   THEN TRY_CAST({price} AS DOUBLE) END AS price, category FROM listings),
norm AS (SELECT * FROM n0 WHERE platform IS NOT NULL AND product_id IS NOT NULL AND product_id <> ''
         AND price IS NOT NULL)"""
    summary = f"""{norm},
s AS (SELECT platform, count(DISTINCT product_id) AS products, avg(price) AS avg_price,
             quantile_cont(price, 0.5) AS median_price FROM norm GROUP BY 1)"""
    return {
        "normalize_assortment": f"WITH {norm}\nSELECT * FROM norm",
        "assortment_summary": f"""WITH {summary}
SELECT row_number() OVER (ORDER BY products DESC, platform) AS rank, * FROM s""",
        "top_brands_by_products": f"""WITH {norm},
c AS (SELECT brand, count(DISTINCT product_id) AS products FROM norm GROUP BY 1)
SELECT row_number() OVER (ORDER BY products DESC, brand) AS rank, brand, products FROM c ORDER BY rank LIMIT 10""",
        "assortment_share": f"""WITH {summary}
SELECT platform, products, 100.0::DOUBLE * products / sum(products) OVER () AS share_pct FROM s""",
    }


_ASSORTMENT_SQL = _assortment_sql()
NORMALIZE_ASSORTMENT_SQL = _ASSORTMENT_SQL["normalize_assortment"]
ASSORTMENT_SUMMARY_SQL = _ASSORTMENT_SQL["assortment_summary"]
TOP_BRANDS_BY_PRODUCTS_SQL = _ASSORTMENT_SQL["top_brands_by_products"]
ASSORTMENT_SHARE_SQL = _ASSORTMENT_SQL["assortment_share"]
