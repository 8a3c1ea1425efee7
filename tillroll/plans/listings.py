"""Listing jobs: cleanup, product resolution, balancing, sampling and the co-purchase graph."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import rank_within
from tillroll.operators import graph as G
from tillroll.operators import listings as L
from tillroll.operators import matching
from tillroll.operators import sampling as S
from tillroll.sources.tables import read_table, write_csv, write_parquet

LISTINGS = "listings"
DEFAULT_SEED = 42
log = logging.getLogger(__name__)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_master(read_table(spark, data_dir, LISTINGS, file_order=True))


def clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled listing cleaned to fixed types and defaults."""
    return _clean(spark, data_dir).select(*L.MASTER_COLUMNS)


def sellable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with a positive price that are not appliances."""
    return L.sellable_listings(_clean(spark, data_dir)).select(
        "product_id", "product_name", "brand", "category", "sale_price", "rating_count", "frequently_bought",
        "platform")


def listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop, base product id and merge key of every cleaned listing."""
    return L.key_listings(_clean(spark, data_dir)).select("product_id", "platform_key", "base_id", "product_key")


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.key_listings(L.sellable_listings(_clean(spark, data_dir)))


def merged_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per product key with voted name and brand."""
    return L.merge_variants(_keyed(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery category of each merged product."""
    merged = L.merge_variants(_keyed(spark, data_dir))
    return merged.select("product_key", "product_name",
                         L.classify(F.col("product_name"), F.col("raw_category")).alias("category"))


def robust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median variant price per product key after repairing tenfold errors."""
    return L.robust_prices(_keyed(spark, data_dir))


def capped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust prices capped, with an extra cut for sprays."""
    keyed = _keyed(spark, data_dir)
    names = L.merge_variants(keyed).select("product_key", "product_name")
    prices = L.robust_prices(keyed).join(names, "product_key")
    return prices.select("product_key", "robust_price",
                         L.cap_price(F.col("robust_price"), F.col("product_name")).alias("unitPrice"))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sellable product per shop and base id."""
    return L.build_products(_clean(spark, data_dir))


def write_products(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned master and the products table.

    If no product remains, the job fails and leaves the tables of an earlier run as they are.
    """
    clean = _clean(spark, data_dir).persist()
    products = L.build_products(clean).persist()
    try:
        if products.isEmpty():
            raise ValueError("no sellable product remains after cleaning the listings")
        write_csv(clean.select(*L.MASTER_COLUMNS), os.path.join(out_dir, "product_master_clean"))
        path = os.path.join(out_dir, "products")
        write_parquet(products, path)
    finally:
        products.unpersist()
        clean.unpersist()
    return spark.read.parquet(path)


def sold_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each product is sold by weight."""
    products = build_products(spark, data_dir)
    return products.select("product_id", "category",
                           L.sold_by_weight(F.col("product_name"), F.col("category")).alias("sold_by_weight"))


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop's products cost in the other shops, matched by name."""
    return matching.cross_shop_prices(build_products(spark, data_dir))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop lacks that others offer, most widespread and best known first."""
    return matching.assortment_gaps(build_products(spark, data_dir))


def platform_counts(products: DataFrame) -> dict[str, int]:
    """Products per platform (one small row per shop)."""
    return {r["platform"]: r["n"] for r in products.groupBy("platform").agg(F.count(F.lit(1)).alias("n")).collect()}


def downsample(products: DataFrame, pattern: str = "lotte", seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict]:
    """Cut each platform whose name contains ``pattern`` to the mean size of the others.

    Returns the balanced products and a report ``{platform: (before, after)}``.
    """
    before = platform_counts(products)
    dominant = {p for p in before if pattern in (p or "")}
    others = [n for p, n in before.items() if p not in dominant]
    if not others or not dominant:
        return products, {p: (n, n) for p, n in before.items()}
    target = max(1, round(sum(others) / len(others)))
    is_dom = F.coalesce(F.col("platform"), F.lit("")).contains(pattern)
    dom = (products.where(is_dom).withColumn("_u", S.seeded_uniform(seed, F.col("product_id")))
           .withColumn("_k", F.lit(target)))
    kept = S.smallest_per_group(dom, "platform", "_u", "_k", groups=len(before)).drop("_u", "_k")
    balanced = products.where(~is_dom).unionByName(kept).persist()
    report = {p: (n, min(n, target) if p in dominant else n) for p, n in before.items()}
    for p, (b, a) in sorted(report.items()):
        log.info("platform %s: %d products before balancing, %d after", p, b, a)
    return balanced, report


def downsample_dominant(spark: SparkSession, data_dir: str, pattern: str = "lotte",
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Products with dominant shops cut to the mean size of the others."""
    products = build_products(spark, data_dir).persist()
    balanced, _ = downsample(products, pattern, seed)
    return balanced.select("product_id", "platform", "product_name", "unitPrice")


def quota_sample(spark: SparkSession, data_dir: str, total: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A popularity-weighted sample with per-shop quotas summing to ``total``.

    The products feed the quota table and every step of the per-shop draw,
    so they are built once and kept.
    """
    products = build_products(spark, data_dir).persist()
    shops = products.select("platform").distinct()
    n_shops = shops.count()
    w = rank_within([], [F.col("platform")])
    k = F.count(F.lit(1)).over(Window.partitionBy())
    quotas = shops.withColumn("_i", w).withColumn("_n", k).select(
        "platform", (F.floor(F.lit(total) / F.col("_n")) + F.when(F.col("_i") <= F.lit(total) % F.col("_n"), 1)
                     .otherwise(0)).cast("long").alias("_k"))
    keyed = (products.join(F.broadcast(quotas) if n_shops <= S.BROADCAST_GROUPS else quotas, "platform")
             .withColumn("_key", S.weighted_key(S.seeded_uniform(seed, F.col("product_id")),
                                                F.greatest(F.col("rating_count"), F.lit(1)))))
    drawn = S.smallest_per_group(keyed, "platform", "_key", "_k", groups=n_shops)
    return drawn.select("platform", rank_within(["platform"], [F.col("_key"), F.col("product_id")]).alias("draw_order"),
                        "product_id", "rating_count")


def product_copurchase_edges(spark: SparkSession, data_dir: str, pattern: str = "lotte",
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Co-purchase edges between products of a shop, after balancing the dominant shop."""
    products = build_products(spark, data_dir).persist()
    balanced, report = downsample(products, pattern, seed)
    return G.copurchase_edges(balanced, sum(a for _, a in report.values()))


# Reference SQL (DuckDB, tables registered as views by name) for the listing jobs.
def _listing_sql() -> dict[str, str]:
    from tillroll.plans.sql_fragments import PLAIN_NUMBER, WS, key, label, text

    def fold(x: str) -> str:
        trimmed = f"regexp_replace(lower(coalesce({x}, '')), '^{WS}+|{WS}+$', '', 'g')"
        return f"regexp_replace(strip_accents({trimmed}), '{WS}+', ' ', 'g')"

    def whole(x: str) -> str:
        t = text(x)
        return (f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN "
                f"greatest(coalesce(TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT), 0), 0) ELSE 0 END)")

    def any_part(x: str, parts) -> str:
        return "(" + " OR ".join(f"contains({x}, '{p}')" for p in parts) + ")"

    def tok(x: str, words) -> str:
        return f"list_has_any(regexp_extract_all({x}, '[a-z0-9]+'), {list(words)!r})"

    low_name = f"lower({text('product_name')})"
    clean = f"""
raw AS (SELECT *, row_number() OVER () AS ro FROM listings),
clean AS (
  SELECT {text('product_id')} AS product_id,
         CASE WHEN {low_name} = '' THEN 'san pham' ELSE {low_name} END AS product_name,
         {label('brand')} AS brand, {text('category')} AS category, {whole('original_price')} AS original_price,
         {whole('sale_price')} AS sale_price, {whole('rating_count')} AS rating_count,
         lower({text('frequently_bought')}) AS frequently_bought, {text('shop_type')} AS shop_type,
         {text('discount_percent')} AS discount_percent, {label('platform')} AS platform,
         {text('thumbnail_url')} AS thumbnail_url, {label('source_platform')} AS source_platform,
         {text('product_url')} AS product_url, {text('crawl_timestamp')} AS crawl_timestamp, ro
  FROM raw WHERE {text('product_id')} <> '')"""
    fname, fcat = fold("product_name"), fold("category")
    appliance = (f"({tok(fname, L.APPLIANCE_NAME_TOKENS)} OR {any_part(fname, L.APPLIANCE_NAME_PARTS)} "
                 f"OR {any_part(fcat, L.APPLIANCE_CATEGORY_PARTS)})")
    sellable = f"{clean},\nsellable AS (SELECT * FROM clean WHERE sale_price > 0 AND NOT {appliance})"
    first = f"coalesce(nullif({fold('platform')}, ''), nullif({fold('source_platform')}, ''), nullif({fold('shop_type')}, ''), 'unknown')"
    keyed_cols = f"""CASE WHEN contains({first}, 'winmart') THEN 'winmart' ELSE {first} END AS platform_key,
         CASE WHEN product_id <> '' THEN regexp_replace(product_id, '_v[0-9]+$', '') ELSE {fold('product_name')} END AS base_id"""
    keyed = f"""{sellable},
k0 AS (SELECT *, {keyed_cols} FROM sellable),
keyed AS (SELECT *, platform_key || '::' || base_id AS product_key FROM k0)"""
    name_key = f"coalesce(nullif({key('product_name')}, ''), 'san pham')"
    brand_key = f"coalesce(nullif({key('brand')}, ''), 'san pham')"

    def vote(value: str, alias: str) -> str:
        return f"""
{alias}_c AS (SELECT product_key, {value} AS v, count(*) AS n, min(ro) AS f FROM keyed GROUP BY 1, 2),
{alias}_w AS (SELECT product_key, arg_min(v, [-n, -length(v), f]) AS {alias} FROM {alias}_c GROUP BY 1)"""
    merged = f"""{keyed},{vote(name_key, 'product_name')},{vote(brand_key, 'brand')},
base AS (SELECT product_key, any_value(platform_key) AS platform_key,
                CAST(greatest(max(rating_count), 1) AS BIGINT) AS rating_count,
                arg_min(category, ro) AS raw_category, count(*) AS variant_rows FROM keyed GROUP BY 1),
rel AS (SELECT product_key, list_sort(list_distinct(list(r))) AS frequently_bought FROM (
          SELECT product_key, {key('t')} AS r FROM (SELECT product_key, unnest(string_split(frequently_bought, ',')) AS t
          FROM keyed)) WHERE r <> '' GROUP BY 1),
merged AS (SELECT base.product_key, platform_key, product_name, brand, rating_count, raw_category,
                  coalesce(frequently_bought, []) AS frequently_bought, variant_rows
           FROM base JOIN product_name_w USING (product_key) JOIN brand_w USING (product_key)
           LEFT JOIN rel USING (product_key))"""
    fmname, fraw = fold("product_name"), fold("raw_category")
    category = "CASE " + " ".join(
        f"WHEN {any_part(fmname, parts)}"
        + (f" OR {tok(fmname, toks)}" if toks else "")
        + (f" OR contains({fraw}, '{L.DRINK_CATEGORY_PART}')" if cat == "DoUong" else "")
        + f" THEN '{cat}'" for cat, parts, toks in L.CATEGORY_RULES) + " ELSE 'Khac' END"
    prices = f"""
pr AS (SELECT product_key, sale_price AS p FROM keyed WHERE sale_price > 0),
bounds AS (SELECT product_key, count(*) AS price_count, min(p) AS lo, max(p) AS hi FROM pr GROUP BY 1),
rep AS (SELECT pr.product_key, CASE WHEN price_count >= 2 AND hi / lo >= 8 AND hi / lo <= 12 AND p >= lo * 7
                                    THEN round_even(p / 10, 0) ELSE CAST(p AS DOUBLE) END AS p
        FROM pr JOIN bounds USING (product_key)),
robust AS (SELECT product_key, price_count,
                  CAST(round_even((SELECT quantile_cont(rep.p, 0.5) FROM rep WHERE rep.product_key = b.product_key), 0)
                       AS BIGINT) AS robust_price FROM bounds b)"""

    def cap(p: str, name: str) -> str:
        tenfold = f"(CASE WHEN {p} > {L.TENFOLD_CAP} THEN CAST(round_even({p} / 10, 0) AS BIGINT) ELSE {p} END)"
        cut = (f"(CASE WHEN {tenfold} > {L.SPRAY_CAP} AND {any_part(fold(name), L.SPRAY_PARTS)} "
               f"THEN CAST(round_even({tenfold} / 10, 0) AS BIGINT) ELSE {tenfold} END)")
        return (f"(CASE WHEN {p} <= 0 THEN 0 WHEN {p} > {L.HARD_CAP} THEN {L.HARD_CAP_PRICE} "
                f"ELSE greatest({cut}, {L.PRICE_FLOOR}) END)")
    products = f"""{merged},{prices},
prod AS (SELECT m.product_key AS product_id, product_name, brand, {cap('robust_price', 'product_name')} AS unitPrice,
                rating_count, {category} AS category, platform_key AS platform, frequently_bought
         FROM merged m JOIN robust USING (product_key))"""
    fp = fold("product_name")
    weight = (f"CASE WHEN {any_part(fp, L.PACK_PARTS)} THEN false WHEN {any_part(fp, L.WEIGHT_PARTS)} THEN true "
              f"WHEN category = 'Rau' THEN true WHEN category = 'Thit' AND {any_part(fp, L.FRESH_MEAT_PARTS)} "
              f"THEN true ELSE false END")
    words = f"list_sort(list_distinct(regexp_extract_all({fp}, '[\\p{{L}}\\p{{Nd}}]+')))"
    common = "len(list_intersect(a.words, b.words))"
    cross_shop = f"""WITH {products},
goods AS (SELECT platform, product_name, min(unitPrice) AS price, {words} AS words FROM prod
          WHERE unitPrice > 0 AND platform <> 'unknown' AND product_name <> 'san pham' GROUP BY platform, product_name),
met AS (SELECT a.platform, a.product_name, b.platform AS other_platform, b.product_name AS other_name,
               {common} / (len(a.words) + len(b.words) - {common}) AS similarity, a.price, b.price AS other_price
        FROM goods a JOIN goods b ON a.platform <> b.platform AND len(a.words) > 0 AND len(b.words) > 0
        AND list_filter(a.words, lambda w: regexp_matches(w, '\\p{{Nd}}')) = list_filter(b.words, lambda w: regexp_matches(w, '\\p{{Nd}}')))
SELECT *, other_price - price AS difference FROM met WHERE similarity >= 0.8
QUALIFY row_number() OVER (PARTITION BY platform, product_name, other_platform ORDER BY similarity DESC, other_price, other_name) = 1"""
    master_cols = ", ".join(L.MASTER_COLUMNS)
    return {
        "clean_master": f"WITH {clean}\nSELECT {master_cols} FROM clean",
        "sellable_listings": f"""WITH {sellable}
SELECT product_id, product_name, brand, category, sale_price, rating_count, frequently_bought, platform FROM sellable""",
        "listing_keys": f"""WITH {clean},
k0 AS (SELECT *, {keyed_cols} FROM clean)
SELECT product_id, platform_key, base_id, platform_key || '::' || base_id AS product_key FROM k0""",
        "merged_variants": f"WITH {merged}\nSELECT * FROM merged",
        "product_categories": f"WITH {merged}\nSELECT product_key, product_name, {category} AS category FROM merged",
        "robust_prices": f"WITH {keyed},{prices}\nSELECT product_key, price_count, robust_price FROM robust",
        "capped_prices": f"""WITH {merged},{prices}
SELECT product_key, robust_price, {cap('robust_price', 'product_name')} AS unitPrice
FROM robust JOIN merged USING (product_key)""",
        "build_products": f"WITH {products}\nSELECT * FROM prod WHERE unitPrice > 0",
        "cross_shop_prices": cross_shop,
        "sold_by_weight": f"WITH {products}\nSELECT product_id, category, {weight} AS sold_by_weight FROM prod WHERE unitPrice > 0",
    }


_LISTING_SQL = _listing_sql()
CLEAN_MASTER_SQL = _LISTING_SQL["clean_master"]
SELLABLE_LISTINGS_SQL = _LISTING_SQL["sellable_listings"]
LISTING_KEYS_SQL = _LISTING_SQL["listing_keys"]
MERGED_VARIANTS_SQL = _LISTING_SQL["merged_variants"]
PRODUCT_CATEGORIES_SQL = _LISTING_SQL["product_categories"]
ROBUST_PRICES_SQL = _LISTING_SQL["robust_prices"]
CAPPED_PRICES_SQL = _LISTING_SQL["capped_prices"]
BUILD_PRODUCTS_SQL = _LISTING_SQL["build_products"]
SOLD_BY_WEIGHT_SQL = _LISTING_SQL["sold_by_weight"]
CROSS_SHOP_PRICES_SQL = _LISTING_SQL["cross_shop_prices"]
