"""Recommendation and catalog jobs over the wide receipts table."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import mining as M
from tillroll.operators import receipts as R
from tillroll.operators import recommend as C
from tillroll.operators import suggest
from tillroll.sources.tables import read_table, require_columns, write_csv

RECEIPTS = "receipts"
REFRESH_PARAMS = M.MiningParams(0.02, 0.30, 1.20, 2)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = read_table(spark, data_dir, RECEIPTS, file_order=True)
    return R.invoice_lines(receipts)


def _strict_rules(spark: SparkSession, data_dir: str, params: M.MiningParams = REFRESH_PARAMS) -> DataFrame:
    return _rules_of(read_table(spark, data_dir, RECEIPTS), params)


def _rules_of(receipts: DataFrame, params: M.MiningParams) -> DataFrame:
    require_columns(receipts, ["productNames"], RECEIPTS)
    mined = M.mine_itemsets(M.baskets(receipts), params.min_support, params.max_len)
    return M.association_rules(mined.itemsets, params.min_confidence, params.min_lift, mined.rows)


def fallback_support(min_support: float) -> float:
    """Support used by the fallback tier: max(0.0002, min_support / 80)."""
    return max(0.0002, min_support / 80)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict 'bought together' lists from pair rules at support 0.02."""
    return C.rule_recommendations(_strict_rules(spark, data_dir))


def reverse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict lists plus mirrored consequent-to-antecedent suggestions."""
    return C.reverse_recommendations(_strict_rules(spark, data_dir))


def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence statistics of every pair of products bought together."""
    return C.pair_statistics(_lines(spark, data_dir))


def fallback_recommendations(spark: SparkSession, data_dir: str, min_support: float = 0.0005,
                             min_lift: float = 1.1) -> DataFrame:
    """Recommendations from raw pair statistics at very low support."""
    stats = C.pair_statistics(_lines(spark, data_dir), min_support=min_support)
    return C.fallback_recommendations(stats, min_support, min_lift)


def recommendation_refresh(spark: SparkSession, data_dir: str,
                           params: M.MiningParams = REFRESH_PARAMS, lines: DataFrame | None = None) -> DataFrame:
    """The two-tier recommendation lists: strict rules first, pair statistics otherwise.

    ``lines`` are the receipt lines when the caller already has them.
    """
    return _lists_of(read_table(spark, data_dir, RECEIPTS), lines if lines is not None else _lines(spark, data_dir), params)


def _lists_of(receipts: DataFrame, lines: DataFrame, params: M.MiningParams) -> DataFrame:
    low = fallback_support(params.min_support)
    return C.tiered_recommendations(C.rule_recommendations(_rules_of(receipts, params)),
                                    C.fallback_recommendations(C.pair_statistics(lines, min_support=low), low, 1.1))


BACKTEST_CUTOFF = "2025-04-01 00:00:00"


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF,
                            params: M.MiningParams = REFRESH_PARAMS) -> DataFrame:
    """How often the lists made before ``cutoff`` name what later receipts hold, per tier.

    Receipts that were first sent before the cutoff take no part in the test, even if they are sent again.
    """
    receipts = read_table(spark, data_dir, RECEIPTS)
    early = F.col("ingestTime") < F.lit(cutoff).cast("timestamp_ntz")
    training = receipts.where(early)
    lists = _lists_of(training, R.invoice_lines(training), params)
    later = receipts.where(~early).join(training.select("receiptId"), "receiptId", "left_anti")
    return C.backtest(lists, M.baskets(later))


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten further products for every receipt, chosen by all that is in it."""
    return suggest.basket_suggestions(R.invoice_lines(read_table(spark, data_dir, RECEIPTS, by="receiptId")))


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop can offer instead of a product that has run out."""
    return suggest.substitute_products(R.invoice_lines(read_table(spark, data_dir, RECEIPTS)))


def _kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines kept (memory, spilling to disk) for jobs that read them twice."""
    return _lines(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def write_refresh(spark: SparkSession, data_dir: str, out_dir: str,
                  params: M.MiningParams = REFRESH_PARAMS) -> DataFrame:
    """Rebuild and write the catalog, the tagged rule export and the recommendation lists."""
    rules = _strict_rules(spark, data_dir, params).persist()
    catalog = C.product_catalog(_lines(spark, data_dir))
    write_csv(catalog, os.path.join(out_dir, "product_catalog"))
    write_csv(M.tagged_pair_rules(rules), os.path.join(out_dir, "rules_export"),
              ["rank", "antecedent", "consequent", "support", "confidence", "lift", "strategy_tag"])
    low = fallback_support(params.min_support)
    recs = C.tiered_recommendations(
        C.rule_recommendations(rules),
        C.fallback_recommendations(C.pair_statistics(_lines(spark, data_dir), min_support=low), low, 1.1))
    write_csv(recs, os.path.join(out_dir, "recommendations"))
    return recs


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales catalog with dense product ids by popularity."""
    return C.product_catalog(_lines(spark, data_dir))


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 catalog products per search request matching its pattern."""
    return C.search_catalog(product_catalog(spark, data_dir), read_table(spark, data_dir, "search_terms"))


def invalid_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests whose pattern is invalid."""
    return C.invalid_searches(read_table(spark, data_dir, "search_terms"))


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail requests resolved by catalog id or exact product key."""
    catalog = product_catalog(spark, data_dir).persist()
    rows = catalog.count()
    return C.lookup_products(catalog, read_table(spark, data_dir, "detail_requests"), rows)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog product's first ten recommendations with catalog details."""
    lines = _kept_lines(spark, data_dir)
    return C.product_recommendations(C.product_catalog(lines),
                                     recommendation_refresh(spark, data_dir, lines=lines))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalog products per platform with at least one recommendation."""
    lines = _kept_lines(spark, data_dir)
    return C.recommendation_coverage(C.product_catalog(lines),
                                     recommendation_refresh(spark, data_dir, lines=lines))


# Reference SQL (DuckDB, tables registered as views by name) for the
# recommendation and catalog jobs.
def _recommend_sql() -> dict[str, str]:
    from tillroll.plans.mining import BASKETS_SQL_CTE
    from tillroll.plans.receipts import INVOICE_LINES_SQL
    from tillroll.plans.sql_fragments import key, parse_float, py_trim

    cols = "antecedent, rank, product_key, confidence, lift, support, consequent_support, score, source"
    rank = "row_number() OVER (PARTITION BY antecedent ORDER BY score DESC, lift DESC, confidence DESC, product_key)"
    strict_rows = f"""{BASKETS_SQL_CTE},
it AS (SELECT item, count(*) AS c FROM exploded GROUP BY item),
pr AS (SELECT x.item AS a, y.item AS b, count(*) AS c FROM exploded x JOIN exploded y
       ON x.bid = y.bid AND x.item < y.item GROUP BY 1, 2),
sides AS (SELECT a AS antecedent, b AS consequent, c FROM pr UNION ALL SELECT b, a, c FROM pr),
m AS (SELECT s.antecedent, s.consequent, s.c / t.n AS support, ia.c / t.n AS sa, ic.c / t.n AS sc
      FROM sides s JOIN it ia ON ia.item = s.antecedent JOIN it ic ON ic.item = s.consequent, total t),
r AS (SELECT *, support / sa AS confidence, support / sa / sc AS lift FROM m
      WHERE support >= 0.02 AND sa >= 0.02 AND sc >= 0.02),
kept AS (SELECT * FROM r WHERE confidence >= 0.30 AND lift >= 1.20 AND antecedent <> consequent
         AND antecedent <> '' AND consequent <> '' AND NOT contains(antecedent, 'san pham bo sung')
         AND NOT contains(consequent, 'san pham bo sung') AND confidence >= 0.03 AND lift > 1 AND support > 0
         AND sc < 0.45),
strict AS (SELECT antecedent, consequent AS product_key, confidence, lift, support, sc AS consequent_support, sa,
                  confidence * least(lift, 8.0::DOUBLE) * greatest(0.01::DOUBLE, sqrt(support))
                    * greatest(0.05::DOUBLE, pow(1 - sc, 1.5::DOUBLE)) AS score,
                  'association_rule' AS source FROM kept)"""
    lines = f"lines AS ({INVOICE_LINES_SQL})"

    def pair_stats(min_support: str | None) -> str:
        keep = f"WHERE c / n >= {min_support}" if min_support else ""
        return f"""{lines},
rp AS (SELECT DISTINCT receipt_id, product_key FROM lines),
tot AS (SELECT count(DISTINCT receipt_id)::DOUBLE AS n FROM rp),
itc AS (SELECT product_key, count(*) AS c FROM rp GROUP BY 1),
itk AS (SELECT product_key, c FROM itc, tot {keep}),
rpk AS (SELECT rp.* FROM rp JOIN itk USING (product_key)),
pc AS (SELECT x.product_key AS item_a, y.product_key AS item_b, count(*) AS pair_count
       FROM rpk x JOIN rpk y ON x.receipt_id = y.receipt_id AND x.product_key < y.product_key GROUP BY 1, 2),
stats AS (SELECT item_a, item_b, pair_count, pair_count / n AS support, a.c / n AS support_a, b.c / n AS support_b,
                 (pair_count / n) / ((a.c / n) * (b.c / n)) AS lift, pair_count / a.c AS confidence_ab,
                 pair_count / b.c AS confidence_ba
          FROM pc JOIN itk a ON a.product_key = item_a JOIN itk b ON b.product_key = item_b, tot)"""

    def fallback(min_support: str, min_lift: str) -> str:
        return f"""{pair_stats(min_support)},
kp AS (SELECT * FROM stats WHERE support >= {min_support} AND lift >= greatest({min_lift}, 1.0)),
dirs AS (SELECT item_a AS antecedent, item_b AS product_key, confidence_ab AS confidence, support_b AS consequent_support,
                lift, support FROM kp
         UNION ALL SELECT item_b, item_a, confidence_ba, support_a, lift, support FROM kp),
fb AS (SELECT antecedent, product_key, confidence, lift, support, consequent_support,
              confidence * least(lift, 8.0::DOUBLE) * sqrt(support)
                * greatest(0.05::DOUBLE, pow(1 - consequent_support, 1.5::DOUBLE)) AS score,
              'association_rule_pair' AS source
       FROM dirs WHERE confidence >= 0.03 AND consequent_support < 0.45)"""
    reverse = f"""WITH {strict_rows},
rev AS (SELECT product_key AS antecedent, antecedent AS product_key, support / consequent_support AS confidence, lift,
               support, sa AS consequent_support FROM strict),
rev2 AS (SELECT *, confidence * least(lift, 8.0::DOUBLE) * greatest(0.01::DOUBLE, sqrt(support))
                     * greatest(0.05::DOUBLE, pow(1 - consequent_support, 1.5::DOUBLE)) AS score,
                'association_rule_reverse' AS source
         FROM rev WHERE confidence >= 0.03 AND consequent_support < 0.45),
both_dirs AS (SELECT antecedent, product_key, confidence, lift, support, consequent_support, score, source, 1 AS fwd
              FROM strict
              UNION ALL SELECT antecedent, product_key, confidence, lift, support, consequent_support, score, source, 0
              FROM rev2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY antecedent, product_key
                                                    ORDER BY CAST(format('{{:.11e}}', score) AS DOUBLE) DESC, fwd DESC) AS k
                        FROM both_dirs) WHERE k = 1)
SELECT antecedent, {rank} AS rank, product_key, confidence, lift, support, consequent_support, score, source FROM best"""
    refresh = f"""WITH {strict_rows}, {fallback('0.00025', '1.1')},
s AS (SELECT antecedent, {rank} AS rank, product_key, confidence, lift, support, consequent_support, score, source
      FROM strict),
f AS (SELECT antecedent, {rank} AS rank, product_key, confidence, lift, support, consequent_support, score, source
      FROM fb)
SELECT * FROM s UNION ALL SELECT * FROM f WHERE antecedent NOT IN (SELECT antecedent FROM s)"""
    catalog = f"""
cr AS (SELECT *, row_number() OVER () AS ro FROM receipts WHERE productNames IS NOT NULL),
ce AS (SELECT ro, receiptId, coalesce(platform, 'unknown') AS platform, string_split(quantities, '|') AS q,
              string_split(unitPrices, '|') AS p, string_split(lineAmounts, '|') AS a,
              unnest(string_split(productNames, '|')) AS name,
              unnest(range(1, len(string_split(productNames, '|')) + 1)) AS pos FROM cr),
cl AS (SELECT ro, pos, receiptId AS receipt_id, {py_trim('name')} AS product_name, {key('name')} AS product_key,
              {parse_float(py_trim('q[pos]'), '1.0')} AS quantity, {parse_float(py_trim('p[pos]'), '0.0')} AS unit_price,
              {parse_float(py_trim('a[pos]'), '0.0')} AS line_amount, platform FROM ce
       WHERE {key('name')} <> '' AND NOT contains({key('name')}, 'san pham bo sung')),
cagg AS (SELECT product_key, arg_min(product_name, [ro, pos]) AS product_name,
                count(DISTINCT receipt_id) AS order_count, count(*) AS line_count, sum(quantity) AS total_quantity,
                avg(unit_price) AS avg_unit_price, sum(line_amount) AS total_revenue,
                arg_min(platform, [ro, pos]) AS platform_example FROM cl GROUP BY 1),
catalog AS (SELECT row_number() OVER (ORDER BY order_count DESC, line_count DESC, product_key) AS product_id, *
            FROM cagg)"""
    backtest = f"""
WITH training AS (SELECT * FROM receipts WHERE ingestTime < TIMESTAMP '{BACKTEST_CUTOFF}'),
lists AS (WITH receipts AS (SELECT * FROM training) SELECT * FROM ({refresh}) WHERE rank <= 10),
baskets AS (WITH receipts AS (SELECT * FROM main.receipts r WHERE ingestTime >= TIMESTAMP '{BACKTEST_CUTOFF}'
                              AND NOT EXISTS (SELECT 1 FROM training t WHERE t.receiptId = r.receiptId)),
            {BASKETS_SQL_CTE} SELECT bid, item FROM exploded),
trials AS (SELECT bid, item FROM baskets QUALIFY count(*) OVER (PARTITION BY bid) >= 2),
hits AS (SELECT DISTINCT t.bid, t.item FROM trials t JOIN lists l ON l.antecedent = t.item
         JOIN trials o ON o.bid = t.bid AND o.item = l.product_key AND o.item <> t.item),
tiers AS (SELECT DISTINCT antecedent, source FROM lists)
SELECT coalesce(source, 'none') AS source, count(*) AS trials, count(h.bid) AS hits, count(h.bid) / count(*) AS hit_rate
FROM trials t LEFT JOIN tiers ON antecedent = t.item LEFT JOIN hits h ON h.bid = t.bid AND h.item = t.item GROUP BY 1"""
    return {
        "recommendation_backtest": backtest,
        "rule_recommendations": f"""WITH {strict_rows}
SELECT antecedent, {rank} AS rank, product_key, confidence, lift, support, consequent_support, score, source FROM strict""",
        "reverse_recommendations": reverse,
        "pair_statistics": f"WITH {pair_stats(None)}\nSELECT * FROM stats",
        "fallback_recommendations": f"""WITH {fallback('0.0005', '1.1')}
SELECT antecedent, {rank} AS rank, product_key, confidence, lift, support, consequent_support, score, source FROM fb""",
        "recommendation_refresh": refresh,
        "product_catalog": f"""WITH {catalog}
SELECT product_id, product_key, product_name, order_count, line_count, total_quantity, avg_unit_price, total_revenue,
       platform_example FROM catalog""",
        "lookup_products": f"""WITH {catalog}
SELECT r.request_id, c.product_id, c.product_key, c.product_name, c.order_count, c.total_revenue
FROM detail_requests r JOIN catalog c ON (r.product_id IS NOT NULL AND c.product_id = r.product_id)
  OR (r.product_id IS NULL AND r.product_key IS NOT NULL AND c.product_key = r.product_key)""",
        "product_recommendations": f"""WITH {catalog}, recs AS ({refresh})
SELECT a.product_id, r.rank, b.product_id AS rec_product_id, b.product_key AS rec_product_key,
       b.product_name AS rec_product_name, r.score, r.confidence, r.lift, r.source
FROM recs r JOIN catalog a ON a.product_key = r.antecedent JOIN catalog b ON b.product_key = r.product_key
WHERE r.rank <= 10""",
        "recommendation_coverage": f"""WITH {catalog}, recs AS ({refresh}),
pa AS (SELECT antecedent, max(CASE WHEN source = 'association_rule' THEN 1 ELSE 0 END) AS st FROM recs GROUP BY 1)
SELECT platform_example AS platform, count(*) AS products, count(pa.st) AS with_recs,
       CAST(coalesce(sum(pa.st), 0) AS BIGINT) AS strict, count(pa.st) / count(*) AS share
FROM catalog LEFT JOIN pa ON pa.antecedent = catalog.product_key GROUP BY 1""",
    }


_RECOMMEND_SQL = _recommend_sql()
RULE_RECOMMENDATIONS_SQL = _RECOMMEND_SQL["rule_recommendations"]
REVERSE_RECOMMENDATIONS_SQL = _RECOMMEND_SQL["reverse_recommendations"]
PAIR_STATISTICS_SQL = _RECOMMEND_SQL["pair_statistics"]
FALLBACK_RECOMMENDATIONS_SQL = _RECOMMEND_SQL["fallback_recommendations"]
RECOMMENDATION_REFRESH_SQL = _RECOMMEND_SQL["recommendation_refresh"]
PRODUCT_CATALOG_SQL = _RECOMMEND_SQL["product_catalog"]
LOOKUP_PRODUCTS_SQL = _RECOMMEND_SQL["lookup_products"]
PRODUCT_RECOMMENDATIONS_SQL = _RECOMMEND_SQL["product_recommendations"]
RECOMMENDATION_COVERAGE_SQL = _RECOMMEND_SQL["recommendation_coverage"]
RECOMMENDATION_BACKTEST_SQL = _RECOMMEND_SQL["recommendation_backtest"]
