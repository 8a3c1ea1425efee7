"""Mining jobs over the wide receipts table.

Each function takes a session and the folder holding the tables and returns
a DataFrame; ``export_*`` functions also write their tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import mining as M
from tillroll.sources.tables import read_table, require_columns, write_csv

RECEIPTS = "receipts"


def _baskets(spark: SparkSession, data_dir: str, keep_filler: bool = False) -> DataFrame:
    receipts = read_table(spark, data_dir, RECEIPTS)
    require_columns(receipts, ["productNames"], RECEIPTS)
    return M.baskets(receipts, keep_filler=keep_filler)


def _rules(spark: SparkSession, data_dir: str, params: M.MiningParams = M.EXPORT_PARAMS):
    mined = M.mine_itemsets(_baskets(spark, data_dir), params.min_support, params.max_len)
    rules = M.association_rules(mined.itemsets, params.min_confidence, params.min_lift, mined.rows)
    return mined, rules


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receipt row as a sorted set of product keys."""
    return _baskets(spark, data_dir)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      max_len: int = 3) -> DataFrame:
    """Item sets of one to three items in at least 1% of baskets."""
    return M.frequent_itemsets(_baskets(spark, data_dir), min_support, max_len)


def frequent_itemsets_unbounded(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Frequent item sets of any length, grown until no longer set is frequent."""
    return M.frequent_itemsets(_baskets(spark, data_dir), min_support, None)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules with their five metrics at the export thresholds."""
    return _rules(spark, data_dir)[1]


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with text sides, ranked by lift, confidence and support."""
    return M.rule_table(_rules(spark, data_dir)[1])


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every frequent single item."""
    return M.item_support(_rules(spark, data_dir)[0].itemsets)


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rules with the highest confidence."""
    return M.cross_sell(_rules(spark, data_dir)[1])


def bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten pair rules involving a rarely bought item."""
    return M.bundles(_rules(spark, data_dir)[1])


def shelf_convenience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten pair rules between two popular items."""
    return M.shelf_convenience(_rules(spark, data_dir)[1])


def shelf_stimulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten pair rules where an item is not popular."""
    return M.shelf_stimulation(_rules(spark, data_dir)[1])


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the export mining run."""
    return M.analyze(_baskets(spark, data_dir), M.EXPORT_PARAMS).summary


def pair_rules_export(spark: SparkSession, data_dir: str,
                      params: M.MiningParams = M.MiningParams(0.01, 0.30, 1.20, 2)) -> DataFrame:
    """Tagged one-to-one rules: the batch rule export.

    Only pairs are needed, so mining stops at two items: scan, prune baskets
    to frequent items, count pairs, join supports, tag.
    """
    _, rules = _rules(spark, data_dir, M.MiningParams(params.min_support, params.min_confidence,
                                                      params.min_lift, 2))
    return M.tagged_pair_rules(rules)


def export_pair_rules(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the tagged rule export as a headered CSV in its column order."""
    rules = pair_rules_export(spark, data_dir)
    write_csv(rules, out_path, ["rank", "antecedent", "consequent", "support", "confidence", "lift",
                                "strategy_tag"])
    return rules


def platform_rules(spark: SparkSession, data_dir: str,
                   params: M.MiningParams = M.MiningParams(0.01, 0.30, 1.20, 2)) -> DataFrame:
    """Pair rules mined within each shop, with supports inside the shop."""
    receipts = read_table(spark, data_dir, RECEIPTS)
    require_columns(receipts, ["productNames"], RECEIPTS)
    shop = F.coalesce(F.lower(F.btrim(F.col("platform"))), F.lit("unknown"))
    bk = (receipts.where(F.col("productNames").isNotNull())
          .select(shop.alias("platform"), M.basket_items(F.col("productNames")).alias("items"))
          .where(F.size("items") > 0))
    mined = M.mine_itemsets(bk, params.min_support, 2, group="platform")
    rules = M.association_rules(mined.itemsets, params.min_confidence, params.min_lift, mined.rows,
                                group="platform")
    return (M.pair_rules(rules).withColumn("strategy_tag", M.strategy_tag(F.col("lift")))
            .select("platform", "antecedent", "consequent", "support", "confidence", "lift", "strategy_tag"))


def basket_analysis_bundle(spark: SparkSession, data_dir: str,
                           params: M.MiningParams = M.INTERACTIVE_PARAMS) -> DataFrame:
    """The interactive analysis as one long table, from a single mining run.

    ``section`` names the part: ``summary`` (a measure in ``antecedent``, its number in ``value``), ``itemsets``
    and ``item_support`` (the items in ``antecedent``, their baskets in ``value``), ``rules`` and the shortlists
    ``cross_sell``, ``bundles``, ``shelf_convenience`` and ``shelf_stimulation``.
    """
    result = M.analyze(_baskets(spark, data_dir), params)
    columns = {"rank": "bigint", "antecedent": "string", "consequent": "string", "support": "double", "confidence": "double",
               "lift": "double", "value": "double"}

    def section(name: str, table: DataFrame, **renamed: str) -> DataFrame:
        table = table.withColumnsRenamed(renamed)
        return table.select(F.lit(name).alias("section"), *[
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])

    measures = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(c).alias("antecedent"), F.col(c).cast("double").alias("value"))
                         for i, c in enumerate(result.summary.columns, 1)])
    itemsets = M.ranked_itemsets(result.itemsets).withColumn("items", F.array_join("items", ", "))
    text = {"antecedents_str": "antecedent", "consequents_str": "consequent"}
    parts = [section("summary", result.summary.select(F.inline(measures))), section("itemsets", itemsets, items="antecedent", count="value"),
             section("item_support", result.item_support, item="antecedent", count="value"), section("rules", result.rule_table, **text),
             section("cross_sell", result.cross_sell, **text)]
    parts += [section(name, getattr(result, name)) for name in ("bundles", "shelf_convenience", "shelf_stimulation")]
    return reduce(DataFrame.unionByName, parts)


def write_analysis(spark: SparkSession, data_dir: str, out_dir: str,
                   params: M.MiningParams = M.INTERACTIVE_PARAMS) -> M.BasketAnalysis:
    """Run the interactive analysis once and write each of its tables."""
    result = M.analyze(_baskets(spark, data_dir), params)
    for name in ("summary", "rule_table", "item_support", "cross_sell", "bundles",
                 "shelf_convenience", "shelf_stimulation"):
        write_csv(getattr(result, name), os.path.join(out_dir, name))
    return result


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the rule export returns; the tests compare the Spark job with it.
PY_WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}]+")
BASKETS_SQL_CTE = f"""
baskets AS (
  SELECT receiptId, list_sort(list_distinct(list_filter(
           list_transform(string_split(productNames, '|'),
                          lambda x: trim(regexp_replace(lower(x), '{PY_WS_CLASS}', ' ', 'g'), ' ')),
           lambda k: k <> '' AND NOT contains(k, 'san pham bo sung')))) AS items
  FROM receipts WHERE productNames IS NOT NULL),
nonempty AS (SELECT row_number() OVER () AS bid, receiptId, items FROM baskets WHERE len(items) > 0),
total AS (SELECT count(*)::DOUBLE AS n FROM nonempty),
exploded AS (SELECT bid, unnest(items) AS item FROM nonempty)"""

PAIR_RULES_EXPORT_SQL = f"""
WITH {BASKETS_SQL_CTE},
items AS (SELECT item, count(*) AS c FROM exploded GROUP BY item),
pairs AS (SELECT x.item AS a, y.item AS b, count(*) AS c
          FROM exploded x JOIN exploded y ON x.bid = y.bid AND x.item < y.item GROUP BY 1, 2),
sides AS (SELECT a AS antecedent, b AS consequent, c FROM pairs
          UNION ALL SELECT b, a, c FROM pairs),
metrics AS (
  SELECT s.antecedent, s.consequent, s.c / t.n AS support, ia.c / t.n AS sa, ic.c / t.n AS sc
  FROM sides s JOIN items ia ON ia.item = s.antecedent JOIN items ic ON ic.item = s.consequent, total t),
rules AS (
  SELECT antecedent, consequent, support, support / sa AS confidence, support / sa / sc AS lift
  FROM metrics WHERE support >= 0.01 AND sa >= 0.01 AND sc >= 0.01)
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent) AS rank,
       antecedent, consequent, support, confidence, lift,
       CASE WHEN lift >= 3 THEN 'strong_bundle' WHEN lift >= 2 THEN 'bundle_candidate'
            ELSE 'cross_sell' END AS strategy_tag
FROM rules WHERE confidence >= 0.30 AND lift >= 1.20
"""


def _mining_sql(min_support: float = 0.01, min_confidence: float = 0.30, min_lift: float = 1.20) -> dict[str, str]:
    """Reference SQL for the item sets (up to three items), rules and shortlists."""
    ms = repr(float(min_support))
    itemsets = f"""
WITH {BASKETS_SQL_CTE},
i1 AS (SELECT item, count(*) AS c FROM exploded GROUP BY item),
f1 AS (SELECT item FROM i1, total WHERE c / n >= {ms}),
e AS (SELECT x.bid, x.item FROM exploded x JOIN f1 USING (item)),
p2 AS (SELECT x.item AS a, y.item AS b, count(*) AS c FROM e x JOIN e y ON x.bid = y.bid AND x.item < y.item
       GROUP BY 1, 2),
f2 AS (SELECT a, b, c FROM p2, total WHERE c / n >= {ms}),
e2 AS (SELECT x.bid, x.item AS a, y.item AS b FROM e x JOIN e y ON x.bid = y.bid AND x.item < y.item
       JOIN f2 ON f2.a = x.item AND f2.b = y.item),
p3 AS (SELECT a, b, z.item AS c3, count(*) AS c FROM e2 JOIN e z ON z.bid = e2.bid AND z.item > e2.b GROUP BY 1, 2, 3),
sets AS (SELECT [item] AS items, c FROM i1, total WHERE c / n >= {ms}
         UNION ALL SELECT [a, b], c FROM f2
         UNION ALL SELECT [a, b, c3], c FROM p3, total WHERE c / n >= {ms})
SELECT items, CAST(len(items) AS INTEGER) AS size, c AS count, c / n AS support FROM sets, total"""
    splits = """
splits AS (
  SELECT [items[1]] AS a, [items[2]] AS c, support FROM fi WHERE size = 2
  UNION ALL SELECT [items[2]], [items[1]], support FROM fi WHERE size = 2
  UNION ALL SELECT [items[1]], [items[2], items[3]], support FROM fi WHERE size = 3
  UNION ALL SELECT [items[2]], [items[1], items[3]], support FROM fi WHERE size = 3
  UNION ALL SELECT [items[3]], [items[1], items[2]], support FROM fi WHERE size = 3
  UNION ALL SELECT [items[1], items[2]], [items[3]], support FROM fi WHERE size = 3
  UNION ALL SELECT [items[1], items[3]], [items[2]], support FROM fi WHERE size = 3
  UNION ALL SELECT [items[2], items[3]], [items[1]], support FROM fi WHERE size = 3)"""
    rules = f"""
WITH fi AS ({itemsets}), {splits},
r AS (SELECT s.a AS antecedents, s.c AS consequents, sa.support AS antecedent_support,
             sc.support AS consequent_support, s.support, s.support / sa.support AS confidence,
             s.support / sa.support / sc.support AS lift
      FROM splits s JOIN fi sa ON sa.items = s.a JOIN fi sc ON sc.items = s.c)
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
       support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence >= 1 THEN 'inf'::DOUBLE ELSE (1 - consequent_support) / (1 - confidence) END AS conviction
FROM r WHERE confidence >= {min_confidence!r} AND lift >= {min_lift!r}"""
    text_rules = f"""
WITH rules AS ({rules}),
t AS (SELECT array_to_string(antecedents, ', ') AS antecedents_str, array_to_string(consequents, ', ') AS consequents_str,
             * FROM rules)"""
    table_cols = "antecedents_str, consequents_str, support, confidence, lift, leverage, conviction"
    rule_table = f"""{text_rules}
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, antecedents_str, consequents_str) AS rank,
       {table_cols} FROM t"""
    cross = f"""{text_rules}
SELECT row_number() OVER (ORDER BY confidence DESC, lift DESC, support DESC, antecedents_str, consequents_str) AS rank,
       {table_cols} FROM t ORDER BY rank LIMIT 10"""

    def shortlist(cond: str) -> str:
        return f"""
WITH rules AS ({rules}),
p AS (SELECT antecedents[1] AS antecedent, consequents[1] AS consequent, antecedent_support, consequent_support,
             support, confidence, lift FROM rules WHERE len(antecedents) = 1 AND len(consequents) = 1),
k AS (SELECT * FROM p WHERE {cond})
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent, consequent) AS rank, antecedent,
       consequent, antecedent_support, consequent_support, support, confidence, lift FROM k ORDER BY rank LIMIT 10"""
    item_support = f"""
WITH fi AS ({itemsets})
SELECT row_number() OVER (ORDER BY support DESC, items[1]) AS rank, items[1] AS item, count, support
FROM fi WHERE size = 1"""
    summary = f"""
WITH {BASKETS_SQL_CTE},
fi AS ({itemsets}), rules AS ({rules})
SELECT CAST((SELECT count(*) FROM nonempty) AS BIGINT) AS transactions,
       CAST((SELECT count(DISTINCT item) FROM exploded) AS BIGINT) AS unique_items,
       CAST((SELECT count(*) FROM fi) AS BIGINT) AS frequent_itemsets,
       CAST((SELECT count(*) FROM rules) AS BIGINT) AS rules,
       {float(min_support)!r}::DOUBLE AS min_support, {min_confidence!r}::DOUBLE AS min_confidence,
       {min_lift!r}::DOUBLE AS min_lift, 3 AS max_len"""
    baskets_sql = f"WITH {BASKETS_SQL_CTE}\nSELECT receiptId, items, CAST(len(items) AS INTEGER) AS size FROM nonempty"
    return {"frequent_itemsets": itemsets, "association_rules": rules, "rule_table": rule_table,
            "cross_sell": cross, "item_support": item_support, "mining_summary": summary, "baskets": baskets_sql,
            "bundles": shortlist("least(antecedent_support, consequent_support) <= 0.05"),
            "shelf_convenience": shortlist("antecedent_support >= 0.05 AND consequent_support >= 0.05"),
            "shelf_stimulation": shortlist("antecedent_support < 0.05 OR consequent_support < 0.05")}


_MINING_SQL = _mining_sql()
FREQUENT_ITEMSETS_SQL = _MINING_SQL["frequent_itemsets"]
ASSOCIATION_RULES_SQL = _MINING_SQL["association_rules"]
RULE_TABLE_SQL = _MINING_SQL["rule_table"]
CROSS_SELL_SQL = _MINING_SQL["cross_sell"]
ITEM_SUPPORT_SQL = _MINING_SQL["item_support"]
MINING_SUMMARY_SQL = _MINING_SQL["mining_summary"]
BASKETS_SQL = _MINING_SQL["baskets"]
BUNDLES_SQL = _MINING_SQL["bundles"]
SHELF_CONVENIENCE_SQL = _MINING_SQL["shelf_convenience"]
SHELF_STIMULATION_SQL = _MINING_SQL["shelf_stimulation"]

PLATFORM_RULES_SQL = f"""
WITH b AS (
  SELECT coalesce(lower(trim(platform)), 'unknown') AS platform,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(productNames, '|'),
                          lambda x: trim(regexp_replace(lower(x), '{PY_WS_CLASS}', ' ', 'g'), ' ')),
           lambda k: k <> '' AND NOT contains(k, 'san pham bo sung')))) AS items
  FROM receipts WHERE productNames IS NOT NULL),
ne AS (SELECT row_number() OVER () AS bid, platform, items FROM b WHERE len(items) > 0),
tot AS (SELECT platform, count(*)::DOUBLE AS n FROM ne GROUP BY platform),
ex AS (SELECT bid, platform, unnest(items) AS item FROM ne),
it AS (SELECT platform, item, count(*) AS c FROM ex GROUP BY 1, 2),
pr AS (SELECT x.platform, x.item AS a, y.item AS b, count(*) AS c
       FROM ex x JOIN ex y ON x.bid = y.bid AND x.item < y.item GROUP BY 1, 2, 3),
sides AS (SELECT platform, a AS antecedent, b AS consequent, c FROM pr UNION ALL SELECT platform, b, a, c FROM pr),
m AS (SELECT s.platform, s.antecedent, s.consequent, s.c / t.n AS support, ia.c / t.n AS sa, ic.c / t.n AS sc
      FROM sides s JOIN tot t USING (platform)
      JOIN it ia ON ia.platform = s.platform AND ia.item = s.antecedent
      JOIN it ic ON ic.platform = s.platform AND ic.item = s.consequent),
r AS (SELECT platform, antecedent, consequent, support, support / sa AS confidence, support / sa / sc AS lift
      FROM m WHERE support >= 0.01 AND sa >= 0.01 AND sc >= 0.01)
SELECT platform, antecedent, consequent, support, confidence, lift,
       CASE WHEN lift >= 3 THEN 'strong_bundle' WHEN lift >= 2 THEN 'bundle_candidate' ELSE 'cross_sell' END
         AS strategy_tag
FROM r WHERE confidence >= 0.30 AND lift >= 1.20
"""
