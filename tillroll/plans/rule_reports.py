"""Rule diagnostics jobs over the tagged pair-rule export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import mining as M
from tillroll.operators import rule_reports as D
from tillroll.plans.mining import pair_rules_export
from tillroll.sources.tables import read_table, write_csv


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_rules_export(spark, data_dir).persist()


def top_rules_by_lift(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The pair rules with the highest lift."""
    return D.top_rules_by_lift(_export(spark, data_dir), top)


def top_rules_by_confidence(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The pair rules with the highest confidence."""
    return D.top_rules_by_confidence(_export(spark, data_dir), top)


def strategy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules and share per strategy tag."""
    return D.strategy_mix(_export(spark, data_dir))


def top_antecedents(spark: SparkSession, data_dir: str, top: int = 12) -> DataFrame:
    """The antecedents with the most rules."""
    return D.top_antecedents(_export(spark, data_dir), top)


def observed_support(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Observed basket share of the most rule-rich antecedents."""
    baskets = M.baskets(read_table(spark, data_dir, "receipts"), keep_filler=True)
    return D.observed_support(_export(spark, data_dir), baskets, top)


def top_pairs(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The item pairs with the highest support among exported rules."""
    return D.top_pairs(_export(spark, data_dir), top)


def rule_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of support, confidence and lift."""
    return D.rule_metric_summary(_export(spark, data_dir))


def write_rule_metric_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the rule statistics as a headered CSV."""
    summary = rule_metric_summary(spark, data_dir)
    write_csv(summary, out_path)
    return summary


# Reference SQL (DuckDB) for the diagnostics, stated over the rule export's own SQL.
def _report_sql() -> dict[str, str]:
    from tillroll.plans.mining import BASKETS_SQL_CTE, PAIR_RULES_EXPORT_SQL, PY_WS_CLASS

    export = f"export AS ({PAIR_RULES_EXPORT_SQL})"

    def top(order: str, n: int = 20) -> str:
        return f"""
WITH {export}
SELECT row_number() OVER (ORDER BY {order}) AS rank, antecedent, consequent,
       antecedent || ' -> ' || consequent AS label, support, confidence, lift, strategy_tag
FROM export ORDER BY rank LIMIT {n}"""
    counts = "counts AS (SELECT antecedent, count(*) AS rules FROM export GROUP BY antecedent)"
    filler_baskets = BASKETS_SQL_CTE.replace(" AND NOT contains(k, 'san pham bo sung')", "")
    observed = f"""
WITH {export}, {counts}, {filler_baskets},
kept AS (SELECT antecedent, rules FROM counts ORDER BY rules DESC, antecedent LIMIT 20),
hits AS (SELECT item AS antecedent, count(*) AS h FROM exploded WHERE item IN (SELECT antecedent FROM kept) GROUP BY item)
SELECT row_number() OVER (ORDER BY coalesce(h, 0) / n DESC, antecedent) AS rank, antecedent, rules,
       coalesce(h, 0) / n AS observed_support
FROM kept LEFT JOIN hits USING (antecedent), total"""
    metrics = """
long AS (SELECT 0 AS i, 'support' AS metric, support AS v FROM export
         UNION ALL SELECT 1, 'confidence', confidence FROM export UNION ALL SELECT 2, 'lift', lift FROM export),
names AS (SELECT * FROM (VALUES (0, 'support'), (1, 'confidence'), (2, 'lift')) t(i, metric))"""
    return {
        "top_rules_by_lift": top("lift DESC, confidence DESC, antecedent, consequent"),
        "top_rules_by_confidence": top("confidence DESC, lift DESC, antecedent, consequent"),
        "strategy_mix": f"""
WITH {export}
SELECT strategy_tag, count(*) AS rules, count(*) / sum(count(*)) OVER () AS share FROM export GROUP BY strategy_tag""",
        "top_antecedents": f"""
WITH {export}, {counts},
kept AS (SELECT antecedent, rules FROM counts ORDER BY rules DESC, antecedent LIMIT 12)
SELECT row_number() OVER (ORDER BY rules DESC, antecedent) AS rank, antecedent, rules,
       rules / sum(rules) OVER () AS share FROM kept""",
        "observed_support": observed,
        "top_pairs": f"""
WITH {export},
p AS (SELECT antecedent, consequent, max(support) AS support, max(confidence) AS confidence, max(lift) AS lift
      FROM export GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY support DESC, lift DESC, antecedent, consequent) AS rank, antecedent, consequent,
       antecedent || ' + ' || consequent AS label, support, confidence, lift
FROM p ORDER BY rank LIMIT 20""",
        "rule_metric_summary": f"""
WITH {export}, {metrics},
s AS (SELECT i, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
             max(v) AS max FROM long GROUP BY i)
SELECT metric, coalesce(count, 0) AS count, mean, CASE WHEN count >= 2 THEN std END AS std, min, p25, p50, p75, max
FROM names LEFT JOIN s USING (i)""",
    }


_REPORT_SQL = _report_sql()
TOP_RULES_BY_LIFT_SQL = _REPORT_SQL["top_rules_by_lift"]
TOP_RULES_BY_CONFIDENCE_SQL = _REPORT_SQL["top_rules_by_confidence"]
STRATEGY_MIX_SQL = _REPORT_SQL["strategy_mix"]
TOP_ANTECEDENTS_SQL = _REPORT_SQL["top_antecedents"]
OBSERVED_SUPPORT_SQL = _REPORT_SQL["observed_support"]
TOP_PAIRS_SQL = _REPORT_SQL["top_pairs"]
RULE_METRIC_SUMMARY_SQL = _REPORT_SQL["rule_metric_summary"]
