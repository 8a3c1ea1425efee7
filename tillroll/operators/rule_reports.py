"""Diagnostics over the tagged pair-rule export: rankings, tag mix, antecedents,
observed support and metric statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ranked_top

DISPLAY_COLUMNS = ["rank", "antecedent", "consequent", "label", "support", "confidence", "lift", "strategy_tag"]


def top_rules_by_lift(export: DataFrame, top: int = 20) -> DataFrame:
    """Rules with the highest lift, labelled ``A -> C``."""
    order = [F.col("lift").desc(), F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    lab = export.withColumn("label", F.concat_ws(" -> ", "antecedent", "consequent"))
    return ranked_top(lab, order, top).select(*DISPLAY_COLUMNS)


def top_rules_by_confidence(export: DataFrame, top: int = 20) -> DataFrame:
    """Rules with the highest confidence, labelled ``A -> C``."""
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    lab = export.withColumn("label", F.concat_ws(" -> ", "antecedent", "consequent"))
    return ranked_top(lab, order, top).select(*DISPLAY_COLUMNS)


def strategy_mix(export: DataFrame) -> DataFrame:
    """Rules per strategy tag and their share of all rules."""
    counts = export.groupBy("strategy_tag").agg(F.count(F.lit(1)).alias("rules"))
    return counts.withColumn("share", F.col("rules") / F.sum("rules").over(Window.partitionBy()))


def antecedent_rule_counts(export: DataFrame, top: int) -> DataFrame:
    """The ``top`` antecedents with most rules, ties by name, ranked."""
    counts = export.groupBy("antecedent").agg(F.count(F.lit(1)).alias("rules"))
    return ranked_top(counts, [F.col("rules").desc(), F.col("antecedent").asc()], top)


def top_antecedents(export: DataFrame, top: int = 12) -> DataFrame:
    """Antecedents with most rules and their share among the kept ones."""
    kept = antecedent_rule_counts(export, top)
    return kept.select("rank", "antecedent", "rules",
                       (F.col("rules") / F.sum("rules").over(Window.partitionBy())).alias("share"))


def observed_support(export: DataFrame, baskets_with_filler: DataFrame, top: int = 20) -> DataFrame:
    """Share of baskets that contain each of the most rule-rich antecedents.

    One pass over the baskets: their items are exploded, semi-joined to the
    ``top`` antecedents (a table of at most ``top`` rows, broadcast), and
    counted; antecedents never bought get 0.
    """
    kept = antecedent_rule_counts(export, top).select("antecedent", "rules")
    n = baskets_with_filler.count()
    hits = (baskets_with_filler.select(F.explode("items").alias("antecedent"))
            .join(F.broadcast(kept.select("antecedent")), "antecedent", "left_semi")
            .groupBy("antecedent").agg(F.count(F.lit(1)).alias("_hits")))
    share = (F.coalesce(F.col("_hits"), F.lit(0)) / F.lit(float(max(n, 1)))) if n else F.lit(0.0)
    out = kept.join(hits, "antecedent", "left").withColumn("observed_support", share)
    return ranked_top(out, [F.col("observed_support").desc(), F.col("antecedent").asc()], None).select(
        "rank", "antecedent", "rules", "observed_support")


def top_pairs(export: DataFrame, top: int = 20) -> DataFrame:
    """Directed pairs with the highest support, labelled ``A + C``."""
    pairs = export.groupBy("antecedent", "consequent").agg(
        F.max("support").alias("support"), F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    order = [F.col("support").desc(), F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    lab = pairs.withColumn("label", F.concat_ws(" + ", "antecedent", "consequent"))
    return ranked_top(lab, order, top).select("rank", "antecedent", "consequent", "label", "support", "confidence", "lift")


METRICS = ["support", "confidence", "lift"]


def rule_metric_summary(export: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each rule metric."""
    spark = export.sparkSession
    long = export.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                             for m in METRICS])))
    stats = long.groupBy("metric").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.percentile("v", 0.25).alias("p25"), F.percentile("v", 0.5).alias("p50"),
        F.percentile("v", 0.75).alias("p75"), F.max("v").alias("max"))
    names = spark.createDataFrame([(i, m) for i, m in enumerate(METRICS)], "_i int, metric string")
    out = names.join(stats, "metric", "left").orderBy("_i")
    return out.select("metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")
