"""A quality score from a short list of readable rules.

Shallow trees over text statistics propose rules: each path from a root is a conjunction such as
"symbols > 0.12 and capitals <= 0.3". A logistic model with an L1 penalty keeps the few rules
that carry weight. The model is then a Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import held_out, labelled_sample
from tillroll.llm.tables import kept, read
from tillroll.llm.text_stats import FEATURES, counts

TREES, DEPTH = 20, 3
PENALTY = 0.002
#: Steps of the logistic fit at most; it ends earlier once no weight moves.
STEPS = 500


def conditions(rule: str) -> list[tuple[str, str, float]]:
    """Name, sign and limit of each part of a rule."""
    return [(name, sign, float(limit)) for name, sign, limit in re.findall(r"(\w+) (<=|>) (\S+)", rule)]


@dataclass
class RuleModel:
    """Weights of rules, each an SQL condition over the names of ``FEATURES``."""

    base: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, stats: Column) -> Column:
        """The likelihood of good quality, from a struct of ``FEATURES``."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            met = F.lit(True)
            for name, sign, limit in conditions(rule):
                met = met & (stats[name] <= limit if sign == "<=" else stats[name] > limit)
            total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[str]:
    """The conjunctions on all paths of the trees that Spark describes, inner nodes included."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, name, sign, limit = len(found[1]), names[int(found[2])], found[3], found[4]
            path = [p for p in path if p[0] < indent] + [(indent, f"{name} {sign} {limit}")]
            rules.add(" and ".join(sorted({p[1] for p in path})))
        elif "Tree" in line:
            path = []
    return rules


def lasso_weights(met: np.ndarray, label: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of a constant and of each column of ``met``, by accelerated proximal gradient steps.

    They minimise the mean logistic loss plus ``penalty`` times the sum of the columns' absolute weights.
    """
    x = np.column_stack([np.ones(len(met)), met])
    step = 4 / np.linalg.norm(x.T @ x / len(x), 2)
    shrink = np.r_[0, np.full(met.shape[1], step * penalty)]
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(label.mean() / (1 - label.mean()))
    ahead, pace = weights, 1.0
    for _ in range(STEPS):
        moved = ahead - step * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - label)) / len(x)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        change = moved - weights
        # Momentum that points uphill is dropped.
        pace = 1.0 if (ahead - moved) @ change > 0 else pace
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * change, moved, faster
        if np.abs(change).max() < 1e-5:
            break
    return weights


def rule_weights(sample: DataFrame, rules: Sequence[str]) -> dict[str, float]:
    """The weight of each rule that carries some; the constant stands under the empty rule.

    ``sample`` has ``label`` and ``FEATURES``. It is the bounded sample of labels, so one task fits it.
    """
    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        met = np.ones((len(rows), len(rules)))
        for i, rule in enumerate(rules):
            for name, sign, limit in conditions(rule):
                met[:, i] *= rows[name] <= limit if sign == "<=" else rows[name] > limit
        yield pd.DataFrame({"rule": ["", *rules], "weight": lasso_weights(met, rows["label"].to_numpy())})

    found = sample.coalesce(1).mapInPandas(fitted, "rule string, weight double").collect()
    return {r["rule"]: r["weight"] for r in found if not r["rule"] or abs(r["weight"]) > 1e-6}


def stats(text: Column) -> Column:
    """A struct of ``FEATURES`` for a text column; a null text counts as empty."""
    counted = counts(text)
    return F.transform(F.array(counted), lambda c: F.struct(*[
        _feature(sql, c).cast("double").alias(name) for name, sql in FEATURES.items()]))[0]


def _feature(sql: str, c: Column) -> Column:
    """The formula of a feature over a struct of counts."""
    if inner := re.fullmatch(r"ln\(1 \+ (.+)\)", sql):
        return F.log1p(_feature(inner[1], c))
    top, _, below = sql.partition(" / ")
    return c[top] / F.greatest(c[re.search(r"\((\w+)", below)[1]], F.lit(1)) if below else c[top]


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> RuleModel:
    """Learn from a bounded sample of labelled documents outside the held-out third.

    With labels of one kind or none, the model has no rules and its score is their share.
    """
    names = list(FEATURES)
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col)
    sample = kept(sample.select("label", stats(F.col(text_col)).alias("s")).select("label", "s.*"), "labelled-stats").coalesce(1)
    good, n = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not n or good in (0, n):
        return RuleModel(0.0 if not n else 10.0 if good else -10.0)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(sample).select("label", "features").cache()
    # Both kinds weigh the same in the trees, whatever their share of the labels.
    even = rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(0.5 / good)).otherwise(F.lit(0.5 / (n - good))) * n)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, weightCol="weight", featureSubsetStrategy="onethird").fit(even)
    rules = sorted(tree_rules(forest.toDebugString, names))
    rows.unpersist()
    weights = rule_weights(sample, rules)
    return RuleModel(weights.pop(""), weights)


def with_score(docs: DataFrame, model: RuleModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text."""
    return docs.withColumn(name, stats(F.col(text_col))).withColumn(name, model.score(F.col(name)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of the fit."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, fit_classifier(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
