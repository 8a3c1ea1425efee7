"""Quality rules over text statistics, with an isolation forest for what fixed limits miss.

Two fixed limits fail texts that are very short or repeat themselves. The other
texts go through a forest of random splits over statistics such as symbol share, word length
and repeated lines. A text that few splits set apart is unusual. How unusual is too much
is calibrated on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import labelled_sample
from tillroll.llm.tables import read
from tillroll.llm.text_stats import COUNTS, count_texts, counts, features

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TREES = 200
#: Texts that each tree splits.
TREE_ROWS = 256
#: The share of good labelled texts that calibration may give up.
GOOD_LOSS = 0.002
#: Bad texts among those that the forest grows on, as a share of the good ones.
BAD_SHARE = 0.05


def _average_depth(n: np.ndarray) -> np.ndarray:
    """Splits an unsuccessful search in a random tree of n points takes on average."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Trees as arrays: node i of a tree has its children at 2i + 1 and 2i + 2."""

    column: np.ndarray
    limit: np.ndarray
    depth: np.ndarray
    rows: int
    threshold: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        """Split random samples of ``x`` at random places until points stand alone."""
        rng = np.random.default_rng(seed)
        rows = min(tree_rows, len(x))
        levels = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        size = 2 ** (levels + 1) - 1
        column, limit, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for t in range(trees):
            stack = [(0, 0, x[rng.choice(len(x), rows, replace=False)])]
            while stack:
                node, level, part = stack.pop()
                spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
                if level == levels or not len(spread):
                    depth[t, node] = level + _average_depth(len(part))
                    continue
                c = rng.choice(spread)
                column[t, node], limit[t, node] = c, rng.uniform(part[:, c].min(), part[:, c].max())
                below = part[:, c] < limit[t, node]
                stack += [(2 * node + 1, level + 1, part[below]), (2 * node + 2, level + 1, part[~below])]
        return cls(column, limit, depth, rows)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the sooner random splits set a row apart."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for column, limit, depth in zip(self.column, self.limit, self.depth):
            node = np.zeros(len(x), np.int64)
            while (open_ := column[node] >= 0).any():
                node = np.where(open_, 2 * node + 1 + (x[rows, column[node]] >= limit[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / max(float(_average_depth(self.rows)), 1.0))


def calibrated(x: np.ndarray, good: np.ndarray, good_loss: float = GOOD_LOSS) -> IsolationForest | None:
    """A forest whose threshold passes all but ``good_loss`` of the good texts; None without any.

    It grows on good texts with a few bad ones among them. Without these, no tree
    would split on a statistic that is the same in all good texts.
    """
    if not good.any():
        return None
    bad = np.flatnonzero(~good)
    few = np.random.default_rng(7).permutation(bad)[:max(1, int(BAD_SHARE * good.sum()))]
    forest = IsolationForest.fit(np.concatenate([x[good], x[few]]))
    scores = forest.score(x)
    usual = np.quantile(scores[good], 1 - good_loss)
    unusual = scores[~good & (scores > usual)]
    # Halfway to the nearest bad text leaves room for good ones that the sample lacks.
    forest.threshold = float((usual + unusual.min()) / 2) if len(unusual) else float(usual)
    return forest


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> IsolationForest | None:
    """The forest for a corpus, fitted on its sample of labelled texts that pass the fixed limits."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col)
    rows = sample.select("label", counts(F.col(text_col)).alias("c")).select("label", "c.*").toPandas()
    rows = rows[~base_failed(rows)]
    return calibrated(features(rows), rows["label"].to_numpy() > 0)


def base_failed(counted: pd.DataFrame) -> pd.Series:
    """Whether the fixed limits fail a text."""
    return (counted.n_words < MIN_WORDS) | (100 * counted.n_repeat_words > MAX_REPEATED_PERCENT * counted.n_words)


def judge_texts(docs: DataFrame, forest: IsolationForest | None, text_col: str = "text", name: str = "rules") -> DataFrame:
    """``docs`` with a struct ``name``: all counts, ``base_failed``, ``anomaly`` and ``kept``.

    Null and empty texts fail the fixed limits. Without a forest, these alone decide.
    """
    def judged(texts: pd.Series) -> pd.DataFrame:
        out = count_texts(texts)
        out["base_failed"] = base_failed(out)
        out["anomaly"] = forest.score(features(out)) if forest else 0.0
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (forest.threshold if forest else 1.0))
        return out

    schema = ", ".join([*(f"{c} long" for c in COUNTS), "base_failed boolean, anomaly double, kept boolean"])
    return docs.withColumn(name, F.pandas_udf(judged, schema)(F.col(text_col)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule statistics of every document and whether it stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_texts(docs, fit_rules(docs, read(spark, data_dir, "labels")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
    return judged.select("doc_id", *[F.col("rules")[n].alias(n) for n in names])
