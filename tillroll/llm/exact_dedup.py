"""Exact deduplication: a Bloom filter finds the texts that may repeat, and only those shuffle.

Texts are equal when they are the same after each run of blanks becomes one space;
a null text is an empty one. The first pass counts the filter bits that fingerprints
set and keeps those set twice or more. The second pass tests each row against
them: a row with an unshared bit is unique and goes straight to the result, the others
meet their equals by fingerprint. A filter too small for the corpus sends more rows
through the shuffle but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bloom import BLOCKS, bits_of, with_hit
from tillroll.llm.tables import BLANKS, free_name, kept, read

def fingerprint(text: Column) -> Column:
    """SHA-256 of the text with each run of blanks as one space, in lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256)


def _groups(marked: DataFrame, id_col: str) -> DataFrame:
    """For each fingerprint that may repeat, the smallest id and the number of rows.

    They are stored, so that Spark can split the join with them where one text has many copies.
    """
    return kept(marked.where("may_repeat").groupBy("text_sha256").agg(
        F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "equal-texts")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     blocks: int = BLOCKS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts, the row with the smallest id stays. Rows that repeat the id as
    well count in the group and are all marked as kept; rows with a null id stay only
    where no equal text has an id. An empty table gives an empty result.
    """
    prints = kept(docs.select(F.col(id_col), fingerprint(F.col(text_col)).alias("text_sha256")), "fingerprints")
    marked = with_hit(prints, "text_sha256", bits_of(prints, "text_sha256", True, blocks), "may_repeat", blocks)
    repeated = marked.where("may_repeat").join(_groups(marked, id_col), "text_sha256")
    alone = marked.where("not may_repeat").withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    return repeated.unionByName(alone).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def first_of_equals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    blocks: int = BLOCKS) -> DataFrame:
    """The rows of ``docs``, all columns, without later copies of a text.

    Only rows whose fingerprint may repeat are shuffled. Exactly one row of each text
    stays, also where equal texts share the smallest id.
    """
    prints = kept(docs.select(F.col(id_col), fingerprint(F.col(text_col)).alias("text_sha256")), "fingerprints")
    shared = kept(bits_of(prints, "text_sha256", True, blocks), "shared-bits")
    groups = _groups(with_hit(prints, "text_sha256", shared, "may_repeat", blocks), id_col)
    sha, flag = (free_name(docs.columns, n) for n in ("text_sha256", "may_repeat"))
    groups = groups.select(F.col("text_sha256").alias(sha), F.col("keep_id").alias(first := free_name(docs.columns, "keep_id")))
    marked = with_hit(docs.withColumn(sha, fingerprint(F.col(text_col))), sha, shared, flag, blocks)
    repeated = (marked.where(F.col(flag)).join(groups, sha)
                .where(F.col(id_col).eqNullSafe(F.col(first))).dropDuplicates([sha]))
    return marked.where(~F.col(flag)).select(docs.columns).unionByName(repeated.select(docs.columns))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays for it."""
    return duplicate_groups(read(spark, data_dir, "documents"))
