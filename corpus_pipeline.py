"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before kept. Its result is stored before the next one
starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, near_dedup, packing, quality_classifier, suffix_dedup
from tillroll.llm.bloom import without
from tillroll.llm.tables import free_name, kept, read

#: Percent of their passages that two documents share if only one of them is to stay.
NEAR_OVERLAP = 80
#: Bytes of a passage that may stand in one place only. 50 words of prose are longer.
PASSAGE_BYTES = 200


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier finds more likely good than bad."""
    model = quality_classifier.fit_classifier(docs, read(spark, sf_dir, "labels"))
    score = free_name(docs.columns, "score")
    return quality_classifier.with_score(docs, model, name=score).where(F.col(score) >= 0.5).select(docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.first_of_equals(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, "doc_id", near_dedup.near_duplicates(docs, overlap=NEAR_OVERLAP).where("not kept").select("doc_id"))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the long passages that occur more than once. Character counts follow the text."""
    cut = suffix_dedup.with_text_cut(docs, length=PASSAGE_BYTES)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", first_copies),
    ("near dedup", one_of_each_group),
    ("repeated passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
