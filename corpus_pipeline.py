"""From raw documents to training sequences: filter, clean, de-duplicate, mask and pack a corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revline.llm import jobs
from revline.llm.fuzzy_lines import drop_repeated_lines
from revline.llm.personal_data import mask_personal_data
from revline.llm.quality_rules import keep_good_documents
from revline.llm.shingle_join import keep_one_of_each
from revline.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for prose."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one line of each group of similar lines."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document into a training sequence."""
    return jobs.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
