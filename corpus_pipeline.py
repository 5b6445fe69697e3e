"""From raw documents to a training mix: judge, clean, de-duplicate, decontaminate and mix them.

``run`` writes the result of each stage to the shared folder that the session
names in ``spark.checkpoint.dir`` and reads it back for the next, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontaminate import remove_leaks
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.quality import score_quality, train_on_fold
from tillroll.llm.scratch import saved
from tillroll.llm.similar_documents import keep_one_of_each
from tillroll.llm.source_mix import mixed_blocks

#: Documents that score less are rejected.
MIN_QUALITY = 0.3


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return score_quality(docs, train_on_fold(spark, docs, sf_dir)).where(f"score >= {MIN_QUALITY}").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; every document stays."""
    return drop_repeated_lines(docs).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Make the training mix: blocks of words, drawn from the sources by weight."""
    return mixed_blocks(docs)


STAGES = [
    ("quality classifier", judge_quality),
    ("line dedup", clean_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
