"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, root): the documents that its predecessor kept and the folder of
tables.  All but the last return documents with the same columns.  Every stage's result is
written before the next one reads it, so a stage that fails is all that has to run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from orderlens.llm.storage import materialize


def keep_clear_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a clearly most likely language."""
    return language_id.keep_identified(docs, language_id.train(docs))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that recur across documents, and documents of which nothing is left."""
    cut = line_dedup.drop_recurring_lines(docs, count_as="__lines_cut")
    return cut.where((F.col("__lines_cut") == 0) | F.col("text").rlike(r"\S")).drop("__lines_cut")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and lay it out in training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read(), end_id=2)


STAGES = [
    ("language identification", keep_clear_languages),
    ("line deduplication", cut_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
