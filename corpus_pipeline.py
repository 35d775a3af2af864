"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read back as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import language, packing, quality, simhash, suffixes
from touchline.llm.common import read_table
from touchline.llm.tokens import BYTE_LEVEL, tokenizer_file
from touchline.session import fresh_folder


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in some language."""
    return language.keep_identified(docs, language.train(docs))


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(quality.document_statistics(docs), read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that earlier documents hold."""
    return suffixes.without_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length."""
    return packing.pack(docs, tokenizer_file(BYTE_LEVEL))


STAGES = [
    ("language", identified),
    ("quality", good),
    ("near duplicates", distinct),
    ("repeated passages", unrepeated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table below `folder`."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
