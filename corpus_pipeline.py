"""A corpus pipeline: raw documents in, packed training sequences out.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), works on all rows of ``docs`` (doc_id, text,
lang, source, n_chars) and returns what it keeps with the same columns; the last returns the packed pieces.
``folder`` holds the tables that a stage needs beside the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, language, line_dedup, ngram_join, packing
from sluice.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; those without any letters go.

    Where no document is labelled there is no language to tell, and all documents with letters stay.
    """
    languages = language.learn_languages(docs)
    if not languages:
        return docs.where(language.has_letters("text")).select(docs.columns)
    found = docs.withColumn("__found", language.identify_language(F.col("text"), languages))
    return found.where(F.col("__found.lang_pred") != language.UNKNOWN).select(docs.columns)


def common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that five or more documents share stay in the first of them only; documents left empty go."""
    kept = line_dedup.drop_common_lines(docs).where("n_dropped < n_lines")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the first."""
    groups = ngram_join.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("common lines", common_lines),
    ("near duplicates", near_duplicates),
    ("benchmark", benchmark_free),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored in the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
