"""The operators run over a folder of input tables, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, dominance_packing, language, line_dedup, ngram_join, packing, token_archive, toxicity
from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few training sequences of 2048 tokens as can be found."""
    pieces = dominance_packing.token_pieces(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=0)
    # Only a checksum of the ids is stored with the pieces here.
    return dominance_packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a token archive, and a checksum of its ids as read back from it."""
    path = run_folder(spark, "token-archive")
    token_archive.write_archive(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, and those dropped because five or more documents hold them and a later one keeps them."""
    kept = line_dedup.drop_common_lines(_documents(spark, folder), min_chars=40, min_documents=5, keep="last")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; ``held_out`` marks the rest."""
    documents = _documents(spark, folder).withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1)
    languages = language.learn_languages(documents.where("NOT held_out"))
    found = language.identify_language(F.col("text"), languages)
    return documents.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    documents = _documents(spark, folder).select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold != 0).select("doc_id", "toxic")
    # Labels are few beside the texts; of more than the classifier uses, a share is drawn before texts are read.
    share = min(1.0, toxicity.SAMPLE_TEXTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    model = toxicity.learn_toxicity(documents.join(broadcast_if_small(drawn), "doc_id"))
    scored = documents.select("doc_id", (fold == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its score and how much of it is there."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    return decontamination.find_leaks(_documents(spark, folder), items)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least nine tenths the same."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder), n=3, percent=90)
