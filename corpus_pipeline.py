"""Prepare documents for training: each stage works on what the one before kept.

STAGES lists (name, function); a function takes (spark, docs, folder), ``docs``
having the columns of the documents table, and returns a DataFrame. ``run``
applies them all and writes what each returns to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import bpe, contamination, disclosure, queries, simhash, toxicity
from ridelake.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely toxic than not."""
    model = queries.toxicity_model(spark, folder)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return toxicity.score(rows, model, ["doc"], text=F.col("doc.text")).filter("toxicity < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_representatives(docs, "doc_id", shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = contamination.contamination(rows, benchmark, ["doc"])
    return found.filter(~contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = disclosure.find_private(rows, ["doc"])
    text = disclosure.replace_spans(F.col("doc.text"), F.col("spans"))
    return found.select("doc.*", text.alias("__text")) \
        .withColumn("text", F.col("__text")).withColumn("n_chars", F.length("__text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, queries.tokenizer(), ["doc_id"]).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
