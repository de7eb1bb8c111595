"""Jobs over a folder of tables: documents, labels, pages, conversations and
benchmark, each as <name>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (bpe, clustering, contamination, conversations, cross_entropy, disclosure, pages, repeats, repetition,
                          sharding, simhash, toxicity)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all keys, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(_table(spark, folder, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_templates")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = _table(spark, folder, "labels").filter(~held_out())
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, and its toxic passages."""
    scored = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages", "spans")


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return repetition.repetition(_table(spark, folder, "documents"), ["doc_id"])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled good than like all."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").filter((F.col("quality") == 1) & ~held_out()).select("doc_id")
    return cross_entropy.cross_entropy_difference(docs, good, ["doc_id"])


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one begins with, as chat text."""
    return conversations.maximal_conversations(_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    found = disclosure.find_private(_table(spark, folder, "documents"), ["doc_id"])
    number = lambda k: F.size(F.filter("base", lambda s: s.kind == k)).cast("bigint")
    return found.select("doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.PATTERNS)],
                        F.sha2(disclosure.describe_spans(F.col("base")), 256).alias("base_sha256"),
                        disclosure.describe_spans(F.col("spans")).alias("spans"))


def tokenizer(folder: str | None = None) -> bpe.WordBpe:
    """The vocabulary in ``folder``, by default that which TOKENIZER_DIR names."""
    return bpe.WordBpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return _digests(bpe.encode(_table(spark, folder, "documents"), tokenizer(), ["doc_id"]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into 8 shards."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, folder, "documents"), 8) \
        .select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector after five rounds with 40 centroids, and how close the clusters are."""
    members, centroids = clustering.cluster_vectors(_table(spark, folder, "embeddings"), clusters=40, rounds=5, seed="2")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("point").cast("array<string>"), ","), 256)
    # One row for each centroid.
    facts = inertia.join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster").join(F.broadcast(total))
    return members.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words and more that stand earlier too."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
