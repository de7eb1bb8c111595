"""Message-log readers: a topic from Kafka, or from a Parquet log with the
columns of Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType), in batch or as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, source: str, topics: Sequence[str], fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """All messages of ``topics`` that the source still holds.

    ``fmt="kafka"``: ``source`` is the bootstrap server list. Otherwise
    ``source`` is a Parquet message log, filtered on ``topic`` (the filter
    reaches the scan).
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.parquet(source).where(F.col("topic").isin(*topics))


def stream_topic(spark: SparkSession, source: str, topic: str, fmt: str = "parquet",
                 schema=None, options: dict[str, str] | None = None) -> DataFrame:
    """``topic`` as a stream: from Kafka, or from a folder of Parquet log
    files (``schema`` required) that grows over time."""
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(source).where(F.col("topic") == F.lit(topic))
