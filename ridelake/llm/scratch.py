"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage and survives the loss of any executor; read
again it also has a known size, which Spark needs to choose a join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.store import checkpoint_dir


class Scratch:
    """Parquet tables under a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(stored)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
