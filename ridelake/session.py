"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Every time in the data is UTC; hour and day buckets must be taken in UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute hours and days in UTC whatever the session default."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ridelake") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20,
                   ) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of landed data.

    Shuffles start with enough partitions for ``target_partition_bytes`` each
    (at least two waves of the cluster's cores) and adaptive execution
    coalesces the small ones and splits skewed ones at run time; input splits
    are capped at 256 MB so scan tasks fit executor memory.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        **SESSION_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for k, v in settings.items():
        spark.conf.set(k, v)
