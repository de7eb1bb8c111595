"""Database reads and writes over JDBC.

Reads of whole tables are split into ``num_partitions`` ranges of a numeric
column, so they run in parallel instead of in one task. Writes append. The
URL, table names and properties (user, password, driver) are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 1) -> DataFrame:
    """A whole table; with ``column`` and bounds, read in parallel ranges."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """The result of a query run in the database (a trailing ';' is dropped)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query.rstrip().rstrip(";"))
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Appends rows to a table."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def export_marts(spark: SparkSession, source_dir: str, url: str, properties: dict[str, str],
                 tables: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Publishes the marts, appends each to its database table and reads the
    vault tables the marts came from back over the connection."""
    from ridelake.plans import incremental, marts
    from ridelake.plans.vault import load_vault
    from ridelake.model import POSITIONS_TABLE
    from ridelake.sources.store import Warehouse
    from ridelake.sources.tables import table_path

    tables = tables or {name: name for name in incremental.PUBLISHED_MARTS}
    wh = Warehouse.for_source(spark, source_dir)
    needed = sorted({t for name in tables for t in marts.MART_INPUTS[name]})
    vault = load_vault(spark, source_dir, needed, wh)
    for name, target in tables.items():
        positions = spark.read.parquet(table_path(source_dir, POSITIONS_TABLE))
        append(marts.compute_mart(name, vault, lambda: positions), url, target, properties)
    for name, df in vault.items():
        df.write.jdbc(url, name, mode="overwrite", properties=properties)
    return {name: read_table(spark, url, name, properties) for name in vault}
