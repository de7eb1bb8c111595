"""Where jobs keep their tables: a folder of Parquet tables with safe
replacement.

Parquet has no ``UPDATE`` and no transactions, so a table is a folder of
versions. ``replace`` writes a complete new version next to the old ones;
Spark's commit marks it with ``_SUCCESS`` only when every task has finished,
and readers pick the newest marked version. Readers therefore see either
the old or the new table, never a half-written one, and a rerun replaces
instead of appending.

The warehouse lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.ridelake.warehouse`` when set). A local
session without either gets a fresh temporary folder, which is also set as
its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.ridelake.warehouse"
_VERSION_PREFIX = "v-"
_MARKER = "_SUCCESS"
_SCHEMA = "_schema.json"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a
    fresh temporary folder. A cluster session without one is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their tables"
        )
    folder = tempfile.mkdtemp(prefix="ridelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ridelake-warehouse"


class _Fs:
    """Listing and removal through the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def remove(self, path: str) -> None:
        self._fs.delete(self._path_cls(path), True)

    def move(self, path: str, target: str) -> bool:
        """Renames a file; False if that fails, as where the target exists."""
        return not self.exists(target) and bool(self._fs.rename(self._path_cls(path), self._path_cls(target)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._path_cls(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()


class Warehouse:
    """Tables of one source dataset under the warehouse root.

    ``namespace`` separates the tables of different inputs (for instance two
    data sizes) so that their loads never mix.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.root = f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}"
        self._fs = _Fs(spark, self.root)
        self._made: dict[str, list[str]] = {}
        self._bucketed: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> Warehouse:
        name = source_dir.rstrip("/").rsplit("/", 1)[-1] or "source"
        digest = hashlib.md5(source_dir.encode("utf-8")).hexdigest()[:8]
        return cls(spark, f"{name}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        base = self.path(name)
        found = [v for v in self._fs.children(base) if v.startswith(_VERSION_PREFIX)]
        return sorted(v for v in found if self._fs.exists(f"{base}/{v}/{_MARKER}"))

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self._read_version(f"{self.path(name)}/{versions[-1]}")

    def _read_version(self, target: str) -> DataFrame:
        """Reads a folder with its stored schema, so that an empty
        partitioned table (which has no data files) reads as empty."""
        if target in self._bucketed:
            return self._bucketed[target]
        text = self._fs.read_text(f"{target}/{_SCHEMA}")
        reader = self.spark.read
        if text:
            reader = reader.schema(StructType.fromJson(json.loads(text)))
        return reader.parquet(target)

    def view(self, view: str, name: str, session: SparkSession) -> None:
        """Makes a table known to ``session`` as the temporary view ``view``."""
        target = f"{self.path(name)}/{self._versions(name)[-1]}"
        schema = StructType.fromJson(json.loads(self._fs.read_text(f"{target}/{_SCHEMA}")))
        session.read.schema(schema).parquet(target).createOrReplaceTempView(view)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                buckets: tuple[int, str] | None = None) -> DataFrame:
        """Writes ``df`` as the new version of ``name`` and returns that
        version read back (which also cuts the lineage).

        ``buckets`` are a number and a column: rows are stored by the column's hash, so
        that, as long as this object reads them, joins and groups by it need no shuffle.
        Rows of one bucket should come from few tasks, as each writes a file."""
        version = f"{_VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if buckets:
            # Only tables of the catalog can have buckets. What has been read of this one
            # keeps them, so its name isn't needed any longer; its files stay.
            table = f"ridelake_{uuid.uuid4().hex}"
            writer.format("parquet").option("path", target).bucketBy(*buckets).saveAsTable(table)
            self._bucketed[target] = self.spark.table(table)
            self.spark.sql(f"DROP TABLE {table}")
        else:
            writer.parquet(target)
        self._fs.write_text(f"{target}/{_SCHEMA}", df.schema.json())
        # Versions this object wrote earlier in the same run are superseded;
        # keep the one before the new version for readers still on it.
        with self._lock:
            made = self._made.setdefault(name, [])
            superseded, self._made[name] = made[:-1], [*made[-1:], version]
        for old in superseded:
            self._fs.remove(f"{self.path(name)}/{old}")
        return self._read_version(target)

    def discard(self, name: str) -> None:
        """Removes the versions of a table that this object wrote."""
        with self._lock:
            made = self._made.pop(name, [])
        for version in made:
            self._fs.remove(f"{self.path(name)}/{version}")

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: list[str], replace_all: bool = False
    ) -> None:
        """Replaces only the partitions present in ``df`` of a partitioned
        table in a fixed folder (dynamic partition overwrite)."""
        # Rows of one partition meet in few tasks, so that it gets few files;
        # adaptive execution splits a partition too large for one task.
        writer = (
            df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .option("compression", "zstd")
            .partitionBy(*partition_by)
        )
        schema = f"{self.path(name)}/{_SCHEMA}", df.schema.json()
        if not replace_all:  # a table whose first write is cut off then reads as empty
            self._fs.write_text(*schema)
        writer.parquet(self.path(name))
        if replace_all:
            self._fs.write_text(*schema)

    def append_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Appends rows to a partitioned table in a fixed folder."""
        (df.hint("rebalance", *map(F.col, partition_by)).write.mode("append").option("compression", "zstd")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def has_folder(self, name: str) -> bool:
        return self._fs.exists(self.path(name))

    def remove_partitions(self, name: str, folders: list[str]) -> None:
        """Removes partition folders of a table this run wrote."""
        for folder in folders:
            target = f"{self.path(name)}/{folder}"
            if self._fs.exists(target):
                self._fs.remove(target)

    def read_partitioned(self, name: str) -> DataFrame:
        return self._read_version(self.path(name))


class Ledger:
    """Tables that change together, and what has been read to make them.

    Rows go to new folders, which nothing reads yet. ``commit`` then writes
    one small file with the whole state: which folders make up each table, and
    whatever else belongs to it, such as offsets. A file appears whole or not
    at all, and readers follow the newest, so a job that stops at any point
    leaves the state before it, and can simply run again.

    ``state["tables"]`` is {table: {part: [folders]}}. A part is what is replaced
    as a whole, for instance a hash bucket of keys. One job writes at a time.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.root = wh, wh.path(name)
        self._made: set[str] = set()
        self._superseded: list[str] = []

    def _commits(self) -> list[str]:
        return sorted(c for c in self.wh._fs.children(f"{self.root}/commits") if c.endswith(".json"))

    def state(self) -> dict:
        commits = self._commits()
        if not commits:
            return {"tables": {}}
        return json.loads(self.wh._fs.read_text(f"{self.root}/commits/{commits[-1]}"))

    def write(self, table: str, df: DataFrame, partition_by: list[str]) -> dict[str, str]:
        """Writes rows to a new folder; returns the folder of each value of the
        first of ``partition_by`` that has rows."""
        folder = f"{table}/written={uuid.uuid4().hex}"
        (df.hint("rebalance", *map(F.col, partition_by)).write.option("compression", "zstd")
         .partitionBy(*partition_by).parquet(f"{self.root}/{folder}"))
        parts = [c for c in self.wh._fs.children(f"{self.root}/{folder}") if c.startswith(f"{partition_by[0]}=")]
        made = {p.split("=", 1)[1]: f"{folder}/{p}" for p in parts}
        self._made.update(made.values())
        return made

    def commit(self, state: dict) -> None:
        """Makes ``state`` the current one. Folders that this object wrote and that
        neither it nor the state before refers to are removed."""
        before, commits = self.state(), self._commits()
        number = int(commits[-1].split(".")[0]) + 1 if commits else 1
        written = f"{self.root}/commits/.{uuid.uuid4().hex}"
        self.wh._fs.write_text(written, json.dumps(state))
        if not self.wh._fs.move(written, f"{self.root}/commits/{number:012d}.json"):
            raise RuntimeError(f"another job has changed the tables under {self.root}")
        for folder in self._superseded:
            self.wh._fs.remove(f"{self.root}/{folder}")
        gone = set(self._folders(before)) - set(self._folders(state))
        self._superseded = sorted(gone & self._made)

    @staticmethod
    def _folders(state: dict) -> list[str]:
        return [f for parts in state["tables"].values() for folders in parts.values() for f in folders]

    def read(self, state: dict, table: str, schema: StructType, parts=None) -> DataFrame:
        """Rows of ``table`` in ``parts`` (default: all), with the columns of ``schema``."""
        held = state["tables"].get(table, {})
        folders = [f for p in (held if parts is None else map(str, parts)) for f in held.get(p, [])]
        if not folders:
            return self.wh.spark.createDataFrame([], schema)
        return self.wh.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(
            *[f"{self.root}/{f}" for f in folders]).select(*schema.names)
