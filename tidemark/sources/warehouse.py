"""A folder of Parquet tables with snapshot versions.

Tables that are replaced or merged are written as numbered versions
(``<root>/<table>/v=00000001/``); readers take the newest complete version (one with a
``_SUCCESS`` marker). A merge therefore never overwrites the files it reads, a failed
write leaves the previous version in place, and nothing is deleted: pruning old versions
is a retention decision left to the operator. Append-only and range-partitioned tables
live in a plain folder (``<root>/<table>/data``) that Spark appends to or overwrites
partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- file system helpers (Hadoop API, so the same code runs on HDFS or object stores)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _versions(self, table: str) -> list[int]:
        base = f"{self.root}/{table}"
        p, fs = self._fs(base)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(self._fs(f"{base}/{name}/_SUCCESS")[0]):
                out.append(int(name[2:]))
        return sorted(out)

    def _next_version(self, table: str) -> int:
        """Above every folder there is, so that one left by a failed write is never in the way."""
        p, fs = self._fs(f"{self.root}/{table}")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return 1 + max([int(n[2:]) for n in names if n.startswith("v=")], default=0)

    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:08d}"

    def data_path(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    # --- snapshot tables
    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        return self.version_path(table, versions[-1]) if versions else None

    def read(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        return self.spark.read.parquet(path) if path else None

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``table`` and return its path."""
        path = self.version_path(table, self._next_version(table))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # --- plain folders
    def read_data(self, table: str, schema=None) -> DataFrame | None:
        path = self.data_path(table)
        if not self.exists(path):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
