"""Loading files into warehouse tables, ad hoc SQL, and exporting results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.warehouse import Warehouse


class TableExists(RuntimeError):
    pass


def _load(wh: Warehouse, table: str, df: DataFrame, replace: bool) -> int:
    if not replace and wh.current_path(table) is not None:
        raise TableExists(f"table {table!r} exists and replace is False")
    counted = Observation()
    wh.publish(table, df.observe(counted, F.count(F.lit(1)).alias("n")))
    return counted.get["n"]


def load_parquet(wh: Warehouse, path: str, table: str, replace: bool = True) -> int:
    """Create a table from Parquet files; returns its row count."""
    return _load(wh, table, wh.spark.read.parquet(path), replace)


def load_csv(wh: Warehouse, path: str, table: str, replace: bool = True, **options) -> int:
    """Create a table from CSV with a header; types are inferred unless a schema is given."""
    opts = {"header": "true", "inferSchema": "true", **{k: str(v) for k, v in options.items()}}
    return _load(wh, table, wh.spark.read.options(**opts).csv(path), replace)


def load_json(wh: Warehouse, path: str, table: str, replace: bool = True, multiline: bool = False) -> int:
    """Create a table from JSON lines, or from JSON arrays with ``multiline``."""
    return _load(wh, table, wh.spark.read.option("multiLine", str(multiline).lower()).json(path), replace)


def load_dataframe(wh: Warehouse, df, table: str, replace: bool = True) -> int:
    if isinstance(df, pd.DataFrame):
        df = wh.spark.createDataFrame(df)
    return _load(wh, table, df, replace)


def register(wh: Warehouse, tables) -> None:
    """Expose the current version of each table as a temporary view for SQL."""
    for t in tables:
        df = wh.read(t)
        if df is not None:
            df.createOrReplaceTempView(t)


def query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Spark SQL with named parameters (``:name`` markers) bound as literals."""
    return spark.sql(sql, args=args or None)


def export_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> bool:
    """UTF-8 CSV with a header. An empty result writes nothing and returns False."""
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").option("header", "true").option("escape", '"').option("encoding", "UTF-8").csv(path)
    return True


def export_json(df: DataFrame, path: str) -> bool:
    """JSON lines keeping null fields. An empty result writes nothing."""
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return True


def export_results(df: DataFrame, path: str, fmt: str) -> bool:
    if fmt == "parquet":
        export_parquet(df, path)
        return True
    if fmt == "csv":
        return export_csv(df, path)
    if fmt == "json":
        return export_json(df, path)
    raise ValueError(f"unknown format {fmt!r}")
