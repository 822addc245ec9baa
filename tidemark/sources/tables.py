"""Read the landed tables of a folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


class ExtractError(ValueError):
    """A landed table isn't as declared."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """Read one landed table. Known tables are read under their declared schema: a declared
    column that the extract lacks is an error, and further columns are left out."""
    path, ddl = table_path(root, name), schemas.LANDED.get(name)
    if not typed or ddl is None:
        return spark.read.parquet(path)
    missing = set(schemas.column_names(ddl)) - set(spark.read.parquet(path).columns)
    if missing:
        raise ExtractError(f"{name} lacks its columns {', '.join(sorted(missing))}")
    return spark.read.schema(ddl).parquet(path)


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
