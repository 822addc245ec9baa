"""Document collections held as JSON text, one document per row.

A document store omits unset fields, so "absent" and "null" differ; they are kept apart
by reading raw keys (``json_object_keys``) instead of a fixed struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def table_as_documents(df: DataFrame, id_col: str = "id", id_field: str = "_id",
                       keep_nulls: bool = False) -> DataFrame:
    """Render rows as JSON documents (``doc`` column), the key renamed to ``id_field``;
    null fields are left out unless ``keep_nulls``."""
    cols = [F.col(c).alias(id_field if c == id_col else c) for c in df.columns]
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(F.to_json(F.struct(*cols), opts).alias("doc"))


def document_fields(docs: DataFrame, doc_col: str = "doc") -> list[str]:
    """Distinct top-level keys. The header of an export needs them all in one place; they
    grow with the number of field names, not with the data."""
    return [r.k for r in docs.select(F.explode(F.json_object_keys(F.col(doc_col))).alias("k")).distinct().collect()]


def documents_to_rows(docs: DataFrame, doc_col: str = "doc", id_field: str = "_id",
                      limit: int | None = None) -> DataFrame:
    """One string column per top-level key (``_id`` first, then sorted). Nested values
    become JSON text; missing and null values are null."""
    fields = document_fields(docs, doc_col)
    ordered = ([id_field] if id_field in fields else []) + sorted(f for f in fields if f != id_field)
    m = F.from_json(F.col(doc_col), "map<string,string>")
    rows = docs.select(m.alias("m")).select(*[F.col("m")[f].alias(f) for f in ordered])
    return rows.limit(limit) if limit is not None else rows


def export_documents(docs: DataFrame, path: str, fmt: str = "csv", doc_col: str = "doc",
                     id_field: str = "_id", limit: int | None = None) -> bool:
    """CSV with the union of keys as header, or JSON records whose top-level values are
    strings (nested values as JSON text, nulls kept as null). Empty input writes nothing."""
    if docs.isEmpty():
        return False
    if fmt == "csv":
        rows = documents_to_rows(docs, doc_col, id_field, limit)
        rows.write.mode("errorifexists").option("header", "true").option("escape", '"').csv(path)
    elif fmt == "json":
        out = docs.select(F.to_json(F.from_json(F.col(doc_col), "map<string,string>")).alias("value"))
        out = out.limit(limit) if limit is not None else out
        out.write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return True


def profile_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Per top-level field and observed type: documents carrying it, beside the total
    document count. Types come from the variant encoding of each value."""
    parsed = docs.select(F.from_json(F.col(doc_col), "map<string,variant>").alias("m"))
    total = parsed.agg(F.count(F.lit(1)).alias("documents_total"))
    fields = parsed.select(F.explode("m").alias("field", "value")).select(
        "field", F.expr("schema_of_variant(value)").alias("type"))
    out = fields.groupBy("field", "type").agg(F.count(F.lit(1)).alias("documents"))
    return out.crossJoin(F.broadcast(total))  # one row


def map_documents(docs: DataFrame, spec, doc_col: str = "doc", defaults: dict | None = None,
                  synced_at=None) -> DataFrame:
    """Select, rename and cast document fields.

    ``spec`` is a list of (source field, target column, type). A field that is absent
    takes ``defaults[target]`` when given; an explicit null stays null."""
    defaults = defaults or {}
    m = F.from_json(F.col(doc_col), "map<string,string>")
    keys = F.json_object_keys(F.col(doc_col))
    base = docs.select(m.alias("m"), keys.alias("keys"))
    cols = []
    for source, target, typ in spec:
        value = F.col("m")[source].try_cast(typ)
        if target in defaults:
            present = F.coalesce(F.array_contains(F.col("keys"), source), F.lit(False))
            value = F.when(present, value).otherwise(F.lit(defaults[target]).cast(typ))
        cols.append(value.alias(target))
    out = base.select(*cols)
    if synced_at is not None:
        out = out.withColumn("synced_at", F.lit(synced_at).cast("timestamp"))
    return out
