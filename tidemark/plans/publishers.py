"""Publishers over time, from the daily domain history: the current catalogue, changes of
the best price, and domains that users look for but the history lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import unique_by

METRICS = ["dr", "authority_score", "organic_traffic", "total_traffic", "ref_domains", "best_price", "offers"]


def publisher_catalogue(history: DataFrame, months: int = 6) -> DataFrame:
    """One row per domain: the metrics of its latest date, its first and latest date, and the
    lowest organic traffic of the last ``months`` calendar months.

    A month's traffic is its last known one. Months are combined before the domain's rows
    meet, so a domain brings one value per month; repeated rows change nothing."""
    known = F.when(F.col("organic_traffic").isNotNull(), F.struct("date", "organic_traffic"))
    monthly = history.groupBy("domain", F.trunc("date", "month").alias("month")).agg(
        F.max(F.struct("date", *METRICS)).alias("latest"), F.min("date").alias("created_on"),
        F.max(known)["organic_traffic"].alias("traffic"))
    per_domain = monthly.groupBy("domain").agg(
        F.max("latest").alias("latest"), F.min("created_on").alias("created_on"),
        F.collect_list(F.struct("month", "traffic")).alias("months"))
    first_month = F.add_months(F.trunc("latest.date", "month"), 1 - months)
    recent = F.filter("months", lambda m: m.month >= first_month)
    lowest = F.array_min(F.transform(recent, lambda m: m.traffic))
    return per_domain.select(
        "domain", "latest.dr", "latest.authority_score", "latest.organic_traffic",
        lowest.alias("min_monthly_organic_traffic"), "latest.total_traffic", "latest.ref_domains",
        "latest.best_price", "latest.offers", "created_on", F.col("latest.date").alias("updated_on"))


def price_changes(history: DataFrame) -> DataFrame:
    """Each date on which a domain's best price differs from the one known before.

    Days without a price are passed over. A window holds one domain's days."""
    priced = history.filter(F.col("best_price").isNotNull() & ~F.isnan("best_price"))
    days = priced.select("domain", "date", "best_price").distinct()
    before = F.lag("best_price").over(Window.partitionBy("domain").orderBy("date", "best_price"))
    changed = days.withColumn("old_price", before).filter(F.col("best_price") != F.col("old_price"))
    change = F.try_divide(F.lit(100.0) * (F.col("best_price") - F.col("old_price")), F.col("old_price"))
    return changed.select("domain", "date", "old_price", F.col("best_price").alias("new_price"), change.alias("change_pct"))


def missing_domains(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Domains named in price-finder searches that the history lacks, with their demand.

    Names are compared in lower case without surrounding spaces. Bodies that are no complete
    JSON, and names that are no text, give nothing."""
    requests = unique_by(logs, ["id"], ["email", "timestamp", "request_body"],
                         F.col("url").contains("/api/domains/search") & F.col("request_body").isNotNull())

    def text(value, path):
        found = F.try_variant_get(value, path, "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))

    listed = F.try_variant_get(F.try_parse_json(text(F.try_parse_json("request_body"), "$.search")), "$", "array<variant>")
    names = F.transform(listed, lambda item: F.lower(F.trim(text(item, "$.name"))))
    searched = requests.select("email", "timestamp", F.explode(F.array_distinct(names)).alias("domain")).filter("domain <> ''")
    demand = searched.groupBy("domain").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("email").alias("users"),
        F.min("timestamp").alias("first_searched"), F.max("timestamp").alias("last_searched"))
    return demand.join(history.select(F.lower(F.trim("domain")).alias("domain")).distinct(), "domain", "left_anti")
