"""Marketplace catalogue work: best offers, quote comparison, buyable matches, catalogue
filters, link-change detection, and credit unit spend.

Every join here is against a per-domain aggregate (one row per publisher), so the big
side is never multiplied; catalogue filters are plain predicates that reach the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import try_cast
from tidemark.operators.dedup import unique_by
from tidemark.plans.orders import best_offers

# A pasted quote line: a domain, then optionally a price with or without "$".
QUOTE_LINE = r"^\s*([A-Za-z0-9][A-Za-z0-9.\-]*\.[A-Za-z]{2,})\s*(?:\$?\s*([0-9][0-9,]*(?:\.[0-9]+)?))?"


def normalise_domain(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    d = F.lower(F.trim(c))
    return F.regexp_replace(F.regexp_replace(d, r"^https?://", ""), r"^www\.|/.*$", "")


def compare_quotes(quotes: DataFrame, offers: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``domain $price`` lines and compare with the best catalogue offer."""
    domain = F.regexp_extract(F.col(line_col), QUOTE_LINE, 1)
    price = F.regexp_extract(F.col(line_col), QUOTE_LINE, 2)
    parsed = quotes.select(line_col, F.when(domain != "", normalise_domain(domain)).alias("domain"),
                           try_cast(F.regexp_replace(price, ",", ""), "double").alias("quoted_price"))
    best = best_offers(offers).select(normalise_domain("domain").alias("domain"), "best_price", "seller_email")
    best = best.groupBy("domain").agg(F.min_by(F.struct("best_price", "seller_email"), "best_price").alias("b"))
    j = parsed.join(best, "domain", "left")
    return j.select(line_col, "domain", "quoted_price", F.col("b").isNotNull().alias("found"),
                    F.col("b.best_price").alias("best_price"), F.col("b.seller_email").alias("seller_email"),
                    (F.col("quoted_price") - F.col("b.best_price")).alias("difference"))


def match_buyable(candidates: DataFrame, offers: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Candidate domains (referring domains, search results) that are for sale, with the
    best price, seller and offer count."""
    best = best_offers(offers.withColumn("domain", normalise_domain("domain")))
    c = candidates.select(normalise_domain(domain_col).alias("domain")).distinct()
    return c.join(best, "domain")


def searched_domains(logs: DataFrame) -> DataFrame:
    """Domains and quoted prices submitted to the price finder (one row per listing)."""
    body = F.from_json(F.col("request_body"), "search string").getField("search")
    items = F.from_json(body, "array<struct<name: string, price: string>>")
    r = unique_by(logs, ["id"], ["timestamp", "request_body"],
                  F.col("url").contains("/api/domains/search") & F.col("request_body").isNotNull())
    return (r.select("id", "timestamp", F.explode(items).alias("i"))
            .select("id", "timestamp", F.col("i.name").alias("domain"),
                    try_cast(F.col("i.price"), "double").alias("price")))


def catalogue_from_searches(logs: DataFrame) -> DataFrame:
    """Publisher catalogue seen through the price finder: per domain, the latest known
    price, its top-level domain, and how often it was searched."""
    s = searched_domains(logs).withColumn("domain", normalise_domain("domain"))
    # Time and, for requests of the same microsecond, a hash of their id as one number: a fixed-size order
    # is aggregated in a hash table, where a struct would have every listing sorted in memory.
    order = F.unix_micros("timestamp").cast("decimal(19,0)") * F.lit(Decimal(2 ** 64)) + F.xxhash64("id").cast("decimal(19,0)")
    return s.groupBy("domain").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("price"),
        F.count(F.lit(1)).alias("searches")).withColumn("tld", F.substring_index("domain", ".", -1))


def filter_catalog(catalog: DataFrame, ranges: dict | None = None, multi: dict | None = None,
                   flags: dict | None = None, sort: list[tuple[str, bool]] | None = None,
                   page: int = 1, page_size: int = 50) -> DataFrame:
    """Apply min/max ranges, multi-select lists and yes/no/any flags, then sort and page.

    ``ranges`` maps a column to (min, max) with None for open ends; ``multi`` maps a
    column to allowed values; ``flags`` maps a column to True (has a value), False (has
    none) or None (any); ``sort`` lists (column, descending)."""
    df = catalog
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            df = df.filter(F.col(c) >= lo)
        if hi is not None:
            df = df.filter(F.col(c) <= hi)
    for c, values in (multi or {}).items():
        if values:
            df = df.filter(F.col(c).isin(list(values)))
    for c, want in (flags or {}).items():
        if want is True:
            df = df.filter(F.col(c).isNotNull())
        elif want is False:
            df = df.filter(F.col(c).isNull())
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in (sort or [])]
    order.append(F.col(catalog.columns[0]).asc())
    return df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)


def link_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Changes between two crawls of placed links, keyed by (page_url, target_domain):
    page removed, link removed, URL changed, anchor changed, follow turned to nofollow.

    A link that is still there has one row for each thing that changed about it."""
    keys = ["page_url", "target_domain"]
    p = previous.select(*keys, "target_url", "anchor", "rel")
    pages = current.select("page_url").distinct().withColumn("_page", F.lit(True))
    c = current.select(*keys, F.col("target_url").alias("c_url"), F.col("anchor").alias("c_anchor"),
                       F.col("rel").alias("c_rel"), F.lit(True).alias("_link"))
    j = p.join(pages, "page_url", "left").join(c, keys, "left")
    edits = F.array_compact(F.array(*(F.when(is_so, F.lit(name)) for is_so, name in [
        (~F.col("target_url").eqNullSafe(F.col("c_url")), "url changed"),
        (~F.col("anchor").eqNullSafe(F.col("c_anchor")), "anchor changed"),
        (~F.coalesce(F.col("rel"), F.lit("")).contains("nofollow")
         & F.coalesce(F.col("c_rel"), F.lit("")).contains("nofollow"), "nofollow"),
    ])))
    changes = (F.when(F.col("_page").isNull(), F.array(F.lit("page removed")))
               .when(F.col("_link").isNull(), F.array(F.lit("link removed"))).otherwise(edits))
    return j.withColumn("change", F.explode(changes)).select(
        *keys, "change", "target_url", F.col("c_url").alias("new_target_url"), "anchor",
        F.col("c_anchor").alias("new_anchor"), "rel", F.col("c_rel").alias("new_rel"))


def unit_spend(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Credit units spent per account and action; only PAID entries count (RESERVED and
    REFUND do not), and only those of users who still have an account."""
    paid = ledger.filter(F.col("status") == "PAID")
    per = paid.groupBy("user_id", "action_type").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("units"))
    acc = accounts.select(F.col("id").alias("user_id"), "email")
    return per.join(acc, "user_id").select("user_id", "email", "action_type", "units")


def starting_balance(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current balance plus the units spent: the balance each account started with."""
    spent = (ledger.filter(F.col("status") == "PAID").groupBy("user_id")
             .agg(F.sum("amount").cast("long").alias("units_spent")))
    a = accounts.select(F.col("id").alias("user_id"), "email", "balance")
    return a.join(spent, "user_id", "left").select(
        "user_id", "email", "balance", F.coalesce("units_spent", F.lit(0)).alias("units_spent"),
        (F.coalesce("balance", F.lit(0.0)) + F.coalesce("units_spent", F.lit(0))).alias("starting_balance"))


UNIT_SPEND_SQL = """
SELECT a.id AS user_id, any_value(a.email) AS email, action_type, coalesce(sum(amount), 0)::BIGINT AS units
FROM unit_ledger l JOIN accounts a ON l.user_id = a.id WHERE l.status = 'PAID' GROUP BY a.id, action_type
"""
