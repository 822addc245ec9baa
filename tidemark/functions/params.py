"""Marketplace list filters as read from a request's ``query_params`` JSON.

A filter is used when any of its keys has a non-null value; ``categories`` must also be
non-empty. Keys are read from the JSON, never from the url. The JSON is parsed once per
row into a struct of the known keys (one parse, unknown keys ignored).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine range filters: each is used through its min<Name> or max<Name> key.
RANGE_FILTERS = ["Dr", "As", "Price", "TotalOrganicTraffic", "MonthlyOrganicTraffic",
                 "OrganicTraffic", "TotalTraffic", "RefDomains", "AllChannelsTrafficTopCountry"]

# The date filter and its two keys.
DATE_FILTER = ("createdAt", ["createdAtFrom", "createdAtTo"])

# The fourteen single-key filters.
SINGLE_FILTERS = ["categories", "languages", "databases", "linkFollow", "keyword", "sponsored",
                  "niches", "resources", "favorites", "tags", "notes", "blacklist", "verified",
                  "countryTrafficPresent"]

# The 31 raw list parameters counted one by one.
RAW_PARAMETERS = ["blacklist", "categories", "countryTrafficPresent", "createdAtFrom", "databases",
                  "favorites", "keyword", "languages", "linkFollow", "maxAs", "maxDr",
                  "maxMonthlyOrganicTraffic", "maxOrganicTraffic", "maxPrice",
                  "maxTotalOrganicTraffic", "maxTotalTraffic", "minAs", "minDr",
                  "minMonthlyOrganicTraffic", "minOrganicTraffic", "minPrice", "minRefDomains",
                  "minTotalOrganicTraffic", "minTotalTraffic", "niches", "notes", "resources",
                  "sponsored", "tags", "type", "verified"]


def filter_keys() -> list[tuple[str, list[str]]]:
    """(filter name, its keys) for the 24 marketplace filters."""
    spec = [(name, [f"min{name}", f"max{name}"]) for name in RANGE_FILTERS]
    spec.append((DATE_FILTER[0], list(DATE_FILTER[1])))
    spec.extend((name, [name]) for name in SINGLE_FILTERS)
    return spec


def known_keys() -> list[str]:
    keys = [k for _, ks in filter_keys() for k in ks] + RAW_PARAMETERS
    return list(dict.fromkeys(keys))


def parse_params(query_params: Column) -> Column:
    """The known keys of a flat JSON object as a struct of strings (null when absent)."""
    ddl = ", ".join(f"`{k}` string" for k in known_keys())
    return F.from_json(query_params, ddl)


def key_used(params: Column, key: str) -> Column:
    value = params.getField(key)
    used = value.isNotNull()
    if key == "categories":
        used = used & (value != "")
    return used


def filter_used(params: Column, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        cond = key_used(params, k) if cond is None else cond | key_used(params, k)
    return cond


def used_filters(params: Column) -> Column:
    """Array of the names of the filters a request uses."""
    names = [F.when(filter_used(params, keys), F.lit(name)) for name, keys in filter_keys()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


# DuckDB forms of the same rule, for the DuckDB statements of the filter reports.
def key_used_sql(key: str, column: str = "query_params") -> str:
    expr = f"json_extract_string({column}, '$.{key}')"
    if key == "categories":
        return f"({expr} IS NOT NULL AND {expr} <> '')"
    return f"({expr} IS NOT NULL)"


def filter_used_sql(keys: list[str], column: str = "query_params") -> str:
    return "(" + " OR ".join(key_used_sql(k, column) for k in keys) + ")"
