"""Readable business names from snake_case and camelCase column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviations spelled out in business names, keyed by the lower-cased name part.
ABBREVIATIONS = {
    "id": "ID",
    "num": "Number",
    "qty": "Quantity",
    "amt": "Amount",
    "dt": "Date",
    "tm": "Time",
    "addr": "Address",
    "st": "State",
    "zip": "ZIP Code",
    "cd": "Code",
    "desc": "Description",
    "cat": "Category",
    "typ": "Type",
    "stat": "Status",
    "crew": "Crew",
    "emp": "Employee",
    "cust": "Customer",
    "svc": "Service",
    "rev": "Revenue",
    "cost": "Cost",
    "rate": "Rate",
    "hrs": "Hours",
    "mins": "Minutes",
    "loc": "Location",
    "br": "Branch",
    "reg": "Region",
}

# Words of a camelCase name: a capitalised or lower-case word, or an upper-case
# run that ends before another capital or at the end.  Digits are not words.
CAMEL_WORDS = r"[A-Z]?[a-z]+|[A-Z]+(?=[A-Z]|$)"


def _abbreviation_map() -> Column:
    pairs = []
    for key, word in ABBREVIATIONS.items():
        pairs += [F.lit(key), F.lit(word)]
    return F.create_map(*pairs)


def name_parts(name: Column) -> Column:
    """Split on underscores (keeping empty parts) or else into camelCase words."""
    camel = F.regexp_extract_all(name, F.lit(CAMEL_WORDS), 0)
    return F.when(name.contains("_"), F.split(name, "_", -1)).when(F.size(camel) > 0, camel).otherwise(F.array(name))


def capitalize(part: Column) -> Column:
    return F.concat(F.upper(F.substring(part, 1, 1)), F.lower(F.substring(part, 2, 1 << 30)))


def business_name(name: Column) -> Column:
    """``cust_addr_zip`` -> ``Customer Address ZIP Code``; ``custID`` -> ``Customer ID``."""
    abbreviations = _abbreviation_map()
    words = F.transform(
        name_parts(name),
        lambda p: F.coalesce(F.try_element_at(abbreviations, F.lower(p)), capitalize(p)),
    )
    return F.array_join(words, " ")
