"""Business meanings and search terms for column values.

Rules look at the table name, the lower-cased column name and the value's text.
Vocabularies are small rule tables kept here as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Meanings of state codes in branch tables (exact, case-sensitive match).
STATE_MEANINGS = {
    "TX": "Texas Operations",
    "FL": "Florida Market",
    "CA": "California Region",
    "NY": "New York",
    "CO": "Colorado Territory",
    "OH": "Ohio Market",
    "TN": "Tennessee Hub",
    "AZ": "Arizona Region",
    "NC": "North Carolina",
    "GA": "Georgia Market",
    "VA": "Virginia Territory",
    "WA": "Washington State",
}

# Meanings of branch cities, keyed by the lower-cased city.
CITY_MEANINGS = {
    "austin": "Austin Hub",
    "miami": "Miami Branch",
    "denver": "Denver Center",
    "dallas": "Dallas Office",
    "houston": "Houston Branch",
    "tampa": "Tampa Hub",
    "orlando": "Orlando Center",
    "atlanta": "Atlanta Branch",
    "charlotte": "Charlotte Hub",
}

# Time zones by hour offset from UTC.
ZONE_MEANINGS = {-8: "Pacific Time", -7: "Mountain Time", -6: "Central Time", -5: "Eastern Time"}

# Search synonyms of state codes (exact match).
STATE_SYNONYMS = {
    "TX": ["texas", "tx", "lone star"],
    "FL": ["florida", "fl", "sunshine state"],
    "CA": ["california", "ca", "golden state"],
    "CO": ["colorado", "co", "denver", "rocky mountain"],
    "NY": ["new york", "ny", "empire state"],
    "OH": ["ohio", "oh", "buckeye state"],
}

# Fixed query phrases added for the first keyword found in a column name.
QUERY_PHRASES = [
    ("state", ["state location", "geographic region", "territory"]),
    ("city", ["city location", "branch city", "urban area"]),
    ("active", ["operational status", "branch status", "active inactive"]),
]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(v) if not isinstance(v, list) else F.array(*[F.lit(x) for x in v])]
    return F.create_map(*pairs)


def _is_true(value: Column) -> Column:
    return F.lower(F.trim(value)).isin("true", "1", "t", "yes", "y")


def kind_of(dtype: T.DataType) -> str:
    """``boolean``, ``number`` or ``text``: how a column's values are labelled."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, _NUMERIC):
        return "number"
    return "text"


def value_meaning(table_name: Column, column_name: Column, value: Column, kind: Column) -> Column:
    """Short business meaning of a value; ``kind`` is the column's ``kind_of``."""
    col = F.lower(column_name)
    generic = (
        F.when(kind == "boolean", F.when(_is_true(value), F.lit("True Value")).otherwise(F.lit("False Value")))
        .when(kind == "number", F.concat(F.lit("Number "), value))
        .otherwise(F.concat(F.substring(value, 1, 15), F.lit(" Value")))
    )
    offset = F.trim(value).try_cast("int")
    zone = F.coalesce(
        F.try_element_at(_map(ZONE_MEANINGS), offset),
        F.concat(F.lit("GMT"), F.when(offset >= 0, F.lit("+")).otherwise(F.lit("")), offset.cast("string")),
    )
    branch = (
        F.when(col.contains("state"), F.coalesce(F.try_element_at(_map(STATE_MEANINGS), value), F.concat(value, F.lit(" Territory"))))
        .when(col.contains("city"), F.coalesce(F.try_element_at(_map(CITY_MEANINGS), F.lower(value)), F.concat(value, F.lit(" Location"))))
        .when(col.contains("active"), F.when(_is_true(value), F.lit("Active Branch")).otherwise(F.lit("Inactive Branch")))
        .when(col.contains("leads"), F.when(_is_true(value), F.lit("Handles Leads")).otherwise(F.lit("No Leads")))
        .when(col.contains("time_zone") & offset.isNotNull(), zone)
        .when(col.contains("id"), F.concat(F.lit("Branch #"), value))
        .otherwise(generic)
    )
    return F.when(F.lower(table_name).contains("branch"), branch).otherwise(generic)


_WS = r"(?U)\s+"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def searchable_terms(column_name: Column, value: Column) -> Column:
    """Search terms of a value: its text plus state synonyms, city variants or name tokens."""
    col = F.lower(column_name)
    tokens = F.filter(F.split(F.lower(value), _WS), lambda t: t != "")
    extra = (
        F.when(col.contains("state"), F.coalesce(F.try_element_at(_map(STATE_SYNONYMS), value), F.array().cast("array<string>")))
        .when(col.contains("city"), F.array(F.lower(value), F.concat(value, F.lit(" branch")), F.concat(value, F.lit(" office"))))
        .when(col.contains("name"), tokens)
        .otherwise(F.array().cast("array<string>"))
    )
    return F.array_sort(F.array_distinct(F.concat(F.array(value), extra)))


def query_phrases(column_name: Column) -> Column:
    """The fixed query phrases for the first of state, city or active in the name."""
    col = F.lower(column_name)
    out = None
    for word, phrases in QUERY_PHRASES:
        arr = F.array(*[F.lit(p) for p in phrases])
        out = F.when(col.contains(word), arr) if out is None else out.when(col.contains(word), arr)
    return out.otherwise(F.array().cast("array<string>"))


def clean_terms(terms: Column, limit: int = 20) -> Column:
    """Strip, drop terms under 2 characters, lower-case, deduplicate, sort and keep ``limit``."""
    stripped = F.transform(terms, lambda t: _strip(t))
    kept = F.transform(F.filter(stripped, lambda t: F.char_length(t) >= 2), lambda t: F.lower(t))
    return F.slice(F.array_sort(F.array_distinct(kept)), 1, limit)
