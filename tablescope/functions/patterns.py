"""Fixed vocabularies and value patterns of the type and key rules.

The values must stay exactly as listed: they decide semantic types, key candidates
and which placeholder texts cleaning turns into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that make a column boolean-like when every value (stripped, lower-cased) is one of them.
BOOLEAN_TOKENS = ("true", "false", "yes", "no", "0", "1", "y", "n")

# Name substrings that hint at an identifier column.
ID_NAME_HINTS = ("id", "_id", "uuid", "guid", "code", "key")

# Name substrings that hint at a location column.
LOCATION_NAME_HINTS = (
    "city", "state", "country", "region", "address", "zip", "postal", "location",
    "latitude", "longitude", "lat", "lng", "province", "continent",
)

# Name substrings that hint at a money column.
CURRENCY_NAME_HINTS = ("price", "amount", "revenue", "cost", "salary", "income", "fee", "total", "budget")

# Name substrings that make a column key-like for key discovery.
KEY_NAME_HINTS = (
    "id", "key", "uuid", "guid", "code", "number", "no", "invoice", "order",
    "transaction", "customer", "employee", "product",
)

# Placeholder texts that cleaning turns into nulls (compared exactly, after stripping).
PLACEHOLDER_TEXTS = ("", "nan", "None", "NULL")

# White space removed by stripping: space, tab, line feed, carriage return, vertical tab, form feed.
STRIP_CHARS = " \t\n\r\x0b\x0c"

# Full-match value patterns (Java regex; \A and \z anchor the whole value).
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
PHONE_PATTERN = r"\A[+(]?[0-9][0-9\-.\s()]{6,17}[0-9]\z"
CURRENCY_PATTERN = r"\A[$€£¥]\s?-?[\d,]+(\.\d+)?\z|\A-?[\d,]+(\.\d+)?\s?(USD|EUR|GBP|INR|JPY)\z"
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Texts that can be read as a whole number, if it isn't too large; white space around it doesn't count.
WHOLE_NUMBER_PATTERN = r"\A[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*\z"


def name_has(name: str, hints: tuple[str, ...]) -> bool:
    """Whether the lower-cased column name contains any hint as a substring."""
    lower = name.lower()
    return any(h in lower for h in hints)


def text_has(name: Column, hints: tuple[str, ...]) -> Column:
    """:func:`name_has` for column names that are data."""
    return F.exists(F.array(*map(F.lit, hints)), lambda hint: F.contains(F.lower(name), hint))


def strip(col: Column) -> Column:
    """Remove leading and trailing ASCII white space; the no-break space is kept."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def full_match(col: Column, pattern: str) -> Column:
    return col.rlike(pattern)
