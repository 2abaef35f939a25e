"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, trim


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and apply Unicode-aware lowercasing, without Unicode normalization."""
    return lower(trim(text))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only whitespace."""
    return text.rlike(r"(?U)\A\s*+\z")


def parse_device(user_agent: Column | str) -> Column:
    """Extract the device type from the first token in a user agent's parentheses, defaulting to 'unknown'."""
    device = normalize_text(regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return coalesce(nullif(device, lit("")), lit("unknown"))


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
