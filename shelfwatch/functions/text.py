"""Text cleaning that matches Python's str.strip()."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as str.strip() sees it: every Unicode
# White_Space character plus the four separators U+001C to U+001F.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner spaces and case."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def same_name_key(name: Column | str) -> Column:
    """Equal for names that differ only in case and in the amount of white space."""
    return F.upper(F.regexp_replace(strip(name), r"(?U)[\s\x1c-\x1f]+", " "))
