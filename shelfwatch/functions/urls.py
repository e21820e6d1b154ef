"""The retailer lookup key cut from a product URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leftmost run of seven ASCII digits, taking an eighth when it follows.
PART_NUMBER_PATTERN = "[0-9]{7,8}"


def part_number(url: Column | str) -> Column:
    """Part number of a URL, or NULL when the URL is NULL, empty or has none."""
    url = F.col(url) if isinstance(url, str) else url
    # regexp_substr gives NULL on no match, unlike regexp_extract's "".
    return F.regexp_substr(url, F.lit(PART_NUMBER_PATTERN))
