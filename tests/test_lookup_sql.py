"""Lookup-side jobs against their check SQL."""

import pytest

from shelfwatch.plans import lookups
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for, tables_dir

CASES = [
    ("part_numbers", lookups.part_numbers, lookups.PART_NUMBERS_SQL),
    ("response_scan", lookups.response_scan, lookups.RESPONSE_SCAN_SQL),
    ("response_lookup", lookups.response_lookup, lookups.RESPONSE_LOOKUP_SQL),
    ("response_conflicts", lookups.response_conflicts, lookups.RESPONSE_CONFLICTS_SQL),
    ("orphan_responses", lookups.orphan_responses, lookups.ORPHAN_RESPONSES_SQL),
    ("shared_part_numbers", lookups.shared_part_numbers, lookups.SHARED_PART_NUMBERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    df = job(spark, d)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(d), sql, df.columns))
