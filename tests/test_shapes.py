"""JSON paths of landed responses, against a reading with Python's json."""

import datetime as dt

import pytest
from shelfwatch.plans import lookups
from shelfwatch.sources import tables
from tests import brute
from tests.compare import assert_same_rows, norm, spark_rows
from tests.conftest import tables_dir

COLUMNS = ["run_ts", "path", "kind", "responses", "is_new"]


def _expected(responses):
    rows = [(r.run_ts, r.part_number, r.status, r.body) for r in responses.collect()]
    return [tuple(norm(v) for v in row) for row in brute.shapes_by_run(rows)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shapes_of_landed_responses(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(spark_rows(lookups.response_shape(spark, d), COLUMNS), _expected(tables.responses(spark, d)))
